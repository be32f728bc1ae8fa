"""Operators that prepare text for language-model training: cleaning, filtering,
de-duplication, mixing and tokenisation of document tables."""

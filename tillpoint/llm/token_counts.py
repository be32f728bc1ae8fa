"""Token counts of texts under a byte-level BPE tokenizer, without making ids.

The tokenizer first cuts a text into pre-tokens (words with their leading blank,
numbers, runs of signs or of white space) and never merges across them. So a
text's token count is the sum, over its distinct pre-tokens, of how often each
occurs times how many pieces it has. Each task counts the pieces of a pre-token
once and looks them up for every later text. Nothing is shuffled.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

# How the byte-level pre-tokenizer cuts a text.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 500_000


class PieceCounter:
    """Counts the tokens of texts for one tokenizer definition (JSON text).

    It remembers the piece counts of up to ``remembered`` pre-tokens, then starts
    afresh, so memory stays bounded; the counts do not depend on it."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        added = settings["added_tokens"]
        if not plain or settings["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only byte-level BPE without normalisation can be counted by pre-token")
        settings["truncation"] = settings["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(settings))
        self.pre_token = regex.compile(PRE_TOKEN)
        names = sorted((regex.escape(t["content"]) for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(names)) if names else None
        self.remembered = remembered
        self.pieces: dict[str, int] = {}

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many added tokens (such as an end mark
        written out in the text) stand between them; each of those is one token."""
        if self.added is None or not (found := len(self.added.findall(text))):
            return self.pre_token.findall(text), 0
        return [p for part in self.added.split(text) for p in self.pre_token.findall(part)], found

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; 0 for a null text."""
        if len(self.pieces) > self.remembered:
            self.pieces.clear()
        counts = []
        for text in texts:
            pre_tokens, added = self.pre_tokens(text or "")
            unseen = [p for p in set(pre_tokens) if p not in self.pieces]
            encoded = self.tokenizer.encode_batch(unseen, add_special_tokens=False) if unseen else []
            self.pieces.update(zip(unseen, map(len, encoded), strict=True))
            counts.append(added + sum(map(self.pieces.__getitem__, pre_tokens)))
        return counts


@lru_cache(maxsize=1)
def _counter(definition: str) -> PieceCounter:
    """One counter for each Python worker, so its later tasks know the pieces too."""
    return PieceCounter(definition)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text (0 for null or empty), as the
    tokenizer in ``tokenizer_file`` gives them without begin or end tokens. The
    file is read here, on the driver, and sent along with the tasks."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(definition).count(texts.to_pylist()), pa.int64())

    return arrow_udf(count, "bigint")(text)

"""Runnable jobs over a folder of tables: each takes (spark, source_dir) and returns
the full result for every document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.language import identify_language, learn_profiles
from tillpoint.llm.mixing import mix_report
from tillpoint.llm.near_duplicates import near_duplicate_groups
from tillpoint.llm.quality_classifier import THRESHOLD as GOOD, quality_scores
from tillpoint.llm.quality_rules import quality_report
from tillpoint.llm.secret_scan import BASE_RULES, describe, find_secrets, update_ledger
from tillpoint.llm.sentencepiece_codec import encode_and_check
from tillpoint.llm.token_counts import token_count
from tillpoint.llm.toxicity import THRESHOLD as TOXIC, toxicity_scores
from tillpoint.session import new_run_dir
from tillpoint.sources import read_table

TOKEN_LIMIT = 512


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing and never learned from: a quarter of
    them, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_report(read_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and the one that is kept."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of each document, learned from the documents that name
    theirs and are not held out."""
    docs = read_table(spark, source_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify_language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def secret_spans(spark: SparkSession, source_dir: str, ledger: str | None = None) -> DataFrame:
    """The secrets in each document. Only texts that the ledger (a folder, by default a new
    one) does not know are scanned. base_sha256 is a digest of the spans of the base rules."""
    docs = read_table(spark, source_dir, "documents")
    found = find_secrets(docs, update_ledger(docs, ledger or new_run_dir(spark, "secret-ledger"), "doc_id"), "doc_id")
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    total = F.size("spans")
    counts = [(total - F.size(F.array_remove("spans.kind", kind))).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, source_dir, "documents").select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_count("text", tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def sentencepiece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The piece ids of each document and whether they decode to the same text."""
    return encoded_documents(read_table(spark, source_dir, "documents"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    encoded = docs.select("doc_id", encode_and_check("text", tokenizer_path("piece_bpe_32k.model")).alias("e"))
    n_pieces = F.coalesce(F.size("e.ids"), F.lit(0)).cast("bigint")
    return encoded.select("doc_id", F.col("e.ids").alias("ids"), n_pieces.alias("n_pieces"), F.col("e.restored").alias("restored"))


def _learnable(spark: SparkSession, source_dir: str, held: Column) -> DataFrame:
    return read_table(spark, source_dir, "labels").where(~held)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of each document, learned from labelled ones not held out."""
    docs, held = read_table(spark, source_dir, "documents"), held_out(F.col("doc_id"))
    scored = toxicity_scores(docs, _learnable(spark, source_dir, held), learn_profiles(docs.where(~held)))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def compressed_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled ones that are
    not held out, here a third of them."""
    docs, held = read_table(spark, source_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality_scores(docs, _learnable(spark, source_dir, held))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of each document and whether line-first cleaning keeps it."""
    return quality_report(read_table(spark, source_dir, "documents"))

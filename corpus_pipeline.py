"""From raw documents to a tokenised training mix, one table at a time.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written
to the shared scratch folder and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.language import UNDETERMINED, identify_language, learn_profiles
from tillpoint.llm.mixing import mix_documents
from tillpoint.llm.near_duplicates import near_duplicate_groups
from tillpoint.llm.queries import encoded_documents
from tillpoint.llm.secret_scan import find_secrets, redact, scan_unseen
from tillpoint.session import new_run_dir
from tillpoint.sources import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents whose text is null or has no letter, and names the language of the
    others as predicted. The label stays where the prediction is undecided or, for want
    of any label to learn from, missing."""
    found = identify_language("text", learn_profiles(docs))
    named = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_found", found)
    decided = (F.col("_found.lang") != UNDETERMINED) & (F.col("lang").isNull() | (F.col("_found.score") > 0))
    return named.withColumn("lang", F.when(decided, F.col("_found.lang")).otherwise(F.col("lang"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and all without words. Rows are
    numbered first, so ids may repeat or be null."""
    path = f"{new_run_dir(spark, 'numbered')}/documents"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    kept = near_duplicate_groups(numbered, "_row").where("kept").select("_row")
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces every secret by a mark; all documents stay, those with a null text as they
    are."""
    found = find_secrets(docs, scan_unseen(docs, "doc_id"), "doc_id").where("size(spans) > 0")
    spans = found.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"])
    redacted = docs.join(spans, F.sha2("text", 256) == F.col("_blob"), "left")
    text = F.when(F.col("_spans").isNotNull(), redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    redacted = redacted.withColumn("text", text)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes from each source as much as its target says, with repeats. Documents without
    words, null texts included, are left out."""
    mixed = mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The SentencePiece ids of each document of the mix; null for a null text."""
    return encoded_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    root = new_run_dir(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

"""SimHash fingerprints of texts, and a search for all fingerprints within a
Hamming radius.

Every pair of neighbouring words is a term. Its hash votes on each bit of the
fingerprint, for or against, with a weight of 1 to 3 that grows with the term's
length, so that pairs of short function words count less. A term that occurs n
times votes on its 1st, 2nd, 4th, 8th ... occurrence, so that one phrase repeated
all over cannot outvote the rest. Texts that share most of their terms agree on
most bits.

The search cuts fingerprints into eight blocks of 16 bits. If two differ in at most 15
bits, some block differs in at most one. So there are eight tables, each with another
block in front, in which a fingerprint is filed under that block and under its 16
variants of one changed bit; what is near it is found under its own blocks. Tables are
built for a bounded batch of queries at a time, and all stored fingerprints are looked up
where they are, without being moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillpoint.llm.hashing import hashed_words, mix, occurrence, shingles
from tillpoint.session import new_run_dir

BITS = 128
TERM_WORDS = 2
RADIUS = 15  # the most that the block tables can find
QUERIES_AT_ONCE = 16_384
_STORED_AT_ONCE = 2048
_LANES = np.uint64(0x0101010101010101)
_RUN = 64  # votes of weight 3 that a byte-wide counter holds


def _votes(terms: np.ndarray, weights: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per text and bit, the weight of the terms that have the bit set, less the
    weight of those that do not. Eight bits are counted at once in the bytes of
    one number, over runs short enough not to overflow."""
    votes = np.zeros((texts, 64), np.int64)
    if not len(terms):
        return votes
    first_of_text = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.arange(len(text)) - np.repeat(first_of_text, np.diff(first_of_text, append=len(text)))
    runs = np.flatnonzero(place % _RUN == 0)
    texts_of_runs = np.flatnonzero(np.diff(text[runs], prepend=-1))
    owners = text[runs][texts_of_runs]
    for bit in range(8):
        lanes = ((terms >> np.uint64(bit)) & _LANES) * weights
        counted = np.add.reduceat(lanes, runs).astype("<u8").view(np.uint8).reshape(-1, 8)
        votes[owners, bit::8] = np.add.reduceat(counted.astype(np.int64), texts_of_runs, axis=0)
    total = np.add.reduceat(weights.astype(np.int64), first_of_text)
    votes[owners] = 2 * votes[owners] - total[:, None]
    return votes


def _simhash(texts: pa.Array) -> pa.Array:
    found = []
    for words in hashed_words(texts):
        terms, text = shingles(words, TERM_WORDS)
        length = words.length.copy()
        same = words.text[1:] == words.text[:-1]
        length[:-1] += np.where(same, words.length[1:], 0)
        opening = np.diff(words.text, prepend=-1) != 0
        length = length[np.append(same, False)[: len(length)] | opening]
        repeat = occurrence(terms, text)
        voting = (repeat & (repeat - 1)) == 0
        terms, text, length = terms[voting], text[voting], length[voting]
        weights = (1 + (length >= 8) + (length >= 14)).astype(np.uint64)
        halves = [_votes(h, weights, text, words.texts) > 0 for h in (terms, mix(terms + np.uint64(1)))]
        packed = np.packbits(np.concatenate(halves, axis=1), axis=1)
        found += [row.tobytes().hex() for row in packed]
    return pa.array(found, pa.string())


def simhash(text: Column | str) -> Column:
    """The fingerprint of a text as 32 hexadecimal digits. A null text counts as
    empty; every text without words has the fingerprint of all zeros."""
    return arrow_udf(_simhash, "string")(text)


def _words_of(fingerprint: Column) -> list[Column]:
    return [F.conv(F.substring(fingerprint, 1 + 16 * k, 16), 16, -10).cast("bigint") for k in range(BITS // 64)]


def hamming(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_words_of(a), _words_of(b), strict=True)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - hamming(a, b) / BITS


def _blocks(fingerprints: pa.Array) -> np.ndarray:
    """Fingerprints as rows of eight 16-bit numbers."""
    digits = "".join(fingerprints.to_pylist())
    return np.frombuffer(bytes.fromhex(digits), np.uint16).reshape(-1, BITS // 16)


class BlockTables:
    """Eight tables of the same fingerprints, each ordered by another block."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        changes = np.append(0, 1 << np.arange(16)).astype(np.uint16)
        self.owners, self.starts = [], []
        for block in fingerprints.T:
            filed = (block[:, None] ^ changes).ravel()
            order = np.argsort(filed, kind="stable")
            self.owners.append(order // len(changes))
            self.starts.append(np.searchsorted(filed[order], np.arange((1 << 16) + 1)))

    def near(self, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a fingerprint of the tables and one of ``others`` that differ in
        1 to ``radius`` bits: the places of both, and the distance."""
        pairs = []
        for block, owners, starts in zip(others.T, self.owners, self.starts, strict=True):
            first = starts[block]
            met = starts[block.astype(np.int64) + 1] - first
            other = np.repeat(np.arange(len(others)), met)
            place = np.arange(len(other)) + np.repeat(first - np.cumsum(met) + met, met)
            pairs.append(np.stack([owners[place], other]))
            pairs[-1] = pairs[-1][:, self._distance(others, pairs[-1]) <= radius]
        found = np.concatenate(pairs, axis=1)
        found = np.stack(np.divmod(np.unique(found[0] * len(others) + found[1]), len(others)))
        distance = self._distance(others, found)
        return found[0][distance > 0], found[1][distance > 0], distance[distance > 0]

    def _distance(self, others: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        both = self.fingerprints.view(np.uint64)[pairs[0]] ^ others.view(np.uint64)[pairs[1]]
        return np.bitwise_count(both).sum(axis=1, dtype=np.int64)


def near_fingerprints(queries: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each fingerprint of ``queries`` that has any: how many different fingerprints of
    ``stored`` differ from it in 1 to ``radius`` bits (near_fingerprints), and in how many
    the nearest does (nearest_distance).

    Both inputs have a column ``fingerprint``; repeats count once and nulls not at all. A
    task returns one row for each query at most, so a large group of near fingerprints does
    not multiply rows."""
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"the radius must be from 0 to {RADIUS}")
    spark = stored.sparkSession
    root = new_run_dir(spark, "near-fingerprints")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.select("fingerprint").where("fingerprint IS NOT NULL").distinct().write.parquet(f"{root}/{name}")
        return spark.read.schema("fingerprint string").parquet(f"{root}/{name}")

    asked, known = kept(queries, "queries"), kept(stored, "stored")
    batches = -(-asked.count() // QUERIES_AT_ONCE)
    schema = "fingerprint string, near_fingerprints bigint, nearest_distance int"
    for number in range(batches):
        batch = asked.where(F.pmod(F.xxhash64("fingerprint"), F.lit(batches)) == number).toArrow()["fingerprint"].combine_chunks()

        def search(stored_batches: Iterator[pa.RecordBatch], batch: pa.Array = batch) -> Iterator[pa.RecordBatch]:
            tables = BlockTables(_blocks(batch))
            count, nearest = np.zeros(len(batch), np.int64), np.full(len(batch), BITS, np.int32)
            for rows in stored_batches:
                for start in range(0, len(rows), _STORED_AT_ONCE):
                    query, _, distance = tables.near(_blocks(rows.column(0).slice(start, _STORED_AT_ONCE)), radius)
                    count += np.bincount(query, minlength=len(batch))
                    np.minimum.at(nearest, query, distance.astype(np.int32))
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([batch.take(pa.array(some)), pa.array(count[some]), pa.array(nearest[some])], schema_names)

        schema_names = ["fingerprint", "near_fingerprints", "nearest_distance"]
        if len(batch):
            found = known.mapInArrow(search, schema).groupBy("fingerprint")
            found = found.agg(F.sum("near_fingerprints").alias("near_fingerprints"), F.min("nearest_distance").alias("nearest_distance"))
            found.write.parquet(f"{root}/found/batch={number}")
    return spark.read.schema(schema).parquet(f"{root}/found/batch=*") if batches else spark.createDataFrame([], schema)


def fingerprint_report(rows: DataFrame, is_query: Column, id_column: str = "doc_id") -> DataFrame:
    """Fingerprints of texts and how near they are to others.

    ``rows`` has the columns ``id_column``, text, edited_text (a changed version of it) and
    other_text (an unrelated one); null texts count as empty. Returns for each row
    ``id_column``, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_other (the likeness of the text's fingerprint to the two others). Rows for which
    ``is_query`` holds are also searched for among all fingerprints of texts:
    near_fingerprints and nearest_distance, as `near_fingerprints` gives them, 0 and null if
    nothing is near. For other rows both are null."""
    text, edited, other = (F.coalesce(x, F.lit("")) for x in ("text", "edited_text", "other_text"))
    signed = rows.select(
        id_column,
        is_query.alias("asked"),
        F.length(text).cast("bigint").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        simhash(text).alias("fingerprint"),
        simhash(edited).alias("edited_fingerprint"),
        simhash(other).alias("other_fingerprint"),
    )
    path = f"{new_run_dir(rows.sparkSession, 'fingerprints')}/signed"
    signed.write.parquet(path)
    signed = rows.sparkSession.read.schema(signed.schema).parquet(path)
    near = near_fingerprints(signed.where("asked"), signed)
    own = F.col("fingerprint")
    return signed.join(near, "fingerprint", "left").select(
        id_column,
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(own, F.col("other_fingerprint")).alias("near_other"),
        F.when(F.col("asked"), F.coalesce("near_fingerprints", F.lit(0))).alias("near_fingerprints"),
        F.when(F.col("asked"), F.col("nearest_distance")).alias("nearest_distance"),
    )

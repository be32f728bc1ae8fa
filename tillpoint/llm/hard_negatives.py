"""Hard negatives: for an anchor and a row of the same label, rows of other labels that
score nearly as high as that row.

All rows are written as blocks of up to 1,024 vectors of one label that are neighbours
on a Hilbert curve, each with the least and greatest value of every dimension. From
these and an anchor's vector, interval arithmetic gives bounds for the scores within a
block. An anchor is compared only with blocks whose bounds reach into one of its score
windows and beyond what it has found so far, so the result is exact.

Anchors go through Spark in batches of bounded size, each over all blocks; a block is
never moved to another task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.hilbert import hilbert_key, learn_grid, matrix
from tillpoint.session import new_run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores at least and at most so many hundredths of the positive's score.
LEAST, MOST = 30, 90
BLOCK_ROWS = 1024
# Components of all anchors of one batch.
BATCH_VALUES = 1 << 21
_ANCHORS_AT_ONCE = 512
_NOTHING = np.iinfo(np.int64).min + 1  # can be negated
c = F.col


def usable_vectors(vectors: DataFrame, id_column: str, vector: str, label: str, scale: int = SCALE) -> DataFrame:
    """id, label and values, the components times ``scale``, rounded down. One row per id:
    of several the least by label, then values. Rows with a NULL id, label or vector or a
    component that is NULL or not finite are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(c(id_column).isNotNull() & c(label).isNotNull() & c(vector).isNotNull() & finite)
    rows = rows.select(c(id_column).cast("bigint").alias("id"), F.struct(c(label).cast("bigint").alias("label"), values.alias("values")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def write_blocks(rows: DataFrame, dimensions: int, path: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Write the rows in order of label and Hilbert curve as blocks: label, low and high
    (per dimension), ids (ascending) and values (of all its rows)."""

    def block(label: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, values = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(ids)
        columns = [values.min(axis=0), values.max(axis=0), ids[order], values[order].ravel()]
        return pa.RecordBatch.from_arrays([pa.array([label]), *(pa.array([x]) for x in columns)], ["label", "low", "high", "ids", "values"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, held = None, [], 0
        for batch in batches:
            ids, labels = (batch.column(k).to_numpy() for k in (0, 1))
            values, start = matrix(batch.column(2), dimensions), 0
            while start < len(ids):
                if parts and (held == block_rows or labels[start] != current):
                    yield block(current, parts)
                    parts, held = [], 0
                current = labels[start]
                upto = start + block_rows - held
                other = np.flatnonzero(labels[start:upto] != current)
                end = start + int(other[0]) if len(other) else min(upto, len(ids))
                parts.append((ids[start:end], values[start:end]))
                held, start = held + end - start, end
        if parts:
            yield block(current, parts)

    placed = rows.withColumn("place", hilbert_key("values", *learn_grid(rows, "values", dimensions)))
    dealt = placed.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    schema = "label bigint, low array<double>, high array<double>, ids array<bigint>, values array<double>"
    dealt.select("id", "label", "values").mapInArrow(pack, schema).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


class BestRows:
    """The best rows found so far for each anchor and score window."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low, high, count
        self.scores = np.full((*low.shape, count), _NOTHING)
        self.ids = np.full((*low.shape, count), np.iinfo(np.int64).max)

    def within_reach(self, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        """Whether scores between these bounds can still change an anchor's result."""
        floor = np.maximum(self.low, self.scores[:, :, -1])
        return ((greatest[:, None] >= floor) & (least[:, None] <= self.high) & (self.low <= self.high)).any(axis=1)

    def offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take what is better from a block: a row of scores for each of ``anchors``, a
        column for each of ``ids``, which ascend."""
        for window in range(self.low.shape[1]):
            low, high = self.low[anchors, window], self.high[anchors, window]
            floor = np.maximum(np.maximum(low, self.scores[anchors, window, -1]), _NOTHING + 1)
            inside = (scores >= floor[:, None]) & (scores <= high[:, None])
            some = np.flatnonzero(inside.any(axis=1))
            if not len(some):
                continue
            # Of equal scores the earlier column, which has the smaller id, ranks higher.
            ranked = np.where(inside[some], scores[some] * len(ids) - np.arange(len(ids)), _NOTHING)
            top = np.argpartition(-ranked, min(self.count, len(ids)) - 1, axis=1)[:, : self.count]
            taken = np.take_along_axis(inside[some], top, axis=1)
            new_scores = np.where(taken, np.take_along_axis(scores[some], top, axis=1), _NOTHING)
            new_ids = np.where(taken, ids[top], np.iinfo(np.int64).max)
            at = anchors[some]
            both = np.concatenate([self.scores[at, window], new_scores], axis=1)
            both_ids = np.concatenate([self.ids[at, window], new_ids], axis=1)
            order = np.lexsort((both_ids, -both), axis=1)[:, : self.count]
            self.scores[at, window] = np.take_along_axis(both, order, axis=1)
            self.ids[at, window] = np.take_along_axis(both_ids, order, axis=1)


def best_rows(blocks: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> DataFrame:
    """For each anchor (ids, labels, vectors) and each of its score windows (columns of
    ``low`` and ``high``, both included) the ``count`` best rows of the same or of other
    labels: anchor_id, window, found_id, score and rank. Higher scores come first, then
    smaller ids; an anchor never finds itself."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = (anchors[k] for k in ("ids", "labels", "vectors"))
        positive, negative = np.maximum(vectors, 0), np.minimum(vectors, 0)
        best = BestRows(low, high, count)
        for batch in batches:
            for row in range(len(batch)):
                label = batch.column(0)[row].as_py()
                bottom, top, own, values = (batch.column(k)[row].values.to_numpy() for k in range(1, 5))
                reached = best.within_reach(positive @ bottom + negative @ top, positive @ top + negative @ bottom)
                near = np.flatnonzero(reached & ((labels == label) == same_label))
                stored = values.reshape(len(own), -1).T
                for start in range(0, len(near), _ANCHORS_AT_ONCE):
                    at = near[start : start + _ANCHORS_AT_ONCE]
                    scores = (vectors[at] @ stored).astype(np.int64)
                    scores[ids[at][:, None] == own] = _NOTHING
                    best.offer(at, scores, own)
        anchor, window, place = np.nonzero(best.scores != _NOTHING)
        columns = [ids[anchor], window.astype(np.int32), best.ids[anchor, window, place], best.scores[anchor, window, place]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "window", "found_id", "score"])

    found = blocks.mapInArrow(search, "anchor_id bigint, window int, found_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(c("score").desc(), "found_id"))
    return found.withColumn("rank", rank).where(c("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    batch_values: int = BATCH_VALUES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each anchor (a row for which ``is_anchor``, a condition on ``id``, holds) and
    each of its positives, the best negatives.

    A score is the inner product of two vectors whose components were multiplied by 256
    and rounded down. It is exact while it stays below 2^52 / 1,024. The positives of an
    anchor are the 5 best other rows of its label. Their negatives are the 10 best rows of
    other labels that score at least 30 and at most 90 hundredths of the positive. Equal
    scores rank by id. Anchors without positives, and positives without negatives, have no
    rows.

    For rows that are left out, and repeated ids, see `usable_vectors`. All vectors must
    be equally long; rows of any but the most frequent length take no part.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score."""
    spark = vectors.sparkSession
    root = new_run_dir(spark, "hard-negatives")
    usable = usable_vectors(vectors, id_column, vector, label)
    usable.write.parquet(f"{root}/vectors")
    usable = spark.read.schema(usable.schema).parquet(f"{root}/vectors")
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    length = usable.groupBy(F.size("values").alias("n")).count().orderBy(c("count").desc(), "n").first()
    if length is None or not length["n"]:
        return spark.createDataFrame([], result)
    dimensions = length["n"]
    usable = usable.where(F.size("values") == dimensions)
    blocks = write_blocks(usable, dimensions, f"{root}/blocks", block_rows)

    asking = usable.where(is_anchor)
    batches = -(-asking.count() * dimensions // batch_values)
    for number in range(batches):
        batch = asking.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number).toArrow().combine_chunks()
        if not len(batch):
            continue
        ids, labels = (batch.column(name).to_numpy() for name in ("id", "label"))
        values = matrix(batch.column("values").combine_chunks(), dimensions)
        anchors = {"ids": ids, "labels": labels, "vectors": values}
        unbounded = np.full((len(ids), 1), np.iinfo(np.int64).max)
        positives = best_rows(blocks, anchors, -unbounded, unbounded, True, POSITIVES).toArrow()

        place = {anchor: k for k, anchor in enumerate(ids.tolist())}
        at = np.array([place[x] for x in positives.column("anchor_id").to_pylist()], np.int64)
        rank, score = (positives.column(name).to_numpy() for name in ("rank", "score"))
        low = np.zeros((len(ids), POSITIVES), np.int64)
        high = low - 1  # no window
        low[at, rank - 1] = -((-LEAST * score) // 100)
        high[at, rank - 1] = (MOST * score) // 100
        found = best_rows(blocks, anchors, low, high, False, NEGATIVES)
        known = spark.createDataFrame(positives.select(["anchor_id", "rank", "found_id", "score"]))
        known = known.toDF("anchor_id", "positive_rank", "positive_id", "positive_score")
        found.select("anchor_id", (c("window") + 1).alias("positive_rank"), "rank", "found_id", "score").join(
            known, ["anchor_id", "positive_rank"]
        ).select(
            "anchor_id", "positive_id", "rank", c("found_id").alias("negative_id"), "positive_score", c("score").alias("negative_score")
        ).write.parquet(f"{root}/found/batch={number}")
    return spark.read.schema(result).parquet(f"{root}/found/batch=*") if batches else spark.createDataFrame([], result)

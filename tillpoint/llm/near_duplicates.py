"""Near-duplicate texts by weighted MinHash.

A text is a weighted set of five-word shingles: each occurrence weighs more the
fewer documents have it, so passages that many documents share count less. The
weight grows slowly, or the edits of a text copied thousands of times would outweigh
all that its copies have in common. Improved consistent weighted sampling draws samples that two texts have in
common with the probability of their weighted Jaccard similarity. Samples are
joined into bands; texts that agree on a band are candidates, and a pair is linked
if the similarity of the whole texts is at least 0.8. Groups are the connected
components of the links.

Exact copies are one class with one set of samples, so a text repeated in a third of
all rows costs no more than any other. The members of a band are first compared with one
leader, the text that shares its bands with the most others, which is likely to be what a
large group was copied from. Texts still outside are compared with one text of the largest
group around each of their shingles. Then texts that share a band but are not in one group yet
are compared if their shingles allow it. With shingles in one order, rare ones first, two texts
have nothing in common before the first that they share, so what follows it in either must
weigh enough for a similarity of 0.8. Edited copies open with shingles of their own and
rarely pass. No two texts that share a band and are similar enough are kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillpoint.llm.hashing import hashed_words, mix, occurrence, shingles
from tillpoint.operators import connected_components
from tillpoint.session import new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 8, 3
BUCKETS = 1 << 16
# Two texts this similar share at least so much of their summed weight.
SHARED = SIMILARITY / (1 + SIMILARITY)
_PAIRS_AT_ONCE = 64


@cache
def _draws() -> tuple[np.ndarray, np.ndarray]:
    """65,536 quantiles of the Gamma(2, 1) distribution, and their logarithms."""
    x = np.geomspace(1e-6, 40, 200_000)
    quantiles = np.interp((np.arange(65_536) + 0.5) / 65_536, 1 - (1 + x) * np.exp(-x), x)
    return quantiles.astype(np.float32), np.log(quantiles).astype(np.float32)


@dataclass
class ShingleWeights:
    """One plus a tenth of the inverse document frequency, kept for 65,536 buckets of
    shingles. A rare shingle shares its bucket with other rare ones; a passage found in
    over about one in a hundred documents stands out and weighs less."""

    by_bucket: np.ndarray

    def elements(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For chunks of ``texts``: the first text, how many, and for each shingle
        occurrence its text, a hash (different for a second or third occurrence of
        the same shingle) and its weight."""
        for words in hashed_words(texts):
            hashes, text = shingles(words, SHINGLE_WORDS)
            weight = self.by_bucket[(hashes & np.uint64(BUCKETS - 1)).astype(np.int64)]
            repeat = occurrence(hashes, text).astype(np.uint64)
            yield words.first, words.texts, text, mix(hashes + repeat), weight


def learn_weights(texts: DataFrame, text: str = "text") -> ShingleWeights:
    """Count over all documents how many have a shingle of each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                hashes, of = shingles(words, SHINGLE_WORDS)
                pairs = np.unique(of.astype(np.int64) * BUCKETS + (hashes & np.uint64(BUCKETS - 1)).astype(np.int64))
                found[:-1] += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
            found[-1] += len(batch)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "documents"])

    counted = texts.select(text).mapInArrow(count, "bucket bigint, documents bigint")
    counts = np.zeros(BUCKETS + 1)
    for row in counted.groupBy("bucket").agg(F.sum("documents").alias("documents")).collect():
        counts[row["bucket"]] = row["documents"]
    rarity = np.log1p(counts[-1] / np.maximum(counts[:-1], 1))
    return ShingleWeights((1 + rarity / 10).astype(np.float32))


def _samples(texts: int, text: np.ndarray, element: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One number for each text and sample; two texts agree on a sample with the
    probability of their weighted Jaccard similarity."""
    gamma, log_gamma = _draws()
    low = np.uint64(0xFFFF)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.repeat(np.arange(len(first)), np.diff(first, append=len(text)))
    log_weight = np.log(weight)
    drawn = np.zeros((texts, BANDS * BAND_SAMPLES), np.uint64)
    for k in range(BANDS * BAND_SAMPLES):
        noise = mix(element + np.uint64((k + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        r = gamma[noise & low]
        beta = ((noise >> np.uint64(32)) & low).astype(np.float32) / np.float32(65_536)
        step = np.floor(log_weight / r + beta)
        value = log_gamma[(noise >> np.uint64(16)) & low] - r * (step - beta + 1)
        least = np.flatnonzero(value == np.minimum.reduceat(value, first)[place])
        least = least[np.diff(place[least], prepend=-1) != 0]
        drawn[text[first], k] = mix(element[least] + step[least].astype(np.int64).astype(np.uint64))
    return drawn


def _sign(texts: pa.Array, weights: ShingleWeights) -> pa.Array:
    """Per text two hashes of its shingles, equal for texts of the same words, and
    one key for each band; null for a text without words."""
    copies, bands, known = [], [], []
    for _, n, text, element, weight in weights.elements(texts):
        has = np.bincount(text, minlength=n) > 0
        both = np.zeros((n, 2), np.uint64)
        keys = np.zeros((n, BANDS), np.uint64)
        if len(text):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            both[has, 0] = np.add.reduceat(element, first)
            both[has, 1] = np.add.reduceat(mix(element), first)
            drawn = _samples(n, text, element, weight).reshape(n, BANDS, BAND_SAMPLES)
            for k in range(BAND_SAMPLES):
                keys = mix(keys + drawn[:, :, k])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
        copies.append(both)
        bands.append(keys)
        known.append(has)
    both = np.concatenate(copies) if copies else np.empty((0, 2), np.uint64)
    keys = np.concatenate(bands) if bands else np.empty((0, BANDS), np.uint64)
    offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
    return pa.StructArray.from_arrays(
        [
            pa.array(both[:, 0].view(np.int64) if len(both) else [], pa.int64()),
            pa.array(both[:, 1].view(np.int64) if len(both) else [], pa.int64()),
            pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
        ],
        ["copy_a", "copy_b", "bands"],
        mask=pa.array(~np.concatenate(known) if known else [], pa.bool_()),
    )


def _rarest(texts: pa.Array, weights: ShingleWeights) -> pa.Array:
    """The shingles of each text, heaviest first, each with the weight of it and all
    after it (``left``), up to the point where that is less than the least similarity
    allows two texts to share."""
    keys, lefts, sizes = [], [], []
    for _, n, text, element, weight in weights.elements(texts):
        order = np.lexsort((element, -weight, text))
        text, element, weight = text[order], element[order], weight[order].astype(np.float64)
        total = np.bincount(text, weight, n)
        left = np.cumsum(total)[text] - np.cumsum(weight) + weight
        kept = left >= (SIMILARITY - 1e-6) * total[text]
        keys.append(element[kept])
        lefts.append(left[kept])
        sizes.append(np.bincount(text[kept], minlength=n))
    offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    key = pa.array(np.concatenate(keys).view(np.int64) if keys else [], pa.int64())
    left = pa.array(np.concatenate(lefts) if lefts else [], pa.float64())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([key, left], ["key", "left"]))


def _similarities(left: pa.Array, right: pa.Array, weights: ShingleWeights) -> pa.Array:
    """The weighted Jaccard similarity of each pair of texts."""
    found = []
    for start in range(0, len(left), _PAIRS_AT_ONCE):
        sides = []
        for side in (left, right):
            parts = list(weights.elements(side.slice(start, _PAIRS_AT_ONCE)))
            pair = np.concatenate([text + first for first, _, text, _, _ in parts])
            element = np.concatenate([p[3] for p in parts])
            sides.append((pair, mix(element ^ mix(pair.astype(np.uint64))), np.concatenate([p[4] for p in parts])))
        n = min(_PAIRS_AT_ONCE, len(left) - start)
        total = sum(np.bincount(pair, weight, n) for pair, _, weight in sides)
        pair, element, weight = sides[0]
        shared = np.isin(element, sides[1][1])
        common = np.bincount(pair[shared], weight[shared], n)
        found.append(common / np.maximum(total - common, 1e-9))
    return pa.array(np.concatenate(found) if found else [], pa.float64())


def _shared(members: DataFrame) -> DataFrame:
    """The members (id, key) of bands that have more than one."""
    return members.join(members.groupBy("key").count().where("count > 1"), "key", "left_semi")


def _pair(x: str, y: str) -> tuple[Column, Column]:
    return F.greatest(x, y).alias("a"), F.least(x, y).alias("b")


def _shingled(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """A row for each of the rarest shingles of ``texts``, with the group that the text is in."""
    grouped = texts.join(groups.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.select("id", F.coalesce("component", "id").alias("group"), "bands", "rarest", F.col("rarest")[0]["left"].alias("total"))
    return grouped.select("id", "group", "bands", "total", F.inline("rarest"))


def _outside_largest(shingled: DataFrame) -> DataFrame:
    """For each shingle, the texts (``other_id`` and so on) that are not in its largest group, and
    the ``closest`` text of that group: the one with the least of its own before the shingle,
    which is most like what all were copied from."""
    closest = F.max_by(F.struct("id", "total", "left"), F.col("left") / F.col("total")).alias("closest")
    by_group = shingled.groupBy("key", "group").agg(F.count("*").alias("count"), closest)
    most = F.struct("count", "group")
    by_key = by_group.groupBy("key").agg(F.max_by("group", most).alias("largest"), F.max_by("closest", most).alias("closest"), F.count("*").alias("groups"))
    others = shingled.join(by_key.where("groups > 1"), "key").where("group != largest")
    return others.select("key", "closest", *[F.col(c).alias(f"other_{c}") for c in ("id", "group", "bands", "total", "left")])


def _enough() -> Column:
    """Whether what follows a shingle in two texts can make them similar enough."""
    return F.least("left", "other_left") >= (SHARED - 1e-6) * (F.col("total") + F.col("other_total"))


def _linked_groups(members: DataFrame, texts: DataFrame, weights: ShingleWeights, root: str) -> DataFrame:
    """The connected components (node, component) of all links between ``members``
    (id, key) of the same band, whose ``texts`` have the columns id, text, bands and
    rarest. Every step is written below ``root``."""
    spark = members.sparkSession
    similarity = arrow_udf(lambda x, y: _similarities(x, y, weights), "double")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        scored = (
            pairs.distinct()
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"), F.col("bands").alias("bands_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"), F.col("bands").alias("bands_b")), "b")
            .where(F.arrays_overlap("bands_a", "bands_b"))
            .select("a", "b", similarity("text_a", "text_b").alias("similarity"))
        )
        scored.where(F.col("similarity") >= SIMILARITY).select("a", "b").write.parquet(f"{root}/{name}")
        return spark.read.schema("a bigint, b bigint").parquet(f"{root}/{name}")

    met = members.join(members.groupBy("key").count(), "key").groupBy("id").agg(F.sum("count").alias("met"))
    central = F.max(F.struct("met", (-F.col("id")).alias("least"))).alias("most")
    leaders = members.join(met, "id").groupBy("key").agg(central).select("key", (-F.col("most.least")).alias("leader"))
    to_leaders = links(members.join(leaders, "key").where("id != leader").select(*_pair("id", "leader")), "leader-links")
    groups = connected_components(to_leaders)

    # Most texts of a shingle are often in one group already, and most of the others belong to it
    # too. One text of that group tells, so that few are left that need to meet all.
    others = _outside_largest(_shingled(texts, groups)).select("*", "closest.*").where(_enough())
    to_closest = links(others.select(*_pair("id", "other_id")), "closest-links")
    found = to_leaders.union(to_closest)
    groups = groups if to_closest.isEmpty() else connected_components(found)

    shingled = _shingled(texts, groups)
    possible = _enough() & (F.col("group") != F.col("other_group")) & F.arrays_overlap("bands", "other_bands")
    between = links(_outside_largest(shingled).join(shingled, "key").where(possible).select(*_pair("id", "other_id")), "links")
    return groups if between.isEmpty() else connected_components(found.union(between))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the near duplicates among ``docs``.

    Rows are told apart by a number of their own, so different texts may have the same id,
    and ids may be null. Returns for each row ``id_column``, ``class_id`` (the smallest id
    among texts of the same words in the same order, up to case and punctuation),
    ``group_id`` (the smallest id in its group) and ``kept``, true for one row of each
    group: one with that smallest id. Ids are integers; a null id counts as greater than
    any other. A row whose text is null or has no word is a group of its own."""
    spark = docs.sparkSession
    root = new_run_dir(spark, "near-duplicates")
    weights = learn_weights(docs, text)
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))

    sign = arrow_udf(lambda t: _sign(t, weights), "copy_a bigint, copy_b bigint, bands array<bigint>")
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc", "content", sign("text").alias("s"))
    numbered.select("row", "doc", "content", "s.*").write.parquet(f"{root}/signed")
    signed = spark.read.parquet(f"{root}/signed")

    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "row", "content", "bands")).alias("c")
    classes = signed.where("copy_a is not null").groupBy("copy_a", "copy_b").agg(first)
    keys = classes.select(F.col("c.row").alias("id"), "c.doc", "c.content", F.explode("c.bands").alias("key"))
    _shared(keys).write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    rarest = arrow_udf(lambda t: _rarest(t, weights), "array<struct<key: bigint, left: double>>")
    bands = members.groupBy("id", F.col("doc").alias("of"), F.col("content").alias("c")).agg(F.collect_set("key").alias("bands"))
    same = F.col("doc").eqNullSafe(F.col("of")) & (F.col("content") == F.col("c"))
    texts = rows.join(bands, same).select("id", "text", "bands").dropDuplicates(["id"])
    texts.withColumn("rarest", rarest("text")).write.parquet(f"{root}/texts")
    components = _linked_groups(members.select("id", "key"), spark.read.parquet(f"{root}/texts"), weights, root)

    of_class = classes.select("copy_a", "copy_b", F.struct("c.unnamed", "c.doc", "c.row").alias("first")).join(
        components, F.col("first.row") == F.col("node"), "left"
    )
    of_class = of_class.withColumn("component", F.coalesce("component", "first.row"))
    leaders = of_class.groupBy("component").agg(F.min("first").alias("leader"))
    result = signed.select("row", "doc", "copy_a", "copy_b").join(of_class.join(leaders, "component"), ["copy_a", "copy_b"], "left")
    alone = F.col("leader").isNull()
    return result.select(
        F.col("doc").alias(id_column),
        F.when(alone, F.col("doc")).otherwise(F.col("first.doc")).alias("class_id"),
        F.when(alone, F.col("doc")).otherwise(F.col("leader.doc")).alias("group_id"),
        F.coalesce(F.col("row") == F.col("leader.row"), F.lit(True)).alias("kept"),
    )

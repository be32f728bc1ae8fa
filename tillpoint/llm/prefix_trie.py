"""A trie of conversations: one node for every distinct opening that they share.

Turns are hashed together with their position, so the exclusive or of the hashes of an
opening names it. The turns of a conversation are laid out in blocks of eight columns,
and one ROLLUP over these columns counts the openings of all lengths together. Long
conversations go on in further blocks, grouped under the name of the node at which the
block before ended.

Totals over a subtree need no passes from leaf to root. Every node belongs to its
smallest conversation, which walks down from the root through all the node's ancestors;
so each conversation brings to every opening of its own what its nodes further down add.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.words import count_words
from tillpoint.session import new_run_dir

COLUMNS = 8
PATH = ["depth", "path_a", "path_b"]
c = F.col


def _xor(values: list[Column]) -> Column:
    result = values[0]
    for value in values[1:]:
        result = result.bitwiseXOR(value)
    return result


def _hashed_turns(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """Every turn as conv_id, depth (its place, from 1), a and b (two hashes of its place
    and content), words, and path_a and path_b, the name of the opening it ends."""
    said = [F.coalesce(c(x), F.lit("")) for x in (role, text)]
    hashed = turns.where(c(conversation).isNotNull()).select(
        c(conversation).cast("bigint").alias("conv_id"),
        c(order).alias("turn"),
        F.xxhash64(F.lit(1), *said).alias("a"),
        F.xxhash64(F.lit(2), *reversed(said)).alias("b"),
        count_words(c(text)).alias("words"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = hashed.select("conv_id", "a", "b", "words", F.row_number().over(in_order).cast("bigint").alias("depth"))
    placed = placed.select("conv_id", "depth", "words", *[F.xxhash64("depth", x).alias(x) for x in "ab"])
    opening = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("*", *[F.bit_xor(x).over(opening).alias(f"path_{x}") for x in "ab"])


def _openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node but the root: depth, path_a, path_b, parent_a, parent_b, conv_id
    (the smallest member), n_convs, words (of the last turn) and longest, the turns of the
    longest member."""
    length = Window.partitionBy("conv_id")
    block = F.floor((c("depth") - 1) / COLUMNS)
    slots = [F.max(F.when((c("depth") - 1) % COLUMNS == k, F.struct("a", "b", "words"))).alias(f"t{k}") for k in range(COLUMNS)]
    before = [F.max(F.when((c("depth") - 1) % COLUMNS == 0, c(f"path_{x}").bitwiseXOR(c(x)))).alias(f"from_{x}") for x in "ab"]
    blocks = turns.withColumn("turns", F.count("*").over(length)).groupBy("conv_id", "turns", block.alias("block")).agg(*slots, *before)
    names = ", ".join(f"t{k}" for k in range(COLUMNS))
    rolled = turns.sparkSession.sql(
        f"""SELECT block, from_a, from_b, {names}, {COLUMNS} - bit_count(grouping_id()) AS level,
                   min(conv_id) AS conv_id, count(*) AS n_convs, max(turns) AS longest
            FROM {{blocks}} GROUP BY block, from_a, from_b, ROLLUP ({names})""",
        blocks=blocks,
    )
    last = F.get(F.array(*[c(f"t{k}") for k in range(COLUMNS)]), c("level") - 1)
    # A conversation that ends within a block leaves the columns after its end empty.
    nodes = rolled.withColumn("last", last).where("level > 0 AND last IS NOT NULL")
    path = {x: _xor([c(f"from_{x}"), *[F.coalesce(c(f"t{k}.{x}"), F.lit(0)) for k in range(COLUMNS)]]) for x in "ab"}
    return nodes.select(
        (c("block") * COLUMNS + c("level")).alias("depth"),
        *[path[x].alias(f"path_{x}") for x in "ab"],
        *[path[x].bitwiseXOR(c(f"last.{x}")).alias(f"parent_{x}") for x in "ab"],
        "conv_id",
        "n_convs",
        c("last.words").alias("words"),
        "longest",
    )


def _id_digests(ends: DataFrame) -> DataFrame:
    """(depth, path_a, path_b, ends_sha256): the SHA-256 of the ids of the conversations
    that end at a node, ascending, as text with commas. Ids stream through in order and
    are never held, however many conversations are the same."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            found = []
            for *path, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if path != node:
                    if node is not None:
                        found.append((*node, running.hexdigest()))
                    node, running = path, hashlib.sha256(str(conv_id).encode())
                else:
                    running.update(f",{conv_id}".encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names)
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, running.hexdigest())], names)

    names = [*PATH, "ends_sha256"]
    dealt = ends.select(*PATH, "conv_id").repartition(*PATH).sortWithinPartitions(*PATH, "conv_id")
    return dealt.mapInArrow(digest, "depth bigint, path_a bigint, path_b bigint, ends_sha256 string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The nodes of the trie of all conversations.

    ``turns`` has one row per turn. Turns are put in order by ``order``, NULL first, ties
    in an order that depends on their content alone; a repeated row is a repeated turn. A
    NULL role or text counts as empty, and turns without a conversation take no part.
    ``conversations`` may name further conversations, which have no turns; they only
    belong to the root. Without any conversation there are no nodes.

    Returns for each node: conv_id, its smallest conversation; depth, the turns of the
    opening, 0 for the root; parent_conv_id, the same of its parent; n_convs, the
    conversations that start with it; n_children; n_leaves, the childless nodes in its
    subtree, itself included; saved_tokens, the words that a cache of openings saves in
    its subtree: those of each node's last turn for every conversation after the first;
    ends_sha256, a digest of the ids of the conversations that end there."""
    spark = turns.sparkSession
    root_dir = new_run_dir(spark, "prefix-trie")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root_dir}/{name}")

    hashed = kept(_hashed_turns(turns, conversation, order, role, text), "turns")
    ends = hashed.groupBy("conv_id").agg(F.count("*").alias("depth"), *[F.bit_xor(x).alias(f"path_{x}") for x in "ab"])
    if conversations is not None:
        known = conversations.select(c(conversation).cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        silent = known.join(ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *[F.lit(0).cast("bigint").alias(x) for x in PATH]))
    ends = kept(ends, "ends")
    nodes = _openings(hashed, ends).withColumn("saved", (c("n_convs") - 1) * c("words"))
    nodes = kept(nodes.withColumn("leaf", (c("longest") == c("depth")).cast("bigint")), "nodes")

    # What each conversation's own nodes add below every opening of it.
    owned = nodes.select("conv_id", "depth", "saved", "leaf", F.lit(1).cast("bigint").alias("node"))
    upwards = Window.partitionBy("conv_id").orderBy(c("depth").desc())
    below = upwards.rowsBetween(Window.unboundedPreceding, 0)
    walked = hashed.join(owned, ["conv_id", "depth"], "left").select(
        *PATH,
        F.sum("saved").over(below).alias("saved"),
        F.sum("leaf").over(below).alias("leaves"),
        F.lag("node").over(upwards).alias("child"),
    )
    totals = walked.where("leaves IS NOT NULL").groupBy(*PATH).agg(
        F.coalesce(F.sum("child"), F.lit(0)).alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    parents = nodes.select((c("depth") + 1).alias("depth"), c("path_a").alias("parent_a"), c("path_b").alias("parent_b"), c("conv_id").alias("_parent"))
    smallest = ends.agg(F.min("conv_id")).scalar()
    inner = (
        nodes.select(*PATH, "parent_a", "parent_b", "conv_id", "n_convs")
        .join(totals, PATH)
        .join(parents, ["depth", "parent_a", "parent_b"], "left")
        .withColumn("parent_conv_id", F.when(c("depth") == 1, smallest).otherwise(c("_parent")))
    )
    columns = [*PATH, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    zero = F.lit(0).cast("bigint")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(
        *[zero.alias(x) for x in PATH],
        "conv_id",
        F.lit(None).cast("bigint").alias("parent_conv_id"),
        "n_convs",
        nodes.agg(F.count_if(c("depth") == 1)).scalar().alias("n_children"),
        F.coalesce(nodes.agg(F.sum("leaf")).scalar(), F.lit(1)).alias("n_leaves"),
        F.coalesce(nodes.agg(F.sum("saved")).scalar(), zero).alias("saved_tokens"),
    )
    found = inner.select(columns).unionByName(root).join(_id_digests(ends), PATH, "left")
    nobody = hashlib.sha256().hexdigest()
    return found.select("conv_id", "depth", *columns[4:], F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))

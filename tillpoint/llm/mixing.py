"""Mixing document sources to target weights.

The words of each source are laid end to end and cut into blocks of equal length.
The output is a row of slots, grouped into shards, and every slot holds one block. A
random order of the slots decides how many each shard draws from each source: these
are multinomial draws under the condition that the sources' totals meet their
targets exactly. The n-th slot of a source gets the n-th block of a pseudorandom
order of its blocks; when all have been used, a new order begins. Slots and blocks
are then joined by block number.

Rows are laid end to end in an order that their content alone decides, so the same
documents give the same mix however they are split into files and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.words import SPACE, count_words, split_words
from tillpoint.session import new_run_dir

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
_BUCKETS = 1024
_SLOTS_AT_ONCE = 10_000
# At least one of these primes does not divide a given number below 10^18.
_PRIMES = (1_000_003, 999_983, 999_979, 999_961)


def permuted(index: Column, size: Column, *seed: Column | int) -> Column:
    """The place of ``index`` in a pseudorandom order of the numbers below ``size``
    (up to 4 * 10^12). Each round turns a range of the numbers by a step that has no
    divisor in common with its length, so no two indexes share a place."""
    seeds = [s if isinstance(s, Column) else F.lit(s) for s in seed]

    def turned(i: Column, n: Column, salt: int) -> Column:
        step = F.lit(_PRIMES[-1])
        for prime in reversed(_PRIMES[:-1]):
            step = F.when(n % prime != 0, F.lit(prime)).otherwise(step)
        return F.pmod(i * step + F.pmod(F.xxhash64(*seeds, F.lit(salt)), n), n)

    part = F.greatest(F.lit(1), F.floor(size * 2 / 3).cast("bigint"))
    place = turned(index.cast("bigint"), size, 1)
    place = F.when(place < part, turned(place, part, 2)).otherwise(place)
    place = size - 1 - place
    return F.when(place < part, turned(place, part, 3)).otherwise(place)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """The share of each source in a mix as large as all sources together.

    ``sizes`` has one row for each source: source and source_size, its words. Sources
    by name, null last, take the weights in turn. A target stops at ``most_repeats``
    times the source's size, and what is left over goes to the others by weight.
    Adds source_number (from 0) and target. Only this table, one row for each
    source, is ever sorted as a whole."""
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    given = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("number"), F.lit(len(weights))))
    rows = sizes.withColumn("number", number).withColumn("weight", given)
    rows = rows.withColumn("most", F.col("source_size") * float(most_repeats))
    # Sources reach their limit in this order. The level, words for each unit of
    # weight, rises with every source that is held back and is highest at the end.
    before = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    highest = F.max("level").over(everything)
    return rows.withColumn("level", level).select(
        "source",
        "source_size",
        F.col("number").alias("source_number"),
        F.least(F.col("most"), F.col("weight") * highest).alias("target"),
    )


def _word_places(rows: DataFrame) -> DataFrame:
    """Each row with the places of its first and last word among all words of its source.

    ``rows`` has row (a unique number), place (a hash of its content, which decides the
    order), source_number and size. Word positions are summed over buckets of rows, so no
    task holds a whole source."""
    bucketed = rows.where("size > 0").withColumn("bucket", F.pmod(F.xxhash64("place"), F.lit(_BUCKETS)))
    of_bucket = Window.partitionBy("source_number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        bucketed.groupBy("source_number", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source_number", "bucket", F.coalesce(F.sum("words").over(of_bucket), F.lit(0)).alias("earlier"))
    )
    # Rows of the same place are equal, so it does not matter which of them comes first.
    in_bucket = Window.partitionBy("source_number", "bucket").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("earlier") + F.col("upto")
    return (
        bucketed.withColumn("upto", F.sum("size").over(in_bucket))
        .join(buckets, ["source_number", "bucket"])
        .select("source_number", "row", (upto - F.col("size")).alias("first"), (upto - 1).alias("last"))
    )


def _blocks_between(first: str, last: str, block_words: int) -> Column:
    return F.sequence(F.floor(F.col(first) / block_words), F.floor(F.col(last) / block_words))


def pack_blocks(rows: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut each source's words into blocks. Returns the pieces of documents that make up
    the blocks: source_number, block, row, start (the first word in the document) and
    words. For ``rows`` see `_word_places`."""
    pieces = _word_places(rows).withColumn("block", F.explode(_blocks_between("first", "last", block_words)))
    start = F.greatest(F.col("first"), F.col("block") * block_words)
    end = F.least(F.col("last") + 1, (F.col("block") + 1) * block_words)
    return pieces.select(
        "source_number", "block", "row", (start - F.col("first")).alias("start"), (end - start).alias("words")
    )


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """Every slot of the output: shard and position in it, source_number, block, and
    pass, how often the source's blocks had all been used before.

    Spark takes the table for as small as the targets it is made from. Join it with
    a merge hint, or all slots may be broadcast."""
    blocks = F.ceil(F.col("source_size") / F.lit(block_words))
    drawn = F.least(
        F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("bigint"), F.col("blocks") * MOST_REPEATS
    )
    plan = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("drawn", drawn).where("drawn > 0")
    before = Window.orderBy("source_number").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.select(
        "source_number",
        "blocks",
        "drawn",
        F.coalesce(F.sum("drawn").over(before), F.lit(0)).alias("first"),
        F.sum("drawn").over(Window.partitionBy()).alias("slots"),
    )
    # Two steps, with the ranges dealt out in between, so that no task makes all slots.
    # A stated number of partitions keeps Spark from merging the few rows again.
    partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = F.lit(_SLOTS_AT_ONCE)
    ranges = plan.withColumn("from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("drawn") - 1, step.cast("bigint"))))
    ranges = ranges.repartition(partitions, "source_number", "from")
    upto = F.least(F.col("from") + step, F.col("drawn")) - 1
    slots = ranges.withColumn("n", F.explode(F.sequence(F.col("from"), upto)))
    place = permuted(F.col("first") + F.col("n"), F.col("slots"), seed)
    turn = F.floor(F.col("n") / F.col("blocks"))
    return slots.select(
        F.floor(place / shard_blocks).alias("shard"),
        (place % shard_blocks).alias("position"),
        "source_number",
        permuted(F.col("n") % F.col("blocks"), F.col("blocks"), seed, F.col("source_number"), turn).alias("block"),
        turn.alias("pass"),
    )


def _numbered(docs: DataFrame, label: str, *columns: Column | str) -> DataFrame:
    """The rows with a unique number and a hash of their content each, written so that the
    numbers stay."""
    path = f"{new_run_dir(docs.sparkSession, label)}/rows"
    place = F.xxhash64(*(F.col(f"`{name}`") for name in docs.columns)).alias("place")
    docs.select(F.monotonically_increasing_id().alias("row"), place, *columns).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _with_targets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    named = targets.withColumnRenamed("source", "name")
    return rows.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name"), targets


def filled_slots(rows: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What every slot of the output holds: shard, position, pass and source_number with
    the pieces (row, start and words) of its block, one in a row."""
    slots = draw_slots(targets, block_words)
    return pack_blocks(rows, block_words).join(slots.hint("merge"), ["source_number", "block"])


def packed_blocks(docs: DataFrame, text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as packed blocks of equal length, for training: shard, position in it,
    source and text, the words of the block with a space between. Only the last block of a
    source may be shorter. Documents without words give nothing."""
    words = split_words(F.col(text))
    rows = _numbered(docs, "packed", F.col(source).alias("source"), words.alias("words"), F.size(words).cast("bigint").alias("size"))
    placed, targets = _with_targets(rows.select("row", "place", "source", "size"))
    offset = lambda block: F.greatest(block * block_words - F.col("first"), F.lit(0))
    end = lambda block: F.least((block + 1) * block_words, F.col("last") + 1) - F.col("first")

    def piece(block: Column) -> Column:
        part = F.slice("words", (offset(block) + 1).cast("int"), (end(block) - offset(block)).cast("int"))
        return F.struct(block.alias("block"), F.array_join(part, " ").alias("text"))

    pieces = _word_places(placed).join(rows.select("row", "words"), "row")
    pieces = pieces.select("source_number", "first", F.inline(F.transform(_blocks_between("first", "last", block_words), piece)))
    whole = pieces.groupBy("source_number", "block").agg(F.sort_array(F.collect_list(F.struct("first", "text"))).alias("parts"))
    filled = whole.join(draw_slots(targets, block_words).hint("merge"), ["source_number", "block"])
    return filled.join(targets.select("source_number", "source"), "source_number").select(
        "shard", "position", "source", F.array_join("parts.text", " ").alias("text")
    )


def mix_report(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """How much of each document the mix takes.

    Returns, for each row, ``id_column``, size (its words; 0 for a null text),
    source_size and target (of its source) and taken, the words in the mix, repeats
    counted. No document is taken more than `MOST_REPEATS` times."""
    rows = _numbered(
        docs, "mix", F.col(id_column).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size")
    )
    rows, targets = _with_targets(rows)
    taken = filled_slots(rows, targets, block_words).groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes once for every pass over its source that takes any of it, whole
    or, at the edges of the mix, as the blocks that were drawn, in order. Documents
    that are not drawn, and those without words, are left out."""
    columns = docs.columns
    body = F.struct(*(F.col(f"`{name}`") for name in columns)).alias("document")
    numbered = _numbered(docs, "mix", body, F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    rows, targets = _with_targets(numbered.select("row", "place", "source", "size"))
    part = F.struct(F.col("start").cast("int").alias("start"), F.col("words").cast("int").alias("words"))
    drawn = (
        filled_slots(rows, targets, block_words)
        .groupBy("row", "pass")
        .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(part)).alias("parts"))
    )
    value = F.col(f"document.`{text}`")
    pieces = F.regexp_extract_all(value, F.lit(f"[^{SPACE}]+[{SPACE}]*"), F.lit(0))
    chosen = F.flatten(F.transform("parts", lambda p: F.slice("pieces", p["start"] + 1, p["words"])))
    mixed = numbered.select("row", "document", "size").join(drawn, "row")
    mixed = mixed.withColumn("pieces", F.when(F.col("taken") < F.col("size"), pieces))
    taken = F.when(F.col("taken") < F.col("size"), F.array_join(chosen, "")).otherwise(value)
    return mixed.select(*((taken if name == text else F.col(f"document.`{name}`")).alias(name) for name in columns))

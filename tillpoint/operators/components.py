"""Connected components of a graph that is only ever held as a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node in ``links`` (integer columns a and b).

    Returns node and component, the smallest node it is connected to, for every
    node but those smallest ones. Each pass points the neighbours of a node at the
    smallest node around it, first the larger neighbours, then the smaller ones
    (the alternating star algorithm), so the passes grow with the logarithm of the
    longest path. Every pass is written to the shared scratch folder, which cuts the
    lineage and survives lost executors. Nulls and self-links are ignored."""
    spark = links.sparkSession
    root = new_run_dir(spark, "components")
    a, b = F.col("a").cast("bigint"), F.col("b").cast("bigint")
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    state = None
    for number in range(1_000):
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller.union(smallest).distinct().write.parquet(f"{root}/{number}")
        edges = spark.read.schema("a bigint, b bigint").parquet(f"{root}/{number}")
        total = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if total == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = total
    raise RuntimeError("the components did not settle")

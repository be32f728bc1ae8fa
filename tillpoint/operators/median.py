"""Exact medians without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col


def median_per_group(df: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """(group, median) of a whole-number column, the mean of the middle two for an even
    count; NULL values and groups are left out.

    Values are counted in steps of ``width`` first. Only those of the step that holds
    the middle of a group are then put in order, so no task sorts a whole group."""
    rows = df.select(group, c(value).alias("_value"), F.floor(c(value) / width).alias("_step")).where("_value IS NOT NULL")
    steps = rows.groupBy(group, "_step").agg(F.count(F.lit(1)).alias("_count"))
    of_group = Window.partitionBy(group)
    steps = steps.withColumn("_upto", F.sum("_count").over(of_group.orderBy("_step"))).withColumn("_n", F.sum("_count").over(of_group))
    low, high = F.floor((c("_n") + 1) / 2), F.floor(c("_n") / 2) + 1
    middle = steps.where((c("_upto") >= low) & (c("_upto") - c("_count") < high))
    rank = c("_upto") - c("_count") + F.row_number().over(Window.partitionBy(group, "_step").orderBy("_value"))
    ranked = rows.join(middle, [group, "_step"]).withColumn("_rank", rank)
    return ranked.where((c("_rank") == low) | (c("_rank") == high)).groupBy(group).agg(F.avg("_value").alias("median"))

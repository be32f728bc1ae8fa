"""Learning from a table of labels beside a table of texts.

A classifier is fitted on a bounded sample of labelled texts. Labels are chosen first,
by id, and only the texts of the chosen ones are fetched. One in four labelled ids never
enters the sample: how scores relate to labels is counted over all of these instead,
however many there are."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col


@dataclass
class Labels:
    """Labels 0 and 1 by id. Other labels, and NULL ids, are not used; of several labels
    for one id the greatest counts."""

    table: DataFrame
    id_column: str
    label: str

    def _rows(self, for_scores: bool) -> DataFrame:
        kept = F.pmod(F.xxhash64(self.id_column), F.lit(4)) == 0
        rows = self.table.where(c(self.label).isin(0, 1) & (kept if for_scores else ~kept))
        return rows.groupBy(c(self.id_column).alias("_id")).agg(F.max(c(self.label).cast("int")).alias("_label"))

    def sample(self, docs: DataFrame, text: str, per_label: int, characters: int) -> tuple[list[str], np.ndarray]:
        """Up to ``per_label`` texts of each label with their labels. Of a text longer than
        ``characters``, so much from a place that its id decides."""
        order = [F.xxhash64(F.lit(1), "_id"), "_id"]
        chosen = [self._rows(False).where(c("_label") == k).orderBy(*order).limit(per_label) for k in (0, 1)]
        start = F.pmod(F.xxhash64("_id"), F.greatest(F.length(text) - characters, F.lit(0)) + 1) + 1
        found = docs.where(c(text).isNotNull()).join(F.broadcast(chosen[0].union(chosen[1])), c(self.id_column) == c("_id"))
        found = found.select("_id", "_label", c(text).substr(start.cast("int"), F.lit(characters)).alias("_text"))
        rows = sorted(found.limit(2 * per_label).collect())  # ids may repeat among the texts
        return [r["_text"] for r in rows], np.array([r["_label"] for r in rows], np.float64)

    def count_scores(self, scored: DataFrame, score: str, width: float, *groups: str) -> list:
        """How many of the labelled rows kept for this have each label, by steps of
        ``width`` of their score: rows of the ``groups``, step, positives and rows. The
        result is as long as there are steps, so scores must lie within narrow limits."""
        step = F.floor(c(score) / width).cast("int").alias("step")
        met = scored.select(c(self.id_column).alias("_id"), *groups, step).join(self._rows(True), "_id")
        return met.groupBy(*groups, "step").agg(F.sum("_label").alias("positives"), F.count("*").alias("rows")).collect()

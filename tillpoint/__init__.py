"""tillpoint: a Spark-native commerce data platform.

Batch lane: land source extracts, clean and de-duplicate them into silver,
merge changes so reruns are safe, build a sales and marketing star schema,
test it, and report revenue and profit.

Stream lane: decode broker order-event records, parse and de-duplicate
them, and aggregate event-time revenue windows, with freshness gating,
compaction and a daily summary.

Transformations take and return DataFrames and run no action; sinks,
gates and jobs (``tillpoint.jobs``) are the only places that execute.
"""

__version__ = "0.1.0"

"""Units that each product will sell in the next four weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col
PERIOD_DAYS = 28
# How many periods a forecast learns from: a year.
LEARNED_PERIODS = 13


def daily_units(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per product and order day; cancelled and undated orders do not count."""
    sold = orders.where("order_date IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')").select("order_id", "order_date")
    return items.join(sold, "order_id").groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units"))


def _typical(units: Column, periods: Column) -> Column:
    """The median of the first ``periods`` values; 0 without any."""
    ranked = F.sort_array(F.slice(units, 1, periods))
    middle = F.get(ranked, F.floor((periods - 1) / 2).cast("int")) + F.get(ranked, F.floor(periods / 2).cast("int"))
    return F.when(periods > 0, middle / 2).otherwise(0.0).cast("double")


def demand_forecast(daily: DataFrame, learned: int = LEARNED_PERIODS) -> DataFrame:
    """Forecast per product from its daily units (`daily_units`).

    Sales are summed in periods of 28 days that end with the newest day of all. The
    forecast is the median of a product's last 13 periods, or of those since its first
    sale if fewer; periods without a sale count as 0. Single bulk orders, many times the
    size of the usual ones, thus leave it alone, while they would rule a mean.
    ``backtest_units`` is the forecast made the same way a period earlier, for comparison
    with ``actual_units``; 0 if the product had no sales by then."""
    newest = daily.agg(F.max("order_date")).scalar()
    dated = daily.withColumn("_period", F.floor(F.date_diff(newest, c("order_date")) / PERIOD_DAYS).cast("int"))
    sums = [F.sum(F.when(c("_period") == k, c("units")).otherwise(0)) for k in range(learned + 1)]
    products = dated.groupBy("product_id").agg(F.array(*sums).alias("units"), (F.max("_period") + 1).alias("age"))
    return products.select(
        "product_id",
        _typical(c("units"), F.least("age", F.lit(learned))).alias("forecast_units"),
        _typical(F.slice("units", 2, learned), F.least(c("age") - 1, F.lit(learned))).alias("backtest_units"),
        c("units")[0].alias("actual_units"),
        c("units")[1].alias("previous_units"),
    )

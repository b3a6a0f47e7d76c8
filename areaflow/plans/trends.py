"""Seasonal Mann-Kendall trend tests of movement, sales and prices per district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaflow.functions.numbers import plain_int
from areaflow.operators.sales import attach_district
from areaflow.plans.answers import monthly_median_prices
from areaflow.plans.movement import monthly_net_movement

#: |z| above this is a significant trend (95 %, two-sided).
SIGNIFICANT = 1.96


def seasonal_trends(monthly: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Trend per district and measure of ``monthly`` (district, measure, month, value).

    Only values of the same calendar month are compared, so the season plays no part. ``month``
    (yyyymm) is unique per district and measure; a NULL ``value`` is left out. Every series
    holds at most twelve values a year, which are kept as one map.
    """
    series = (monthly.filter(F.col("month").between(first_year * 100 + 1, last_year * 100 + 12))
              .groupBy("district", "measure")
              .agg(F.map_from_entries(F.collect_list(F.struct("month", "value"))).alias("by_month")))
    seasons = series.select("district", "measure", "by_month", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("season"))
    values = F.expr(f"""filter(transform(sequence({first_year}, {last_year}),
                                         y -> try_element_at(by_month, y * 100 + season)), v -> v is not null)""")
    score = F.expr("""aggregate(flatten(transform(vals, (v, i) -> transform(
                          slice(vals, i + 2, size(vals)), later -> cast(sign(later - v) as int)))), 0, (a, b) -> a + b)""")
    ties = F.expr("""aggregate(transform(array_distinct(vals), v -> size(filter(vals, w -> w = v))), 0,
                               (a, t) -> a + t * (t - 1) * (2 * t + 5))""")
    n = F.size("vals")
    totals = (seasons.withColumn("vals", values).groupBy("district", "measure")
              .agg(F.sum(score).cast("int").alias("score"),
                   (F.sum(n * (n - 1) * (2 * n + 5) - ties) / 18).alias("variance")))
    z = F.when(F.col("variance") > 0, (F.col("score") - F.signum("score")) / F.sqrt("variance")).otherwise(0.0)
    return totals.withColumn("z", z).select(
        "district", "measure", "score", "z",
        F.when(F.abs("z") > SIGNIFICANT, F.signum("z")).otherwise(0).cast("int").alias("trend"))


def _without_gaps(monthly: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``monthly`` with value 0 in the months that a series of the period lacks."""
    inside = monthly.filter(F.col("month").between(first_year * 100 + 1, last_year * 100 + 12))
    months = F.array(*(F.lit(y * 100 + m) for y in range(first_year, last_year + 1) for m in range(1, 13)))
    series = inside.groupBy("district", "measure").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "value"))).alias("by_month"))
    value = F.when(F.map_contains_key("by_month", F.col("month")), F.try_element_at("by_month", F.col("month"))).otherwise(0.0)
    return (series.select("district", "measure", "by_month", F.explode(months).alias("month"))
            .select("district", "measure", "month", value.alias("value")))


def district_trends(flows: DataFrame, trades: DataFrame, districts: DataFrame, answers: DataFrame,
                    first_year: int = 2023, last_year: int = 2025) -> DataFrame:
    """Districts whose monthly inflow, outflow, sales or median price rose or fell significantly.

    A month without moves or sales counts 0; a month without a price is left out.
    """
    moved = monthly_net_movement(flows).select("district", "month", F.inline(F.array(*(
        F.struct(F.lit(side).alias("measure"), F.col(side).cast("double").alias("value")) for side in ("inflow", "outflow")))))
    per_code = trades.groupBy("district_code", "deal_date").agg(F.count(F.lit(1)).alias("n"))
    sold = (attach_district(per_code, districts).filter(F.col("district").isNotNull())
            .groupBy("district", plain_int("deal_date").alias("month"))
            .agg(F.sum("n").cast("double").alias("value")).withColumn("measure", F.lit("sales")))
    prices = monthly_median_prices(answers, districts).select(
        "district", "month", F.col("median_price").alias("value"), F.lit("price").alias("measure"))
    counted = _without_gaps(moved.unionByName(sold), first_year, last_year)
    return seasonal_trends(counted.unionByName(prices), first_year, last_year)

"""Sales joined to the district dimension through the five-character code prefix.

Sales are the largest table. Counting is done per sale code (and year) *before* the
join, so the join and the final shuffle see one row per code, not one per sale, and
a hot code (a third of all sales) is folded by the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaflow.functions.months import year_of_text_month
from areaflow.functions.numbers import plain_int

PERIOD_FIRST, PERIOD_LAST = 202301, 202512


def district_rows(districts: DataFrame) -> DataFrame:
    """Distinct (code, district) rows with both present, values as stored, plus ``code5``."""
    return (districts.filter(F.col("code").isNotNull() & F.col("district").isNotNull())
            .select("code", "district").distinct()
            .withColumn("code5", F.substring("code", 1, 5)))


def sales_in_period(trades: DataFrame, first: int = PERIOD_FIRST, last: int = PERIOD_LAST) -> DataFrame:
    """Sales whose ``deal_date`` (six digits) lies in [first, last].

    The range on the text itself reaches the scan; the integer check then drops other text.
    """
    in_range = F.col("deal_date").between(str(first), str(last))
    return trades.filter(in_range & plain_int("deal_date").between(first, last))


def attach_district(counts: DataFrame, districts: DataFrame, code_col: str = "district_code") -> DataFrame:
    """Left-join rows to every district row whose code prefix equals ``code_col``.

    Unmatched rows (or a NULL code) get district NULL. Spark
    broadcasts the dimension while it is small.
    """
    dim = district_rows(districts).select("code5", "district")
    return counts.join(dim, counts[code_col] == dim["code5"], "left").drop("code5")


def yearly_district_counts(trades: DataFrame, districts: DataFrame,
                           first: int = PERIOD_FIRST, last: int = PERIOD_LAST) -> DataFrame:
    """district (NULL for unmatched), deal_year, transaction_count over the period."""
    per_code = (sales_in_period(trades, first, last)
                .groupBy("district_code", year_of_text_month("deal_date").alias("deal_year"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (attach_district(per_code, districts)
            .groupBy("district", "deal_year")
            .agg(F.sum("n").alias("transaction_count")))


def trades_with_district(trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Every sale once per matching district row (or once with district NULL), plus deal_year."""
    return (attach_district(trades, districts)
            .select("id", "apt_name", "build_year", "deal_date", "floor", "district_code",
                    "district", year_of_text_month("deal_date").alias("deal_year")))

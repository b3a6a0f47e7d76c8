"""Sales analyses over the stored sales table and the district dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaflow.functions.months import year_of_text_month
from areaflow.functions.text import strip_text
from areaflow.operators import sales as S
from areaflow.operators.bounded import top_k_broadcast
from areaflow.operators.change import change_and_direction, previous_period_value, rank_within
from areaflow.operators.ordering import order_year_measure, top_k
from areaflow.operators.reuse import computed_once

SALES_COLUMNS = ["id", "apt_name", "build_year", "deal_date", "floor", "district_code"]


def top_transactions_of(yearly: DataFrame, k: int = 5) -> DataFrame:
    """``top_transaction_districts`` from ``yearly_district_counts``."""
    totals = yearly.groupBy("district").agg(F.sum("transaction_count").alias("transaction_count"))
    return top_k(totals, "transaction_count", ["district"], k, key_nulls_last=True)


def top_transaction_districts(trades: DataFrame, districts: DataFrame, k: int = 5,
                              first: int = S.PERIOD_FIRST, last: int = S.PERIOD_LAST) -> DataFrame:
    """The k districts with the most sales in the period; unmatched codes form one NULL group."""
    return top_transactions_of(S.yearly_district_counts(trades, districts, first, last), k)


def yearly_transactions_of(yearly: DataFrame, k: int = 5) -> DataFrame:
    """``yearly_transactions`` from (checkpointed) ``yearly_district_counts``."""
    top = top_k(yearly.groupBy("district").agg(F.sum("transaction_count").alias("transaction_count")),
                "transaction_count", ["district"], k)
    cohort = top_k_broadcast(top.filter(F.col("district").isNotNull()).select("district"))
    out = yearly.join(cohort, "district", "left_semi")
    return order_year_measure(out.select("district", "deal_year", "transaction_count"),
                              "deal_year", "transaction_count", "district")


def yearly_transactions(trades: DataFrame, districts: DataFrame, k: int = 5,
                        first: int = S.PERIOD_FIRST, last: int = S.PERIOD_LAST) -> DataFrame:
    """Yearly sale counts of the named districts among the top k (NULL dropped after the limit)."""
    return yearly_transactions_of(computed_once(S.yearly_district_counts(trades, districts, first, last)), k)


def yearly_transaction_rank(trades: DataFrame, districts: DataFrame,
                            first: int = S.PERIOD_FIRST, last: int = S.PERIOD_LAST) -> DataFrame:
    """Every named district's yearly sale count and its rank within the year."""
    yearly = S.yearly_district_counts(trades, districts, first, last).filter(F.col("district").isNotNull())
    return rank_within(yearly, "deal_year", "transaction_count").select(
        "district", "deal_year", "transaction_count", "rank")


def transactions_year_over_year(trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Change of each district's yearly sale count from the previous calendar year."""
    yearly = (S.yearly_district_counts(trades, districts).filter(F.col("district").isNotNull())
              .select("district", "deal_year", "transaction_count"))
    t = previous_period_value(yearly, "district", "deal_year", "transaction_count", "prev_count")
    return change_and_direction(t, "transaction_count", "prev_count").select(
        "district", "deal_year", "transaction_count", "prev_count", "change", "direction")


def trades_with_district(trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Every stored sale with its district name (NULL when no district matches)."""
    return S.trades_with_district(trades, districts)


def trade_orphan_codes(trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Sale codes matching no district, with their sale count and first and last month."""
    per_code = (trades.groupBy("district_code")
                .agg(F.count(F.lit(1)).alias("sales"),
                     F.min("deal_date").alias("first_month"), F.max("deal_date").alias("last_month")))
    dim = S.district_rows(districts).select("code5")
    return per_code.join(dim, per_code["district_code"] == dim["code5"], "left_anti")


def distinct_complexes_approx(trades: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Sales and an estimate of distinct complexes per district code and year (HyperLogLog++)."""
    rows = trades.filter(F.col("apt_name").isNotNull() & F.col("deal_date").isNotNull())
    return (rows.groupBy("district_code", year_of_text_month("deal_date").alias("deal_year"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.greatest(F.lit(1).cast("long"),
                            F.approx_count_distinct(strip_text("apt_name"), relative_error)).alias("complexes")))


_DIM = "dim AS (SELECT DISTINCT code, district FROM district_codes WHERE code IS NOT NULL AND district IS NOT NULL)"
_JOINED = """joined AS (
    SELECT d.district, TRY_CAST(LEFT(t.deal_date, 4) AS INT) AS deal_year
    FROM apt_trades t LEFT JOIN dim d ON t.district_code = LEFT(d.code, 5)
    WHERE t.deal_date IS NOT NULL AND regexp_matches(t.deal_date, '^-?[0-9]+$')
      AND TRY_CAST(t.deal_date AS INT) BETWEEN 202301 AND 202512)"""
_TOP = """top AS (SELECT district, COUNT(*) AS transaction_count FROM joined GROUP BY district
                  ORDER BY transaction_count DESC, district ASC NULLS LAST LIMIT 5)"""
_YEARLY = "yearly AS (SELECT district, deal_year, COUNT(*) AS transaction_count FROM joined GROUP BY district, deal_year)"

TOP_TRANSACTION_DISTRICTS_SQL = f"WITH {_DIM}, {_JOINED}, {_TOP} SELECT * FROM top"

YEARLY_TRANSACTIONS_SQL = f"""
WITH {_DIM}, {_JOINED}, {_TOP}, {_YEARLY}
SELECT * FROM yearly WHERE district IN (SELECT district FROM top WHERE district IS NOT NULL)
ORDER BY deal_year, transaction_count DESC, district
"""

YEARLY_TRANSACTION_RANK_SQL = f"""
WITH {_DIM}, {_JOINED}, {_YEARLY}, named AS (SELECT * FROM yearly WHERE district IS NOT NULL)
SELECT district, deal_year, transaction_count,
       CAST(1 + (SELECT COUNT(*) FROM named n2 WHERE n2.deal_year = n.deal_year
                 AND n2.transaction_count > n.transaction_count) AS INT) AS rank
FROM named n
"""

TRANSACTIONS_YEAR_OVER_YEAR_SQL = f"""
WITH {_DIM}, {_JOINED}, {_YEARLY}, named AS (SELECT * FROM yearly WHERE district IS NOT NULL)
SELECT n.district, n.deal_year, n.transaction_count, p.transaction_count AS prev_count,
       n.transaction_count - p.transaction_count AS change,
       CAST(sign(n.transaction_count - p.transaction_count) AS INT) AS direction
FROM named n LEFT JOIN named p ON p.district = n.district AND p.deal_year = n.deal_year - 1
"""

TRADES_WITH_DISTRICT_SQL = f"""
WITH {_DIM}
SELECT t.id, t.apt_name, t.build_year, t.deal_date, t.floor, t.district_code, d.district,
       TRY_CAST(LEFT(t.deal_date, 4) AS INT) AS deal_year
FROM apt_trades t LEFT JOIN dim d ON t.district_code = LEFT(d.code, 5)
"""

TRADE_ORPHAN_CODES_SQL = f"""
WITH {_DIM}
SELECT district_code, COUNT(*) AS sales, MIN(deal_date) AS first_month, MAX(deal_date) AS last_month
FROM apt_trades t
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE LEFT(d.code, 5) = t.district_code)
GROUP BY district_code
"""

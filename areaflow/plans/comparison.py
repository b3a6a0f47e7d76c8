"""Movement beside sales: the questions that join the two sides by district and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.operators.reuse import computed_once
from areaflow.operators.sales import yearly_district_counts
from areaflow.plans import answers as A
from areaflow.plans import movement as M
from areaflow.plans import sales as S


def transactions_vs_turnover(flows: DataFrame, trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Top-sales districts' yearly sale counts beside their yearly outflow, inflow and turnover."""
    return join_sales_and_turnover(S.yearly_transactions(trades, districts), M.yearly_turnover(flows))


def join_sales_and_turnover(yearly_sales: DataFrame, turnover: DataFrame) -> DataFrame:
    """Inner match of (district, deal_year) sale counts with (district, year) turnover rows."""
    sales = yearly_sales.select("district", F.col("deal_year").alias("year"), "transaction_count")
    moves = turnover.select("district", "year", "total_outflow", "total_inflow", "turnover")
    return (sales.join(moves, ["district", "year"], "inner")
            .select("district", "year", "transaction_count", "total_outflow", "total_inflow", "turnover"))


def movement_sales_correlation(flows: DataFrame, trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Pearson correlation of yearly sale count and turnover across districts, per year and overall."""
    sales = S.yearly_transaction_rank(trades, districts).select(
        "district", F.col("deal_year").alias("year"), F.col("transaction_count").cast("double").alias("x"))
    moves = M.yearly_turnover_all_districts(flows).select(
        "district", "year", F.col("turnover").cast("double").alias("y"))
    return pearson_by_year(sales.join(moves, ["district", "year"], "inner"))


def pearson_by_year(pairs: DataFrame) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per year and overall (year NULL).

    NULL with fewer than two pairs or a constant side; one partial aggregate per task.
    """
    denom = F.stddev_samp("x") * F.stddev_samp("y")
    corr = F.when((F.count(F.lit(1)) >= 2) & (denom != 0), F.covar_samp("x", "y") / denom)
    return (pairs.rollup("year")
            .agg(F.count(F.lit(1)).alias("pairs"), corr.alias("correlation"))
            .select(F.col("year").cast("int").alias("year"), "pairs", "correlation"))


def price_turnover_correlation(answers: DataFrame, flows: DataFrame, districts: DataFrame) -> DataFrame:
    """Correlation of a district's median sale price with its turnover, per year and overall.

    Prices come from the chosen sale answers (the stored sales carry none); each named
    district and year with both a median price and a turnover is one pair.
    """
    prices = (A.trade_price_by_district_year(answers, districts)
              .filter(F.col("district").isNotNull())
              .select("district", F.col("deal_year").alias("year"), F.col("median_price").alias("x")))
    moves = M.yearly_turnover_all_districts(flows).select(
        "district", "year", F.col("turnover").cast("double").alias("y"))
    return pearson_by_year(prices.join(moves, ["district", "year"], "inner"))


def sales_turnover_comovement(flows: DataFrame, trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Whether a district's sale count and turnover moved the same way as the year before."""
    sales = S.transactions_year_over_year(trades, districts).select(
        "district", F.col("deal_year").alias("year"), F.col("direction").alias("sales_direction"))
    moves = M.turnover_year_over_year(flows).select(
        "district", "year", F.col("direction").alias("turnover_direction"))
    return (sales.join(moves, ["district", "year"], "inner")
            .filter(F.col("sales_direction").isNotNull() & F.col("turnover_direction").isNotNull())
            .select("district", "year", "sales_direction", "turnover_direction",
                    (F.col("sales_direction") == F.col("turnover_direction")).alias("together")))


def cohort_overlap(flows: DataFrame, trades: DataFrame, districts: DataFrame) -> DataFrame:
    """Which top-sales districts are also high-movement districts, and which are not."""
    top_sales = (S.top_transaction_districts(trades, districts)
                 .filter(F.col("district").isNotNull())
                 .select("district", F.lit(True).alias("in_top_sales")))
    movement = M.focus_cohort(flows).select("district", F.lit(True).alias("in_high_movement"))
    both = top_sales.join(movement, "district", "full")
    in_sales = F.coalesce("in_top_sales", F.lit(False))
    in_move = F.coalesce("in_high_movement", F.lit(False))
    category = (F.when(in_sales & in_move, "both").when(in_sales, "sales_only")
                .otherwise("movement_only"))
    return both.select("district", in_sales.alias("in_top_sales"), in_move.alias("in_high_movement"),
                       category.alias("category"))


REPORT_PARTS = ("top_cumulative_inflow", "top_cumulative_outflow", "yearly_inflow", "yearly_outflow",
                "yearly_turnover", "top_transaction_districts", "yearly_transactions")


def movement_report(spark: SparkSession, flows: DataFrame, trades: DataFrame, districts: DataFrame,
                    out_dir: str) -> DataFrame:
    """Compute and save the seven named analyses under ``out_dir``; return sales vs turnover.

    The flow and sales tables are each reduced once, to per-district yearly totals
    that are checkpointed; all seven parts are derived from those two aggregates.
    Each part is written as its own parquet folder (one small file each). The returned
    comparison reads the two saved parts back, so it does not recompute them.
    """
    totals = computed_once(M.yearly_directed_totals(flows))
    yearly = computed_once(yearly_district_counts(trades, districts))
    parts = {
        "top_cumulative_inflow": M.top_inflow_of(totals),
        "top_cumulative_outflow": M.top_outflow_of(totals),
        "yearly_inflow": M.yearly_inflow_of(totals),
        "yearly_outflow": M.yearly_outflow_of(totals),
        "yearly_turnover": M.yearly_turnover_of(totals),
        "top_transaction_districts": S.top_transactions_of(yearly),
        "yearly_transactions": S.yearly_transactions_of(yearly),
    }
    for name in REPORT_PARTS:
        parts[name].coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    saved_sales = spark.read.parquet(f"{out_dir}/yearly_transactions")
    saved_turnover = spark.read.parquet(f"{out_dir}/yearly_turnover")
    return join_sales_and_turnover(saved_sales, saved_turnover)


TRANSACTIONS_VS_TURNOVER_SQL = f"""
WITH {S._DIM}, {S._JOINED}, {S._TOP}, {S._YEARLY}, {M._MOVES}, {M._TOP_IN}, {M._TOP_OUT},
{M._YEARLY_ALL.replace('yearly AS', 'turn AS')},
sales AS (SELECT * FROM yearly WHERE district IN (SELECT district FROM top WHERE district IS NOT NULL)),
moving AS (SELECT * FROM turn WHERE district IN (SELECT district FROM top_in UNION SELECT district FROM top_out))
SELECT s.district, s.deal_year AS year, s.transaction_count, m.total_outflow, m.total_inflow, m.turnover
FROM sales s JOIN moving m ON s.district = m.district AND s.deal_year = m.year
"""

COHORT_OVERLAP_SQL = f"""
WITH {S._DIM}, {S._JOINED}, {S._TOP}, {M._MOVES}, {M._TOP_IN}, {M._TOP_OUT},
s AS (SELECT district FROM top WHERE district IS NOT NULL),
m AS (SELECT district FROM top_in UNION SELECT district FROM top_out)
SELECT COALESCE(s.district, m.district) AS district, s.district IS NOT NULL AS in_top_sales,
       m.district IS NOT NULL AS in_high_movement,
       CASE WHEN s.district IS NOT NULL AND m.district IS NOT NULL THEN 'both'
            WHEN s.district IS NOT NULL THEN 'sales_only' ELSE 'movement_only' END AS category
FROM s FULL OUTER JOIN m ON s.district = m.district
"""

MOVEMENT_SALES_CORRELATION_SQL = f"""
WITH {S._DIM}, {S._JOINED}, {S._YEARLY}, {M._MOVES},
{M._YEARLY_ALL.replace('yearly AS', 'turn AS')},
pairs AS (SELECT t.year, CAST(s.transaction_count AS DOUBLE) AS x, CAST(t.turnover AS DOUBLE) AS y
          FROM yearly s JOIN turn t ON s.district = t.district AND s.deal_year = t.year
          WHERE s.district IS NOT NULL)
SELECT CAST(year AS INT) AS year, COUNT(*) AS pairs,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(x) * stddev_samp(y) <> 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM pairs GROUP BY ROLLUP (year)
"""

SALES_TURNOVER_COMOVEMENT_SQL = f"""
WITH {S._DIM}, {S._JOINED}, {S._YEARLY}, {M._MOVES},
{M._YEARLY_ALL.replace('yearly AS', 'turn AS')},
named AS (SELECT * FROM yearly WHERE district IS NOT NULL),
sd AS (SELECT n.district, n.deal_year AS year,
              CAST(sign(n.transaction_count - p.transaction_count) AS INT) AS d
       FROM named n JOIN named p ON p.district = n.district AND p.deal_year = n.deal_year - 1),
td AS (SELECT t.district, t.year, CAST(sign(t.turnover - p.turnover) AS INT) AS d
       FROM turn t JOIN turn p ON p.district = t.district AND p.year = t.year - 1)
SELECT sd.district, sd.year, sd.d AS sales_direction, td.d AS turnover_direction, sd.d = td.d AS together
FROM sd JOIN td ON sd.district = td.district AND sd.year = td.year
"""

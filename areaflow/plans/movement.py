"""Movement analyses over the stored flow table.

Every analysis starts from one pass over the flow edges that yields per-district,
per-year outflow and inflow (``yearly_directed_totals``). Top-k lists, cohorts,
turnover, ranks and year-over-year changes are then computed on that small
aggregate; a plan that reads it in several branches checkpoints it first, so the
flow table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areaflow.functions.months import year_of_int_month
from areaflow.operators.bounded import top_k_broadcast
from areaflow.operators.change import change_and_direction, previous_period_value, rank_within
from areaflow.operators.movement import (
    DEFAULT_CUTOFF, directed_totals, moves, side_total, turnover_columns,
    yearly_directed_totals,
)
from areaflow.operators.ordering import order_year_measure, top_k
from areaflow.operators.reuse import computed_once

FLOW_KEY = ["date", "from_province", "to_province", "from_district", "to_district"]


def _top_side(totals: DataFrame, side: str, k: int) -> DataFrame:
    return top_k(side_total(totals, side), "total", ["district"], k)


def top_inflow_of(totals: DataFrame, k: int = 5) -> DataFrame:
    """``top_cumulative_inflow`` from ``yearly_directed_totals``."""
    top = _top_side(totals, "in", k)
    return top.select(F.col("district").alias("to_district"), F.col("total").alias("total_inflow"))


def top_outflow_of(totals: DataFrame, k: int = 5) -> DataFrame:
    """``top_cumulative_outflow`` from ``yearly_directed_totals``."""
    top = _top_side(totals, "out", k)
    return top.select(F.col("district").alias("from_district"), F.col("total").alias("total_outflow"))


def top_cumulative_inflow(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF, k: int = 5) -> DataFrame:
    """The k districts receiving the most movers from other districts before ``cutoff``."""
    return top_inflow_of(yearly_directed_totals(flows, cutoff), k)


def top_cumulative_outflow(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF, k: int = 5) -> DataFrame:
    """The k districts losing the most movers to other districts before ``cutoff``."""
    return top_outflow_of(yearly_directed_totals(flows, cutoff), k)


def _yearly_side(totals: DataFrame, side: str, k: int) -> DataFrame:
    cohort = top_k_broadcast(_top_side(totals, side, k).select("district"))
    flag, value = ("has_in", "inflow") if side == "in" else ("has_out", "outflow")
    return (totals.filter(F.col(flag)).join(cohort, "district", "left_semi")
            .select("district", "year", F.col(value).alias("total")))


def yearly_inflow_of(totals: DataFrame, k: int = 5) -> DataFrame:
    """``yearly_inflow`` from (checkpointed) ``yearly_directed_totals``."""
    out = _yearly_side(totals, "in", k).select(
        F.col("district").alias("to_district"), "year", F.col("total").alias("total_inflow"))
    return order_year_measure(out, "year", "total_inflow", "to_district")


def yearly_outflow_of(totals: DataFrame, k: int = 5) -> DataFrame:
    """``yearly_outflow`` from (checkpointed) ``yearly_directed_totals``."""
    out = _yearly_side(totals, "out", k).select(
        F.col("district").alias("from_district"), "year", F.col("total").alias("total_outflow"))
    return order_year_measure(out, "year", "total_outflow", "from_district")


def yearly_inflow(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF, k: int = 5) -> DataFrame:
    """Inflow per year of each top-k inflow district (from any district)."""
    return yearly_inflow_of(computed_once(yearly_directed_totals(flows, cutoff)), k)


def yearly_outflow(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF, k: int = 5) -> DataFrame:
    """Outflow per year of each top-k outflow district (to any district)."""
    return yearly_outflow_of(computed_once(yearly_directed_totals(flows, cutoff)), k)


def _focus(totals: DataFrame, k: int) -> DataFrame:
    top_in = _top_side(totals, "in", k).select("district", F.lit(True).alias("in_top_inflow"))
    top_out = _top_side(totals, "out", k).select("district", F.lit(True).alias("in_top_outflow"))
    return (top_in.join(top_out, "district", "full")
            .select("district",
                    F.coalesce("in_top_inflow", F.lit(False)).alias("in_top_inflow"),
                    F.coalesce("in_top_outflow", F.lit(False)).alias("in_top_outflow")))


def focus_cohort(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF, k: int = 5) -> DataFrame:
    """Districts in the top k by inflow or by outflow, with which list holds them."""
    return _focus(computed_once(yearly_directed_totals(flows, cutoff)), k)


def yearly_turnover_of(totals: DataFrame, k: int = 5) -> DataFrame:
    """``yearly_turnover`` from (checkpointed) ``yearly_directed_totals``."""
    cohort = top_k_broadcast(_focus(totals, k).select("district"))
    out = turnover_columns(totals.join(cohort, "district", "left_semi"))
    return order_year_measure(out, "year", "turnover", "district")


def yearly_turnover(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF, k: int = 5) -> DataFrame:
    """Yearly outflow, inflow and turnover of the focus cohort (top k by inflow or outflow)."""
    return yearly_turnover_of(computed_once(yearly_directed_totals(flows, cutoff)), k)


def yearly_turnover_all_districts(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Yearly outflow, inflow and turnover of every district that has a move."""
    return turnover_columns(yearly_directed_totals(flows, cutoff))


def net_movement(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Net gain per district and year: inflow minus outflow (negative for a loss)."""
    t = yearly_turnover_all_districts(flows, cutoff)
    return t.select("district", "year", "total_inflow", "total_outflow",
                    (F.col("total_inflow") - F.col("total_outflow")).alias("net"))


def monthly_net_movement(flows: DataFrame) -> DataFrame:
    """Inflow, outflow and net gain per district and month over the whole flow table."""
    edges = moves(flows, None).select("date", "from_district", "to_district", "total_people")
    t = directed_totals(edges, F.col("date"))
    inflow = F.coalesce("inflow", F.lit(0).cast("long"))
    outflow = F.coalesce("outflow", F.lit(0).cast("long"))
    return t.select("district", F.col("period").alias("month"), inflow.alias("inflow"),
                    outflow.alias("outflow"), (inflow - outflow).alias("net"))


def yearly_turnover_rank(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Rank of every district within each year by turnover, and its rank the year before."""
    ranked = rank_within(yearly_turnover_all_districts(flows, cutoff), "year", "turnover")
    ranked = ranked.select("district", "year", "turnover", "rank")
    return previous_period_value(ranked, "district", "year", "rank", "prev_rank")


def turnover_year_over_year(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Change of each district's turnover from the previous calendar year, with its sign."""
    t = yearly_turnover_all_districts(flows, cutoff).select("district", "year", "turnover")
    t = previous_period_value(t, "district", "year", "turnover", "prev_turnover")
    return change_and_direction(t, "turnover", "prev_turnover").select(
        "district", "year", "turnover", "prev_turnover", "change", "direction")


def flow_province_qualified_inflow(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF,
                                   k: int = 5) -> DataFrame:
    """Top k destinations by inflow, keeping same-named districts of different provinces apart."""
    same = ((F.col("from_province") == F.col("to_province"))
            & (F.col("from_district") == F.col("to_district")))
    totals = (flows.filter((F.col("date") < F.lit(cutoff)) & ~same)
              .groupBy("to_province", "to_district")
              .agg(F.sum(F.col("total_people").cast("long")).alias("total_inflow")))
    return top_k(totals, "total_inflow", ["to_province", "to_district"], k)


def district_series(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF, k: int = 5) -> DataFrame:
    """One year-ordered series of (year, outflow, inflow, turnover) per focus district."""
    t = yearly_turnover(flows, cutoff, k)
    point = F.struct(F.col("year"), F.col("total_outflow"), F.col("total_inflow"), F.col("turnover"))
    return (t.groupBy("district")
            .agg(F.array_sort(F.collect_list(point)).alias("series")))


def movement_change_drivers(flows: DataFrame, cutoff: int = DEFAULT_CUTOFF, k: int = 5) -> DataFrame:
    """Which other districts account for each year's change of a focus district's outflow and inflow.

    One row per far end of the moves, its people in the year and in the year before, and its
    share of the whole change. Years whose previous calendar year has no moves are left out.
    """
    totals = computed_once(yearly_directed_totals(flows, cutoff))
    cohort = top_k_broadcast(_focus(totals, k).select("district"))
    years = totals.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year", "left_semi")

    def side(direction: str, own: str, other: str) -> Column:
        return F.struct(F.lit(direction).alias("direction"), F.col(f"{own}_district").alias("district"),
                        F.col(f"{other}_province").alias("other_province"),
                        F.col(f"{other}_district").alias("other_district"))

    people, none = F.col("total_people").cast("long"), F.lit(None).cast("long")
    sides = moves(flows, cutoff).select(
        year_of_int_month("date").alias("moved"), "total_people",
        F.inline(F.array(side("out", "from", "to"), side("in", "to", "from")))).join(cohort, "district", "left_semi")
    ends = ["district", "direction", "other_province", "other_district"]
    yearly = sides.groupBy(*ends, "moved").agg(F.coalesce(F.sum(people), F.lit(0).cast("long")).alias("people"))
    # Each yearly sum counts for its own year and, as the earlier value, for the next one.
    both = yearly.select(*ends, F.inline(F.array(
        F.struct(F.col("moved").alias("year"), F.col("people").alias("now"), none.alias("before")),
        F.struct((F.col("moved") + 1).alias("year"), none.alias("now"), F.col("people").alias("before")))))
    zero = F.lit(0).cast("long")
    changes = (both.join(compared, "year", "left_semi").groupBy(*ends, "year")
               .agg(F.coalesce(F.sum("now"), zero).alias("people"), F.coalesce(F.sum("before"), zero).alias("prev_people"))
               .withColumn("change", F.col("people") - F.col("prev_people")))
    group = Window.partitionBy("district", "direction", "year")
    whole = F.sum("change").over(group)
    return changes.select(
        "district", "direction", "year", "other_province", "other_district", "people", "prev_people", "change",
        F.try_divide(F.col("change").cast("double"), whole.cast("double")).alias("share"),
        F.rank().over(group.orderBy(F.abs("change").desc())).cast("int").alias("rank"))


def distinct_flow_districts(flows: DataFrame) -> DataFrame:
    """Districts found as origin or destination, with their number of provinces and months."""
    sides = F.array(
        F.struct(F.col("from_district").alias("district"), F.col("from_province").alias("province")),
        F.struct(F.col("to_district").alias("district"), F.col("to_province").alias("province")),
    )
    seen = flows.select("date", F.inline(sides)).distinct()
    return (seen.groupBy("district")
            .agg(F.count_distinct("province").alias("provinces"),
                 F.count_distinct("date").alias("months")))


def flow_gender_mismatch(flows: DataFrame) -> DataFrame:
    """Stored flow rows whose male and female counts do not add up to the total."""
    gap = F.col("male").cast("long") + F.col("female").cast("long") - F.col("total_people").cast("long")
    return (flows.filter(F.col("total_people").isNotNull() & F.col("male").isNotNull()
                         & F.col("female").isNotNull() & (gap != 0))
            .select(*FLOW_KEY, "total_people", "male", "female", gap.alias("gap")))


def table_preview(flows: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of the flow table by its key: a repeatable first look."""
    return flows.orderBy(*FLOW_KEY).limit(n)


# DuckDB statements of the same results over the stored tables, as test oracles.
_MOVES = "moves AS (SELECT * FROM population_flow WHERE date < 202601 AND from_district <> to_district)"
_TOP_IN = ("top_in AS (SELECT to_district AS district, CAST(SUM(total_people) AS BIGINT) AS total "
           "FROM moves GROUP BY to_district ORDER BY total DESC NULLS FIRST, district LIMIT 5)")
_TOP_OUT = ("top_out AS (SELECT from_district AS district, CAST(SUM(total_people) AS BIGINT) AS total "
            "FROM moves GROUP BY from_district ORDER BY total DESC NULLS FIRST, district LIMIT 5)")
_YEARLY_ALL = """yearly AS (
    SELECT district, year,
           CAST(COALESCE(SUM(outflow), 0) AS BIGINT) AS total_outflow,
           CAST(COALESCE(SUM(inflow), 0) AS BIGINT) AS total_inflow,
           CAST(COALESCE(SUM(outflow), 0) + COALESCE(SUM(inflow), 0) AS BIGINT) AS turnover
    FROM (SELECT from_district AS district, CAST(date // 100 AS INT) AS year,
                 total_people AS outflow, NULL AS inflow FROM moves
          UNION ALL
          SELECT to_district, CAST(date // 100 AS INT), NULL, total_people FROM moves) s
    GROUP BY district, year)"""

TOP_CUMULATIVE_INFLOW_SQL = f"""
WITH {_MOVES}, {_TOP_IN}
SELECT district AS to_district, total AS total_inflow FROM top_in
"""

TOP_CUMULATIVE_OUTFLOW_SQL = f"""
WITH {_MOVES}, {_TOP_OUT}
SELECT district AS from_district, total AS total_outflow FROM top_out
"""

YEARLY_INFLOW_SQL = f"""
WITH {_MOVES}, {_TOP_IN}
SELECT to_district, CAST(date // 100 AS INT) AS year, CAST(SUM(total_people) AS BIGINT) AS total_inflow
FROM moves WHERE to_district IN (SELECT district FROM top_in)
GROUP BY 1, 2 ORDER BY year, total_inflow DESC NULLS FIRST, to_district
"""

YEARLY_OUTFLOW_SQL = f"""
WITH {_MOVES}, {_TOP_OUT}
SELECT from_district, CAST(date // 100 AS INT) AS year, CAST(SUM(total_people) AS BIGINT) AS total_outflow
FROM moves WHERE from_district IN (SELECT district FROM top_out)
GROUP BY 1, 2 ORDER BY year, total_outflow DESC NULLS FIRST, from_district
"""

FOCUS_COHORT_SQL = f"""
WITH {_MOVES}, {_TOP_IN}, {_TOP_OUT}
SELECT COALESCE(i.district, o.district) AS district,
       i.district IS NOT NULL AS in_top_inflow, o.district IS NOT NULL AS in_top_outflow
FROM top_in i FULL OUTER JOIN top_out o ON i.district = o.district
"""

YEARLY_TURNOVER_SQL = f"""
WITH {_MOVES}, {_TOP_IN}, {_TOP_OUT}, {_YEARLY_ALL}
SELECT * FROM yearly
WHERE district IN (SELECT district FROM top_in UNION SELECT district FROM top_out)
ORDER BY year, turnover DESC, district
"""

YEARLY_TURNOVER_ALL_DISTRICTS_SQL = f"""
WITH {_MOVES}, {_YEARLY_ALL}
SELECT * FROM yearly
"""

NET_MOVEMENT_SQL = f"""
WITH {_MOVES}, {_YEARLY_ALL}
SELECT district, year, total_inflow, total_outflow, total_inflow - total_outflow AS net FROM yearly
"""

MONTHLY_NET_MOVEMENT_SQL = """
WITH m AS (SELECT * FROM population_flow WHERE from_district <> to_district),
s AS (SELECT to_district AS district, date AS month, total_people AS inflow, NULL AS outflow FROM m
      UNION ALL SELECT from_district, date, NULL, total_people FROM m)
SELECT district, month, CAST(COALESCE(SUM(inflow), 0) AS BIGINT) AS inflow,
       CAST(COALESCE(SUM(outflow), 0) AS BIGINT) AS outflow,
       CAST(COALESCE(SUM(inflow), 0) - COALESCE(SUM(outflow), 0) AS BIGINT) AS net
FROM s GROUP BY district, month
"""

YEARLY_TURNOVER_RANK_SQL = f"""
WITH {_MOVES}, {_YEARLY_ALL},
r AS (SELECT district, year, turnover,
             CAST(1 + (SELECT COUNT(*) FROM yearly y2 WHERE y2.year = y.year AND y2.turnover > y.turnover) AS INT) AS rank
      FROM yearly y)
SELECT r.district, r.year, r.turnover, r.rank, p.rank AS prev_rank
FROM r LEFT JOIN r p ON p.district = r.district AND p.year = r.year - 1
"""

TURNOVER_YEAR_OVER_YEAR_SQL = f"""
WITH {_MOVES}, {_YEARLY_ALL}
SELECT y.district, y.year, y.turnover, p.turnover AS prev_turnover,
       y.turnover - p.turnover AS change, CAST(sign(y.turnover - p.turnover) AS INT) AS direction
FROM yearly y LEFT JOIN yearly p ON p.district = y.district AND p.year = y.year - 1
"""

FLOW_PROVINCE_QUALIFIED_INFLOW_SQL = """
SELECT to_province, to_district, CAST(SUM(total_people) AS BIGINT) AS total_inflow
FROM population_flow
WHERE date < 202601 AND NOT (from_province = to_province AND from_district = to_district)
GROUP BY to_province, to_district
ORDER BY total_inflow DESC NULLS FIRST, to_province, to_district LIMIT 5
"""

DISTINCT_FLOW_DISTRICTS_SQL = """
WITH s AS (SELECT from_district AS district, from_province AS province, date FROM population_flow
           UNION ALL SELECT to_district, to_province, date FROM population_flow)
SELECT district, COUNT(DISTINCT province) AS provinces, COUNT(DISTINCT date) AS months
FROM s GROUP BY district
"""

FLOW_GENDER_MISMATCH_SQL = """
SELECT date, from_province, to_province, from_district, to_district, total_people, male, female,
       CAST(male AS BIGINT) + female - total_people AS gap
FROM population_flow
WHERE total_people IS NOT NULL AND male IS NOT NULL AND female IS NOT NULL
  AND CAST(male AS BIGINT) + female <> total_people
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM population_flow
ORDER BY date, from_province, to_province, from_district, to_district LIMIT 5
"""

"""Origin-destination flow building blocks.

A flow row is one directed, weighted edge (origin district -> destination district)
for one month. Everything here reduces edges to per-district totals with partial
(map-side) aggregation, so the shuffle carries one row per district and period per
task, however skewed the edges are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaflow.functions.months import year_of_int_month

DEFAULT_CUTOFF = 202601


def moves(flows: DataFrame, cutoff: int | None = DEFAULT_CUTOFF) -> DataFrame:
    """Moves between different districts, before the cutoff month (no lower bound).

    Districts are compared by name only, so a move between same-named districts of
    two provinces counts as a self-move and is left out.
    """
    cond = F.col("from_district") != F.col("to_district")
    if cutoff is not None:
        cond = (F.col("date") < F.lit(cutoff)) & cond
    return flows.filter(cond)


def district_sides(edges: DataFrame, period: Column, measure: str = "total_people") -> DataFrame:
    """Each edge as an origin row and a destination row, in one pass over the edges.

    Columns: district, period, outflow, inflow (one of them NULL per row), is_out, is_in.
    """
    amount = F.col(measure).cast("long")
    none = F.lit(None).cast("long")
    sides = F.array(
        F.struct(F.col("from_district").alias("district"), amount.alias("outflow"),
                 none.alias("inflow"), F.lit(True).alias("is_out"), F.lit(False).alias("is_in")),
        F.struct(F.col("to_district").alias("district"), none.alias("outflow"),
                 amount.alias("inflow"), F.lit(False).alias("is_out"), F.lit(True).alias("is_in")),
    )
    return edges.select(period.alias("period"), F.inline(sides))


def directed_totals(edges: DataFrame, period: Column, measure: str = "total_people") -> DataFrame:
    """Per district and period: outflow and inflow sums and whether each side has edges.

    Sums skip NULL measures and are NULL only when every value of that side is NULL;
    ``has_out``/``has_in`` tell an all-NULL side from a missing side.
    """
    return (district_sides(edges, period, measure)
            .groupBy("district", "period")
            .agg(F.sum("outflow").alias("outflow"), F.sum("inflow").alias("inflow"),
                 F.bool_or("is_out").alias("has_out"), F.bool_or("is_in").alias("has_in")))


def yearly_directed_totals(flows: DataFrame, cutoff: int | None = DEFAULT_CUTOFF) -> DataFrame:
    """``directed_totals`` of the moves by calendar year: district, year, outflow, inflow, ..."""
    return (directed_totals(moves(flows, cutoff).select("date", "from_district", "to_district", "total_people"),
                            year_of_int_month("date"))
            .withColumnRenamed("period", "year"))


def side_total(totals: DataFrame, side: str) -> DataFrame:
    """Cumulative total of one side per district over all periods: district, total."""
    flag, value = ("has_in", "inflow") if side == "in" else ("has_out", "outflow")
    return (totals.filter(F.col(flag))
            .groupBy("district").agg(F.sum(value).alias("total")))


def turnover_columns(totals: DataFrame) -> DataFrame:
    """district, year, total_outflow, total_inflow, turnover; a missing side counts 0."""
    out = F.coalesce(F.col("outflow"), F.lit(0).cast("long"))
    inn = F.coalesce(F.col("inflow"), F.lit(0).cast("long"))
    return totals.select("district", "year", out.alias("total_outflow"), inn.alias("total_inflow"),
                         (out + inn).alias("turnover"))

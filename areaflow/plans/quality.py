"""Data quality checks of what was delivered and of what is stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaflow.operators.conform import conform_flow_items, conform_trade_items
from areaflow.operators.reuse import computed_once
from areaflow.operators.sales import district_rows
from areaflow.plans.answers import TRADE_UNIT
from areaflow.plans.reports import unit_report_subtotal_check
from areaflow.sources.xml_answers import TRADE_TAGS, explode_items, flow_tags, parse_flow_answers, parse_trade_answers


def _check(name: str, rows: DataFrame, fails: Column, weight: Column | None = None) -> DataFrame:
    """One row: how many of ``rows`` were checked and how many fail; each counts ``weight`` times."""
    n = F.lit(1) if weight is None else weight
    return rows.agg(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("checked"),
                    F.coalesce(F.sum(F.when(fails, n)), F.lit(0)).cast("long").alias("failed")).select(
        F.lit(name).alias("check_name"), "checked", "failed", (F.col("failed") == 0).alias("passed"))


def data_quality_report(flow_answers: DataFrame, flows: DataFrame, trade_answers: DataFrame, trades: DataFrame,
                        districts: DataFrame, report_lines: DataFrame) -> DataFrame:
    """How many rows each check saw and how many failed it, to decide whether the data can be trusted.

    Each answer is parsed once, for the checks of answers and of their items.
    """
    flow = computed_once(parse_flow_answers(flow_answers).select("response_id", "status", "item_array"))
    sale = computed_once(parse_trade_answers(trade_answers).select(*TRADE_UNIT, "response_id", "complete", "item_array"))
    key = ["response_id", "item_no"]
    flow_items = conform_flow_items(explode_items(flow, flow_tags(), ["response_id"]), key)
    sale_items = conform_trade_items(explode_items(sale, TRADE_TAGS, ["response_id"]), key)
    rejected = F.col("reason").isNotNull()
    measured = flows.dropna(subset=["total_people", "male", "female"])
    months = sale.groupBy(*TRADE_UNIT).agg(F.bool_or(F.coalesce("complete", F.lit(False))).alias("answered"))
    codes = trades.groupBy("district_code").agg(F.count(F.lit(1)).alias("n")).join(
        district_rows(districts).select(F.col("code5").alias("district_code"), F.lit(True).alias("known")).distinct(),
        "district_code", "left")
    return reduce(DataFrame.unionByName, [
        _check("flow_answers", flow, F.col("status") != "ok"),
        _check("flow_items", flow_items, rejected),
        _check("flow_gender", measured, F.col("male").cast("long") + F.col("female") != F.col("total_people")),
        _check("sale_months", months, ~F.col("answered")),
        _check("sale_items", sale_items, rejected),
        _check("sale_districts", codes, F.col("known").isNull(), F.col("n")),
        _check("unit_subtotals", unit_report_subtotal_check(report_lines), ~F.col("matches")),
    ])

"""Physical plans: no Python in the analyses, broadcast dimensions, pushed filters, one flow scan."""

from __future__ import annotations

import pytest

from areaflow import jobs
from areaflow.plans import trends
from areaflow.sources.tables import read_table
from areaflow.sources.xml_answers import TRADE_TAGS, explode_items, parse_trade_answers
from tests.conftest import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
ANALYSES = ["top_cumulative_inflow", "yearly_turnover", "transactions_vs_turnover", "movement_sales_correlation",
            "trade_price_by_district_year", "trade_item_extract", "unit_report_unpivot", "flow_load_changes",
            "trades_with_district", "yearly_turnover_rank", "turnover_year_over_year"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_district_dimension_is_broadcast(spark):
    plan = _plan(jobs.trades_with_district(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_cutoff_reaches_the_scan(spark):
    plan = _plan(jobs.top_cumulative_inflow(spark, tables("sf0.01")))
    assert "LessThan(date,202601)" in plan
    assert "ReadSchema: struct<date:int,from_district:string,to_district:string,total_people:int>" in plan


def test_turnover_scans_the_flow_table_at_most_once(spark):
    plan = _plan(jobs.yearly_turnover(spark, tables("sf0.01")))
    assert plan.count("population_flow.parquet") <= 1


def test_answers_are_searched_and_stripped_once(spark):
    answers = read_table(spark, tables("sf0.01"), "trade_responses")
    complete = parse_trade_answers(answers).filter("complete")
    optimized = complete._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_xml") == optimized.count("regexp_extract") == 1
    items = explode_items(complete, TRADE_TAGS, ["response_id"]).filter("length(apt_name) < 50 and floor is not null")
    assert items._jdf.queryExecution().optimizedPlan().toString().count("trim(_item#") == len(TRADE_TAGS)


def test_trends_scan_moves_and_sales_once(spark):
    plan = _plan(jobs.district_trends(spark, tables("sf0.01")))
    assert plan.count("population_flow.parquet") <= 1 and plan.count("apt_trades.parquet") <= 1


def test_only_absent_months_count_zero(spark):
    rows = [("a", "sales", 202301, 5.0), ("a", "sales", 202303, None), ("a", "sales", 202212, 7.0), ("b", "sales", 202401, 1.0)]
    frame = spark.createDataFrame(rows, "district string, measure string, month int, value double")
    got = {r.month: r.value for r in trends._without_gaps(frame, 2023, 2023).collect() if r.district == "a"}
    assert got == {202300 + m: {1: 5.0, 3: None}.get(m, 0.0) for m in range(1, 13)}

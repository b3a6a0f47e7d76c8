"""Runs from request plan to stored table, and loads that get new input later. All answers are made up."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from areaflow.operators.loads import same_months
from areaflow.operators.sales import sales_in_period
from areaflow.plans import ingest
from areaflow.plans.fetching import FLOW_ANSWER_COLUMNS, open_requests, send_requests
from areaflow.plans.ingest import FLOW_SCHEMA
from areaflow.plans.refresh import refresh_flows, refresh_sales
from areaflow.plans.store import fill_store, stored_table
from areaflow.session import new_run_dir
from areaflow.sources.fetch import FLOW_RETRY, FetchTimeout
from areaflow.sources.xml_answers import parse_trade_answers
from tests.conftest import tables

SALE = "response_id long, lawd_cd string, deal_ymd string, page_no int, num_of_rows int, " \
       "fetched_at timestamp, http_status int, attempt int, body string"
FLOW = "response_id long, origin_code string, dest_code string, from_ym string, to_ym string, " \
       "fetched_at timestamp, http_status int, attempt int, body string"


def _sales_body(code, month, names, total=None):
    items = "".join(f"<item><aptNm>{n}</aptNm><buildYear>2000</buildYear><dealYear>{month[:4]}</dealYear>"
                    f"<dealMonth>{int(month[4:])}</dealMonth><floor>4</floor><sggCd>{code}</sggCd></item>" for n in names)
    return f"<response><body><items>{items}</items><totalCount>{total or len(names)}</totalCount></body></response>"


def _flow_body(month, people):
    return ("<response><body><items><item>"
            f"<statsYm>{month}</statsYm><mvinCtpvNm>P</mvinCtpvNm><mvinSggNm>A</mvinSggNm><mvtCtpvNm>P</mvtCtpvNm>"
            f"<mvtSggNm>B</mvtSggNm><totNmprCnt>{people}</totNmprCnt><maleNmprCnt>1</maleNmprCnt>"
            "<femlNmprCnt>1</femlNmprCnt></item></items><totalCount>1</totalCount></body></response>")


def _service():
    def send(row, attempt, timeout):
        if row["deal_ymd"] == "202603" and row["num_of_rows"] == 300:  # too many sales for one page
            return 200, _sales_body(row["lawd_cd"], "202603", ["one"], total=301)
        if row["deal_ymd"] == "202603":
            return 200, _sales_body(row["lawd_cd"], "202603", ["full"] * 301)
        return 200, _sales_body(row["lawd_cd"], row["deal_ymd"], [f"sale {row['deal_ymd']}"])
    return send


def _stored_sales(spark, rows):
    root = new_run_dir(spark, "t-store")
    fill_store(root, sales=spark.createDataFrame(
        rows, "id long, apt_name string, build_year string, deal_date string, floor string, district_code string"))
    return root


def test_sales_refresh_replaces_months_and_a_second_run_changes_nothing(spark):
    districts = spark.createDataFrame([("A", "1168000000")], "district string, code string")
    root = _stored_sales(spark, [(1, "old", "1990", "202603", "1", "11680"), (2, "kept", "1990", "202603", "1", "99999")])
    seen = []
    for _ in range(2):
        load = refresh_sales(spark, districts, _service, root, new_run_dir(spark, "t-refresh"), sleep=lambda s: None)
        rows = load.table.collect()
        assert len({r.id for r in rows}) == len(rows)
        assert load.unreplaced_units.count() == 0
        seen.append(sorted((r.apt_name, r.deal_date) for r in rows))
    assert seen[0] == seen[1]
    names = [n for n, _ in seen[0]]
    assert names.count("full") == 301 and "kept" in names and "old" not in names


def _service_that_fails_again():
    def send(row, attempt, timeout):
        if row["num_of_rows"] > 300:
            return 500, "no"
        return _service()(row, attempt, timeout)
    return send


def test_a_failed_second_request_takes_the_place_of_the_first(spark):
    districts = spark.createDataFrame([("A", "1168000000")], "district string, code string")
    root = _stored_sales(spark, [(1, "old", "1990", "202603", "1", "11680")])
    load = refresh_sales(spark, districts, _service_that_fails_again, root, new_run_dir(spark, "t-refresh"), sleep=lambda s: None)
    assert [(r.lawd_cd, r.deal_ymd) for r in load.unreplaced_units.collect()] == [("11680", "202603")]
    assert [r.apt_name for r in load.table.where("deal_date = '202603'").collect()] == ["old"]


def _service_that_stops(calls, stop_after):
    def factory():
        def send(row, attempt, timeout):
            calls.add(1)
            if stop_after and row["dest_code"] == "2":
                raise RuntimeError("stopped half-way")
            return 200, _flow_body("202601", 1)
        return send
    return factory


def test_a_stopped_fetch_keeps_its_portions_and_goes_on_with_the_rest(spark):
    requests = spark.createDataFrame([("1", str(k), "202601", "202603") for k in range(12)],
                                     "origin_code string, dest_code string, from_ym string, to_ym string")
    landing = f"{new_run_dir(spark, 't-fetch')}/answers"

    def fetch(calls, stop):
        return send_requests(requests, FLOW_ANSWER_COLUMNS, _service_that_stops(calls, stop), FLOW_RETRY, landing, 1,
                             lambda s: None, portion=2)

    with pytest.raises(Exception, match="stopped half-way"):
        fetch(spark.sparkContext.accumulator(0), True)
    left = open_requests(requests, FLOW_ANSWER_COLUMNS, landing).count()
    calls = spark.sparkContext.accumulator(0)
    assert fetch(calls, False).count() == 12 and calls.value == left < 12
    assert fetch(calls, False).count() == 12 and calls.value == left


def test_flow_refresh_adds_new_keys_and_lists_what_was_not_answered(spark):
    districts = spark.createDataFrame([("A", "1168000000"), ("B", "1111000000")], "district string, code string")
    root = new_run_dir(spark, "t-store")

    def service():
        def send(row, attempt, timeout):
            if row["origin_code"] == row["dest_code"]:
                raise FetchTimeout("made up")
            return 200, _flow_body(row["from_ym"], 5)
        return send

    for added in (2, 0):
        run = refresh_flows(spark, districts, service, root, new_run_dir(spark, "t-refresh"), sleep=lambda s: None)
        assert run.table.count() == 2 and run.unanswered.count() == 4
        assert sum(r.rows_added for r in run.added_per_month.collect()) == added


def test_flow_loads_read_only_the_months_at_hand(spark):
    root = new_run_dir(spark, "t-store")
    fill_store(root, flows=spark.createDataFrame([(m, "P", "P", "A", "C", 1, 1, 0) for m in (202601, 202602)], FLOW_SCHEMA))
    rows = spark.createDataFrame([(202602, "P", "P", "A", "B", 1, 1, 0)], FLOW_SCHEMA)
    plan = same_months(stored_table(spark, root, "flows"), rows, "date")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan and "= 202602)" in plan


def test_later_sale_answers_are_loaded_and_complete_what_was_open(spark):
    base = spark.createDataFrame([], "id long, apt_name string, build_year string, deal_date string, "
                                     "floor string, district_code string")
    run = new_run_dir(spark, "t-sales")

    def answer(i, month, names, total=None):
        return (i, "11680", month, 1, 300, datetime(2026, 1, i), 200, 1, _sales_body("11680", month, names, total))

    first = ingest.load_sales(spark, spark.createDataFrame(
        [answer(1, "202601", ["a"]), answer(2, "202602", ["b"], total=2)], SALE), base, run)
    assert [r.deal_ymd for r in first.unreplaced_units.collect()] == ["202602"]
    second = ingest.load_sales(spark, spark.createDataFrame([answer(3, "202602", ["b", "c"])], SALE), base, run)
    assert second.unreplaced_units.count() == 0
    assert sorted(r.apt_name for r in second.table.collect()) == ["a", "b", "c"]


def test_new_flow_answers_are_added_on_a_used_run_folder(spark):
    run = new_run_dir(spark, "t-flow")
    counts = []
    for i, month in enumerate(["202601", "202602", "202602"]):
        answers = spark.createDataFrame(
            [(min(i, 1), "1", "2", month, month, datetime(2026, 3, 1), 200, 1, _flow_body(month, 2))], FLOW)
        counts.append(ingest.load_flows(spark, answers, [], run).table.count())
    assert counts == [1, 2, 2]


LONG = 100_000


@pytest.mark.parametrize(("before", "inside", "after", "status"), [
    (" " * LONG, "", "", "ok"), ("", f"<x a='{'y' * LONG}'/>", "", "ok"), ("", "<!-- </response> -->", "", "ok"),
    ("", "<x><![CDATA[</response>]]></x>", "", "ok"), ("<?xml version='1.0'?>\n<!DOCTYPE response>", "", " " * LONG, "ok"),
    ("", "", "<!--" * LONG, "malformed"), ("", "", "<![CDATA[x]]>" * 2 + "x", "malformed"), ("", "<!-- </response>", "", "malformed"),
    ("x", "", "", "malformed"), ("", "\U0001F600a" * LONG, "", "ok")], ids=range(10))
def test_long_texts_comments_and_sections_do_not_change_the_status(spark, before, inside, after, status):
    now = datetime(2026, 3, 1)
    body = before + _sales_body("1", "202601", ["a"]).replace("<body>", f"{inside}<body>") + after
    sale = spark.createDataFrame([(1, "1", "202601", 1, 300, now, 200, 1, body)], SALE)
    assert parse_trade_answers(sale).first().status == status


def test_sales_period_reaches_the_scan(spark):
    trades = spark.read.parquet(f"{tables('sf0.001')}/apt_trades.parquet")
    plan = sales_in_period(trades).select(F.count("*"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(deal_date,202301)" in plan and "LessThanOrEqual(deal_date,202512)" in plan

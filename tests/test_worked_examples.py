"""Queries over small tables whose results are worked out by hand. All rows and answers are made up."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from areaflow import jobs
from areaflow.plans import answers, movement, sales, trends
from tests import brute
from tests.conftest import tables
from tests.helpers import assert_same_rows

ANSWER = ("response_id long, origin_code string, dest_code string, from_ym string, to_ym string, "
          "fetched_at timestamp, http_status int, attempt int, body string")
FLOW = ("date int, from_province string, to_province string, from_district string, to_district string, "
        "total_people int, male int, female int")


def _item(month, to, people):
    return (f"<item><statsYm>{month}</statsYm><mvinCtpvNm>P</mvinCtpvNm><mvinSggNm>A</mvinSggNm><mvtCtpvNm>P</mvtCtpvNm>"
            f"<mvtSggNm>{to}</mvtSggNm><totNmprCnt>{people}</totNmprCnt><maleNmprCnt>1</maleNmprCnt>"
            "<femlNmprCnt>1</femlNmprCnt></item>")


def _answer(i, dest, status, items=None):
    body = None if items is None else f"<response><body><items>{''.join(items)}</items><totalCount>9</totalCount></body></response>"
    return (i, "1", dest, "202601", "202603", datetime(2026, 4, i), status, 1, body)


@pytest.fixture(scope="module")
def flow_answers(spark):
    return spark.createDataFrame([
        _answer(1, "2", 200, [_item(202601, "B", 5), _item(202602, "B", 6)]),
        _answer(2, "2", 200, [_item(202601, "B", 7)]),
        _answer(3, "3", None), _answer(4, "3", 503)], ANSWER)


@pytest.fixture(scope="module")
def flows(spark):
    return spark.createDataFrame([
        (202405, "P", "P", "A", "B", 10, 5, 5), (202505, "P", "P", "A", "B", 20, 5, 5),
        (202506, "P", "Q", "A", "C", 5, 5, 5), (202506, "P", "P", "A", "A", 99, 5, 5)], FLOW)


def test_requests_without_an_answer(flow_answers):
    rows = answers.flow_missing_requests(flow_answers).collect()
    assert [(r.dest_code, r.attempts, r.last_status) for r in rows] == [("3", 2, "http_error")]


def test_keys_delivered_twice(flow_answers):
    rows = answers.flow_item_key_conflicts(flow_answers).collect()
    assert [(r.date, r.to_district, r.items, r.versions) for r in rows] == [(202601, "B", 2, 2)]


def test_changes_that_a_load_would_make(spark, flow_answers):
    for total, outcome in ((5, "same"), (4, "ignored_change")):
        stored = spark.createDataFrame([(202601, "P", "P", "A", "B", total, 1, 1)], FLOW)
        got = {r.date: (r.outcome, r.new_total) for r in answers.flow_load_changes(flow_answers, stored).collect()}
        assert got == {202601: (outcome, 5), 202602: ("added", 6)}


def test_series_per_district(flows):
    got = {r.district: [tuple(p) for p in r.series] for r in movement.district_series(flows).collect()}
    assert got == {"A": [(2024, 10, 0, 10), (2025, 25, 0, 25)], "B": [(2024, 0, 10, 10), (2025, 0, 20, 20)],
                   "C": [(2025, 0, 5, 5)]}


def test_drivers_of_a_change(flows):
    got = {tuple(r) for r in movement.movement_change_drivers(flows).collect()}
    assert got == {("A", "out", 2025, "P", "B", 20, 10, 10, 10 / 15, 1), ("A", "out", 2025, "Q", "C", 5, 0, 5, 5 / 15, 2),
                   ("B", "in", 2025, "P", "A", 20, 10, 10, 1.0, 1), ("C", "in", 2025, "P", "A", 5, 0, 5, 1.0, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drivers_add_up_to_the_change_of_the_totals(spark, folder):
    totals = {(r.district, r.year): r for r in jobs.yearly_turnover_all_districts(spark, tables(folder)).collect()}
    summed = jobs.movement_change_drivers(spark, tables(folder)).groupBy("district", "direction", "year").agg(
        F.sum("change").alias("change")).collect()
    assert summed
    for r in summed:
        name = "total_outflow" if r.direction == "out" else "total_inflow"
        now, before = (getattr(totals.get((r.district, y)), name, 0) for y in (r.year, r.year - 1))
        assert r.change == now - before


def test_complexes_are_counted_without_outer_white_space(spark):
    trades = spark.createDataFrame(
        [(1, " X ", "202401", "1"), (2, "X", "202402", "1"), (3, "Y", "202402", "1"), (4, None, "202402", "1")],
        "id long, apt_name string, deal_date string, district_code string")
    assert [tuple(r) for r in sales.distinct_complexes_approx(trades).collect()] == [("1", 2024, 3, 2)]


def test_trends_compare_equal_calendar_months(spark):
    rows = [("rising", "m", y * 100 + m, float(y + 50 * m)) for y in (2023, 2024, 2025) for m in range(1, 13)]
    rows += [("short", "m", y * 100 + 1, float(y)) for y in (2023, 2024, 2025)]
    rows += [("flat", "m", y * 100 + m, 1.0) for y in (2023, 2024, 2025) for m in (1, 2)]
    frame = spark.createDataFrame(rows, "district string, measure string, month int, value double")
    got = {r.district: (r.score, round(r.z, 6), r.trend) for r in trends.seasonal_trends(frame, 2023, 2025).collect()}
    assert got == {"rising": (36, round(35 / math.sqrt(44), 6), 1), "short": (3, round(2 / math.sqrt(66 / 18), 6), 0),
                   "flat": (0, 0.0, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_index_follows_complexes_sold_in_both_years(spark, folder):
    both = pd.concat([pd.read_parquet(f"{tables(folder)}/{t}.parquet") for t in ("trade_archive", "trade_responses")])
    prices = defaultdict(list)
    for code, name, deal_date, price in brute.chosen_trade_prices(both, with_name=True):
        if code is not None and name is not None and price > 0:
            prices[(code, int(deal_date[:4]), name)].append(price)
    medians = {k: statistics.median(v) for k, v in prices.items()}
    expected, index = [], {}
    for code, year in sorted({k[:2] for k in medians}):
        logs = [math.log(v / medians[(code, year - 1, name)]) for (c, y, name), v in medians.items()
                if (c, y) == (code, year) and (code, year - 1, name) in medians]
        link = math.exp(sum(logs) / len(logs)) if logs else None
        before = index.get((code, year - 1))
        first = not any(c == code for c, _ in index)
        index[(code, year)] = 100.0 if first else before * link if before and link else None
        expected.append((code, year, len(logs), link, index[(code, year)]))
    assert_same_rows(jobs.district_price_index(spark, tables(folder)).collect(), expected, f"price index@{folder}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_report_counts_what_the_single_checks_list(spark, folder):
    d = tables(folder)
    got = {r.check_name: (r.checked, r.failed) for r in jobs.data_quality_report(spark, d).collect()}
    single = {"flow_answers": (jobs.flow_response_audit, "status <> 'ok'"), "flow_items": (jobs.flow_rows_conform, "reason is not null"),
              "sale_items": (jobs.trade_rows_conform, "reason is not null"),
              "unit_subtotals": (jobs.unit_report_subtotal_check, "not matches")}
    assert len(got) == 7
    for name, (job, fails) in single.items():
        assert got[name] == tuple(job(spark, d).agg(F.count("*"), F.count_if(F.expr(fails))).first())
    assert got["flow_gender"][1] == jobs.flow_gender_mismatch(spark, d).count()
    assert got["sale_districts"][1] == (jobs.trade_orphan_codes(spark, d).agg(F.sum("sales")).first()[0] or 0)
    assert got["sale_months"] == tuple(
        jobs.trade_month_completeness(spark, d).agg(F.sum("requested"), F.sum("missing")).first())

"""Load jobs: insert-if-absent, resume, idempotent sale replacement, dimension and units."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest

from areaflow.plans import ingest
from areaflow.session import new_run_dir
from areaflow.sources.tables import read_table, table_path
from tests import brute
from tests.conftest import tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def _flow_expected(folder):
    return brute.flow_ingest(pd.read_parquet(f"{folder}/population_flow.parquet"),
                             pd.read_parquet(f"{folder}/move_responses.parquet"))


def test_flow_load_matches_brute_force(spark, folder):
    run = new_run_dir(spark, "t-flow")
    result = ingest.load_flows(spark, read_table(spark, folder, "move_responses"),
                               [table_path(folder, "population_flow")], run)
    assert result.finished
    assert_same_rows(result.table.collect(), _flow_expected(folder), "flow_ingest")
    stored = read_table(spark, folder, "population_flow").count()
    assert result.added_per_month.agg({"rows_added": "sum"}).first()[0] == result.table.count() - stored


def test_flow_load_resumes_and_reruns_add_nothing(spark, folder):
    run = new_run_dir(spark, "t-flow")
    answers = read_table(spark, folder, "move_responses")
    base = [table_path(folder, "population_flow")]
    partial = ingest.load_flows(spark, answers, base, run, max_portions=1)
    assert not partial.finished
    again = ingest.load_flows(spark, answers, base, run, max_portions=1)
    final = ingest.load_flows(spark, answers, base, run)
    assert final.finished
    assert_same_rows(final.table.collect(), _flow_expected(folder), "resumed")
    rerun = ingest.load_flows(spark, answers, base, run)
    assert rerun.table.count() == final.table.count()
    assert again.table.count() <= final.table.count()


def _trade_expected(folder):
    return brute.trade_ingest(pd.read_parquet(f"{folder}/apt_trades.parquet"),
                              pd.read_parquet(f"{folder}/trade_responses.parquet"))


def test_sales_load_and_rerun(spark, folder):
    run = new_run_dir(spark, "t-sales")
    answers = read_table(spark, folder, "trade_responses")
    base = read_table(spark, folder, "apt_trades")
    expected = _trade_expected(folder)
    raw = pd.read_parquet(f"{folder}/trade_responses.parquet")
    complete_units = {(r.lawd_cd, r.deal_ymd) for r in raw.itertuples()
                      if (lambda st: st[0] == "ok" and st[2] >= st[1])(brute.trade_status(r))}
    expected_unreplaced = {(r.lawd_cd, r.deal_ymd) for r in raw.itertuples()} - complete_units
    for _ in range(2):
        load = ingest.load_sales(spark, answers, base, run)
        rows = load.table.collect()
        assert_same_rows([r[1:] for r in rows], expected, "trade_ingest")
        ids = [r.id for r in rows]
        assert len(set(ids)) == len(ids)
        unreplaced = [(r.lawd_cd, r.deal_ymd) for r in load.unreplaced_units.collect()]
        assert len(unreplaced) == len(set(unreplaced)) and set(unreplaced) == expected_unreplaced


def test_identical_sales_both_stay(spark):
    # Made-up answer with two identical sales in one district-month.
    item = ("<item><aptNm>Same</aptNm><buildYear>2000</buildYear><dealYear>2025</dealYear>"
            "<dealMonth>3</dealMonth><floor>4</floor><sggCd>11680</sggCd></item>")
    body = f"<response><body><items>{item}{item}</items><totalCount>2</totalCount></body></response>"
    answers = spark.createDataFrame(
        [(7, "11680", "202503", 1, 300, datetime(2026, 1, 1), 200, 1, body)],
        "response_id bigint, lawd_cd string, deal_ymd string, page_no int, num_of_rows int, "
        "fetched_at timestamp, http_status int, attempt int, body string")
    base = spark.createDataFrame(
        [(1, "Old", "1990", "202503", "1", "11680"), (2, "Keep", "1990", "202503", "1", "11710"),
         (3, "Keep", "1990", "202503", "1", "11710")],
        "id bigint, apt_name string, build_year string, deal_date string, floor string, district_code string")
    run = new_run_dir(spark, "t-sales")
    for _ in range(2):
        rows = ingest.load_sales(spark, answers, base, run).table.collect()
        names = sorted(r.apt_name for r in rows)
        assert names == ["Keep", "Keep", "Same", "Same"]
        assert len({r.id for r in rows}) == 4 and min(r.id for r in rows if r.apt_name == "Same") > 3


def test_district_load_keeps_values_and_is_idempotent(spark, folder):
    run = new_run_dir(spark, "t-dim")
    districts = read_table(spark, folder, "district_codes")
    once = ingest.load_districts(spark, districts, run).collect()
    twice = ingest.load_districts(spark, districts, run).collect()
    raw = pd.read_parquet(f"{folder}/district_codes.parquet").dropna()
    expected = {(r.code, r.district) for r in raw.itertuples()}
    assert sorted(once) == sorted(twice)
    assert {(r.code, r.district) for r in once} == expected and len(once) == len(expected)


def test_district_load_requires_columns(spark):
    bad = spark.createDataFrame([("x",)], "District string")
    with pytest.raises(ValueError):
        ingest.load_districts(spark, bad, new_run_dir(spark, "t-dim"))


def test_unit_load_first_report_wins_and_is_idempotent(spark, folder):
    run = new_run_dir(spark, "t-units")
    lines = read_table(spark, folder, "unit_report_lines")
    first = ingest.load_monthly_units(spark, lines, run).collect()
    second = ingest.load_monthly_units(spark, lines, run).collect()
    assert sorted(first, key=repr) == sorted(second, key=repr)
    expected = brute.monthly_units(pd.read_parquet(f"{folder}/unit_report_lines.parquet"))
    assert_same_rows(first, expected, "unit_report_ingest")

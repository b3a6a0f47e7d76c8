"""The monthly run brings all stored tables up to date, and running it again over them changes nothing."""

from __future__ import annotations

from datetime import datetime

import pytest

from areaflow import jobs
from areaflow.plans.comparison import transactions_vs_turnover
from areaflow.plans.refresh import monthly_refresh
from areaflow.plans.store import STORED_TABLES, fill_store, stored_table
from areaflow.session import new_run_dir
from areaflow.sources.tables import read_table
from tests.conftest import tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_run_changes_nothing(spark, folder):
    d = tables(folder)
    delivered = [read_table(spark, d, t) for t in ("move_responses", "trade_responses", "district_codes", "unit_report_lines")]
    root = new_run_dir(spark, "t-store")
    results, contents = [], []
    for _ in range(2):
        fill_store(root, read_table(spark, d, "population_flow"), read_table(spark, d, "apt_trades"))
        results.append(monthly_refresh(spark, *delivered, root, new_run_dir(spark, "t-month")).collect())
        contents.append({name: stored_table(spark, root, name).drop("id").collect() for name in STORED_TABLES})
    assert_same_rows(results[1], results[0], f"comparison@{folder}")
    for name in STORED_TABLES:
        assert contents[0][name]
        assert_same_rows(contents[1][name], contents[0][name], f"{name}@{folder}")
    loaded = transactions_vs_turnover(jobs.flow_ingest(spark, d), jobs.trade_ingest(spark, d), jobs.district_code_ingest(spark, d))
    assert_same_rows(results[0], loaded.collect(), f"single loads@{folder}")


def _made_up_deliveries(spark, month):
    """One made-up flow answer and one made-up sale answer, and nothing else."""
    now = datetime(2026, 7, 1)
    flow = ("<response><body><items><item><statsYm>{0}</statsYm><mvinCtpvNm>P</mvinCtpvNm><mvinSggNm>A</mvinSggNm>"
            "<mvtCtpvNm>P</mvtCtpvNm><mvtSggNm>B</mvtSggNm><totNmprCnt>3</totNmprCnt></item></items></body></response>")
    sale = ("<response><body><items><item><aptNm>new</aptNm><dealYear>2026</dealYear><dealMonth>{0}</dealMonth>"
            "<sggCd>11680</sggCd></item></items></body></response>")
    return (spark.createDataFrame([(1, "1", "2", month, month, now, 200, 1, flow.format(month))],
                                  "response_id long, origin_code string, dest_code string, from_ym string, to_ym string, "
                                  "fetched_at timestamp, http_status int, attempt int, body string"),
            spark.createDataFrame([(1, "11680", month, 1, 300, now, 200, 1, sale.format(month[4:]))],
                                  "response_id long, lawd_cd string, deal_ymd string, page_no int, num_of_rows int, "
                                  "fetched_at timestamp, http_status int, attempt int, body string"),
            spark.createDataFrame([("A", "1168000000")], "district string, code string"),
            spark.createDataFrame([], "file_name string, line_no int, line string"))


def _files(spark, root, name):
    """Data files of a stored table by month."""
    found = {}
    for row in spark.read.parquet(f"{root}/{name}").selectExpr("_metadata.file_path as path").distinct().collect():
        found.setdefault(row.path.split("/")[-2].split("=")[1], set()).add(row.path)
    return found


def test_other_months_keep_their_files_and_names_show_the_loaded_rows(spark):
    from areaflow.plans.catalog import create_tables_if_absent, refresh_tables

    root = new_run_dir(spark, "t-store")
    create_tables_if_absent(spark, root, "areaflow_months")
    flows = [(m, "P", "P", "A", "C", 1, 1, 0) for m in (202604, 202605, 202606)]
    sales = [(k, "old", "2000", m, "1", "11680") for k, m in enumerate(("202604", "202605", "202606"))]
    fill_store(root, spark.createDataFrame(flows, STORED_TABLES["flows"][0]),
               spark.createDataFrame(sales, "id long, apt_name string, build_year string, deal_date string, floor string, "
                                            "district_code string"))
    before = {name: _files(spark, root, name) for name in ("flows", "sales")}
    monthly_refresh(spark, *_made_up_deliveries(spark, "202606"), root, new_run_dir(spark, "t-month"))
    for name, files in before.items():
        after = _files(spark, root, name)
        assert {m: f for m, f in after.items() if m != "202606"} == {m: f for m, f in files.items() if m != "202606"}
        assert after["202606"] != files["202606"]
    refresh_tables(spark, "areaflow_months")
    assert spark.table("areaflow_months.flows").count() == 4
    assert {r.apt_name for r in spark.sql("select apt_name from areaflow_months.sales where deal_ymd = '202606'").collect()} == {"new"}

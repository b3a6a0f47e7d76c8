"""XML answer parsing, audits and conformance against a plain-Python parser."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest

from areaflow import jobs
from areaflow.plans import answers
from tests import brute
from tests.conftest import tables
from tests.helpers import assert_same_rows

FLOW_COLS = ["response_id", "item_no", "date", "from_province", "to_province", "from_district", "to_district",
             "total_people", "male", "female"]
TRADE_COLS = ["response_id", "item_no", "apt_name", "build_year", "deal_amount", "deal_year", "deal_month",
              "floor", "district_code"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_flow_audit(spark, folder):
    mr = pd.read_parquet(f"{folder}/move_responses.parquet")
    assert_same_rows(jobs.flow_response_audit(spark, folder).collect(), brute.flow_audit(mr))


def test_flow_items_and_conform(spark, folder):
    mr = pd.read_parquet(f"{folder}/move_responses.parquet")
    items = brute.flow_items(mr)
    assert_same_rows(jobs.move_item_extract(spark, folder).collect(),
                     [tuple(d[c] for c in FLOW_COLS) for d in items])
    assert_same_rows(jobs.flow_rows_conform(spark, folder).collect(), [brute.flow_conform(d) for d in items])


def test_trade_audit_items_and_conform(spark, folder):
    tr = pd.read_parquet(f"{folder}/trade_responses.parquet")
    assert_same_rows(jobs.trade_count_audit(spark, folder).collect(), brute.trade_audit(tr))
    items = brute.trade_items(tr)
    assert_same_rows(jobs.trade_item_extract(spark, folder).collect(),
                     [tuple(d[c] for c in TRADE_COLS) for d in items])
    assert_same_rows(jobs.trade_rows_conform(spark, folder).collect(), [brute.trade_conform(d) for d in items])


# Made-up answers covering both roots, blank and padded values, and broken bodies.
ITEM = ("<item><statsYm> 202510 </statsYm><mvinCtpvNm>A도</mvinCtpvNm><mvinSggNm>가구</mvinSggNm>"
        "<mvtCtpvNm>A도</mvtCtpvNm><mvtSggNm>\t나구\n</mvtSggNm><totNmprCnt>1,200</totNmprCnt>"
        "<maleNmprCnt/><femlNmprCnt>   </femlNmprCnt></item>")
SAMPLE = [
    (1, 200, f"<?xml version='1.0'?><response><header/><body><items>{ITEM}{ITEM}</items>"
             "<totalCount> 2 </totalCount></body></response>"),
    (2, 200, f"<body><items>{ITEM}</items><totalCount>x</totalCount></body>"),
    (3, 200, "<body><items></items><totalCount>0</totalCount></body>"),
    (4, 200, "<response><header><resultCode>22</resultCode></header></response>"),
    (5, 200, "<response><body><items><item><statsYm>2025"),
    (6, 503, "<html><body><h1>503</h1></body></html>"),
    (7, None, None),
    (8, 200, "<html><body><items><item><statsYm>1</statsYm></item></items></body></html>"),
    (9, 200, None),
]


def _sample_answers(spark):
    rows = [(rid, "1100000000", "1200000000", "202510", "202512", datetime(2026, 1, 1, 0, 0, rid), status, 1, body)
            for rid, status, body in SAMPLE]
    schema = ("response_id bigint, origin_code string, dest_code string, from_ym string, to_ym string, "
              "fetched_at timestamp, http_status int, attempt int, body string")
    return spark.createDataFrame(rows, schema)


def test_flow_audit_edge_cases(spark):
    got = {r.response_id: (r.status, r.items, r.declared)
           for r in answers.flow_response_audit(_sample_answers(spark)).collect()}
    assert got == {1: ("ok", 2, 2), 2: ("ok", 1, None), 3: ("ok", 0, 0), 4: ("error_envelope", None, None),
                   5: ("malformed", None, None), 6: ("http_error", None, None), 7: ("no_answer", None, None),
                   8: ("error_envelope", None, None), 9: ("malformed", None, None)}


def test_flow_items_clean_values(spark):
    rows = answers.flow_rows_conform(_sample_answers(spark)).orderBy("response_id", "item_no").collect()
    assert [(r.response_id, r.item_no) for r in rows] == [(1, 1), (1, 2), (2, 1)]
    first = rows[0]
    assert first.date == 202510 and first.to_district == "나구"
    assert first.total_people is None and first.male is None and first.female is None
    assert first.reason == "bad_number"
    extracted = answers.move_item_extract(_sample_answers(spark)).orderBy("response_id", "item_no").first()
    assert extracted.total_people == "1,200" and extracted.male is None and extracted.female is None


def test_flow_rows_conform_reasons(spark):
    items = spark.createDataFrame(
        [(1, 1, "202501", "P", "P", "a", "b", "5", "2", "3"),
         (1, 2, None, "P", "P", "a", "b", "5", "2", "3"),
         (1, 3, "202501", "P", "P", "a" * 51, "b", "x", "2", "3"),
         (1, 4, "202501", "P", "P", "a", "b", "99999999999", "2", "3"),
         (1, 5, "202501", "P", "P", "a", "b", "-7", None, "03")],
        "response_id bigint, item_no int, date string, from_province string, to_province string, "
        "from_district string, to_district string, total_people string, male string, female string")
    from areaflow.operators.conform import conform_flow_items
    got = {r.item_no: (r.reason, r.total_people, r.female)
           for r in conform_flow_items(items, ["response_id", "item_no"]).collect()}
    assert got == {1: (None, 5, 3), 2: ("null_key", 5, 3), 3: ("long_name", None, 3),
                   4: ("bad_number", None, 3), 5: (None, -7, 3)}


def test_trade_conform_months(spark):
    from areaflow.operators.conform import conform_trade_items
    items = spark.createDataFrame(
        [(1, 1, "x", "1999", "2023", "1", "3", "11680"),
         (1, 2, "x", "1999", "2024", "12", "3", "11680"),
         (1, 3, "x", "1999", "2024", "13", "3", "11680"),
         (1, 4, "x", "1999", "24", "1", "3", "11680"),
         (1, 5, "x" * 51, "1999", "2024", "1", "3", "11680"),
         (1, 6, "x", "1999", None, "1", "3", "11680")],
        "response_id bigint, item_no int, apt_name string, build_year string, deal_year string, "
        "deal_month string, floor string, district_code string")
    got = {r.item_no: (r.deal_date, r.reason) for r in conform_trade_items(items, ["response_id", "item_no"]).collect()}
    assert got == {1: ("202301", None), 2: ("202412", None), 3: (None, "bad_month"), 4: (None, "bad_month"),
                   5: ("202401", "long_value"), 6: (None, "bad_month")}


def test_trade_refetch_and_completeness(spark):
    def body(n_items, total):
        items = "".join(f"<item><aptNm>a{i}</aptNm><dealYear>2025</dealYear><dealMonth>1</dealMonth>"
                        f"<dealAmount> 1,00{i}</dealAmount><sggCd>11680</sggCd></item>" for i in range(n_items))
        count = "" if total is None else f"<totalCount>{total}</totalCount>"
        return f"<response><body><items>{items}</items>{count}</body></response>"
    rows = [(1, "11680", "202501", 1, 3, datetime(2026, 1, 1), 200, 1, body(3, 5)),
            (2, "11680", "202502", 1, 3, datetime(2026, 1, 1), 200, 1, body(3, 5)),
            (3, "11680", "202502", 1, 5, datetime(2026, 1, 2), 200, 1, body(5, 5)),
            (4, "11680", "202503", 1, 3, datetime(2026, 1, 1), 200, 1, body(2, None)),
            (5, "11680", "202504", 1, 3, datetime(2026, 1, 1), None, 1, None)]
    df = spark.createDataFrame(rows, "response_id bigint, lawd_cd string, deal_ymd string, page_no int, "
                                     "num_of_rows int, fetched_at timestamp, http_status int, attempt int, body string")
    plan = [(r.lawd_cd, r.deal_ymd, r.page_no, r.num_of_rows) for r in answers.trade_refetch_plan(df).collect()]
    assert plan == [("11680", "202501", 1, 5)]
    done = {r.deal_ymd: (r.requested, r.complete, r.all_complete)
            for r in answers.trade_month_completeness(df).collect()}
    assert done == {"202501": (1, 0, False), "202502": (1, 1, True), "202503": (1, 1, True),
                    "202504": (1, 0, False)}
    chosen = {(r.lawd_cd, r.deal_ymd): r.response_id for r in answers.chosen_trade_answers(df).collect()}
    assert chosen == {("11680", "202502"): 3, ("11680", "202503"): 4}


def test_reversed_direction_swaps_origin_and_destination(spark):
    d = tables("sf0.01")
    raw = jobs._moves_raw(spark, d)
    cols = ["response_id", "item_no", "date", "from_province", "to_province", "from_district", "to_district",
            "total_people"]
    default = answers.move_item_extract(raw).select(*cols).collect()
    reversed_ = answers.move_item_extract(raw, origin_is_mvin=False).select(
        "response_id", "item_no", "date", "to_province", "from_province", "to_district", "from_district",
        "total_people").collect()
    assert default and [tuple(r) for r in sorted(default)] == [tuple(r) for r in sorted(reversed_)]

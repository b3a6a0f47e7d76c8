"""Raw file readers: exact round trips of the stored tables through files written by the test."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from areaflow.sources.files import read_district_csv, read_report_lines, read_xml_items
from areaflow.sources.xml_answers import FLOW_TAGS
from tests.conftest import tables
from tests.helpers import assert_same_rows


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("ending", ["\r\n", "\n"])
def test_district_csv_round_trip(spark, ending):
    rows = pd.read_parquet(f"{tables('sf0.01')}/district_codes.parquet")
    rows = rows.dropna(subset=["district", "code"])
    folder = _folder()
    text = ending.join(["District,Code"] + [f"{r.district},{r.code}" for r in rows.itertuples()])
    with open(os.path.join(folder, "districts.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    got = read_district_csv(spark, folder).collect()
    assert_same_rows(got, [(r.district, r.code) for r in rows.itertuples()])


def test_district_csv_requires_both_columns(spark):
    folder = _folder()
    with open(os.path.join(folder, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("Name,Code\nA,1\n")
    with pytest.raises(ValueError):
        read_district_csv(spark, folder)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_report_lines_round_trip(spark, folder_name):
    lines = pd.read_parquet(f"{tables(folder_name)}/unit_report_lines.parquet")
    lines = lines.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    folder = _folder()
    names = {}
    for i, (name, part) in enumerate(lines.groupby("file_name")):
        local = f"report{i}.csv"
        names[local] = name
        with open(os.path.join(folder, local), "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(part["line"]) + "\n")
    got = [(names[r.file_name], r.line_no, r.line) for r in read_report_lines(spark, folder).collect()]
    assert_same_rows(got, [(r.file_name, r.line_no, r.line) for r in lines.itertuples()])


def test_xml_items_from_files(spark):
    folder = _folder()
    # Made-up flow answer for the test: two items, one with absent tags and one with an empty tag.
    body = ("<response><body><items>"
            "<item><statsYm>202301</statsYm><mvinSggNm>A</mvinSggNm><totNmprCnt>3</totNmprCnt></item>"
            "<item><statsYm>202302</statsYm><mvinSggNm></mvinSggNm><other>x</other></item>"
            "</items><totalCount>2</totalCount></body></response>")
    with open(os.path.join(folder, "answer.xml"), "w", encoding="utf-8") as f:
        f.write(body)
    got = read_xml_items(spark, folder, FLOW_TAGS).select("date", "from_district", "total_people").collect()
    assert sorted((r.date, r.from_district, r.total_people) for r in got) == [
        ("202301", "A", "3"), ("202302", None, None)]


def test_xml_files_give_the_items_of_landed_answers(spark):
    from pyspark.sql import functions as F

    from areaflow import jobs
    from areaflow.sources.xml_answers import FLOW_ITEM_COLUMNS

    d = tables("sf0.01")
    audit = jobs.flow_response_audit(spark, d).filter(F.col("status") == "ok").select("response_id")
    answers = pd.read_parquet(f"{d}/move_responses.parquet")
    ok = set(r.response_id for r in audit.collect())
    folder = _folder()
    for r in answers[answers.response_id.isin(ok)].itertuples():
        with open(os.path.join(folder, f"answer{r.response_id}.xml"), "w", encoding="utf-8") as f:
            f.write(r.body)
    from_files = read_xml_items(spark, folder, FLOW_TAGS).select(*FLOW_ITEM_COLUMNS).collect()
    landed = (jobs.move_item_extract(spark, d).join(audit, "response_id", "left_semi")
              .select(*FLOW_ITEM_COLUMNS).collect())
    assert len(landed) > 0
    assert_same_rows(from_files, landed, "xml files against landed answers")

"""Monthly units reports: CSV reshaping, subtotal checks and comparisons."""

from __future__ import annotations

import pandas as pd
import pytest

from areaflow import jobs
from tests import brute
from tests.conftest import tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_unpivot_matches_csv_module(spark, folder):
    lines = pd.read_parquet(f"{folder}/unit_report_lines.parquet")
    assert_same_rows(jobs.unit_report_unpivot(spark, folder).collect(), brute.unit_unpivot(lines))


def test_subtotal_check(spark, folder):
    lines = pd.read_parquet(f"{folder}/unit_report_lines.parquet")
    unpivot = brute.unit_unpivot(lines)
    subtotal = {}
    headers = {}
    for f, n, fields in brute.csv_rows(lines):
        if n == 1:
            headers[f] = fields
        elif fields[1].strip() == "소계" and f not in {k[0] for k in subtotal}:
            for i, label in enumerate(headers[f][2:], start=2):
                y, m = label.split(".")
                cell = fields[i].strip() if i < len(fields) else None
                subtotal[(f, int(y) * 100 + int(m))] = brute.plain_int(cell) if cell else None
    expected = []
    for f, h in headers.items():
        for label in h[2:]:
            y, m = label.split(".")
            month = int(y) * 100 + int(m)
            vals = [u for (ff, _, _, mm, _, u) in unpivot if ff == f and mm == month]
            known = [v for v in vals if v is not None]
            s = sum(known) if known else None
            sub = subtotal.get((f, month))
            expected.append((f, month, sub, s, len(vals) - len(known), sub is not None and sub == s))
    assert_same_rows(jobs.unit_report_subtotal_check(spark, folder).collect(), expected)


def test_top_unit_districts(spark, folder):
    units = brute.monthly_units(pd.read_parquet(f"{folder}/unit_report_lines.parquet"))
    totals = {}
    for month, district, u in units:
        if 202301 <= month <= 202512:
            cur = totals.get(district, None)
            totals[district] = cur if u is None else (u if cur is None else cur + u)
    ranked = sorted(totals.items(), key=lambda kv: (kv[1] is not None, -(kv[1] or 0), kv[0]))[:5]
    got = [tuple(r) for r in jobs.top_unit_districts(spark, folder).collect()]
    assert got == ranked


def test_district_gaps_and_units_vs_trades(spark, folder):
    gaps = jobs.unit_report_district_gaps(spark, folder).collect()
    units = brute.monthly_units(pd.read_parquet(f"{folder}/unit_report_lines.parquet"))
    assert {r.district for r in gaps} == {d for _, d, _ in units}
    recon = jobs.monthly_units_vs_trades(spark, folder)
    rows = recon.collect()
    assert all(r.trades >= 0 for r in rows)
    assert all(r.difference == (None if r.units_sold is None else r.units_sold - r.trades) for r in rows)
    assert len({(r.month, r.district) for r in rows}) == len(rows)

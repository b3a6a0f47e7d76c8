"""Price statistics from the chosen sale answers against a plain-Python computation."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pandas as pd
import pytest

from areaflow import jobs
from tests import brute
from tests.conftest import tables
from tests.helpers import assert_same_rows


def _prices(folder):
    return brute.chosen_trade_prices(pd.read_parquet(f"{tables(folder)}/trade_responses.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_by_district_year(spark, folder):
    d = tables(folder)
    dim = pd.read_parquet(f"{d}/district_codes.parquet").dropna(subset=["code", "district"])
    dim = dim[["code", "district"]].drop_duplicates()
    groups = defaultdict(list)
    for code, deal_date, price in _prices(folder):
        names = [r.district for r in dim.itertuples() if code is not None and r.code[:5] == code] or [None]
        for name in names:
            groups[(name, int(deal_date[:4]))].append(price)
    expected = [(k[0], k[1], len(v), sum(v) / len(v), float(statistics.median(v))) for k, v in groups.items()]
    got = jobs.trade_price_by_district_year(spark, d).collect()
    assert_same_rows(got, expected, f"price by district and year@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_percentiles_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for code, deal_date, price in _prices(folder):
        groups[(code, deal_date)].append(price)
    got = {(r.district_code, r.deal_date): r for r in jobs.trade_price_percentiles_approx(spark, tables(folder)).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        row, n = got[key], len(values)
        assert row.sales == n
        for p, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (key, p, value)


def _pearson(pairs):
    if len(pairs) < 2:
        return None
    xs, ys = zip(*pairs)
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    return sxy / math.sqrt(sxx * syy) if sxx and syy else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_turnover_correlation(spark, folder):
    from areaflow.plans.movement import YEARLY_TURNOVER_ALL_DISTRICTS_SQL
    from tests.conftest import duck

    d = tables(folder)
    medians = {(r.district, r.deal_year): r.median_price
               for r in jobs.trade_price_by_district_year(spark, d).collect() if r.district is not None}
    turnover = {}
    for row in duck(d).execute(YEARLY_TURNOVER_ALL_DISTRICTS_SQL).fetchdf().itertuples():
        turnover[(row.district, int(row.year))] = float(row.turnover)
    pairs = [(k[1], medians[k], turnover[k]) for k in medians if k in turnover]
    by_year = defaultdict(list)
    for year, x, y in pairs:
        by_year[year].append((x, y))
    expected = [(y, len(v), _pearson(v)) for y, v in by_year.items()]
    expected.append((None, len(pairs), _pearson([(x, y) for _, x, y in pairs])))
    got = jobs.price_turnover_correlation(spark, d).collect()
    assert_same_rows(got, expected, f"price turnover correlation@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complex_price_change(spark, folder):
    answers = pd.read_parquet(f"{tables(folder)}/trade_responses.parquet")
    groups = defaultdict(list)
    for code, name, deal_date, price in brute.chosen_trade_prices(answers, with_name=True):
        if code is not None and name is not None:
            groups[(code, name, int(deal_date[:4]))].append(price)
    medians = {k: float(statistics.median(v)) for k, v in groups.items()}
    expected = []
    for (code, name, year), values in groups.items():
        prev = medians.get((code, name, year - 1))
        change = None if prev is None else medians[(code, name, year)] - prev
        direction = None if change is None else (change > 0) - (change < 0)
        expected.append((code, name, year, len(values), medians[(code, name, year)], prev, change, direction))
    got = jobs.complex_price_change(spark, tables(folder)).collect()
    assert got
    assert_same_rows(got, expected, f"complex price change@{folder}")

"""Invariants of the movement analyses, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areaflow import jobs
from tests.conftest import tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_move_counts_once_in_and_once_out(spark, folder):
    per_year = (jobs.yearly_turnover_all_districts(spark, tables(folder))
                .groupBy("year").agg(F.sum("total_inflow").alias("i"), F.sum("total_outflow").alias("o"),
                                     F.sum("turnover").alias("t")).collect())
    assert per_year
    for r in per_year:
        assert r.i == r.o and r.t == r.i + r.o


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_net_movement_sums_to_zero_each_year(spark, folder):
    sums = jobs.net_movement(spark, tables(folder)).groupBy("year").agg(F.sum("net").alias("n")).collect()
    assert sums and all(r.n == 0 for r in sums)


@pytest.mark.parametrize("name", ["yearly_turnover", "transactions_vs_turnover", "monthly_net_movement",
                                  "trade_price_by_district_year", "unit_report_unpivot", "flow_rows_conform"])
def test_results_do_not_depend_on_shuffle_partitions(spark, name):
    d = tables("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(getattr(jobs, name)(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], name)

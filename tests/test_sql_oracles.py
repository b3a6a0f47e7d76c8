"""Every analysis with a DuckDB statement returns the same rows (and order) as it."""

from __future__ import annotations

import pytest

from areaflow import jobs
from areaflow.plans import comparison, sales
from tests.conftest import tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_parts_equal_their_queries(spark, folder):
    from areaflow.session import new_run_dir
    from areaflow.sources.tables import read_table

    d = tables(folder)
    out = new_run_dir(spark, "t-report")
    comparison.movement_report(spark, read_table(spark, d, "population_flow"), read_table(spark, d, "apt_trades"),
                               read_table(spark, d, "district_codes"), out)
    for name in comparison.REPORT_PARTS:
        saved = spark.read.parquet(f"{out}/{name}").collect()
        assert_same_rows(saved, getattr(jobs, name)(spark, d).collect(), f"{name}@{folder}")

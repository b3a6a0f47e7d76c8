"""Shared intermediate results are cut from their lineage by a reliable checkpoint."""

from __future__ import annotations

from areaflow.operators.reuse import computed_once


def test_result_is_read_from_the_checkpoint(spark):
    df = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    once = computed_once(df)
    assert "LogicalRDD" in once._jdf.queryExecution().analyzed().toString()
    assert sorted(r.k for r in once.collect()) == list(range(7))

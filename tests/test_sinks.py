"""Database export selection and idempotent registration of the stored tables."""

from __future__ import annotations

import os
import tempfile

from areaflow.plans.catalog import STORED_TABLES, create_tables_if_absent
from areaflow.plans.ingest import FLOW_SCHEMA
from areaflow.sources.jdbc import FLOW_EXPORT_KEY, rows_to_export
from tests.helpers import assert_same_rows


def _flows(spark, rows):
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def test_export_skips_stored_keys_and_repeats(spark):
    flows = _flows(spark, [
        (202301, "P", "P", "A", "B", 10, 4, 6),
        (202301, "P", "P", "A", "B", 12, 5, 7),   # repeated key: the smaller counts win
        (202301, "P", "P", "B", "A", 3, 1, 2),
        (202302, "P", "Q", "A", "A", 5, None, None),
        (202302, "Q", "P", "A", "A", 8, 3, 5),
    ])
    stored = spark.createDataFrame([(202301, "P", "P", "B", "A")], list(FLOW_EXPORT_KEY))
    got = rows_to_export(flows, stored).collect()
    assert_same_rows(got, [
        (202301, "P", "P", "A", "B", 10, 4, 6),
        (202302, "P", "Q", "A", "A", 5, None, None),
        (202302, "Q", "P", "A", "A", 8, 3, 5),
    ])


def test_export_of_everything_stored_adds_nothing(spark):
    flows = _flows(spark, [(202301, "P", "P", "A", "B", 10, 4, 6)])
    stored = flows.select(*FLOW_EXPORT_KEY)
    assert rows_to_export(flows, stored).count() == 0


def test_tables_are_created_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = create_tables_if_absent(spark, root, database="areaflow_t")
    second = create_tables_if_absent(spark, root, database="areaflow_t")
    assert first == second == [f"areaflow_t.{n}" for n in STORED_TABLES]
    flows = spark.table("areaflow_t.flows")
    assert sorted(f.name for f in flows.schema.fields) == sorted(f.name for f in FLOW_SCHEMA.fields)
    spark.createDataFrame([(202301, "P", "P", "A", "B", 1, 1, 0)], FLOW_SCHEMA) \
        .select(*flows.columns).write.insertInto("areaflow_t.flows")
    assert spark.table("areaflow_t.flows").count() == 1
    assert os.path.isdir(os.path.join(root, "flows"))


def test_rows_for_export_match_a_load_into_an_empty_table(spark):
    import pandas as pd

    from areaflow.plans.export import flow_rows_of_answers
    from areaflow.sources.tables import read_table
    from tests import brute
    from tests.conftest import tables

    for folder in ("sf0.01", "odd"):
        d = tables(folder)
        empty = pd.DataFrame(columns=[f.name for f in FLOW_SCHEMA.fields])
        expected = brute.flow_ingest(empty, pd.read_parquet(f"{d}/move_responses.parquet"))
        got = flow_rows_of_answers(read_table(spark, d, "move_responses")).collect()
        assert_same_rows(got, expected, f"export rows@{folder}")

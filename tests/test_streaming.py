"""Streaming loads equal the batch loads whatever the batching and order of arrival."""

from __future__ import annotations

import os

import pandas as pd

from areaflow.plans import ingest
from areaflow.session import new_run_dir
from areaflow.sources.tables import read_table, table_path
from areaflow.streaming.answer_loads import stream_flow_answers, stream_trade_answers
from tests.conftest import tables
from tests.helpers import assert_same_rows


def _split(spark, folder, name, parts, seed):
    """Write the table as several files, newest answers first, to arrive in separate batches."""
    out = new_run_dir(spark, f"t-src-{name}")
    os.makedirs(out)
    pdf = pd.read_parquet(f"{folder}/{name}.parquet").sample(frac=1.0, random_state=seed)
    pdf = pdf.sort_values("fetched_at", ascending=False)
    for i in range(parts):
        pdf.iloc[i::parts].to_parquet(f"{out}/part-{i}.parquet", index=False)
        os.utime(f"{out}/part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    return out


def test_flow_stream_equals_batch_load(spark):
    folder = tables("sf0.01")
    src = _split(spark, folder, "move_responses", 4, 1)
    base = [table_path(folder, "population_flow")]
    run = new_run_dir(spark, "t-flow-stream")
    streamed = stream_flow_answers(spark, src, base, run, max_files_per_batch=1)
    batch = ingest.load_flows(spark, read_table(spark, folder, "move_responses"), base,
                              new_run_dir(spark, "t-flow")).table
    assert_same_rows(streamed.collect(), batch.collect(), "flow stream")
    again = stream_flow_answers(spark, src, base, run, max_files_per_batch=1)
    assert again.count() == streamed.count()


def test_trade_stream_equals_batch_load(spark):
    folder = tables("sf0.01")
    src = _split(spark, folder, "trade_responses", 3, 2)
    base = read_table(spark, folder, "apt_trades")
    run = new_run_dir(spark, "t-sales-stream")
    streamed = stream_trade_answers(spark, src, base, run, max_files_per_batch=1).collect()
    batch = ingest.load_sales(spark, read_table(spark, folder, "trade_responses"), base,
                              new_run_dir(spark, "t-sales")).table.collect()
    assert_same_rows([r[1:] for r in streamed], [r[1:] for r in batch], "trade stream")
    assert len({r.id for r in streamed}) == len(streamed)

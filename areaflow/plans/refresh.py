"""Whole runs: plan the requests, fetch them, land the answers and load them into the stored tables.

Every run has a folder of its own (``run_dir``) and works on the stored tables below ``root``
(``plans.store``). A run that was stopped is started again with the same folder: it sends only the
requests that are open and loads what is missing. The next run gets a new folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from areaflow.plans.comparison import transactions_vs_turnover
from areaflow.plans.fetching import (
    FLOW_ANSWER_COLUMNS, fetch_trades, flow_request_fetch, unanswered_requests,
)
from areaflow.plans.ingest import SALES_COLUMNS, load_districts, load_flows, load_monthly_units
from areaflow.plans.requests import flow_request_grid
from areaflow.plans.store import StoredSales, add_flows, replace_sales, stored_table
from areaflow.sources.fetch import Transport


@dataclass
class FlowRefresh:
    """Result of a flow run: the stored table, the rows added per month, and the requests left unanswered."""

    table: DataFrame
    added_per_month: DataFrame
    unanswered: DataFrame


def refresh_flows(spark: SparkSession, districts: DataFrame, transport_factory: Callable[[], Transport], root: str,
                  run_dir: str, sleep: Callable[[float], None] = time.sleep, extra: DataFrame | None = None) -> FlowRefresh:
    """Fetches every planned flow request and adds the new keys to the stored flows.

    Requests that no attempt answered are also written to ``run_dir/unanswered``.
    """
    answers = flow_request_fetch(spark, districts, transport_factory, f"{run_dir}/answers", sleep=sleep, extra=extra)
    load = load_flows(spark, answers, [f"{root}/flows"], run_dir)
    table = add_flows(load.added, root)
    unanswered = unanswered_requests(flow_request_grid(spark, districts), FLOW_ANSWER_COLUMNS, answers)
    unanswered.write.mode("overwrite").parquet(f"{run_dir}/unanswered")
    return FlowRefresh(table, load.added_per_month, spark.read.parquet(f"{run_dir}/unanswered"))


def refresh_sales(spark: SparkSession, districts: DataFrame, transport_factory: Callable[[], Transport], root: str,
                  run_dir: str, sleep: Callable[[float], None] = time.sleep, extra: DataFrame | None = None) -> StoredSales:
    """Fetches every planned district-month of sales and replaces those whose final answer is complete.

    District-months left as they were are also written to ``run_dir/unreplaced``.
    """
    fetched = fetch_trades(spark, districts, transport_factory, run_dir, sleep=sleep, extra=extra)
    stored = replace_sales(spark, fetched.final(), root, run_dir)
    stored.unreplaced_units.write.mode("overwrite").parquet(f"{run_dir}/unreplaced")
    return StoredSales(stored.table, spark.read.parquet(f"{run_dir}/unreplaced"))


def monthly_refresh(spark: SparkSession, flow_answers: DataFrame, trade_answers: DataFrame, districts: DataFrame,
                    report_lines: DataFrame, root: str, run_dir: str) -> DataFrame:
    """Brings the four stored tables up to date with what was delivered and compares sales with movement over them.

    What is rejected lies with its reason under ``run_dir/<name>/quarantine``.
    """
    add_flows(load_flows(spark, flow_answers, [f"{root}/flows"], f"{run_dir}/flows").added, root)
    replace_sales(spark, trade_answers, root, f"{run_dir}/sales")
    load_districts(spark, districts, f"{run_dir}/districts", target=f"{root}/districts")
    load_monthly_units(spark, report_lines, f"{run_dir}/monthly_units", target=f"{root}/monthly_units")
    return transactions_vs_turnover(stored_table(spark, root, "flows"), stored_table(spark, root, "sales").select(*SALES_COLUMNS),
                                    stored_table(spark, root, "districts"))

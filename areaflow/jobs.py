"""One entry per named query: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``. Analyses
return lazy plans; load jobs write below the shared folder named by
``spark.checkpoint.dir`` and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areaflow.plans import (
    answers, catalog, comparison, ingest, movement, quality, refresh, reports, requests, sales, store, trends,
)
from areaflow.session import new_run_dir
from areaflow.streaming import answer_loads
from areaflow.sources.tables import read_table, table_path


def _flows(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "population_flow")


def _trades(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "apt_trades")


def _districts(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "district_codes")


# Movement analyses -------------------------------------------------------------------

def top_cumulative_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.top_cumulative_inflow(_flows(spark, tables_dir))


def top_cumulative_outflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.top_cumulative_outflow(_flows(spark, tables_dir))


def yearly_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.yearly_inflow(_flows(spark, tables_dir))


def yearly_outflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.yearly_outflow(_flows(spark, tables_dir))


def yearly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.yearly_turnover(_flows(spark, tables_dir))


def yearly_turnover_all_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.yearly_turnover_all_districts(_flows(spark, tables_dir))


def focus_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.focus_cohort(_flows(spark, tables_dir))


def net_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.net_movement(_flows(spark, tables_dir))


def monthly_net_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.monthly_net_movement(_flows(spark, tables_dir))


def yearly_turnover_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.yearly_turnover_rank(_flows(spark, tables_dir))


def turnover_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.turnover_year_over_year(_flows(spark, tables_dir))


def flow_province_qualified_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.flow_province_qualified_inflow(_flows(spark, tables_dir))


def district_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.district_series(_flows(spark, tables_dir))


def movement_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.movement_change_drivers(_flows(spark, tables_dir))


def distinct_flow_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.distinct_flow_districts(_flows(spark, tables_dir))


def flow_gender_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.flow_gender_mismatch(_flows(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.table_preview(_flows(spark, tables_dir))


# Sales analyses ----------------------------------------------------------------------

def top_transaction_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_transaction_districts(_trades(spark, tables_dir), _districts(spark, tables_dir))


def yearly_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.yearly_transactions(_trades(spark, tables_dir), _districts(spark, tables_dir))


def yearly_transaction_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.yearly_transaction_rank(_trades(spark, tables_dir), _districts(spark, tables_dir))


def transactions_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.transactions_year_over_year(_trades(spark, tables_dir), _districts(spark, tables_dir))


def trades_with_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.trades_with_district(_trades(spark, tables_dir), _districts(spark, tables_dir))


def trade_orphan_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.trade_orphan_codes(_trades(spark, tables_dir), _districts(spark, tables_dir))


def distinct_complexes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.distinct_complexes_approx(_trades(spark, tables_dir))


# Movement beside sales ---------------------------------------------------------------

def transactions_vs_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.transactions_vs_turnover(
        _flows(spark, tables_dir), _trades(spark, tables_dir), _districts(spark, tables_dir))


def movement_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.movement_sales_correlation(
        _flows(spark, tables_dir), _trades(spark, tables_dir), _districts(spark, tables_dir))


def price_turnover_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.price_turnover_correlation(
        _trades_raw(spark, tables_dir), _flows(spark, tables_dir), _districts(spark, tables_dir))


def sales_turnover_comovement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.sales_turnover_comovement(
        _flows(spark, tables_dir), _trades(spark, tables_dir), _districts(spark, tables_dir))


def cohort_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.cohort_overlap(
        _flows(spark, tables_dir), _trades(spark, tables_dir), _districts(spark, tables_dir))


def movement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.movement_report(
        spark, _flows(spark, tables_dir), _trades(spark, tables_dir), _districts(spark, tables_dir),
        new_run_dir(spark, "movement-report"))


# Raw answers: audits, extraction, conformance ------------------------------------------

def _moves_raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "move_responses")


def _trades_raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "trade_responses")


def flow_response_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.flow_response_audit(_moves_raw(spark, tables_dir))


def move_item_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.move_item_extract(_moves_raw(spark, tables_dir))


def flow_rows_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.flow_rows_conform(_moves_raw(spark, tables_dir))


def flow_missing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.flow_missing_requests(_moves_raw(spark, tables_dir))


def flow_item_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.flow_item_key_conflicts(_moves_raw(spark, tables_dir))


def flow_load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.flow_load_changes(_moves_raw(spark, tables_dir), _flows(spark, tables_dir))


def trade_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.trade_count_audit(_trades_raw(spark, tables_dir))


def trade_item_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.trade_item_extract(_trades_raw(spark, tables_dir))


def trade_rows_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.trade_rows_conform(_trades_raw(spark, tables_dir))


def trade_refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.trade_refetch_plan(_trades_raw(spark, tables_dir))


def trade_month_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.trade_month_completeness(_trades_raw(spark, tables_dir))


def trade_price_by_district_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.trade_price_by_district_year(_trades_raw(spark, tables_dir), _districts(spark, tables_dir))


def complex_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.complex_price_change(_trades_raw(spark, tables_dir))


def trade_price_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.trade_price_percentiles_approx(_trades_raw(spark, tables_dir))


def _all_trades_raw(spark: SparkSession, d: str) -> DataFrame:
    return answers.all_trade_answers(read_table(spark, d, "trade_archive"), _trades_raw(spark, d))


def district_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.district_price_index(_all_trades_raw(spark, tables_dir))


def district_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.district_trends(_flows(spark, tables_dir), _trades(spark, tables_dir),
                                  _districts(spark, tables_dir), _all_trades_raw(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_report(
        _moves_raw(spark, tables_dir), _flows(spark, tables_dir), _trades_raw(spark, tables_dir),
        _trades(spark, tables_dir), _districts(spark, tables_dir), _lines(spark, tables_dir))


# District dimension and request plans --------------------------------------------------

def district_name_to_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    districts = _districts(spark, tables_dir)
    requests.district_code_conflicts(districts).write.parquet(
        f"{new_run_dir(spark, 'district-conflicts')}/conflicts")
    return requests.district_name_to_code(districts)


def district_code_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.load_districts(spark, _districts(spark, tables_dir), new_run_dir(spark, "district-load"))


def flow_request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.flow_request_grid(spark, _districts(spark, tables_dir))


def trade_request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.trade_request_grid(spark, _districts(spark, tables_dir))


# Monthly units-sold reports ------------------------------------------------------------

def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "unit_report_lines")


def unit_report_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unit_report_unpivot(_lines(spark, tables_dir))


def unit_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.load_monthly_units(spark, _lines(spark, tables_dir), new_run_dir(spark, "units-load"))


def unit_report_subtotal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unit_report_subtotal_check(_lines(spark, tables_dir))


def top_unit_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_unit_districts(_lines(spark, tables_dir))


def unit_report_district_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unit_report_district_gaps(
        _lines(spark, tables_dir), _districts(spark, tables_dir), _flows(spark, tables_dir))


def monthly_units_vs_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_units_vs_trades(
        _lines(spark, tables_dir), _trades(spark, tables_dir), _districts(spark, tables_dir))


def table_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.table_column_report(
        spark, _flows(spark, tables_dir), _trades(spark, tables_dir),
        reports.monthly_units(_lines(spark, tables_dir)), _districts(spark, tables_dir))


# Loads ---------------------------------------------------------------------------------

def flow_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "flow-load")
    return ingest.load_flows(spark, _moves_raw(spark, tables_dir),
                             [table_path(tables_dir, "population_flow")], run_dir).table


def flow_ingest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A flow load stopped after its first month, then started again on the same folder."""
    run_dir = new_run_dir(spark, "flow-load")
    base = [table_path(tables_dir, "population_flow")]
    answers_ = _moves_raw(spark, tables_dir)
    ingest.load_flows(spark, answers_, base, run_dir, max_portions=1)
    return ingest.load_flows(spark, answers_, base, run_dir).table


def trade_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.load_sales(spark, _trades_raw(spark, tables_dir), _trades(spark, tables_dir),
                             new_run_dir(spark, "sales-load")).table


def trade_ingest_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales load applied to the stored table, and then again to the table it wrote."""
    stored = f"{new_run_dir(spark, 'sales-load')}/table"
    ingest.load_sales(spark, _trades_raw(spark, tables_dir), _trades(spark, tables_dir),
                      new_run_dir(spark, "sales-load")).with_units.write.parquet(stored)
    return ingest.load_sales(spark, _trades_raw(spark, tables_dir), spark.read.parquet(stored),
                             new_run_dir(spark, "sales-load")).table


def monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything delivered loaded into the four stored tables, then sales beside movement over them."""
    root = new_run_dir(spark, "store")
    store.fill_store(root, _flows(spark, tables_dir), _trades(spark, tables_dir))
    return refresh.monthly_refresh(
        spark, _moves_raw(spark, tables_dir), _trades_raw(spark, tables_dir), _districts(spark, tables_dir),
        _lines(spark, tables_dir), root, new_run_dir(spark, "monthly-refresh"))


# Streaming loads -----------------------------------------------------------------------

def flow_response_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_loads.stream_flow_answers(
        spark, table_path(tables_dir, "move_responses"), [table_path(tables_dir, "population_flow")],
        new_run_dir(spark, "flow-stream"))


def trade_response_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_loads.stream_trade_answers(
        spark, table_path(tables_dir, "trade_responses"), _trades(spark, tables_dir),
        new_run_dir(spark, "sales-stream"))

"""Load jobs: raw answers and report lines into the stored tables.

All jobs land their input, write a quarantine of what they reject, and can be
started again on the same run folder: finished steps are recognised by their commit
marker and keyed appends are recomputed against what is already stored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areaflow.operators.columns import require_columns
from areaflow.operators.conform import conform_flow_items, conform_trade_items
from areaflow.operators.loads import absent_rows, insert_if_absent, read_folders, same_months
from areaflow.plans.answers import FLOW_KEY, FLOW_REQUEST, TRADE_UNIT, flow_winners
from areaflow.plans.reports import UNIT_KEY, monthly_units, rejected_unit_cells
from areaflow.sources.tables import committed, path_exists, remove_folder
from areaflow.sources.xml_answers import (
    TRADE_TAGS, explode_items, flow_tags, parse_flow_answers, parse_trade_answers,
)

FLOW_SCHEMA = T.StructType([
    T.StructField("date", T.IntegerType()),
    T.StructField("from_province", T.StringType()),
    T.StructField("to_province", T.StringType()),
    T.StructField("from_district", T.StringType()),
    T.StructField("to_district", T.StringType()),
    T.StructField("total_people", T.IntegerType()),
    T.StructField("male", T.IntegerType()),
    T.StructField("female", T.IntegerType()),
])
FLOW_COLUMNS = [f.name for f in FLOW_SCHEMA.fields]

SALES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("apt_name", T.StringType()),
    T.StructField("build_year", T.StringType()),
    T.StructField("deal_date", T.StringType()),
    T.StructField("floor", T.StringType()),
    T.StructField("district_code", T.StringType()),
])
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

UNITS_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("district", T.StringType()),
    T.StructField("units_sold", T.IntegerType()),
])

DISTRICTS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("district", T.StringType()),
])


# Flows ---------------------------------------------------------------------------------

@dataclass
class FlowLoad:
    """Result of a flow load: the stored table, the rows it added, their number per month, and whether it finished."""

    table: DataFrame
    added: DataFrame
    added_per_month: DataFrame
    finished: bool


def staged_flow_items(spark: SparkSession, answers: DataFrame, run_dir: str,
                      origin_is_mvin: bool = True) -> DataFrame:
    """Items of all answers that loads of ``run_dir`` have been given, each answer parsed once.

    Answers are known by response_id: calling again with the same ones parses nothing, and new
    ones are added. Rejected items and unusable answers are listed under ``quarantine``.
    """
    parsed_dir, keep = f"{run_dir}/parsed", ["response_id", "fetched_at"]
    new = answers
    if committed(spark, parsed_dir):
        new = answers.join(spark.read.parquet(parsed_dir).select("response_id"), "response_id", "left_anti")
    parse_flow_answers(new).drop("body").write.mode("append").parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    items = conform_flow_items(explode_items(parsed, flow_tags(origin_is_mvin), keep), [*keep, "item_no"])
    _append_new(items.filter(F.col("reason").isNotNull()), f"{run_dir}/quarantine/items", ["response_id", "item_no"])
    unusable = parsed.filter(F.col("status") != "ok").select("response_id", *FLOW_REQUEST, "http_status", "status")
    _append_new(unusable, f"{run_dir}/quarantine/answers", ["response_id"])
    return items


def _append_new(rows: DataFrame, target: str, keys: list[str]) -> None:
    """Appends the rows whose keys ``target`` lacks, so that a repeated load lists nothing twice."""
    if committed(rows.sparkSession, target):
        rows = absent_rows(rows, rows.sparkSession.read.parquet(target), keys)
    rows.write.mode("append").parquet(target)


def load_flows(spark: SparkSession, answers: DataFrame, base_paths: list[str], run_dir: str,
               max_portions: int | None = None, origin_is_mvin: bool = True) -> FlowLoad:
    """Insert-if-absent of the winning landed items into the flow table, one month at a time.

    Stored rows are never changed, and only the months of the landed items are read to look for
    their keys. New rows are appended month by month under ``run_dir/table`` (partitioned by
    month); ``max_portions`` stops after that many months, and calling again with the same
    ``run_dir`` resumes where it stopped. ``origin_is_mvin`` picks the reading of the tag
    direction (``flow_tags``); keep it the same for every load into one table.
    """
    items = staged_flow_items(spark, answers, run_dir, origin_is_mvin)
    paths = [*base_paths, f"{run_dir}/table"]
    stored = same_months(read_folders(spark, FLOW_SCHEMA, paths), items.filter(F.col("reason").isNull()), "date")
    pending_dir = f"{run_dir}/pending-{uuid.uuid4().hex[:8]}"
    (absent_rows(flow_winners(items), stored, FLOW_KEY).hint("rebalance", "date")
     .write.partitionBy("date").parquet(pending_dir))
    pending = read_folders(spark, FLOW_SCHEMA, [pending_dir])
    months = sorted(r["date"] for r in pending.select("date").distinct().collect())
    finished = True
    for i, month in enumerate(months):
        if max_portions is not None and i >= max_portions:
            finished = False
            break
        pending.filter(F.col("date") == month).write.mode("append").partitionBy("date").parquet(
            f"{run_dir}/table")
    remove_folder(spark, pending_dir)
    added = read_folders(spark, FLOW_SCHEMA, [f"{run_dir}/table"])
    per_month = added.groupBy(F.col("date").alias("month")).agg(F.count(F.lit(1)).alias("rows_added"))
    return FlowLoad(read_folders(spark, FLOW_SCHEMA, paths), added, per_month, finished)


# Sales ---------------------------------------------------------------------------------

@dataclass
class SalesLoad:
    """Result of a sales load: the table, the same with each sale's request, and the units it could not replace."""

    table: DataFrame
    with_units: DataFrame
    unreplaced_units: DataFrame


_LOG_ITEMS = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("item_no", T.IntegerType())]
                          + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS[1:]])
_LOG_ANSWERS = T.StructType([T.StructField("lawd_cd", T.StringType()), T.StructField("deal_ymd", T.StringType()),
                             T.StructField("response_id", T.LongType()),
                             T.StructField("fetched_at", T.TimestampType())])


def _sales_log(run_dir: str) -> tuple[str, str]:
    return f"{run_dir}/log/answers", f"{run_dir}/log/items"


def append_trade_answers(spark: SparkSession, answers: DataFrame, run_dir: str) -> DataFrame:
    """Log the complete answers of ``answers`` and their accepted items; return the units without one.

    Logged answers are skipped before the parse, and the others are parsed once into a staged
    table. Items are written before their answer row, and only logged answers are read, so a
    stop between the two writes leaves no half-loaded answer. The returned district-months are
    those of all answers seen so far that no load has completed yet.
    """
    staged_dir = f"{run_dir}/staged-{uuid.uuid4().hex[:8]}"
    answers_log, items_log = _sales_log(run_dir)
    logged = read_folders(spark, _LOG_ANSWERS, [answers_log])
    _append_new(answers.select(*TRADE_UNIT).distinct(), f"{run_dir}/log/units", TRADE_UNIT)
    new = answers.join(logged.select("response_id"), "response_id", "left_anti")
    parse_trade_answers(new).drop("body").write.parquet(staged_dir)
    complete = spark.read.parquet(staged_dir).filter(F.col("complete"))
    items = conform_trade_items(explode_items(complete, TRADE_TAGS, ["response_id"]),
                                ["response_id", "item_no"])
    _append_new(items.filter(F.col("reason").isNotNull()), f"{run_dir}/quarantine/items", ["response_id", "item_no"])
    _append_new(items.filter(F.col("reason").isNull()).drop("reason"), items_log, ["response_id", "item_no"])
    complete.select(*TRADE_UNIT, "response_id", "fetched_at").write.mode("append").parquet(answers_log)
    remove_folder(spark, staged_dir)
    return absent_rows(spark.read.parquet(f"{run_dir}/log/units"), spark.read.parquet(answers_log), TRADE_UNIT)


def with_own_units(sales: DataFrame) -> DataFrame:
    """``sales`` with the columns lawd_cd and deal_ymd of their request; where those are missing, the sale's own code and month."""
    own = dict(zip(TRADE_UNIT, ("district_code", "deal_date"), strict=True))
    return sales.select(*SALES_COLUMNS, *(
        F.coalesce(*(c for c in (unit, column) if c in sales.columns)).alias(unit) for unit, column in own.items()))


def logged_months(spark: SparkSession, run_dir: str) -> list[str]:
    """The requested months that have a complete answer in the log of ``run_dir``."""
    logged = read_folders(spark, _LOG_ANSWERS, [_sales_log(run_dir)[0]])
    return sorted(r["deal_ymd"] for r in logged.select("deal_ymd").distinct().collect())


def sales_with_units(spark: SparkSession, base: DataFrame, run_dir: str, largest_id: int | None = None) -> DataFrame:
    """Stored sales with every logged district-month replaced by its latest complete answer.

    A district-month's rows are the accepted items of its complete answer with the
    latest fetch time (then larger response_id); stored rows of that district-month
    are dropped. New ids follow ``largest_id`` (by default the largest of ``base``) and are unique.

    The columns lawd_cd and deal_ymd tell which request a sale came from, since its own code or
    month may be missing or differ. Store them with the table, so that the next load replaces
    those sales too.
    """
    answers_log, items_log = _sales_log(run_dir)
    base = with_own_units(base)
    if not path_exists(spark, answers_log):
        return base
    logged = spark.read.parquet(answers_log)
    latest = (logged.groupBy(*TRADE_UNIT).agg(F.max(F.struct("fetched_at", "response_id")).alias("_w"))
              .select(*TRADE_UNIT, F.col("_w.response_id").alias("response_id")))
    items = spark.read.parquet(items_log).join(latest, "response_id")
    # Ids go on from the largest stored one: each answer gets a range as long as its items. The
    # window sees one row per district-month.
    before = Window.orderBy("response_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = items.groupBy("response_id").agg(F.max("item_no").cast("long").alias("_n")).select(
        "response_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    if largest_id is None:
        largest_id = base.agg(F.max("id")).first()[0] or 0
    new_id = (F.lit(largest_id) + F.col("_before") + F.col("item_no")).cast("long")
    new_rows = items.join(ranges, "response_id").select(new_id.alias("id"), *SALES_COLUMNS[1:], *TRADE_UNIT)
    return base.join(latest, TRADE_UNIT, "left_anti").unionByName(new_rows)


def sales_table(spark: SparkSession, base: DataFrame, run_dir: str) -> DataFrame:
    """``sales_with_units`` without the columns of the request."""
    return sales_with_units(spark, base, run_dir).select(*SALES_COLUMNS)


def load_sales(spark: SparkSession, answers: DataFrame, base: DataFrame, run_dir: str) -> SalesLoad:
    """Replace each district-month that has a complete answer; keep every other stored row."""
    unreplaced = append_trade_answers(spark, answers, run_dir)
    table = sales_with_units(spark, base, run_dir)
    return SalesLoad(table.select(*SALES_COLUMNS), table, unreplaced)


# Monthly units and districts -----------------------------------------------------------

def load_monthly_units(spark: SparkSession, lines: DataFrame, run_dir: str,
                       base_paths: list[str] = (), target: str | None = None) -> DataFrame:
    """Wide reports -> stored (month, district, units_sold) in ``target``, first report row per key winning."""
    require_columns(lines, ["file_name", "line_no", "line"])
    _append_new(rejected_unit_cells(lines), f"{run_dir}/quarantine/cells", ["file_name", "line_no", "month"])
    target = target or f"{run_dir}/table"
    stored = read_folders(spark, UNITS_SCHEMA, list(base_paths) + [target])
    insert_if_absent(monthly_units(lines), stored, UNIT_KEY, target)
    return read_folders(spark, UNITS_SCHEMA, list(base_paths) + [target])


def load_districts(spark: SparkSession, districts: DataFrame, run_dir: str,
                   base_paths: list[str] = (), target: str | None = None) -> DataFrame:
    """District CSV rows -> stored dimension of distinct (code, district) in ``target``, values as given."""
    require_columns(districts, ["district", "code"])
    rows = (districts.filter(F.col("district").isNotNull() & F.col("code").isNotNull())
            .select("code", "district").distinct())
    target = target or f"{run_dir}/table"
    stored = read_folders(spark, DISTRICTS_SCHEMA, list(base_paths) + [target])
    insert_if_absent(rows, stored, ["code", "district"], target)
    return read_folders(spark, DISTRICTS_SCHEMA, list(base_paths) + [target])

"""The stored tables that every run builds on: one folder each below a common root.

Flows lie in one folder per month, sales in one per requested month. Loads touch only the months that
they have rows for, so their cost follows what is delivered and not what is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areaflow.operators.loads import insert_if_absent, read_folders, same_months
from areaflow.plans.answers import FLOW_KEY
from areaflow.plans.ingest import (
    DISTRICTS_SCHEMA, FLOW_SCHEMA, SALES_COLUMNS, SALES_SCHEMA, UNITS_SCHEMA, append_trade_answers, logged_months,
    sales_with_units, with_own_units,
)
from areaflow.sources.tables import committed

#: Sales keep the district code and month of their request, which their own may differ from.
STORED_SALES_SCHEMA = T.StructType([*SALES_SCHEMA.fields, T.StructField("lawd_cd", T.StringType()),
                                    T.StructField("deal_ymd", T.StringType())])

#: Schema and month column (or None) of each stored table.
STORED_TABLES = {
    "flows": (FLOW_SCHEMA, "date"),
    "sales": (STORED_SALES_SCHEMA, "deal_ymd"),
    "monthly_units": (UNITS_SCHEMA, None),
    "districts": (DISTRICTS_SCHEMA, None),
}


@dataclass
class StoredSales:
    """Result of replacing district-months: the stored sales, and the units that no answer could replace."""

    table: DataFrame
    unreplaced_units: DataFrame


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table below ``root``; it has no rows before its first load."""
    return read_folders(spark, STORED_TABLES[name][0], [f"{root}/{name}"])


def write_months(rows: DataFrame, table: str, month: str) -> None:
    """Replaces the months of ``table`` that ``rows`` has, and no others."""
    (rows.hint("rebalance", month).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(month).parquet(table))


def fill_store(root: str, flows: DataFrame | None = None, sales: DataFrame | None = None) -> None:
    """Takes over existing flow and sales tables as the first contents of an empty store; does nothing where it has some."""
    for name, rows in (("flows", flows), ("sales", None if sales is None else with_own_units(sales))):
        if rows is not None and not committed(rows.sparkSession, f"{root}/{name}"):
            schema, month = STORED_TABLES[name]
            write_months(rows.select(*schema.fieldNames()), f"{root}/{name}", month)


def add_flows(rows: DataFrame, root: str) -> DataFrame:
    """Adds to the stored flows those ``rows`` whose key they lack, and returns the whole table; a repeat adds nothing."""
    spark = rows.sparkSession
    stored = same_months(stored_table(spark, root, "flows"), rows, "date")
    insert_if_absent(rows.hint("rebalance", "date"), stored, FLOW_KEY, f"{root}/flows", ["date"])
    return stored_table(spark, root, "flows")


def replace_sales(spark: SparkSession, answers: DataFrame, root: str, run_dir: str) -> StoredSales:
    """Replaces each district-month that has a complete answer in the stored sales; other months keep their files.

    ``run_dir`` belongs to this run. The months are first written there in full, so that a run that
    was stopped while it replaced them can be started again without losing a sale.
    """
    table, changed = f"{root}/sales", f"{run_dir}/changed"
    unreplaced = append_trade_answers(spark, answers, run_dir)
    if not committed(spark, changed):
        stored = stored_table(spark, root, "sales")
        months = logged_months(spark, run_dir)
        largest_id = stored.agg(F.max("id")).first()[0] or 0
        rows = sales_with_units(spark, stored.where(F.col("deal_ymd").isin(months)), run_dir, largest_id)
        rows.write.mode("overwrite").parquet(changed)
    write_months(read_folders(spark, STORED_SALES_SCHEMA, [changed]), table, "deal_ymd")
    return StoredSales(stored_table(spark, root, "sales").select(*SALES_COLUMNS), unreplaced)

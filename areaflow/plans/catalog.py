"""Column listing of the stored tables, as read before querying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from areaflow.plans.ingest import DISTRICTS_SCHEMA, FLOW_COLUMNS, SALES_COLUMNS
from areaflow.plans.store import STORED_TABLES

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
])


def table_column_report(spark: SparkSession, flows: DataFrame, trades: DataFrame,
                        monthly_units: DataFrame, districts: DataFrame) -> DataFrame:
    """(table_name, column_name, position, data_type) of the four stored tables.

    Types are read from the DataFrames' schemas (metadata only; no data is scanned).
    """
    tables = [
        ("flows", flows.select(*FLOW_COLUMNS)),
        ("sales", trades.select(*SALES_COLUMNS)),
        ("monthly units", monthly_units.select("month", "district", "units_sold")),
        ("districts", districts.select(*[f.name for f in DISTRICTS_SCHEMA.fields])),
    ]
    rows = [(name, f.name, i, f.dataType.simpleString())
            for name, df in tables for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_tables_if_absent(spark: SparkSession, root: str, database: str = "areaflow") -> list[str]:
    """Register the four stored tables as parquet tables at ``root/<name>``; safe to repeat.

    The database itself is placed at ``root`` too, so nothing is written to the
    session's default warehouse.

    Parquet tables carry no primary key: the loads keep keys unique by anti-joins.
    Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root.rstrip('/')}'")
    names = []
    for name, (schema, partition) in STORED_TABLES.items():
        qualified = f"`{database}`.`{name}`"
        parted = f" PARTITIONED BY (`{partition}`)" if partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema)}) USING parquet{parted} "
                  f"LOCATION '{root.rstrip('/')}/{name}'")
        names.append(f"{database}.{name}")
    return names


def refresh_tables(spark: SparkSession, database: str = "areaflow") -> None:
    """Makes rows and months that loads have written since visible under the tables' names."""
    for name, (_, month) in STORED_TABLES.items():
        if month:
            spark.catalog.recoverPartitions(f"{database}.{name}")
        spark.catalog.refreshTable(f"{database}.{name}")

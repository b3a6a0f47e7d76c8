"""Keyed loads without a database: insert-if-absent appends and an answer log.

Parquet has no primary keys or transactions, so every load here is written to be
re-run safely: the rows to add are recomputed against what is already stored (an
anti-join), and each write is one Spark job whose files appear only when it commits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from areaflow.sources.tables import path_exists


def read_folders(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Union of the parquet folders or files that exist, in ``schema``'s column order."""
    names = [f.name for f in schema.fields]
    frames = [spark.read.schema(schema).parquet(p).select(*names) for p in paths if path_exists(spark, p)]
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def absent_rows(new_rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new_rows`` whose key the stored table lacks (first-wins is the caller's)."""
    return new_rows.join(stored.select(*keys), list(keys), "left_anti")


def same_months(stored: DataFrame, rows: DataFrame, month: str) -> DataFrame:
    """The stored rows of the months that ``rows`` has, so that a load reads no other month of the table."""
    return stored.filter(F.col(month).isin(sorted(r[0] for r in rows.select(month).distinct().collect())))


def insert_if_absent(new_rows: DataFrame, stored: DataFrame, keys: Sequence[str], target: str,
                     partition_by: Sequence[str] = ()) -> None:
    """Append to ``target`` the rows whose key is not stored yet; a repeat adds nothing."""
    writer = absent_rows(new_rows, stored, keys).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)

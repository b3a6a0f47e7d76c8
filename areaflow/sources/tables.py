"""Reading the stored tables from a folder of parquet files, and small table helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table. Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a (possibly remote) path exists, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, folder: str) -> bool:
    """A folder written by a finished Spark write job carries a ``_SUCCESS`` marker."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller itself wrote in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

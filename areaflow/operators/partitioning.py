"""Partition helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it comes from fewer files.

    A raw-answer table written as one row group is read by one task, which would then
    parse every XML body alone. Large inputs come in many files and are left as they
    are, so this adds no shuffle at scale. Listing the files starts no job.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < target:
        return df.repartition(target)
    return df

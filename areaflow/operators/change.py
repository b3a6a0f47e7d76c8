"""Rank within a period and change from the previous calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, period: str, measure: str, name: str = "rank") -> DataFrame:
    """1 + the number of rows of the same period with a larger measure (ties share a rank).

    The input is already one row per key and period (an aggregate), so each window
    partition holds one period's keys, not raw rows.
    """
    w = Window.partitionBy(period).orderBy(F.desc_nulls_last(measure))
    return df.withColumn(name, F.rank().over(w).cast("int"))


def previous_period_value(df: DataFrame, key: str, period: str, value: str,
                          prev_name: str) -> DataFrame:
    """Attach ``value`` of the same key in ``period - 1`` (NULL when that row is absent).

    One window pass per key, ordered by period: ``lag`` fetches the previous row's
    value and period, and the value is kept only when that period is exactly one less,
    so nothing reaches back over a missing year. Unlike a self-join, the input is
    computed once. ``df`` holds one row per key and period (an aggregate), so a
    window partition is one key's few periods.
    """
    w = Window.partitionBy(key).orderBy(period)
    prev_period = F.lag(F.col(period)).over(w)
    prev_value = F.lag(F.col(value)).over(w)
    return df.withColumn(prev_name, F.when(prev_period == F.col(period) - 1, prev_value))


def change_and_direction(df: DataFrame, current: str, previous: str) -> DataFrame:
    """change = current - previous; direction = its sign as -1, 0 or 1; NULL without previous."""
    change = F.col(current) - F.col(previous)
    return (df.withColumn("change", change)
              .withColumn("direction", F.signum(F.col("change")).cast("int")))

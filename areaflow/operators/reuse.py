"""Intermediate results that one plan reads in several branches, computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (reliably, in the shared checkpoint folder) and read back from there.

    Used for aggregates with one row per district and period that a plan needs in
    several branches, such as a top-k cohort and the rows that the cohort selects, and for
    parsed answers. Each branch prunes different columns, so Spark cannot reuse one exchange
    for them and would scan the base table once per branch. The files survive lost executors.
    A session without a checkpoint folder gets Spark's error that names the missing setting.
    """
    return df.checkpoint()

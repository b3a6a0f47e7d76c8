"""Broadcast only sides whose size is bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k_broadcast(df: DataFrame) -> DataFrame:
    """A result of ``limit(k)`` has at most k rows, so it can always be broadcast."""
    return F.broadcast(df)

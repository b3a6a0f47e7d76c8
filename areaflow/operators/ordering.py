"""Top-k and ordering with explicit NULL placement and a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 5,
          nulls_first: bool = True, key_nulls_last: bool = True) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties broken by ``keys`` ascending.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows, so no
    global sort happens.
    """
    order: list[Column] = [F.desc_nulls_first(measure) if nulls_first else F.desc_nulls_last(measure)]
    order += [F.asc_nulls_last(c) if key_nulls_last else F.asc_nulls_first(c) for c in keys]
    return df.orderBy(*order).limit(k)


def order_year_measure(df: DataFrame, year: str, measure: str, key: str) -> DataFrame:
    """Year ascending, measure descending (NULL first), then key ascending."""
    return df.orderBy(F.asc_nulls_last(year), F.desc_nulls_first(measure), F.asc_nulls_last(key))

"""Strict integer parsing: an optional minus sign and ASCII digits, nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, not $: in Java patterns $ also matches before a final line break.
PLAIN_INTEGER = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_integer(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_INTEGER)


def plain_int(c: Column | str) -> Column:
    """The value as INT when it is a plain integer that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int"))


def plain_long(c: Column | str) -> Column:
    """The value as BIGINT when it is a plain integer that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))

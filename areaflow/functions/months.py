"""Month arithmetic on integer and text months (``yyyymm``) and report labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.functions.numbers import plain_int


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of_int_month(c: Column | str) -> Column:
    """202312 -> 2023 by integer division (``/`` would give 2023.12)."""
    return F.floor(_col(c) / F.lit(100)).cast("int")


def year_of_text_month(c: Column | str) -> Column:
    """First four characters as an integer; NULL when absent or not a plain integer."""
    return plain_int(F.substring(_col(c), 1, 4))


def month_of_label(c: Column | str) -> Column:
    """Report column label ``yyyy. m`` or ``yyyy. mm`` -> yyyy*100 + m (NULL otherwise)."""
    c = _col(c)
    pattern = r"^\s*([0-9]{4})\.\s*([0-9]{1,2})\s*$"
    year = F.regexp_extract(c, pattern, 1)
    month = F.regexp_extract(c, pattern, 2)
    return F.when(c.rlike(pattern), year.cast("int") * 100 + month.cast("int"))


def _first_of_month(yyyymm: str) -> Column:
    return F.to_date(F.lit(str(yyyymm)), "yyyyMM")


def month_sequence(spark: SparkSession, start: str | int, end: str | int) -> DataFrame:
    """One row per calendar month from start to end inclusive: ``month`` as yyyymm text.

    Empty when start is after end.
    """
    start_d, end_d = _first_of_month(str(start)), _first_of_month(str(end))
    months = F.sequence(start_d, end_d, F.expr("interval 1 month"))
    return (spark.range(1)
            .select(F.when(start_d <= end_d, months).otherwise(F.array()).alias("m"))
            .select(F.explode("m").alias("m"))
            .select(F.date_format("m", "yyyyMM").alias("month")))


def month_windows(spark: SparkSession, start: str | int, end: str | int,
                  width: int = 3) -> DataFrame:
    """Inclusive windows of ``width`` months anchored at start; the last is clipped at end.

    Columns: ``batch`` (0-based), ``from_ym``, ``to_ym`` as yyyymm text.
    """
    start_d, end_d = _first_of_month(str(start)), _first_of_month(str(end))
    step = F.make_ym_interval(F.lit(0), F.lit(width))
    starts = F.sequence(start_d, end_d, step)
    return (spark.range(1)
            .select(F.when(start_d <= end_d, starts).otherwise(F.array()).alias("s"))
            .select(F.posexplode("s").alias("batch", "b"))
            .select(
                F.col("batch").cast("int").alias("batch"),
                F.date_format("b", "yyyyMM").alias("from_ym"),
                F.date_format(F.least(F.add_months("b", width - 1), end_d), "yyyyMM").alias("to_ym"),
            ))

"""Casting parsed item text to the stored types, with a reason for every rejected item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaflow.functions.numbers import plain_int

NAME_LIMIT = 50
FLOW_NAMES = ["from_province", "to_province", "from_district", "to_district"]
FLOW_NUMBERS = ["date", "total_people", "male", "female"]
# Stored widths of the sale columns (characters).
TRADE_WIDTHS = {"apt_name": 50, "build_year": 4, "floor": 3, "district_code": 5}


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def conform_flow_items(items: DataFrame, keep: list[str]) -> DataFrame:
    """Typed flow rows with ``reason``: NULL, 'null_key', 'long_name' or 'bad_number'.

    The first failing check wins. Each column holds its typed value where its own check
    passes and NULL where it fails; duplicates are kept.
    """
    key_null = _any([F.col(c).isNull() for c in ["date"] + FLOW_NAMES])
    long_name = _any([F.length(c) > NAME_LIMIT for c in FLOW_NAMES])
    bad_number = _any([F.col(c).isNotNull() & plain_int(c).isNull() for c in FLOW_NUMBERS])
    reason = (F.when(key_null, "null_key").when(long_name, "long_name")
              .when(bad_number, "bad_number"))
    names = [F.when(F.length(c) <= NAME_LIMIT, F.col(c)).alias(c) for c in FLOW_NAMES]
    numbers = {c: plain_int(c).alias(c) for c in FLOW_NUMBERS}
    return items.select(*keep, numbers["date"], *names, numbers["total_people"], numbers["male"],
                        numbers["female"], reason.alias("reason"))


def conform_trade_items(items: DataFrame, keep: list[str]) -> DataFrame:
    """Stored sale rows with ``reason``: NULL, 'bad_month' or 'long_value'.

    deal_date = deal_year followed by the month as two digits; NULL when 'bad_month'.
    """
    month = plain_int("deal_month")
    good_month = F.coalesce(F.col("deal_year").rlike(r"^[0-9]{4}\z") & month.between(1, 12), F.lit(False))
    deal_date = F.when(good_month, F.concat(F.col("deal_year"), F.lpad(month.cast("string"), 2, "0")))
    long_value = _any([F.length(c) > n for c, n in TRADE_WIDTHS.items()])
    reason = F.when(~good_month, "bad_month").when(long_value, "long_value")
    return items.select(*keep, "apt_name", "build_year", deal_date.alias("deal_date"), "floor",
                        "district_code", reason.alias("reason"))

"""Audits, item extraction and conformance over the landed raw service answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areaflow.functions.text import UNICODE_WHITESPACE
from areaflow.functions.numbers import plain_int, plain_long
from areaflow.operators.change import change_and_direction, previous_period_value
from areaflow.operators.conform import conform_flow_items, conform_trade_items
from areaflow.operators.reuse import computed_once
from areaflow.operators.sales import attach_district
from areaflow.sources.xml_answers import (
    TRADE_TAGS, explode_items, flow_items, parse_flow_answers, parse_trade_answers, trade_items,
)

FLOW_KEY = ["date", "from_province", "to_province", "from_district", "to_district"]
FLOW_REQUEST = ["origin_code", "dest_code", "from_ym", "to_ym"]
TRADE_UNIT = ["lawd_cd", "deal_ymd"]


# Flow answers --------------------------------------------------------------------------

def flow_response_audit(answers: DataFrame) -> DataFrame:
    """Status, item count and declared count of every flow answer."""
    return parse_flow_answers(answers).select(
        "response_id", *FLOW_REQUEST, "status", "items", "declared")


def move_item_extract(answers: DataFrame, origin_is_mvin: bool = True) -> DataFrame:
    """One text row per item of every usable flow answer, with the whitelisted tags."""
    return flow_items(answers, origin_is_mvin=origin_is_mvin)


def flow_rows_conform(answers: DataFrame, origin_is_mvin: bool = True) -> DataFrame:
    """Every flow item cast to the stored types, with a reject reason (NULL when accepted)."""
    return conform_flow_items(flow_items(answers, origin_is_mvin=origin_is_mvin), ["response_id", "item_no"])


def flow_winners(items: DataFrame) -> DataFrame:
    """Per flow key, the accepted item fetched first (then smaller response_id, then earlier item).

    One hash aggregate over a struct minimum: partial per task, so a key delivered many
    times never gathers its copies in one place.
    """
    order = F.struct("fetched_at", "response_id", "item_no", "total_people", "male", "female")
    won = items.filter(F.col("reason").isNull()).groupBy(*FLOW_KEY).agg(F.min(order).alias("_w"))
    return won.select(*FLOW_KEY, "_w.total_people", "_w.male", "_w.female")


def flow_missing_requests(answers: DataFrame) -> DataFrame:
    """Requests without any usable ('ok') answer, with their attempts and last status."""
    audit = parse_flow_answers(answers).select("response_id", "fetched_at", *FLOW_REQUEST, "status")
    last = F.max(F.struct("fetched_at", "response_id", "status"))
    per_request = (audit.groupBy(*FLOW_REQUEST)
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.bool_or(F.col("status") == "ok").alias("_answered"),
                        last.alias("_last")))
    return (per_request.filter(~F.col("_answered"))
            .select(*FLOW_REQUEST, "attempts", F.col("_last.status").alias("last_status")))


def flow_item_key_conflicts(answers: DataFrame) -> DataFrame:
    """Flow keys delivered by two or more accepted items, with how many distinct values."""
    accepted = flow_rows_conform(answers).filter(F.col("reason").isNull())
    return (accepted.groupBy(*FLOW_KEY)
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_distinct(F.struct("total_people", "male", "female")).alias("versions"))
            .filter(F.col("items") >= 2))


def flow_load_changes(answers: DataFrame, flows: DataFrame) -> DataFrame:
    """What a flow load would do per landed key: 'added', 'same' or 'ignored_change'."""
    keep = ["response_id", "fetched_at"]
    won = flow_winners(conform_flow_items(flow_items(answers, keep), [*keep, "item_no"])).select(
        *FLOW_KEY, F.col("total_people").alias("new_total"), F.col("male").alias("new_male"),
        F.col("female").alias("new_female"))
    stored = flows.select(*FLOW_KEY, F.col("total_people").alias("old_total"),
                          F.col("male").alias("old_male"), F.col("female").alias("old_female"),
                          F.lit(True).alias("_stored"))
    j = won.join(stored, FLOW_KEY, "left")
    same = (F.col("new_total").eqNullSafe(F.col("old_total"))
            & F.col("new_male").eqNullSafe(F.col("old_male"))
            & F.col("new_female").eqNullSafe(F.col("old_female")))
    outcome = (F.when(F.col("_stored").isNull(), "added").when(same, "same")
               .otherwise("ignored_change"))
    return j.select(*FLOW_KEY, outcome.alias("outcome"), "new_total", "new_male", "new_female",
                    "old_total", "old_male", "old_female")


# Sale answers --------------------------------------------------------------------------

def trade_count_audit(answers: DataFrame) -> DataFrame:
    """Declared total count against the items each sale answer holds."""
    return parse_trade_answers(answers).select(
        "response_id", "lawd_cd", "deal_ymd", "num_of_rows", "status", "declared", "parsed", "truncated")


def trade_item_extract(answers: DataFrame) -> DataFrame:
    """One text row per item of every usable sale answer, with the whitelisted tags."""
    return trade_items(answers)


def trade_rows_conform(answers: DataFrame) -> DataFrame:
    """Every sale item shaped as a stored sale row, with a reject reason (NULL when accepted)."""
    return conform_trade_items(trade_items(answers), ["response_id", "item_no"])


def trade_refetch_plan(answers: DataFrame) -> DataFrame:
    """District-months with only truncated answers, and the page size to request again."""
    ok = parse_trade_answers(answers).filter(F.col("status") == "ok")
    per_unit = (ok.groupBy(*TRADE_UNIT)
                .agg(F.bool_or("truncated").alias("_t"), F.bool_or(~F.col("truncated")).alias("_full"),
                     F.max("declared").alias("num_of_rows")))
    return per_unit.filter(F.col("_t") & ~F.col("_full")).select(
        *TRADE_UNIT, F.lit(1).alias("page_no"), F.col("num_of_rows").cast("int").alias("num_of_rows"))


def trade_month_completeness(answers: DataFrame) -> DataFrame:
    """Per month: requested district codes, those with a complete answer, and the gap."""
    per_unit = (parse_trade_answers(answers).groupBy(*TRADE_UNIT)
                .agg(F.bool_or(F.coalesce("complete", F.lit(False))).alias("_c")))
    per_month = (per_unit.groupBy("deal_ymd")
                 .agg(F.count(F.lit(1)).alias("requested"),
                      F.count(F.when(F.col("_c"), 1)).alias("complete")))
    missing = F.col("requested") - F.col("complete")
    return per_month.select("deal_ymd", "requested", "complete", missing.alias("missing"),
                            (missing == 0).alias("all_complete"))


def chosen_trade_answers(answers: DataFrame) -> DataFrame:
    """Per district-month, the complete answer fetched last (then larger response_id).

    Columns: lawd_cd, deal_ymd, response_id, fetched_at. One row per unit.
    """
    complete = parse_trade_answers(answers).filter(F.col("complete")).select(
        *TRADE_UNIT, "fetched_at", "response_id")
    won = complete.groupBy(*TRADE_UNIT).agg(F.max(F.struct("fetched_at", "response_id")).alias("_w"))
    return won.select(*TRADE_UNIT, F.col("_w.response_id").alias("response_id"),
                      F.col("_w.fetched_at").alias("fetched_at"))


def all_trade_answers(archive: DataFrame, answers: DataFrame) -> DataFrame:
    """Archived and current sale answers together; ``preferred`` is 1 for the current ones."""
    return archive.withColumn("preferred", F.lit(0)).unionByName(answers.withColumn("preferred", F.lit(1)))


def chosen_trade_items(answers: DataFrame) -> DataFrame:
    """Accepted items of the chosen answer of every district-month, with the raw price text.

    The complete answer fetched last is chosen, then the one with the larger response_id, then
    the one with the larger ``preferred`` if the answers have that column.

    The answers are parsed once, into the shared checkpoint folder. Only narrow rows (unit,
    fetch time, ids) are aggregated to choose the answers; item arrays are never sorted.
    """
    order = ["fetched_at", "response_id", *(c for c in answers.columns if c == "preferred")]
    complete = computed_once(parse_trade_answers(answers).filter(F.col("complete")).select(
        *TRADE_UNIT, *order, "item_array", F.monotonically_increasing_id().alias("_row")))
    chosen = (complete.groupBy(*TRADE_UNIT)
              .agg(F.max(F.struct(*order, "_row")).alias("_w"))
              .select(F.col("_w._row").alias("_row")))
    items = explode_items(complete.join(chosen, "_row", "left_semi"), TRADE_TAGS, ["response_id"])
    conformed = conform_trade_items(items, ["response_id", "item_no", "deal_amount"])
    return conformed.filter(F.col("reason").isNull()).drop("reason")


def _priced(items: DataFrame) -> DataFrame:
    price = plain_long(F.translate("deal_amount", f",{UNICODE_WHITESPACE}", ""))
    return items.withColumn("price", price).filter(F.col("price").isNotNull())


def trade_price_by_district_year(answers: DataFrame, districts: DataFrame) -> DataFrame:
    """Sales, mean and exact median price per district and year from the chosen answers.

    The median is Spark's exact ``percentile``, which aggregates a value -> count map
    per group with partial merges, so a group's memory follows its distinct prices.
    """
    priced = _priced(chosen_trade_items(answers))
    with_district = attach_district(priced, districts)
    year = F.substring("deal_date", 1, 4).cast("int")
    return (with_district.groupBy("district", year.alias("deal_year"))
            .agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("mean_price"),
                 F.percentile("price", 0.5).alias("median_price")))


def complex_price_change(answers: DataFrame) -> DataFrame:
    """Median sale price per apartment complex and year, and its change from the year before.

    A complex is a (district_code, apt_name) pair of the chosen answers' priced items,
    so a district's price trend can be told apart from a change in which complexes
    sold. The previous value is that of the calendar year before (NULL when the
    complex had no priced sale then). The exact median aggregates a value -> count map
    per complex and year, partially in every task.
    """
    priced = _priced(chosen_trade_items(answers)).filter(
        F.col("district_code").isNotNull() & F.col("apt_name").isNotNull())
    year = F.substring("deal_date", 1, 4).cast("int")
    yearly = (priced.groupBy("district_code", "apt_name", year.alias("deal_year"))
              .agg(F.count(F.lit(1)).alias("sales"), F.percentile("price", 0.5).alias("median_price"))
              .withColumn("complex", F.struct("district_code", "apt_name")))
    with_prev = previous_period_value(yearly, "complex", "deal_year", "median_price", "prev_median_price")
    return change_and_direction(with_prev, "median_price", "prev_median_price").select(
        "district_code", "apt_name", "deal_year", "sales", "median_price", "prev_median_price",
        "change", "direction")


def district_price_index(answers: DataFrame) -> DataFrame:
    """Yearly price index per district code from complexes sold in consecutive years.

    ``link`` is the geometric mean, over complexes sold in this and the previous calendar year,
    of the ratio of their median prices; a changing mix of complexes does not move it. The
    index starts at 100 and multiplies the links; after a year without a link it is NULL.
    """
    priced = _priced(chosen_trade_items(answers)).filter(
        (F.col("price") > 0) & F.col("district_code").isNotNull() & F.col("apt_name").isNotNull())
    yearly = (priced.groupBy("district_code", "apt_name", F.substring("deal_date", 1, 4).cast("int").alias("year"))
              .agg(F.percentile("price", 0.5).alias("value"))
              .withColumn("complex", F.struct("district_code", "apt_name")))
    ratio = F.ln(F.col("value") / F.col("previous"))
    links = (previous_period_value(yearly, "complex", "year", "value", "previous")
             .groupBy("district_code", "year")
             .agg(F.count("previous").alias("complexes"), F.avg(ratio).alias("log_link")))
    # One row per district and year. The first year never has a link, so one missing link is expected.
    so_far = Window.partitionBy("district_code").orderBy("year")
    unbroken = F.count_if(F.col("log_link").isNull()).over(so_far) == 1
    total = F.coalesce(F.sum("log_link").over(so_far), F.lit(0.0))
    return links.select("district_code", "year", "complexes", F.exp("log_link").alias("link"),
                        F.when(unbroken, 100 * F.exp(total)).alias("price_index"))


def monthly_median_prices(answers: DataFrame, districts: DataFrame) -> DataFrame:
    """Median price per named district and month (yyyymm) from the chosen answers."""
    priced = attach_district(_priced(chosen_trade_items(answers)), districts).filter(F.col("district").isNotNull())
    return priced.groupBy("district", plain_int("deal_date").alias("month")).agg(
        F.percentile("price", 0.5).alias("median_price"))


def trade_price_percentiles_approx(answers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact sales and approximate p50 and p90 price per district code and month."""
    priced = _priced(chosen_trade_items(answers))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (priced.groupBy("district_code", "deal_date")
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("district_code", "deal_date", "sales",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))

"""Raw XML answers of the flow and sale services, parsed in the JVM with ``from_xml``.

One answer is one row (``body`` holds the XML text). Parsing keeps only whitelisted
item tags, so Spark reads no other element into memory. Every value stays text here;
casting and validation happen in the conform steps.

Flow answers carry their items at ``response/body/items/item`` or, with a bare
``body`` root, at ``body/items/item``; sale answers at ``response/body/items/item``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaflow.functions.numbers import plain_int
from areaflow.functions.text import strip_text
from areaflow.operators.partitioning import spread_if_narrow

# Flow item tags and the column each becomes. The mvin* tags describe the origin and
# the mvt* tags the destination.
FLOW_TAGS = {
    "statsYm": "date",
    "mvinCtpvNm": "from_province",
    "mvinSggNm": "from_district",
    "mvtCtpvNm": "to_province",
    "mvtSggNm": "to_district",
    "totNmprCnt": "total_people",
    "maleNmprCnt": "male",
    "femlNmprCnt": "female",
}
FLOW_ITEM_COLUMNS = ["date", "from_province", "to_province", "from_district", "to_district",
                     "total_people", "male", "female"]

# Sale item tags and the column each becomes.
TRADE_TAGS = {
    "aptNm": "apt_name",
    "buildYear": "build_year",
    "dealAmount": "deal_amount",
    "dealYear": "deal_year",
    "dealMonth": "deal_month",
    "floor": "floor",
    "sggCd": "district_code",
}
TRADE_ITEM_COLUMNS = ["apt_name", "build_year", "deal_amount", "deal_year", "deal_month", "floor",
                      "district_code"]

_CORRUPT = "_corrupt_record"
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                "ignoreSurroundingSpaces": "false"}
# Comments, CDATA sections, instructions and a doctype, whose text could look like tags. One that is
# never closed takes the rest of the text with it and leaves its first character, which no valid
# document has after its root.
# All of them share the first character, so that other text costs one comparison a character.
_NO_ELEMENTS = (r"(?s)<(?:!--.*?-->|!\[CDATA\[.*?\]\]>|\?.*?\?>|!DOCTYPE[^>\[]*+(?:\[[^\]]*+\])?+[^>]*+>|(?<=(<))[!?].*)")
# Runs of characters are taken as a whole: a group repeated per character would need a stack as deep
# as the text is long.
_ROOT_PATTERN = r"^[\x{FEFF}\s]*+<([A-Za-z_][-\w.:]*+)"
# The root, without those, up to its first closing tag (the services never nest the root's name),
# then white space alone.
_WHOLE_DOCUMENT = _ROOT_PATTERN + r"(?=[\s/>])(?:[^<]*?/>|(?>(?s:.*?)</\1\s*+>))\s*+\z"


def _item_type(tags: dict[str, str]) -> str:
    return "array<struct<" + ",".join(f"{t}:string" for t in tags) + ">>"


def _answer_schema(tags: dict[str, str], bare_body_root: bool) -> str:
    items = f"struct<item:{_item_type(tags)}>"
    body = f"struct<items:{items},totalCount:string>"
    fields = [f"body:{body}"]
    if bare_body_root:
        fields += [f"items:{items}", "totalCount:string"]
    fields.append(f"{_CORRUPT}:string")
    return "struct<" + ",".join(fields) + ">"


def _elements(body: Column) -> Column:
    """The text of a document without comments, CDATA sections, instructions and doctype."""
    return F.regexp_replace(body, _NO_ELEMENTS, "$1")


def _parse(answers: DataFrame, tags: dict[str, str], bare_body_root: bool) -> DataFrame:
    """Add ``_x`` (parsed tree), ``_root`` (name of the root element) and ``well_formed`` to each answer row.

    The parse is emitted by a generator (``inline_outer`` of a one-element array, so
    exactly one row per answer). Filters on what is derived from the parse cannot be
    pushed below a generator's output, so each body is parsed once, after the spread;
    through a plain projection the optimizer would push such filters down with
    ``from_xml`` inlined once per use. The root's name, which also takes a pass over the
    text, comes out of the same generator. Filters on the raw columns still reach the scan.
    """
    x = F.from_xml(F.col("body"), _answer_schema(tags, bare_body_root), _XML_OPTIONS)
    # The name is found only if nothing follows the root.
    root = F.regexp_extract(_elements(F.col("body")), _WHOLE_DOCUMENT, 1)
    parsed = spread_if_narrow(answers).select("*", F.inline_outer(F.array(F.struct(x.alias("_x"), root.alias("_root")))))
    well_formed = F.col("_x").isNotNull() & F.col(f"_x.{_CORRUPT}").isNull() & (F.col("_root") != "")
    return parsed.withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))


def _count(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def parse_flow_answers(answers: DataFrame) -> DataFrame:
    """Flow answers with their status, item array, item count and declared count.

    status: 'no_answer' (no HTTP status), 'http_error' (not 200), 'malformed' (not
    well-formed XML), 'error_envelope' (neither items nor totalCount under
    response/body or body) or 'ok'. Adds ``item_array``, ``items`` and ``declared``
    (both NULL unless 'ok').
    """
    p = _parse(answers, FLOW_TAGS, bare_body_root=True)
    is_response = F.col("_root") == "response"
    is_body = F.col("_root") == "body"
    items_el = F.when(is_response, F.col("_x.body.items")).when(is_body, F.col("_x.items"))
    count_el = F.when(is_response, F.col("_x.body.totalCount")).when(is_body, F.col("_x.totalCount"))
    status = (F.when(F.col("http_status").isNull(), "no_answer")
              .when(F.col("http_status") != 200, "http_error")
              .when(~F.col("well_formed"), "malformed")
              .when(items_el.isNull() & count_el.isNull(), "error_envelope")
              .otherwise("ok"))
    arr = items_el.getField("item")
    ok = F.col("status") == "ok"
    return (p.withColumn("status", status)
            .withColumn("item_array", F.when((F.col("http_status") == 200) & F.col("well_formed"), arr))
            .withColumn("items", F.when(ok, _count(F.col("item_array"))).cast("int"))
            .withColumn("declared", F.when(ok, plain_int(strip_text(count_el))))
            .drop("_x", "_root"))


def parse_trade_answers(answers: DataFrame) -> DataFrame:
    """Sale answers with status, declared and parsed counts and whether the page is truncated.

    status: 'no_answer', 'http_error', 'malformed' (not well-formed, or a totalCount that
    is not an integer), 'error_envelope' (no response/body element) or 'ok'. For 'ok'
    rows: ``declared`` (0 when totalCount is absent), ``parsed`` items and
    ``truncated`` = parsed < declared; ``complete`` = 'ok' and not truncated.
    """
    p = _parse(answers, TRADE_TAGS, bare_body_root=False)
    has_body = (F.col("_root") == "response") & F.col("_x.body").isNotNull()
    count_text = F.col("_x.body.totalCount")
    count_value = plain_int(strip_text(count_text))
    status = (F.when(F.col("http_status").isNull(), "no_answer")
              .when(F.col("http_status") != 200, "http_error")
              .when(~F.col("well_formed"), "malformed")
              .when(~has_body, "error_envelope")
              .when(count_text.isNotNull() & count_value.isNull(), "malformed")
              .otherwise("ok"))
    ok = F.col("status") == "ok"
    arr = F.when(has_body, F.col("_x.body.items.item"))
    return (p.withColumn("status", status)
            .withColumn("item_array", F.when((F.col("http_status") == 200) & F.col("well_formed"), arr))
            .withColumn("declared", F.when(ok, F.coalesce(count_value, F.lit(0))).cast("int"))
            .withColumn("parsed", F.when(ok, _count(F.col("item_array"))).cast("int"))
            .withColumn("truncated", F.when(ok, F.col("parsed") < F.col("declared")))
            .withColumn("complete", ok & ~F.col("truncated"))
            .drop("_x", "_root"))


def explode_items(parsed: DataFrame, tags: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per item of each answer: ``keep`` columns, item_no (1-based), cleaned tag text.

    Text loses Unicode white space at both ends; empty, blank or absent tags are NULL.

    ``posexplode_outer`` plus a filter on the position is used on purpose: for a plain
    ``posexplode`` the optimizer infers ``size(item_array) > 0`` and pushes it below
    the parse, where it would inline ``from_xml`` once per use. The stripped texts come out of
    a generator too, so that checks and filters on them do not strip them again.
    """
    exploded = (parsed.select(*keep, F.posexplode_outer("item_array").alias("_pos", "_item"))
                .filter(F.col("_pos").isNotNull()))
    texts = F.struct(*(strip_text(F.col("_item").getField(tag)).alias(name) for tag, name in tags.items()))
    stripped = exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("item_no"), F.inline(F.array(texts)))
    return stripped.select(*keep, "item_no", *(F.nullif(F.col(name), F.lit("")).alias(name) for name in tags.values()))


def flow_tags(origin_is_mvin: bool = True) -> dict[str, str]:
    """The flow tag mapping. By default the mvin* tags are the origin and the mvt* tags
    the destination; ``origin_is_mvin=False`` reads them the other way round.

    The tag names alone do not settle the direction. Reversing it swaps inflow and
    outflow (so net movement changes sign) but leaves turnover unchanged.
    """
    if origin_is_mvin:
        return dict(FLOW_TAGS)
    swap = {"from_province": "to_province", "to_province": "from_province",
            "from_district": "to_district", "to_district": "from_district"}
    return {tag: swap.get(col, col) for tag, col in FLOW_TAGS.items()}


def flow_items(answers: DataFrame, keep: list[str] | None = None, origin_is_mvin: bool = True) -> DataFrame:
    """Items of the flow answers with status 200 and well-formed XML."""
    keep = keep or ["response_id"]
    items = explode_items(parse_flow_answers(answers), flow_tags(origin_is_mvin), keep)
    return items.select(*keep, "item_no", *FLOW_ITEM_COLUMNS)


def trade_items(answers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Items of the sale answers with status 200 and well-formed XML."""
    keep = keep or ["response_id"]
    items = explode_items(parse_trade_answers(answers), TRADE_TAGS, keep)
    return items.select(*keep, "item_no", *TRADE_ITEM_COLUMNS)

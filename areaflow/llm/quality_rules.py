"""Quality rules over whole documents, as DataFrame expressions.

``quality_measures`` counts words, symbols, repeated lines and repeated word windows of every
text. ``first_broken_rule`` checks a text against a list of rules that stops at the first one
that rejects it. A sample decides the order: each rule is timed and its rejections are
counted, and the rules that reject most for their cost come first. The order changes the
work, never the verdict.

Words are separated by ASCII white space. Null and empty texts have no words.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 400


@dataclass(frozen=True)
class Rule:
    """A document that meets ``rejects`` (an SQL condition) is rejected."""

    name: str
    rejects: str


#: Rules over columns text, n_words and word_chars.
RULES = (
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("symbols", "char_length(regexp_replace(text, '[^#*$%&|<>]+', '')) > 0.3 * n_words"),
    Rule("shouting", "char_length(regexp_replace(text, '[^A-ZÀ-Þ]+', '')) > 0.5 * word_chars"),
)


def _with_words(documents: DataFrame) -> DataFrame:
    """Adds ``words``, split once: it is read more than once below, so Spark keeps it as a column."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), lambda w: w != "")
    return (documents.withColumn("words", words)
            .withColumns({"n_words": F.size("words").cast("long"),
                          "word_chars": F.char_length(F.array_join("words", "")).cast("long")}))


def quality_measures(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` (which include text), n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words.

    n_repeat_words counts the words in windows of three that occur twice or more in the text.
    Windows are sorted by hash with their position, so the work stays near-linear in the text.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _with_words(documents).withColumns({
        "n_symbols": F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
        "lines": lines,
        "windows": F.expr("""
            slice(transform(
                arrays_zip(words, slice(words, 2, greatest(size(words) - 1, 0)), slice(words, 3, greatest(size(words) - 2, 0))),
                w -> xxhash64(w.words, w.`1`, w.`2`)), 1, greatest(size(words) - 2, 0))"""),
    })
    # Most texts repeat nothing, which a hash set tells; only the others are sorted.
    ordered = F.expr("""
        if(size(array_distinct(windows)) < size(windows),
           sort_array(transform(windows, (h, i) -> struct(h as hash, i as place))), null)""")
    # Neighbours in the sorted windows with equal hashes are repeats; each gives both places.
    places = F.expr("""
        sort_array(array_distinct(flatten(transform(
            filter(arrays_zip(ordered, slice(ordered, 2, size(ordered))), p -> p.ordered.hash = p.`1`.hash),
            p -> array(p.ordered.place, p.`1`.place)))))""")
    repeated = F.expr("""
        aggregate(arrays_zip(places, slice(places, 2, size(places))), 0L,
                  (n, p) -> n + least(3, coalesce(p.`1` - p.places, 3)))""")
    return counted.withColumn("ordered", ordered).withColumn("places", places).select(
        *documents.columns, "n_words", "word_chars",
        F.coalesce(F.col("n_symbols").cast("long"), F.lit(0)).alias("n_symbols"),
        F.coalesce((F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"), F.lit(0)).alias("n_dup_lines"),
        F.coalesce(repeated, F.lit(0)).alias("n_repeat_words"))


def ordered_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second, measured one by one on ``rows`` documents."""
    sample = _with_words(documents.select("text").limit(rows)).checkpoint()
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule.rejects))).first()[0]
        worth[rule] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule])


def first_broken_rule(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a row with text, n_words and word_chars, else null."""
    broken = F.lit(None).cast("string")
    for rule in reversed(rules):
        broken = F.when(F.expr(rule.rejects), rule.name).otherwise(broken)
    return broken


def _judged(documents: DataFrame, min_words: int, max_repeated: float) -> DataFrame:
    rules = ordered_rules(documents)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return quality_measures(documents).withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(first_broken_rule(rules).isNull()))


def quality_report(documents: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """The measures of every document, whether they fail the base limits, and whether it is kept.

    A document fails the base limits with fewer than ``min_words`` words or with more than
    ``max_repeated`` of them in repeated windows; only the others are checked against the rules.
    """
    return _judged(documents.select("doc_id", "text"), min_words, max_repeated).drop("text")


def good_documents(documents: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that ``quality_report`` keeps, with all their columns."""
    rows = documents.select("text", F.struct("*").alias("document"))
    # A filter is not pushed below a generator; below the projections, it would count every text many times.
    judged = _judged(rows, min_words, max_repeated).select(F.inline(F.array(F.struct("document", "kept"))))
    return judged.where("kept").select("document.*")

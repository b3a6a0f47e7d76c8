"""Removal of sentences and lines that an earlier document, or the same one, already holds.

A unit starts at every sentence or line and runs over whole ones until it has ``MIN_WORDS``
words, so that short sentences are only removed together with their neighbours. Every whole line
is a unit too, however short, and so are the last sentences of a line that have as many words
together. Repeated units that lie side by side are removed if they have ``MIN_WORDS`` words together,
so a short line that many texts share stays, unless more repeated text stands beside it. Units are
normalised (lower case, single spaces) and hashed; the earliest unit of each digest, by doc_id
and then by place, stays, and the text of all others is removed.

Offsets are code points of the original text. Null texts count as empty, and a document without
doc_id is left as it is. A row that is given twice counts once, and both copies keep the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 13
BREAK = re.compile(r"[.!?]\s+|\n\s*")


def find_units(text: str, min_words: int = MIN_WORDS) -> list[tuple[bytes, int, int]]:
    """Digest, start and stop of every unit: runs from each sentence on, whole lines, and the ends of lines."""
    breaks = list(BREAK.finditer(text))
    starts = [0, *(m.end() for m in breaks), len(text)]
    words = [text[a:b].lower().split() for a, b in pairwise(starts)]
    runs, last, held = set(), 0, 0
    for first, own in enumerate(words):
        while held < min_words and last < len(words):
            held += len(words[last])
            last += 1
        if held < min_words:
            break
        if own:
            runs.add((first, last))
        held -= len(own)
    line = 0
    for end in [*(k for k, m in enumerate(breaks, 1) if "\n" in m[0]), len(words)]:
        first, held = end, 0
        while first > line and held < min_words:
            first -= 1
            held += len(words[first])
        if held:
            runs |= {(line, end), (first, end)}
        line = end
    units = {}
    for first, last in sorted(runs):  # of runs that differ in white space alone, the longest stays
        joined = " ".join(" ".join(w) for w in words[first:last] if w)
        units[xxhash.xxh3_128_digest(joined.encode("utf-8", "replace")), starts[first]] = starts[last]
    return [(digest, start, stop) for (digest, start), stop in units.items()]


def _units(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """Units of each batch; those repeated within it are marked and get a digest of their own place."""
    for batch in batches:
        rows = pd.DataFrame([(*unit, doc_id) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                             for unit in find_units(text or "", min_words)], columns=["digest", "start", "stop", "doc_id"])
        rows = rows.drop_duplicates(["digest", "doc_id", "start"]).sort_values(["doc_id", "start"])
        rows["again"] = rows.duplicated("digest")
        places = zip(rows.loc[rows["again"], "doc_id"], rows.loc[rows["again"], "start"], strict=True)
        rows.loc[rows["again"], "digest"] = pd.Series(
            [xxhash.xxh3_64_digest(f"{d} {s}") for d, s in places], index=rows.index[rows["again"]], dtype=object)
        yield rows


def _cut(min_words: int) -> Column:
    @F.pandas_udf("text string, removed array<struct<start: long, stop: long>>")
    def of(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, found in zip(texts, spans, strict=True):
            runs: list[dict[str, int]] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in (found if found is not None else [])):
                if runs and start <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                else:
                    runs.append({"start": start, "stop": stop})
            text = text or ""
            runs = [run for run in runs if len(text[run["start"]:run["stop"]].split()) >= min_words]
            borders = [0, *(b for run in runs for b in (run["start"], run["stop"])), len(text)]
            kept.append("".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
            removed.append(runs)
        return pd.DataFrame({"text": kept, "removed": removed})

    return of.asNondeterministic()("text", "spans")


def without_repeated_sentences(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: doc_id, the text that is left, what was removed, and its number of code points."""
    texts = documents.select("doc_id", "text")
    units = texts.where("doc_id is not null").mapInPandas(
        lambda batches: _units(batches, min_words), "digest binary, start long, stop long, doc_id long, again boolean")
    place = F.rank().over(Window.partitionBy("digest").orderBy("doc_id", "start"))
    later = units.withColumn("place", place).where("again or place > 1")
    spans = later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", _cut(min_words).alias("cut")).select(
        "doc_id", "cut.*", F.expr("aggregate(cut.removed, 0L, (n, s) -> n + s.stop - s.start)").alias("n_removed"))

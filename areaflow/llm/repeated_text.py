"""Exact removal of long byte strings that repeat anywhere in the corpus.

The method is bucket-pointer refinement on a sparse suffix array. Every string of ``LENGTH``
bytes has one anchor, the q-gram of lowest hash in it, so equal strings have equal anchors.
An anchor's range is all strings that it is the anchor of.

1. Anchors fall into buckets by their q-gram.
2. A bucket is refined by the identifiers of the q-grams at later offsets of the range. In a
   refined bucket, every range but the earliest one repeats as a whole.
3. Where a bucket splits, the earliest ranges of its parts are refined by the q-grams next to
   the anchor. Every string holds the one before it or the one after it, so a range that shares
   neither with another has no string in common with any.
4. The others are refined again, string by string, with the same identifiers, and all strings but
   the earliest are repeats. The ranges of a small bucket are compared in one task. A bucket of
   more than ``MOST_HELD`` ranges, such as that of a phrase with other text around it in very many
   documents, skips step 3, is dealt out by the identifiers of its strings and read in their
   order, so that no task holds it.

Repeats within a task are settled there, so that text copied very often sends one row per task.

Documents are compared as UTF-8 in the order of doc_id, and no match crosses documents. A row that is
given twice counts once, and both copies keep the same text; a doc_id must not stand for different
texts. A document without doc_id is left as it is. Null texts count as empty. Identifiers are 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 100
GRAM = 32
WINDOWS = LENGTH - GRAM + 1
#: Ranges of one bucket that a task holds at once.
MOST_HELD = 1000
#: Bytes that are hashed at once, so that the arrays stay in a core's cache.
CHUNK = 1 << 16
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
FACTORS = np.random.default_rng(8).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
HIGH = np.uint64(0xFFFFFFFF00000000)
LOW = np.uint64(0xFFFFFFFF)
#: Places hold, from the lowest bit: a mark, the number of strings less one (7 bits), two sides (12 bits each), the start.
SIDES = (8, 20)
START = 32


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * FACTORS[0] + b
    x ^= x >> np.uint64(31)
    x *= FACTORS[1]
    return x ^ x >> np.uint64(29)


def _gram_ids(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, by doubling."""
    by_width, width = {1: BYTE_VALUES[data]}, 1
    while 2 * width <= GRAM:
        part = by_width[width]
        by_width[2 * width] = part[:-width] * FACTORS[2 + width.bit_length()] + part[width:]
        width *= 2
    out, done = by_width[width], width
    for width in sorted(by_width, reverse=True):
        if GRAM - done >= width:
            rest = by_width[width][done:]
            out = out[:len(rest)] * FACTORS[1] + rest
            done += width
    return _mixed(out, out >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def _refined(ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One identifier for the text from string ``first`` to the end of string ``last``, from its q-grams."""
    end = last + LENGTH - GRAM
    out = _mixed(ids[first], (last - first).astype(np.uint64))
    for offset in range(GRAM, WINDOWS + LENGTH, GRAM):
        out = _mixed(out, ids[np.minimum(first + offset, end)])
    return out


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined or cut to about ``CHUNK`` bytes: data, and of each part its text, offset there and end in data."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - LENGTH + 1, 0), CHUNK):
            parts.append((text[offset:offset + CHUNK + LENGTH - 1], number, offset))
            size += len(parts[-1][0])
            if size >= CHUNK:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, numbers, offsets = zip(*parts, strict=True)
    return (np.frombuffer(b"".join(data), np.uint8), np.array(numbers), np.array(offsets),
            np.cumsum([len(d) for d in data]))


def _sides(ids: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Short identifiers of the q-grams before and after each anchor, as bits of a place; 0 if no string needs that side.

    A string that starts at least a q-gram before its anchor holds the q-gram before it, any other the one after it.
    """
    out = np.zeros(len(anchor), dtype=np.int64)
    for shift, at, needed in zip(SIDES, (anchor - GRAM, anchor + GRAM), (anchor - first >= GRAM, anchor - last < GRAM), strict=True):
        out[needed] |= (ids[at[needed]] % np.uint64(4095)).astype(np.int64) + 1 << shift
    return out


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    """Which rows equal the one before them, as the places of a repeated row do."""
    return np.concatenate([[False], np.logical_and.reduce([c[1:] == c[:-1] for c in columns])])


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per anchor. ``place`` holds the range's start, sides and number of strings less one, and whether it is settled."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        found = []
        for data, numbers, offsets, ends in _chunks([(t or "").encode("utf-8", "replace") for t in batch["text"]]):
            ids = _gram_ids(data)
            ranked = ids & HIGH | np.arange(len(ids), dtype=np.uint64)
            anchor = (_lowest(ranked, WINDOWS) & LOW).astype(np.int64)
            whole = np.ones(len(anchor), bool)
            for end in ends[:-1]:
                whole[end - LENGTH + 1:end] = False
            edge = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(whole) != 0)) + 1
            first, last = np.concatenate([[0], edge]), np.concatenate([edge, [len(anchor)]]) - 1
            first, last = first[whole[first]], last[whole[first]]
            part = np.searchsorted(ends, first, side="right")
            start = first - np.concatenate([[0], ends])[part] + offsets[part]
            found.append((ids[anchor[first]] >> np.uint64(33), _refined(ids, first, last),
                          doc_ids[numbers[part]],
                          start << START | _sides(ids, anchor[first], first, last) | last - first << 1))
        if not found:
            continue
        bucket, refined, doc_id, place = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((place, doc_id, refined))
        once = np.sort(order[~_same_as_before(refined[order], doc_id[order], place[order])])
        if len(once) < len(order):
            bucket, refined, doc_id, place = bucket[once], refined[once], doc_id[once], place[once]
            order = np.lexsort((place, doc_id, refined))
        again = order[1:][refined[order[1:]] == refined[order[:-1]]]
        place[again] |= 1
        bucket[again] = refined[again] * doc_id[again].astype(np.uint64) + place[again].astype(np.uint64) >> np.uint64(33)
        yield pd.DataFrame({"bucket": bucket.astype(np.int32), "refined": refined.view(np.int64),
                            "doc_id": doc_id, "place": place})


def _settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated ranges (without bucket), and ranges that must be refined again (with it); rows are ordered."""
    carried, asked = None, False  # the first range of the last refined bucket so far
    for batch in batches:
        known = batch["place"] & 1 == 1
        yield batch.loc[known, ["doc_id", "place"]].assign(bucket=None)
        rows = batch[~known]
        if rows.empty:
            continue
        rows = rows if carried is None else pd.concat([carried, rows])
        rows = rows[~_same_as_before(*(rows[c].to_numpy() for c in ("bucket", "refined", "doc_id", "place")))]
        bucket, refined = rows["bucket"].to_numpy(), rows["refined"].to_numpy()
        new_bucket = np.concatenate([[True], np.diff(bucket) != 0])
        earliest = new_bucket | np.concatenate([[True], np.diff(refined) != 0])
        yield rows.loc[~earliest, ["doc_id", "place"]].assign(bucket=None)
        group = np.cumsum(new_bucket) - 1
        splits = np.bincount(group[earliest]) > 1
        splits[0] |= asked
        ask = earliest & splits[group]
        ask[0] &= not asked
        yield rows.loc[ask, ["doc_id", "place", "bucket"]]
        carried, asked = rows.iloc[[np.flatnonzero(earliest)[-1]]], bool(splits[-1])


def _sharing_a_side(rows: pd.DataFrame) -> pd.DataFrame:
    """The ranges that share a q-gram next to the anchor with another of their bucket, and all of large buckets."""
    bucket, place = rows["bucket"].to_numpy().astype(np.int64), rows["place"].to_numpy()
    shared = place & 1 == 1
    for shift in SIDES:
        side = place >> shift & 4095
        _, number, times = np.unique(bucket << 12 | side, return_inverse=True, return_counts=True)
        shared |= (side > 0) & (times[number] > 1)
    return rows[shared]


def _with_large_marked(found: Iterator[pd.DataFrame], most_held: int) -> Iterator[pd.DataFrame]:
    """``found`` without ranges that share no string with others of their bucket.

    The lowest bit of ``place`` is set where a bucket has over ``most_held`` ranges to refine again.
    """
    held, large = None, None  # the ranges of the last bucket so far, or that bucket if it is known to be large
    for rows in found:
        if rows.empty or rows["bucket"].iloc[0] is None:
            yield rows
            continue
        rows = rows if held is None else pd.concat([held, rows])
        bucket = rows["bucket"].to_numpy()
        group = np.cumsum(np.concatenate([[True], np.diff(bucket) != 0])) - 1
        marked = np.bincount(group) > most_held
        marked[0] |= bucket[0] == large
        rows = rows.assign(place=rows["place"].to_numpy() | marked[group])
        if marked[-1]:
            yield _sharing_a_side(rows)
            held, large = None, bucket[-1]
        else:
            yield _sharing_a_side(rows[group < group[-1]])
            held, large = rows[group == group[-1]], None
    if held is not None:
        yield _sharing_a_side(held)


def _strings(context: list[bytes], doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifier, document and start of every string of some ranges."""
    size = np.array([len(c) for c in context])
    ids = _gram_ids(np.frombuffer(b"".join(context), np.uint8))
    strings = size - LENGTH + 1
    row = np.repeat(np.arange(len(size)), strings)
    within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = np.repeat(np.cumsum(size) - size, strings) + within
    return _refined(ids, at, at), doc_id[row], start[row] + within


def _earliest_and_repeats(string: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Where each string occurs first, and the runs (doc_id, start, stop) of all other strings."""
    order = np.lexsort((start, doc_id, string))
    order = order[~_same_as_before(string[order], doc_id[order], start[order])]
    new = np.concatenate([[True], np.diff(string[order]) != 0])
    again = order[~new]
    again = again[np.lexsort((start[again], doc_id[again]))]
    doc_id, start = doc_id[again], start[again]
    edge = np.flatnonzero((np.diff(doc_id) != 0) | (np.diff(start) != 1)) + 1
    first = np.concatenate([[0], edge]).astype(int)[:len(again)]
    last = np.concatenate([edge, [len(again)]]).astype(int)[:len(first)] - 1
    return order[new], pd.DataFrame({"doc_id": doc_id[first], "start": start[first], "stop": start[last] + LENGTH})


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each range that must be refined again, or, in large buckets, its strings.

    A string has its identifier as key and no context. Strings that occur earlier in the batch are
    settled: their runs have a ``stop`` and a key of their own place.
    """
    for batch in batches:
        small, large = [], []
        for doc_id, text, asks in zip(batch["doc_id"], batch["text"], batch["asks"], strict=True):
            if asks is not None and len(asks):
                data = (text or "").encode("utf-8", "replace")
                for ask in asks:
                    start, more = ask["place"] >> START, (ask["place"] & 255) >> 1
                    (large if ask["place"] & 1 else small).append(
                        (ask["bucket"], doc_id, start, data[start:start + more + LENGTH]))
        if small:
            yield pd.DataFrame(small, columns=["key", "doc_id", "start", "context"]).astype({"doc_id": "int64"}).assign(stop=None)
        for some in range(0, len(large), MOST_HELD * 10):
            _, doc_ids, starts, context = zip(*large[some:some + MOST_HELD * 10], strict=True)
            string, doc_id, start = _strings(list(context), np.array(doc_ids, np.int64), np.array(starts, np.int64))
            earliest, runs = _earliest_and_repeats(string, doc_id, start)
            earliest.sort()  # neighbours stay together, so that the shuffled rows compress well
            yield pd.DataFrame({"key": string[earliest].view(np.int64), "doc_id": doc_id[earliest],
                                "start": start[earliest], "context": None, "stop": None})
            own = _mixed(runs["doc_id"].to_numpy().astype(np.uint64), runs["start"].to_numpy().astype(np.uint64))
            yield runs.assign(key=own.view(np.int64), context=None)


def _repeated_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings that occur in an earlier range of their bucket.

    Rows with a context come first, in the order of their buckets, and then single strings, in the
    order of their identifiers and places.
    """
    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        return _earliest_and_repeats(*_strings(rows["context"].tolist(), rows["doc_id"].to_numpy(), rows["start"].to_numpy()))[1]

    kept: list[pd.DataFrame] = []
    last_string = None  # the last single string so far
    for batch in batches:
        single = batch["context"].isna()
        settled = batch["stop"].notna()
        yield batch.loc[settled, ["doc_id", "start", "stop"]]
        strings = batch[single & ~settled]
        if not strings.empty:
            strings = strings[["key", "doc_id", "start"]]
            strings = strings if last_string is None else pd.concat([last_string, strings])
            strings = strings[~_same_as_before(*(strings[c].to_numpy() for c in strings))]
            again = strings[_same_as_before(strings["key"].to_numpy())]
            yield pd.DataFrame({"doc_id": again["doc_id"], "start": again["start"], "stop": again["start"] + LENGTH})
            last_string = strings.iloc[-1:]
        batch = batch[~single]
        if batch.empty:
            continue
        last = batch["key"].iloc[-1]
        ended = batch["key"] != last
        if kept and (ended.any() or kept[0]["key"].iloc[0] != last):
            yield repeats(pd.concat([*kept, batch[ended]]))
            kept = []
        elif ended.any():
            yield repeats(batch[ended])
        kept.append(batch[~ended])
    if kept:
        yield repeats(pd.concat(kept))


def repeated_spans(texts: DataFrame, most_held: int = MOST_HELD) -> DataFrame:
    """``texts`` with places and spans: the repeated bytes of every document, still overlapping and in no order.

    ``places`` are packed ranges and ``spans`` are (start, stop); ``_merged`` puts them together.
    Pass doc_id, text and only such other columns as are read from the result, so that the texts are
    shuffled once for both joins.
    """
    anchors = texts.where("doc_id is not null").select("doc_id", "text").mapInPandas(_ranges, "bucket int, refined long, doc_id long, place long")
    found = (anchors.repartition("bucket").sortWithinPartitions("bucket", "refined", "doc_id", "place")
             .mapInPandas(lambda batches: _with_large_marked(_settled(batches), most_held),
                          "doc_id long, place long, bucket int"))
    by_document = found.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("bucket").isNull(), F.col("place"))).alias("places"),
        F.collect_list(F.when(F.col("bucket").isNotNull(), F.struct("bucket", "place"))).alias("asks")).checkpoint()
    # Both joins below keep all documents, so that Spark shuffles the texts once and uses them twice.
    contexts = texts.join(by_document.select("doc_id", "asks"), "doc_id", "left").mapInPandas(
        _contexts, "key long, doc_id long, start long, context binary, stop long")
    spans = (contexts.repartition("key").sortWithinPartitions(F.col("context").isNull(), "key", "doc_id", "start")
             .mapInPandas(_repeated_strings, "doc_id long, start long, stop long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    both = by_document.select("doc_id", "places").join(spans, "doc_id", "full")
    return texts.join(both, "doc_id", "left")


def _merged(places: np.ndarray | None, spans: list | None) -> list[tuple[int, int]]:
    """Maximal runs of removed bytes."""
    found = [(p >> START, (p >> START) + ((p & 255) >> 1) + LENGTH) for p in (places.tolist() if places is not None else [])]
    found += [(s["start"], s["stop"]) for s in (spans if spans is not None else [])]
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(found):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    return runs


def _removal() -> Column:
    @F.pandas_udf("kept binary, removed array<struct<start: long, stop: long>>")
    def of(texts: pd.Series, places: pd.Series, spans: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, *found in zip(texts, places, spans, strict=True):
            data, runs = (text or "").encode("utf-8", "replace"), _merged(*found)
            ends = [0, *(stop for _, stop in runs)]
            starts = [*(start for start, _ in runs), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(ends, starts, strict=True)))
            removed.append([{"start": a, "stop": b} for a, b in runs])
        return pd.DataFrame({"kept": kept, "removed": removed})

    return of.asNondeterministic()("text", "places", "spans")


def without_repeats(documents: DataFrame, most_held: int = MOST_HELD) -> DataFrame:
    """One row per document: doc_id, n_bytes, the bytes that are left (kept) and the runs that were removed."""
    return repeated_spans(documents.select("doc_id", "text"), most_held).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), _removal().alias("r")
    ).select("doc_id", "n_bytes", "r.kept", "r.removed")


def _as_text(data: Column | str) -> Column:
    """Bytes as text, without the characters that a cut left incomplete."""
    @F.pandas_udf("string")
    def of(values: pd.Series) -> pd.Series:
        return values.map(lambda d: d.decode("utf-8", "ignore"))

    return of(data)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated bytes taken out of their texts."""
    rest = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text"))
    cleaned = repeated_spans(documents.select("doc_id", "text", rest.alias("rest"))).select("rest", _removal().alias("r")).select("rest", _as_text("r.kept").alias("text"))
    return cleaned.select(*(F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in documents.columns))


def repeat_report(documents: DataFrame) -> DataFrame:
    """The size of what was removed from each document, and the digest of what is left."""
    return without_repeats(documents).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Periodic runs of words: stretches of a text that repeat one passage several times in a row.

A run is a stretch of words with smallest period q (words q apart are equal) that no neighbouring
word extends, and that is at least ``MIN_REPEATS`` times as long as its period and ``MIN_WORDS``
words long.

Runs are found on an enhanced suffix array of the words, without building tree nodes:

1. The array is sorted by prefix doubling; the ranks of each round stay, since they tell in a few
   steps how far two suffixes agree, forwards and backwards.
2. Each place between two neighbours in the array, where they agree on ``depth`` words, splits an
   LCP interval in two. Every suffix i of the smaller side is tested: if the suffix i + depth or
   i - depth lies on the other side, then ``depth`` words stand twice in a row there and the next
   word breaks the period (a branching tandem repeat). The inverse array answers that at once.
3. Each run ends with one such square. Rotating it to the left, as long as words agree, gives the
   whole run; runs found with a multiple of their period are merged into that of the smallest one.

Many texts are sorted together, with words told apart by text, so no run crosses texts. Null and
empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
#: Words that are sorted at once; a longer text is sorted alone.
WORDS_AT_ONCE = 200_000
#: Suffixes that are tested at once.
TESTS_AT_ONCE = 1 << 20

RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _suffix_array(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and the rank of every suffix by its first 1, 2, 4, ... words.

    Equal ranks mean equal words; the last ranks are all different. Each array of ranks has one more
    place, for the end of the words.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.concatenate([[True], np.diff(words[order]) != 0])
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, width = [rank.astype(np.int32)], 1
    while True:
        last = np.concatenate([new[1:], [True]])
        open_places = np.flatnonzero(~(new & last))  # places in groups of equal ranks
        if not len(open_places):
            return order, ranks
        suffixes = order[open_places]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)] + 1
        by_key = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by_key], key[by_key]
        order[open_places] = suffixes
        new[open_places] = np.concatenate([[True], np.diff(key) != 0])
        first = np.where(new[open_places], open_places, 0)
        rank[suffixes] = np.maximum.accumulate(first)
        ranks.append(rank.astype(np.int32))
        width *= 2


def _agreeing(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are equal from positions a and b on."""
    end, agreed = len(ranks[0]) - 1, np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = ranks[level]
        same = rank[np.minimum(a + agreed, end)] == rank[np.minimum(b + agreed, end)]
        agreed[same] += 1 << level
    return agreed


def _agreeing_before(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are equal before positions a < b."""
    agreed = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        from_a = a - agreed - (1 << level)
        from_b = b - agreed - (1 << level)
        same = (from_a >= 0) & (ranks[level][np.maximum(from_a, 0)] == ranks[level][np.maximum(from_b, 0)])
        agreed[same] += 1 << level
    return agreed


def _nearest_lower(depth: np.ndarray, places: np.ndarray, step: int, or_equal: bool = False) -> np.ndarray:
    """For each of ``places``, the nearest one in direction ``step`` of less depth (or of equal depth)."""
    to = np.arange(len(depth)) + step
    rest = places
    while len(rest):
        there, own = depth[to[rest]], depth[rest]
        rest = rest[there > own if or_equal else there >= own]
        to[rest] = to[to[rest]]
    return to[places]


def _squares(order: np.ndarray, ranks: list[np.ndarray], min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every branching tandem repeat in intervals of at least ``min_repeats`` suffixes."""
    n = len(order)
    depth = np.full(n + 1, -1, np.int64)  # on how many words the suffixes at places k - 1 and k agree
    equal = ranks[0][order[1:]] == ranks[0][order[:-1]]
    depth[1:n] = 0
    places = np.flatnonzero(equal) + 1
    depth[places] = _agreeing(ranks, order[places - 1], order[places])
    low = _nearest_lower(depth, places, -1)
    wide = _nearest_lower(depth, places, 1) - low >= min_repeats  # a run holds its last period so often
    places, low = places[wide], low[wide]
    high = _nearest_lower(depth, places, 1, or_equal=True)
    left_smaller = places - low <= high - places
    first = np.where(left_smaller, low, places)
    size = np.where(left_smaller, places - low, high - places)
    other_first, other_end = np.where(left_smaller, places, low), np.where(left_smaller, high, places)
    position = ranks[-1]
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    total = np.cumsum(size)
    at = 0
    while at < len(places):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + TESTS_AT_ONCE)))
        some = np.repeat(np.arange(at, to), size[at:to])
        within = np.arange(len(some)) - np.repeat(np.cumsum(size[at:to]) - size[at:to], size[at:to])
        suffix, period = order[first[some] + within], depth[places[some]]
        for start, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
            there = np.where((partner >= 0) & (partner < n), position[np.clip(partner, 0, n)], -1)
            square = (there >= other_first[some]) & (there < other_end[some])
            starts.append(start[square])
            periods.append(period[square])
        at = to
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start and then period."""
    if len(words) < min_words:
        return np.empty((0, 3), np.int64)
    order, ranks = _suffix_array(words)
    square, period = _squares(order, ranks, min_repeats)
    start = square - _agreeing_before(ranks, square, square + period)
    end = square + 2 * period
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    smallest = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)])[:len(start)]
    whole = smallest & (end - start >= np.maximum(min_words, min_repeats * period))
    found = np.column_stack([start, end - start, period])[whole]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _portions(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of neighbouring texts, together about ``WORDS_AT_ONCE``."""
    portion, size = [], 0
    for text in texts:
        portion.append((text or "").encode("utf-8", "replace").split())
        size += len(portion[-1])
        if size >= WORDS_AT_ONCE:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _runs_of_texts(texts: list[list[bytes]], min_words: int, min_repeats: int) -> Iterator[np.ndarray]:
    """The runs of each text, with starts counted from its first word."""
    size = np.array([len(words) for words in texts])
    whole = np.empty(size.sum(), object)
    whole[:] = [w for words in texts for w in words]
    numbers, distinct = pd.factorize(whole)
    first = np.cumsum(size) - size
    runs = find_runs(numbers + np.repeat(np.arange(len(texts)), size) * len(distinct), min_words, min_repeats)
    of_text = np.searchsorted(runs[:, 0], [*first, len(whole)])
    for start, a, b in zip(first, of_text[:-1], of_text[1:], strict=True):
        yield runs[a:b] - [start, 0, 0]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by single spaces, without those that a run holds after its first period."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period:start + length] = False
        words = [w for w, k in zip(words, kept.tolist(), strict=True) if k]
    return b" ".join(words).decode("utf-8")


def periodic_runs(text: Column | str, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """A struct of a text's runs (start and length in words, and period) and the text with each run cut to one period.

    A word goes if any run holds it after that run's first period; the others are joined by single spaces.
    """
    @F.pandas_udf(RESULT)
    def of(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for portion in _portions(texts):
            for words, found in zip(portion, _runs_of_texts(portion, min_words, min_repeats), strict=True):
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                collapsed.append(_without_repeats(words, found))
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return of.asNondeterministic()(text)

"""Best-fit packing of documents into training sequences of fixed length.

Only documents longer than a sequence are cut. The number of pieces of each length, at most
one count per possible length, decides the plan: a piece's gap is looked up in an index of single
lengths, sums of two and sums of three, and every combination that fills it exactly is used
as often as its lengths are available. What is left is placed by best fit. Pieces then find
their place by their rank within their length, so no task ever sees all pieces.

Null texts count as empty; a document always has at least its end token. Equal documents are
packed like any others, and no rows give no sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areaflow.llm.byte_bpe import LibraryBpe, default_tokenizer, load

#: Pieces of one length that are ranked in one group.
RANK_GROUP = 50_000


def cut_pieces(documents: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """The token pieces of every document: ids, then ``end_id``, cut only where they exceed ``capacity``.

    The first piece of a cut document takes the remainder, all others are full.
    """
    path = tokenizer or default_tokenizer()
    end = end_id.to_bytes(4, "little")

    def cut(ids: bytes) -> list[dict[str, int]]:
        n = len(ids) // 4
        starts = [0, *range(n % capacity or capacity, n, capacity)]
        return [{"start": start, "length": stop - start, "ids_crc32": zlib.crc32(memoryview(ids)[4 * start:4 * stop])}
                for start, stop in zip(starts, [*starts[1:], n], strict=True)]

    @F.pandas_udf("array<struct<start: long, length: long, ids_crc32: long>>")
    def pieces_of(texts: pd.Series) -> pd.Series:
        bpe = load(path, LibraryBpe)
        return pd.Series([cut(bpe.encode(text or "") + end) for text in texts], dtype=object)

    return documents.select("doc_id", F.posexplode(pieces_of("text")).alias("piece", "cut")).select(
        "doc_id", "piece", "cut.*")


def _times(combination: tuple[int, ...], counts: np.ndarray) -> int:
    """How often ``combination`` can be taken from what is available."""
    return min(int(counts[length]) // n for length, n in Counter(combination).items())


class SumIndex:
    """Available lengths of at least ``shortest``, in pairs and triples, by their sum.

    ``counts`` only ever falls, so a combination that is used up is dropped for good when it is met.
    """

    def __init__(self, counts: np.ndarray, shortest: int) -> None:
        self.counts = counts
        capacity = len(counts) - 1
        lengths = np.flatnonzero(counts[shortest:]) + shortest
        #: Of each sum, the longer part of every pair and the longest part of every triple, rising.
        self.pairs: list[list[int]] = [[] for _ in range(capacity)]
        self.triples: list[list[int]] = [[] for _ in range(capacity)]
        for longer in lengths.tolist():
            for total in (longer + lengths[(lengths <= longer) & (lengths < capacity - longer)]).tolist():
                self.pairs[total].append(longer)
        sums = np.array([total for total, found in enumerate(self.pairs) if found], dtype=np.int64)
        least = np.array([self.pairs[total][0] for total in sums], dtype=np.int64)
        for longest in lengths.tolist():
            for total in (longest + sums[(least <= longest) & (sums < capacity - longest)]).tolist():
                self.triples[total].append(longest)

    def pair(self, total: int, *beside: int) -> tuple[int, ...] | None:
        """Two lengths that add up to ``total`` and are available together with ``beside``."""
        found = self.pairs[total]
        while found and not _times((found[-1], total - found[-1]), self.counts):
            found.pop()
        pairs = ((longer, total - longer) for longer in reversed(found))
        return next((pair for pair in pairs if _times((*beside, *pair), self.counts)), None)

    def triple(self, total: int, *beside: int) -> tuple[int, ...] | None:
        """Three lengths that add up to ``total`` and are available together with ``beside``."""
        found = self.triples[total]
        while found and not (self.counts[found[-1]] and self.pair(total - found[-1])):
            found.pop()
        for longest in reversed(found):
            if self.counts[longest] and (pair := self.pair(total - longest, longest, *beside)):
                return (longest, *pair)
        return None


def plan_sequences(length_counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with the number of sequences that hold it.

    Pairs and triples that took the smallest pieces would leave none for the gaps of the best fit,
    so pieces below a reserved length take no part in them. How many small pieces the rest needs
    depends on the lengths: the plan is made with several reserves, and of those with the fewest
    sequences, the one that reserves least is taken.
    """
    plans = [_plan(length_counts, capacity, capacity * share // 16 + 1) for share in (0, 1, 2, 4, 6)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(length_counts: dict[int, int], capacity: int, shortest: int) -> list[tuple[tuple[int, ...], int]]:
    """Exact fillings first, those of two and three pieces from ``shortest`` on, then best fit.

    Each step uses up a length or fills a kind of gap, so the plan's size depends on
    ``capacity`` and not on the number of pieces.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in length_counts.items():
        counts[length] = n
    plan = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0

    def take(combination: tuple[int, ...]) -> None:
        times = _times(combination, counts)
        for part in combination:
            counts[part] -= times
        plan.append((combination, times))

    # Two pieces that fill a sequence can always share one without loss, so they come first.
    for length in range(capacity - 1, (capacity - 1) // 2, -1):
        if _times((length, capacity - length), counts):
            take((length, capacity - length))
    index = SumIndex(counts, shortest)
    for length in range(capacity - 1, shortest - 1, -1):
        gap = capacity - length
        while counts[length] and (rest := index.pair(gap, length) or index.triple(gap, length)):
            take((length, *rest))
    return plan + _best_fit(counts, capacity)


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Places the longest pieces first, each in the smallest gap that holds it."""
    open_by_gap: dict[int, list[list]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            gap = min((g for g, bins in open_by_gap.items() if bins and g >= length), default=None)
            if gap is None:
                each = capacity // length
                for size, times in ((each, left // each), (left % each, 1)):
                    if size and times:
                        open_by_gap.setdefault(capacity - size * length, []).append([(length,) * size, times])
                break
            held, times = open_by_gap[gap].pop()
            used = min(left, times)
            if times > used:
                open_by_gap[gap].append([held, times - used])
            open_by_gap.setdefault(gap - length, []).append([(*held, length), used])
            left -= used
    return [(held, times) for bins in open_by_gap.values() for held, times in bins]


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """Runs of ranks of one length, in order: first rank, first sequence, and offset in each sequence."""
    used, sequence, runs = Counter(), 0, []
    for combination, times in plan:
        offset = 0
        for length in combination:
            runs.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return (table[:, 0] << 44) + table[:, 1], table[:, 1], table[:, 2], table[:, 3]


def pack(pieces: DataFrame, capacity: int, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` (rows with a unique ``key`` and a ``length`` of 1 to ``capacity``) with sequence_id and offset.

    ``pieces`` is read several times, so pass a checkpoint or a written table.
    """
    length_counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    starts, first_rank, first_sequence, offsets = _places(plan_sequences(length_counts, capacity), capacity)
    groups = sum(length_counts.values()) // RANK_GROUP + 1
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("length", "rank_group").agg(F.count("*").alias("n")).select(
        "length", "rank_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "rank_group").orderBy(*key)
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1).join(before, ["length", "rank_group"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": first_sequence[run] + rank.to_numpy() - first_rank[run], "offset": offsets[run]})

    return ranked.withColumn("place", place("length", F.col("before") + F.col("rank"))).select(
        *pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of every document, with its sequence and its place there."""
    return pack(cut_pieces(documents, capacity, end_id, tokenizer).checkpoint(), capacity)

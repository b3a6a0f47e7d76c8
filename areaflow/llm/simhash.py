"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints that differ in few bits are found through the binary Golay code. A fingerprint
is split into three segments, and each segment is decoded to the indices of the codewords
around it. If two fingerprints differ in at most four bits, then either two of the segments
differ in at most one bit each, or one segment is equal and the next one differs in two. In
both cases they share a key made of two segments. Only fingerprints with a common key are
compared, and every link is checked on all 64 bits.

Equal fingerprints are compared once. Null and empty texts have fingerprint zero and are
linked like any others; no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaflow.llm.components import connected_components

HASH_SEED = 42
#: The bits of each segment: its first bit and its width.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
MAX_BITS = 4
HASHES_AT_ONCE = 1 << 16


def _fingerprint(text: str, words_per_shingle: int) -> int:
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(words_per_shingle, len(words))
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])[:len(words) - width + 1].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    pairs = list(zip(starts, stops[width - 1:].tolist(), strict=True))
    for i in range(0, len(pairs), HASHES_AT_ONCE):
        some = pairs[i:i + HASHES_AT_ONCE]
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in some), np.uint64, len(some))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    packed = np.packbits(2 * ones > len(pairs), bitorder="little")
    return int(packed.view(np.int64)[0])


def fingerprint(text: Column | str, words_per_shingle: int = 4) -> Column:
    """SimHash of the word shingles of a text, as the signed form of its 64 bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t or "", words_per_shingle) for t in texts], dtype="int64")

    return of(text)


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of every 23-bit word, and for each syndrome the errors of up to four bits that cause it.

    The first error is the one of at most three bits. A syndrome has one or six errors; where
    it has one, the other places repeat it.
    """
    of_bit = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY << high - 11
        of_bit.append(rest)
    syndromes = np.zeros(1, np.int16)
    for s in of_bit:
        syndromes = np.concatenate([syndromes, syndromes ^ s])
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[syndromes[error]].append(error)
    return syndromes, np.array([e if len(e) == 6 else e * 6 for e in errors], np.int64)


def _keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position in ``prints`` and key, for every key of every fingerprint."""
    syndromes, errors = _golay_tables()
    exact = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & (1 << width) - 1 for at, width in SEGMENTS]
    near = [(segment[:, None] ^ errors[syndromes[segment]]) >> 11 for segment in exact]
    several = [(errors[syndromes[segment]][:, 1] != errors[syndromes[segment]][:, 0])[:, None] for segment in exact]
    only_first = np.arange(6)[None, :] == 0
    rows, keys = [], []

    def add(kind: int, left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> None:
        key = (kind << 56) + (left << 12) + right
        row, place = np.nonzero(np.broadcast_to(wanted, key.shape))
        rows.append(row)
        keys.append(key[row, place])

    for i in range(3):
        j = (i + 1) % 3
        add(i, near[i][:, :1], near[j], several[j] | only_first)
        add(i, near[i], near[j][:, :1], several[i] & ~only_first)
        add(3 + i, exact[i][:, None], near[j], several[j] | only_first)
    return np.concatenate(rows), np.concatenate(keys)


def _links_of_group(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what ``max_bits`` connects among ``prints``, at most one for each of them."""
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(one ^ rest) <= max_bits
            if near.any():
                yield one, rest[near]
                reached.extend(rest[near])
                rest = rest[~near]


def _linked(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links among fingerprints with the same key; ``batches`` are ordered by key."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        edge = np.flatnonzero(np.diff(keys)) + 1
        starts, stops = np.concatenate([[0], edge]), np.concatenate([edge, [len(keys)]])
        pair = starts[stops - starts == 2]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
        a, b = [prints[pair]], [prints[pair + 1]]
        for start, stop in zip(starts[stops - starts > 2], stops[stops - starts > 2], strict=True):
            for one, others in _links_of_group(prints[start:stop], max_bits):
                a.append(np.full(len(others), one))
                b.append(others)
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
        if whole:
            yield links(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield links(keys, prints)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct values of column fingerprint within ``max_bits`` of each other."""
    if max_bits > MAX_BITS:
        raise ValueError(f"keys find differences of up to {MAX_BITS} bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            rows, keys = _keys(values)
            yield pd.DataFrame({"key": keys, "fingerprint": values[rows]})

    spread = prints.select("fingerprint").mapInPandas(keyed, "key long, fingerprint long")
    return (spread.repartition("key").sortWithinPartitions("key")
            .mapInPandas(lambda batches: _linked(batches, max_bits), "a long, b long"))


def near_duplicates(documents: DataFrame, words_per_shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the smallest doc_id linked to it."""
    printed = documents.select("doc_id", fingerprint("text", words_per_shingle).alias("fingerprint")).checkpoint()
    groups = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(fingerprint_links(groups, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = groups.join(components, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

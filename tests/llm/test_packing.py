"""Packing plans against the fewest possible sequences, and pieces against the library's tokens."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from areaflow.llm import byte_bpe, packing


def _fewest_sequences(pieces, capacity):
    @lru_cache(None)
    def fewest(left):
        if not left:
            return 0
        best, others = len(left), left[1:]

        def fill(gap, at, kept):
            nonlocal best
            best = min(best, 1 + fewest(kept + others[at:]))
            for i in range(at, len(others)):
                if others[i] <= gap:
                    fill(gap - others[i], i + 1, kept + others[at:i])

        fill(capacity - left[0], 0, ())
        return best

    return fewest(tuple(sorted(pieces, reverse=True)))


def test_small_plans_need_the_fewest_sequences():
    rng = random.Random(3)
    for _ in range(100):
        pieces = [rng.randint(1, 20) for _ in range(rng.randint(0, 10))]
        plan = packing.plan_sequences(Counter(pieces), 20)
        assert sum(times for _, times in plan) == _fewest_sequences(pieces, 20)


def test_large_plans_waste_next_to_nothing_and_fill_most_gaps_exactly():
    rng = random.Random(4)
    pieces = Counter(min(int(rng.lognormvariate(6, 1)) + 1, 1024) for _ in range(20_000))
    plan = packing.plan_sequences(pieces, 1024)
    sequences = sum(times for _, times in plan)
    assert sequences <= 1.001 * sum(length * n for length, n in pieces.items()) / 1024 + 1
    assert sum(times for combination, times in plan if sum(combination) == 1024) > 0.9 * sequences


def test_pieces_hold_all_tokens_of_their_document(spark):
    texts = [None, "", "one two", "é ½ " * 90, "word " * 64, "same", "same"]
    library = Tokenizer.from_file(byte_bpe.default_tokenizer())
    expected = set()
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 32 or 32
        for piece, stop in enumerate(range(first, len(ids) + 1, 32)):
            start = 0 if piece == 0 else stop - 32
            expected.add((doc_id, piece, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())))
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), capacity=32)
    assert {tuple(r)[:5] for r in rows.collect()} == expected

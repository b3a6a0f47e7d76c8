"""Document search, periodic runs and BPE over token tables against brute force, on made-up rows."""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from areaflow.llm import jobs, periodic_runs, ranked_search, table_bpe

ODD = [None, "", " ", "a", "-" * 5000, "ab" * 3000, "x" + " " * 3000 + "y", "\x00 \x00 a", "it's 12½ über  \n\t z", "中文字" * 200]


def _expected_ranking(documents, items, wanted):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = {d: Counter(term.findall((t or "").translate(lower))) for d, t in documents}
    counts = {d: c for d, c in counts.items() if c}
    n, total = len(counts), sum(c.total() for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    for item, text in items:
        scores = Counter()
        for t in term.findall((text or "").translate(lower)):
            for d, c in counts.items():
                if c[t]:
                    length = 75 + 25 * c.total() * n // total
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                    scores[d] += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * length))
        best = sorted((-score, d) for d, score in scores.items() if score > 0)[:wanted]
        yield from ((item, k, d, -score) for k, (score, d) in enumerate(best, 1))


@pytest.mark.parametrize("block", [20, 20_000])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4000)]
    documents = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(150)]
    documents += [(150 + i, documents[3][1]) for i in range(30)] + [(200 + i, t) for i, t in enumerate(ODD)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)] + [(8, documents[3][1].upper()), (9, None), (10, "nowhere")]
    got = ranked_search.ranked_documents(
        spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], "item_id long, text string, number int"), wanted=5)
    assert sorted(map(tuple, got.collect())) == sorted(_expected_ranking(documents, items, 5))


def test_search_of_repeated_rows_without_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "a")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.ranked_documents(documents, items).collect()] == [(1, 1, 1), (1, 2, 1)]
    assert ranked_search.ranked_documents(documents.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(documents, items.limit(0)).count() == 0


def _expected_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for k in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 3, 6])), k=rng.randrange(50))
        if k % 2:
            words[5:5] = rng.choices(range(4), k=rng.randrange(1, 7)) * rng.randrange(1, 7)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == _expected_runs(words)


def test_run_report_of_odd_texts(spark):
    texts = [*ODD, "a b " * 3 + "c", "so a b a b a b a b\na end", "a b " * 50_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in jobs.periodic_run_report(rows).collect()}
    assert [found[i].n_runs for i in range(len(texts))] == [0] * (len(ODD) + 1) + [1, 1]
    assert tuple(found[len(texts) - 2])[1:6] == (1, 1, 9, 2, 4500) and found[0].length is None
    assert tuple(found[len(texts) - 1])[1:6] == (1, 0, 100_000, 2, 50_000_000)
    kept = rows.select("doc_id", periodic_runs.periodic_runs("text").alias("r")).select("doc_id", "r.collapsed").collect()
    assert {r.doc_id: r.collapsed for r in kept}[len(texts) - 2] == "so a b end"
    assert jobs.periodic_run_report(rows.limit(0)).count() == 0


def test_table_tokens_equal_the_library(spark):
    with open(table_bpe.default_ranks(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=table_bpe.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    letters = [*map(chr, range(32, 127)), *"éüñßжщ中文😀\n\t'", *" " * 30]
    texts = [*ODD, *("".join(rng.choices(letters, k=60)) for _ in range(400)), "<|endoftext|>"]
    rows = spark.createDataFrame(list(enumerate([*texts, texts[20]])), "doc_id long, text string").repartition(3)
    coded = rows.select("doc_id", "text", table_bpe.round_trip("text").alias("c"), table_bpe.encode("text").alias("ids"),
                        table_bpe.decode(table_bpe.encode("text")).alias("decoded")).collect()
    for r in coded:
        assert np.frombuffer(r.c.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.c.decoded == r.decoded == (r.text or "").encode() and r.ids == r.c.ids
    assert rows.limit(0).select(table_bpe.round_trip("text")).count() == 0

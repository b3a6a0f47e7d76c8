"""The training-data operators against brute force, round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from areaflow.llm import (
    byte_bpe, compression_quality, embedding_links, packing, page_text, personal_data, quality_rules,
    repeated_sentences, repeated_text, simhash,
)

DOCUMENT = "doc_id long, text string, length long, row string"
LONG = " ".join(f"word{i % 997} über" for i in range(6000))


@pytest.fixture(scope="module")
def texts():
    random.seed(4)
    base = "".join(random.choices("abcdé. \n", k=2000))
    made = [base[a:a + 400] + "".join(random.choices("xyz ", k=80)) for a in random.choices(range(1600), k=20)]
    return [None, "", " ", "one two three", "a" * 300, LONG, LONG, *made, made[0], "mail <|endoftext|> a.b@c.de"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_tokens_equal_the_library_and_decode_to_the_text(texts):
    library, bpe = Tokenizer.from_file(byte_bpe.default_tokenizer()), byte_bpe.load(byte_bpe.default_tokenizer())
    fast = byte_bpe.load(byte_bpe.default_tokenizer(), byte_bpe.LibraryBpe)
    for text in [t or "" for t in texts] + ["a  b\n c's ½²1\x1c é́"]:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert fast.encode(text) == ids and bpe.decode(ids) == text


def test_pieces_fill_sequences_without_gaps(documents, empty, texts):
    rows = packing.pack_documents(documents, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64 and rows["doc_id"].nunique() == len(texts)
    assert packing.pack_documents(empty).count() == 0


def test_packing_plan_uses_every_piece_once():
    counts = {3: 10, 5: 7, 7: 7, 9: 1, 10: 2}
    used = Counter()
    for combination, times in packing.plan_sequences(counts, 10):
        assert sum(combination) <= 10
        used.update({k: n * times for k, n in Counter(combination).items()})
    assert used == counts


def test_personal_data_equals_plain_patterns():
    random.seed(2)
    for _ in range(5000):
        text = "".join(random.choices("0123456789.@+- ()ab", k=40))  # made up
        found = [(a, b) for kind, a, b in personal_data.find_spans(text) if kind == "email"]
        assert found == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]


def _without_repeats(texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for t in range(len(data) - 99):
            if data[t:t + 100] in seen:
                gone[t:t + 100] = True
            seen.add(data[t:t + 100])
        expected[i] = hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
    return expected


def test_repeated_bytes_equal_brute_force(documents, empty, texts):
    expected = _without_repeats(texts)
    assert {r.doc_id: r.kept_sha256 for r in repeated_text.repeat_report(documents).collect()} == expected
    assert repeated_text.remove_repeats(documents).columns == documents.columns
    assert repeated_text.repeat_report(empty).count() == 0


@pytest.mark.parametrize("shared", [99, 100, 101, 131, 180])
def test_strings_shared_at_either_side_of_an_anchor_are_found(spark, shared):
    rng = random.Random(shared)
    texts = []
    for _ in range(60):
        passage = "".join(rng.choices("abcdefgh ", k=shared))
        for _ in range(rng.choice([2, 2, 3])):
            before, after = ("".join(rng.choices("stuvwxyz ", k=rng.randint(0, 150))) for _ in "ab")
            texts.append(before + passage + after)
    report = repeated_text.repeat_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.kept_sha256 for r in report.collect()} == _without_repeats(texts)


def test_phrases_in_many_documents_are_not_held_in_one_task(spark, monkeypatch):
    rng = random.Random(5)
    phrases = ["".join(rng.choices("abcdefgh ", k=k)) for k in (60, 99, 130)]
    texts = ["".join(rng.choices("stuvwxyz ", k=150)) + phrases[i % 3] + "".join(rng.choices("stuvwxyz ", k=150))
             for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    too_many = spark.sparkContext.accumulator(0)
    compare = repeated_text._repeated_strings

    def counted(batches):
        def watched():
            for batch in batches:
                too_many.add(int((batch.loc[batch["context"].notna()].iloc[:, 0].value_counts() > 20).sum()))
                yield batch
        return compare(watched())

    monkeypatch.setattr(repeated_text, "_repeated_strings", counted)
    kept = {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in repeated_text.without_repeats(rows, most_held=20).collect()}
    assert kept == _without_repeats(texts) and too_many.value == 0


def test_single_strings_are_compared_across_batches():
    # Two places of string 7, one of them given twice, and one of string 8, in two batches.
    rows = pd.DataFrame({"key": [7, 7, 7, 8], "doc_id": [1, 1, 2, 1], "start": [0, 0, 5, 9], "context": None, "stop": None})
    for at in range(1, 4):
        found = pd.concat(repeated_text._repeated_strings(iter([rows[:at].reset_index(drop=True), rows[at:].reset_index(drop=True)])))
        assert found.to_numpy().tolist() == [[2, 5, 5 + repeated_text.LENGTH]]


def test_fingerprints_in_few_bits_are_linked():
    rng = np.random.default_rng(1)
    left = rng.integers(-2**63, 2**63 - 1, 300, dtype=np.int64)
    right = left.copy()
    for k in range(300):
        for bit in rng.choice(64, k % 5, replace=False):
            right[k] ^= np.uint64(1 << int(bit)).astype(np.int64)
    keys = [set(zip(*(a.tolist() for a in simhash._keys(side)), strict=True)) for side in (left, right)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(300))


def test_equal_texts_are_near_copies(documents, empty):
    group = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert group[6] == 5 and group[0] == group[1] == group[2] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_counts(documents, empty, texts):
    for r in quality_rules.quality_report(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality_rules.good_documents(documents).columns == documents.columns
    assert quality_rules.quality_report(empty).count() == 0


def test_sentences_repeated_later_are_removed(spark, empty):
    passage = "This sentence has more than six words. And so does this one, as it must."
    rows = spark.createDataFrame([(1, passage), (2, f"Only here.\n{passage}"), (None, passage), (3, None)],
                                 "doc_id long, text string")
    kept = {r.doc_id: r.text for r in repeated_sentences.without_repeated_sentences(rows).collect()}
    assert kept == {1: passage, 2: "Only here.\n", None: passage, 3: ""}
    assert repeated_sentences.without_repeated_sentences(empty).count() == 0


def test_repeated_lines_and_their_short_ends_are_removed(spark):
    line = "This sentence has more than six words. Short end."
    texts = ["Short line\nOne text follows here.", f"{line}\nOther words come after it. ", "Short line\nA different text.",
             f"{line}\nNot the same as before.", f"{line}\nOther words come after it. ", "Own. Short end."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    kept = [r.text for r in repeated_sentences.without_repeated_sentences(rows, min_words=6).orderBy("doc_id").collect()]
    assert kept == [*texts[:3], "Not the same as before.", "", texts[5]]  # one short line is not enough


def test_rows_given_twice_keep_their_text(spark):
    rng = random.Random(9)
    own, shared = ("".join(rng.choices("abcdefgh. ", k=400)) for _ in range(2))
    rows = spark.createDataFrame([(1, shared), (2, own), (2, own), (3, own + shared), (3, own + shared)], "doc_id long, text string")
    for repeated in (rows.coalesce(1), rows.repartition(5)):
        for most_held in (1, 1000):
            kept = sorted((r.doc_id, r.kept.decode()) for r in repeated_text.without_repeats(repeated, most_held).collect())
            assert kept[:3] == [(1, shared), (2, own), (2, own)] and kept[3] == kept[4] and len(kept[3][1]) < 100
        kept = sorted((r.doc_id, r.text) for r in repeated_sentences.without_repeated_sentences(repeated).collect())
        assert kept[:3] == [(1, shared), (2, own), (2, own)]


def test_article_without_its_surroundings(spark):
    page = ("<body><nav><a href=x>Menu</a></nav><article><h1>T &amp; U</h1><p>One\n two<p>Three</article>"
            "<div class='comments'><p>c</p></div><script>x</script><footer>f</footer>")
    rows = spark.createDataFrame([(1, "http://a.b/c", page), (2, None, None), (3, "no url", "")],
                                 "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.page_texts(rows).collect()} == {1: "T & U\nOne two\nThree", 2: "", 3: ""}


def _texts_of_host(spark, pages):
    rows = spark.createDataFrame([(i, f"http://a.b/{i}", p) for i, p in enumerate(pages)],
                                 "page_id long, url string, html string").repartition(2)
    return [r.text for r in page_text.page_texts(rows).orderBy("page_id").collect()]


def test_text_of_the_host_inside_its_articles_is_left_out(spark):
    pages = [f"<body><main><p class=legal>All rights reserved.</p><h1>Title {i}</h1><p>One {i}<p>Two {i}</main>" for i in range(4)]
    assert _texts_of_host(spark, pages) == [f"Title {i}\nOne {i}\nTwo {i}" for i in range(4)]
    assert _texts_of_host(spark, pages[:1] * 4) == ["All rights reserved.\nTitle 0\nOne 0\nTwo 0"] * 4


@pytest.mark.parametrize("frame", ["<form>{}</form>", "<div class=widget>{}</div>", "<div id=search>{}</div>"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
def test_article_in_an_element_around_the_whole_page(frame, article):
    text = "<h1>Title</h1><p>A text that is long enough.</p>"
    page = "<body>" + frame.format("<nav>Menu</nav>" + article.format(text) + "<footer>f</footer>")
    assert page_text.main_text(page) == "Title\nA text that is long enough."


def test_fixed_notice_does_not_take_paragraphs_along(spark):
    for heading in ("<h1>Title {0}</h1>", ""):
        page = "<body><div><p>Fixed notice</p></div><div>" + heading + "<p>One {0}</p><p>Two {0}</p></div>"
        expected = ("Title {0}\n" if heading else "") + "One {0}\nTwo {0}"
        assert _texts_of_host(spark, [page.format(i) for i in range(4)]) == [expected.format(i) for i in range(4)]


def test_headings_and_formulas_that_articles_share_stay(spark):
    page = "<body><article><h2>Summary</h2><p>Text {0}</p><p>As <math><mi>a</mi><mo>=</mo><mi>b</mi></math></p></article>"
    assert _texts_of_host(spark, [page.format(i) for i in range(4)]) == [f"Summary\nText {i}\nAs a=b" for i in range(4)]


def test_unclosed_tags_are_read_in_linear_time():
    for tag in ("<a ", "<a '", "<!-- ", "<div "):
        began = time.perf_counter()
        assert page_text.main_text("<p>Text</p>" + tag * 200_001) == "Text"
        assert time.perf_counter() - began < 5


def test_wrappers_of_a_host_are_aligned_in_small_groups(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    align = page_text._align_group

    def counted(group):
        sizes.add(len(group) > 40)
        return align(group)

    monkeypatch.setattr(page_text, "_align_group", counted)
    pages = ["<body>" + "".join(f"<{tag}>text {i}</{tag}>" for k, tag in enumerate("h1 h2 h3 h4 h5 p ul dl pre".split())
                                if i >> k & 1) for i in range(1, 512)]
    rows = spark.createDataFrame([("a.b", p) for p in pages], "host string, html string")
    found = page_text.host_wrappers(rows, group_size=8).collect()
    assert [(r.host, r.pages) for r in found] == [("a.b", 511)] and sizes.value == 0


def test_links_of_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 8))
    vectors[30:] = vectors[:30] + rng.normal(size=(30, 8)) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_links.near_duplicate_vectors(frame, tile=20).collect()}
    assert [got[i] for i in range(63)] == [*expected, 0, 0, 0]


def test_held_out_quality(spark):
    random.seed(6)
    rows = []
    for i in range(400):
        words = random.choices("the of and river stone light under over garden winter".split(), k=60)
        rows.append((i, " ".join(words) if i % 2 else " ".join(w.upper() + "###" for w in words), i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = compression_quality.quality_scores(frame.select("doc_id", "text"), frame.select("doc_id", "quality")).collect()
    held = [r for r in scored if r.held_out]
    assert {r.doc_id for r in held} == {i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95

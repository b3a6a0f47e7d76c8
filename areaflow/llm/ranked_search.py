"""The best matching documents of each item, by terms weighted for rarity and document length.

The search is a pipeline over owners of terms. Rare terms belong to the first owner and the most
frequent ones to the last. An item travels as one bundle for each block of documents. The bundle
carries the item's terms and a sparse accumulator: the documents found so far and their scores. At
each stage a cogroup brings the bundles of a block together with the owner's postings there, and the
owner adds its integer contributions.

After a stage, an item's score in 20th place (or whatever number is asked for) can only rise, and
what the remaining owners can add is bounded by their largest contributions. Documents that can't
reach that place any more are dropped, and none is taken up late if it can't get there. So results
are exact, and the accumulators stay sparse even though nearly every document shares some frequent
term with an item.

Blocks hold a bounded number of documents, so no task sees all postings of a frequent term, and more
documents make more blocks.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z are lower-cased.
Each row of the documents is a document of its own, also where ids repeat; one without an id counts in
the statistics but is not listed. Rows of one item id make one item together, exact repeats counted
once; rows without an id are left out. Null and empty texts have no terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A term belongs to the first owner whose share of documents its own share stays below, or to the last one.
OWNER_SHARES = (1 / 64, 1 / 16, 1 / 4)
BLOCK_DOCUMENTS = 20_000
DOCUMENTS_AT_ONCE = 500
#: So many terms of items are sent to all tasks; more are joined by shuffling.
BROADCAST_TERMS = 100_000

#: Every byte that belongs to no term becomes a space.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Stands for a document's length among its terms.
LENGTH = ""
LENGTH_NUMBER = -1

BUNDLE = ("item_id long, block long, terms array<struct<owner: int, term: long, weight: long, most: long>>, "
          "rows array<long>, doc_ids array<long>, scores array<long>")


def _terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per distinct term of each document, and one for its length."""
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
            some = batch.iloc[at:at + DOCUMENTS_AT_ONCE]
            counts = [Counter(_terms(text)) for text in some["text"]]
            length = np.array([c.total() for c in counts])
            size = [len(c) + 1 for c in counts]
            yield pd.DataFrame({
                "row": np.repeat(some["row"].to_numpy(), size), "doc_id": np.repeat(some["doc_id"].astype("Int64").array, size),
                "length": np.repeat(length, size),
                "term": [t.decode("utf-8") for c in counts for t in (b"", *c)],
                "times": [n for c, total in zip(counts, length, strict=True) for n in (total, *c.values())]})


def term_counts(documents: DataFrame) -> DataFrame:
    """Rows (row, doc_id, length, term, times); the row of term ``LENGTH`` has the document's length twice."""
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(_counted, "row long, doc_id long, length long, term string, times long")


def _item_terms(items: DataFrame) -> DataFrame:
    """Rows (item_id, term, times)."""
    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([[t.decode("utf-8") for t in _terms(text)] for text in texts], dtype=object)

    rows = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    return rows.select("item_id", F.explode(terms("text")).alias("term")).groupBy("item_id", "term").agg(
        F.count("*").alias("times"))


def _small(terms: DataFrame) -> DataFrame:
    """``terms``, marked for broadcast if there are at most ``BROADCAST_TERMS``."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _owner(share: Column) -> Column:
    owner = F.lit(len(OWNER_SHARES))
    for number, below in reversed(list(enumerate(OWNER_SHARES))):
        owner = F.when(share < below, number).otherwise(owner)
    return owner


def _summed(rows: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per row number, with the sum of its scores."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(rows) != 0]))
    return rows[first], doc_ids[order[first]], np.add.reduceat(scores[order], first)


def _add_contributions(postings: pd.DataFrame, bundles: pd.DataFrame, owner: int, wanted: int) -> pd.DataFrame:
    """The bundles of one block after their visit to an owner of terms, whose postings there are given."""
    postings = postings.sort_values("number", kind="stable")
    terms = postings["number"].to_numpy()
    rows, doc_ids, impacts = (postings[c].to_numpy(np.int64) for c in ("row", "doc_id", "impact"))
    found = []
    for bundle in bundles.itertuples():
        own = [t for t in bundle.terms if t["owner"] == owner]
        later = sum(t["most"] for t in bundle.terms if t["owner"] > owner)
        places = [slice(*np.searchsorted(terms, [t["term"], t["term"] + 1])) for t in own]
        known = np.array(bundle.rows, np.int64)
        new = (np.concatenate([known, *(rows[p] for p in places)]),
               np.concatenate([np.array(bundle.doc_ids, np.int64), *(doc_ids[p] for p in places)]),
               np.concatenate([np.array(bundle.scores, np.int64),
                               *(t["weight"] * impacts[p] for t, p in zip(own, places, strict=True))]))
        if not len(new[0]):
            found.append((new[0], new[1], new[2]))
            continue
        held, ids, scores = _summed(*new)
        least = max(bundle.least, int(np.partition(scores, -wanted)[-wanted]) if len(scores) >= wanted else 0)
        kept = scores + later >= max(least, 1)
        if sum(t["most"] for t in own) + later < bundle.least:  # too late for documents that no earlier owner found
            kept &= np.isin(held, known)
        found.append((held[kept], ids[kept], scores[kept]))
    out = bundles[["item_id", "block", "terms"]].copy()
    for k, name in enumerate(("rows", "doc_ids", "scores")):
        out[name] = pd.Series([f[k] for f in found], index=out.index, dtype=object)
    return out


def _visit(owner: int, wanted: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda postings, bundles: _add_contributions(postings, bundles, owner, wanted)


def _best(bundles: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` best entries of each item's accumulators: item_id, place, doc_id and score."""
    entries = bundles.select("item_id", F.inline(F.arrays_zip("scores", "doc_ids", "rows"))).toDF(
        "item_id", "score", "doc_id", "row")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "row")
    return entries.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted)


def ranked_documents(documents: DataFrame, items: DataFrame, wanted: int = 20) -> DataFrame:
    """The ``wanted`` best documents (doc_id, text) of every item (item_id, text): item_id, rank, doc_id and score.

    Only documents with a score above zero are listed; equal scores go by doc_id.
    """
    item_terms = _item_terms(items).checkpoint()
    terms = item_terms.select("term").union(items.sparkSession.range(1).select(F.lit(LENGTH))).distinct()
    number = F.when(F.col("term") == LENGTH, LENGTH_NUMBER).otherwise(F.monotonically_increasing_id())
    vocabulary = _small(terms.withColumn("number", number).checkpoint())
    counts = term_counts(documents).join(vocabulary, "term").select("number", "row", "doc_id", "length", "times").checkpoint()
    n_documents, n_terms = counts.where(f"number = {LENGTH_NUMBER} and length > 0").agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    blocks = n_documents // BLOCK_DOCUMENTS + 1
    relative_length = f"(75 + (25 * length * {n_documents}L) div {max(n_terms, 1)}L)"
    impact = F.expr(f"cast((1000000000L * times) div (1000 * times + 12 * {relative_length}) as int)")
    postings = counts.where(f"number <> {LENGTH_NUMBER}").select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), "number", "row", "doc_id", impact.alias("impact"))
    weight = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2.0 * F.col("holders") + 1)))
    weighted = _small(postings.groupBy("number").agg(F.count("*").alias("holders"), F.max("impact").alias("impact")).select(
        "number", weight.alias("weight"), "impact", _owner(F.col("holders") / max(n_documents, 1)).alias("owner")).checkpoint())
    term = F.struct("owner", F.col("number").alias("term"), (F.col("times") * F.col("weight")).alias("weight"),
                    (F.col("times") * F.col("weight") * F.col("impact")).alias("most"))
    none = F.array().cast("array<long>")
    bundles = (item_terms.join(vocabulary, "term").join(weighted, "number").groupBy("item_id").agg(F.collect_list(term).alias("terms"))
               .select("item_id", F.expr(f"explode(sequence(0L, {blocks - 1}L)) as block"), "terms",
                       none.alias("rows"), none.alias("doc_ids"), none.alias("scores"), F.lit(0).cast("long").alias("least")))
    for owner in range(len(OWNER_SHARES) + 1):
        owned = postings.where("doc_id is not null").join(
            weighted.where(F.col("owner") == owner).select("number"), "number", "left_semi")
        bundles = (owned.groupBy("block").cogroup(bundles.groupBy("block"))
                   .applyInPandas(_visit(owner, wanted), BUNDLE).checkpoint())
        best = _best(bundles, wanted)
        least = best.where(F.col("place") == wanted).select("item_id", F.col("score").alias("least"))
        bundles = bundles.join(least, "item_id", "left").withColumn("least", F.coalesce("least", F.lit(0)))
    return best.select("item_id", F.col("place").alias("rank"), "doc_id", "score")

"""Near-duplicate embeddings by cosine similarity, all pairs, in tiles.

Distinct vectors are dealt into tiles of bounded size, and every pair of tiles is one group of
work. In it, vectors are quantised to int8 steps of their own scale. The length of what
quantising took from a vector bounds the error of its products, so a pair is recomputed in
double precision only where it may reach the threshold. Each group returns the number of links
of each vector and just enough links to connect what is connected, never all pairs.

The number of products grows with the square of the distinct vectors; memory does not.

Vectors that are null, empty or zero, or that hold null or non-finite components, link with
nothing; neither do vectors of different lengths. Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaflow.llm.components import connected_components

TILE = 8192
ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 1 << 17
#: More components than this could make a sum of int8 products inexact in single precision.
EXACT_SINGLE = (1 << 24) // 127 ** 2
ROUNDING = 1e-5


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 steps (as floats, for fast products), the scale of each row and the length of its error."""
    scale = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / scale[:, None])
    lost = np.linalg.norm(unit - steps * scale[:, None], axis=1)
    return steps.astype(np.float32 if unit.shape[1] <= EXACT_SINGLE else np.float64), scale, lost


def _linked(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two sets of unit vectors have a cosine of ``threshold`` or more."""
    linked = np.zeros((len(left), len(right)), bool)
    steps, scale, lost = _quantised(left)
    other_steps, other_scale, other_lost = _quantised(right)
    worst = other_lost.max()
    other_steps = (other_steps * other_scale[:, None].astype(other_steps.dtype)).T
    for at in range(0, len(left), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        least = (threshold - lost[rows] - worst - lost[rows] * worst - ROUNDING) / scale[rows]
        a, b = np.nonzero(steps[rows] @ other_steps >= least[:, None].astype(steps.dtype))
        for k in range(0, len(a), PAIRS_AT_ONCE):
            i, j = a[k:k + PAIRS_AT_ONCE] + at, b[k:k + PAIRS_AT_ONCE]
            linked[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
    return linked


def _connecting(linked: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each connected part of a row-column relation: one of its rows, and all its rows and columns."""
    by_column = np.ascontiguousarray(linked.T)
    rows_left, columns_left, parts = linked.any(axis=1), linked.any(axis=0), []
    for first in np.flatnonzero(rows_left):
        if not rows_left[first]:
            continue
        new, rows, columns = np.array([first]), [], []
        rows_left[first] = False
        while len(new):
            rows.append(new)
            reached = np.flatnonzero(linked[new].any(axis=0) & columns_left)
            columns_left[reached] = False
            columns.append(reached)
            new = np.flatnonzero(by_column[reached].any(axis=0) & rows_left)
            rows_left[new] = False
        parts.append((int(first), np.concatenate(rows), np.concatenate(columns)))
    return parts


def _compare(pair: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two tiles of a pair, or within a tile paired with itself."""
    same = pair["low"].iloc[0] == pair["high"].iloc[0]
    left = pair if same else pair[pair["tile"] == pair["low"]]
    right = pair if same else pair[pair["tile"] == pair["high"]]
    if left.empty or right.empty:
        return pd.DataFrame({"a": [], "b": [], "links": []})
    unit = []
    for side in (left, right):
        vectors = np.stack(side["vector"].to_numpy()).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square over- or underflows
        unit.append(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    linked = _linked(*unit, threshold)
    if same:
        np.fill_diagonal(linked, False)
    ids, other_ids = left["node"].to_numpy(), right["node"].to_numpy()
    counts = [(ids, linked, right), *([] if same else [(other_ids, linked.T, left)])]
    out = [pd.DataFrame({"a": nodes, "b": None, "links": [int(copies[row].sum()) for row in relation]})
           for nodes, relation, side in counts for copies in [side["copies"].to_numpy()]]
    for first, rows, columns in _connecting(linked):
        members = np.concatenate([ids[rows], other_ids[columns]])
        out.append(pd.DataFrame({"a": ids[first], "b": members, "links": None}))
    return pd.concat([frame.astype({"a": "Int64", "b": "Int64", "links": "Int64"}) for frame in out])


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95, tile: int = TILE) -> DataFrame:
    """One row per row of ``embeddings`` (vec_id, embedding): vec_id, n_links, component_id and kept."""
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
                    " and exists(embedding, x -> x <> 0)")
    rows = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    distinct = (rows.where("vector is not null").groupBy("vector")
                .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    tiles = distinct.count() // tile + 1
    paired = distinct.select(
        "node", "copies", "vector", F.size("vector").alias("components"),
        F.pmod(F.xxhash64("node"), F.lit(tiles)).alias("tile"),
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        "*", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    found = paired.groupBy("components", "low", "high").applyInPandas(
        lambda pair: _compare(pair, threshold), "a long, b long, links long").checkpoint()
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    rooted = (distinct.join(links, "node").join(components, "node", "left")
              .withColumn("root", F.coalesce("component", "node")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("smallest"))
    classes = rooted.join(smallest, "root").select(
        "vector", "smallest", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("smallest", "vec_id")
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))

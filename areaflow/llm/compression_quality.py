"""A quality classifier made of compression dictionaries.

One zstandard dictionary is built from good and one from bad labelled documents. A text is
compressed in pieces with each of them. How many bytes per byte of text the good dictionary
saves over the bad one, together with how far the text compresses at all, becomes a
probability through a logistic calibration on labelled documents that built no dictionary.

The dictionaries and the calibration see a bounded number of labelled rows, and of those the whole
texts: a dictionary is built of pieces from all over a text. Every whole text is scored. Null texts count as empty. An empty text, or one scored when the labels hold one class
only, gets the sample's share of good documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 1500
DICTIONARY_BYTES = 32_768
#: Pieces of a text that a dictionary is built of, evenly spread over it, and their code points.
DICTIONARY_PIECES = 3
DICTIONARY_PIECE_CHARS = 2000
PIECE = 256
LEVEL = 3
PREDICT_GOOD = 0.7


@dataclass(frozen=True)
class Model:
    """Dictionaries for bad and good text, the calibration's weights and the share of good documents."""

    dictionaries: tuple[bytes, bytes] | None
    mean: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]
    good_share: float


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    bare = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), **bare)
            for d in dictionaries] + [zstandard.ZstdCompressor(level=1, **bare)]


def _measures(text: str, dictionaries: tuple[bytes, bytes]) -> list[float]:
    data = text.encode("utf-8", "replace")
    bad, good, alone = _compressors(dictionaries)
    pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
    saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces)
    ratio = np.log(len(alone.compress(data)) / (len(data) + 1))
    return [saved / (len(data) + 1), ratio, ratio ** 2]


def _dictionary(pieces: list[str]) -> bytes:
    data = [piece.encode("utf-8", "replace") for piece in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, data).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"\n".join(data)[:DICTIONARY_BYTES].ljust(8, b" ")


def _pieces(text: str) -> Column:
    """Pieces of a text column, the first at its start and the last at its end; a short text is one piece."""
    step = f"greatest(char_length({text}) - {DICTIONARY_PIECE_CHARS}, 0) / {DICTIONARY_PIECES - 1}"
    return F.expr(f"""array_distinct(transform(sequence(0, {DICTIONARY_PIECES - 1}),
        k -> substring({text}, cast(floor(k * {step}) as int) + 1, {DICTIONARY_PIECE_CHARS})))""")


def _measured(text: Column | str, dictionaries: tuple[bytes, bytes]) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[float(m) for m in _measures(t, dictionaries)] for t in texts], dtype=object)

    return of(text)


def _calibrated(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton's method, slightly regularised."""
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    inputs = np.column_stack([np.ones(len(rows)), (rows - mean) / spread])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - good) + 0.01 * weights
        weights -= np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(len(weights)), slope)
    return mean, spread, weights


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """A model from ``labels`` (doc_id, quality 0 or 1) and at most ``per_class`` documents of each class."""
    chosen = None
    for quality in (0, 1):
        ids = (labels.where(F.col("quality") == quality).select("doc_id", "quality")
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = ids if chosen is None else chosen.union(ids)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text <> ''")
            .groupBy("quality", "text").agg(F.min("doc_id").alias("doc_id"))
            .withColumn("builds", F.pmod(F.hash("doc_id"), F.lit(2)) == 0).checkpoint())
    totals = {r["quality"]: r["n"] for r in labels.where("quality in (0, 1)").groupBy("quality")
              .agg(F.count("*").alias("n")).collect()}
    share = totals.get(1, 0) / sum(totals.values()) if totals else 0.5
    building = rows.where("builds").select("quality", "doc_id", _pieces("text").alias("pieces")).toPandas().sort_values("doc_id")
    by_class = [[piece for pieces in building.loc[building["quality"] == quality, "pieces"] for piece in pieces]
                for quality in (0, 1)]
    if not all(by_class):
        return Model(None, (), (), (), share)
    dictionaries = tuple(map(_dictionary, by_class))
    held = rows.where("not builds").select("quality", "doc_id", _measured("text", dictionaries).alias("measures")).toPandas()
    good = held.sort_values("doc_id")["quality"].to_numpy(dtype=float)
    if len(set(good)) < 2:
        return Model(None, (), (), (), share)
    mean, spread, weights = _calibrated(np.array(held.sort_values("doc_id")["measures"].tolist()), good)
    weights[0] += np.log(share / (1 - share)) - np.log(good.mean() / (1 - good.mean()))  # the classes' true shares
    return Model(dictionaries, *(tuple(map(float, v)) for v in (mean, spread, weights)), share)


def score(text: Column | str, model: Model) -> Column:
    """The probability that a text is good."""
    def one(text: str | None) -> float:
        if not text or model.dictionaries is None:
            return model.good_share
        scaled = (np.array(_measures(text, model.dictionaries)) - model.mean) / model.spread
        return float(1 / (1 + np.exp(-np.clip(model.weights[0] + scaled @ model.weights[1:], -30, 30))))

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([one(t) for t in texts], dtype=float)

    return of.asNondeterministic()(text)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    Documents whose crc32 of the id leaves 2 when divided by 4 are held out: their labels train nothing.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), score("text", model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= PREDICT_GOOD, 1).otherwise(0))

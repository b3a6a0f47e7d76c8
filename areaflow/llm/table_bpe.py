"""Byte-level BPE from a file of token ranks, as queries over token rows.

Each task keeps the vocabulary in an in-process DuckDB: a table of merges (a pair of
tokens and the token they make) and a table of token strings. The new words of a batch become rows of
(word and position, token), one per byte. A recursive query joins neighbours with the merges and
contracts each word's pair of lowest rank, leftmost first, until no word has a pair left. Where a
word holds that pair more than once, all places that don't overlap are contracted in one step.
Decoding joins token rows with their strings and aggregates them in order.

Token ids are binary values: one little-endian unsigned 32-bit integer per token. Null texts count
as empty: no tokens, and nothing decoded. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: The split pattern of the vocabulary. Its words are encoded one by one.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A word always starts at a space that a visible character follows, so texts are cut there first.
CHUNKS = re.compile(r"(?= \S)")
#: What keeps a text from being cut at every space.
OTHER_SPACE = re.compile(r" \s|\0| \Z")
#: Code points of text that become rows at once; a longer text is handled alone.
CHARS_AT_ONCE = 2_000_000
#: Code points of chunks and words whose ids a Python process remembers, besides as many older ones.
KEPT_CHARS = 3_000_000

#: ``place`` holds the word's number in the upper half and the position in the lower one.
MERGE = """
WITH RECURSIVE state(place, token, finished) AS (
    SELECT place, token, false FROM letters
    UNION ALL (
    WITH neighbours AS (
        SELECT place, token, lead(place) OVER w AS next_place, lead(token) OVER w AS next_token
        FROM state WHERE NOT finished WINDOW w AS (ORDER BY place)),
    pairs AS MATERIALIZED (
        SELECT place, place >> 32 AS word, token, next_place, merged
        FROM neighbours LEFT JOIN merges
        ON pair = CASE WHEN place >> 32 = next_place >> 32 THEN token::BIGINT << 32 | next_token END),
    lowest AS MATERIALIZED (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
    found AS (
        SELECT place, next_place, p.merged, row_number() OVER w AS k,
               lag(next_place) OVER w IS NOT DISTINCT FROM place AS chained
        FROM pairs p JOIN lowest l ON l.word = p.word AND l.merged = p.merged WINDOW w AS (ORDER BY place)),
    numbered AS (
        SELECT *, k - max(CASE WHEN NOT chained THEN k END) OVER (ORDER BY place ROWS UNBOUNDED PRECEDING) AS within
        FROM found),
    changes AS MATERIALIZED (
        SELECT place, merged FROM numbered WHERE within % 2 = 0
        UNION ALL SELECT next_place, NULL FROM numbered WHERE within % 2 = 0)
    SELECT p.place, coalesce(c.merged, token), word IN (SELECT word FROM lowest WHERE merged IS NULL)
    FROM pairs p LEFT JOIN changes c ON c.place = p.place
    WHERE c.place IS NULL OR c.merged IS NOT NULL))
SELECT place >> 32 AS word, token FROM state WHERE finished ORDER BY place
"""

DECODE = """
SELECT text, string_agg(letters, '' ORDER BY place) AS letters
FROM tokens JOIN strings USING (token) GROUP BY text
"""


def default_ranks() -> str:
    """Path of the rank file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _chunks(text: str) -> list[str]:
    """A text cut before words, at most of its spaces."""
    return CHUNKS.split(text) if OTHER_SPACE.search(text) else text.replace(" ", "\0 ").split("\0")


class TableBpe:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        merges = pd.DataFrame(
            [(left << 32 | right, rank) for token, rank in ranks.items() for k in range(1, len(token))
             if (left := ranks.get(token[:k])) is not None and (right := ranks.get(token[k:])) is not None],
            columns=["pair", "merged"])
        # Strings are stored with one character for each byte, since a token may end within a character.
        strings = pd.DataFrame({"token": list(ranks.values()), "letters": [t.decode("latin-1") for t in ranks]})
        self.tables = duckdb.connect(config={"threads": 1})
        for name, rows in (("merges", merges), ("strings", strings)):
            self.tables.register("rows", rows)
            self.tables.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
            self.tables.unregister("rows")
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.kept_chars = 0

    def _merged(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of distinct words."""
        data = [w.encode("utf-8", "replace") for w in words]
        size = np.array([len(d) for d in data])
        word = np.repeat(np.arange(len(data)), size)
        position = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
        letters = pd.DataFrame({"place": word << 32 | position,
                                "token": self.byte_tokens[np.frombuffer(b"".join(data), np.uint8)]})
        self.tables.register("letters", letters)
        found = self.tables.execute(MERGE).fetchnumpy()
        self.tables.unregister("letters")
        ids = np.asarray(found["token"]).astype("<u4").tobytes()
        ends = (4 * np.searchsorted(np.asarray(found["word"]), np.arange(len(words)), side="right")).tolist()
        return {w: ids[a:b] for w, a, b in zip(words, [0, *ends[:-1]], ends, strict=True)}

    def _keep(self, ids: dict[str, bytes]) -> None:
        self.kept |= ids
        self.kept_chars += sum(map(len, ids))

    def _unknown(self, texts: set[str]) -> set[str]:
        """Those of ``texts`` without remembered ids; ids of the others are remembered anew."""
        texts = texts - self.kept.keys()
        self._keep({t: self.older[t] for t in texts & self.older.keys()})
        return texts - self.kept.keys()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text."""
        if self.kept_chars > KEPT_CHARS:
            self.older, self.kept, self.kept_chars = self.kept, {}, 0
        chunks = [_chunks(t) for t in texts]
        split = {chunk: WORDS.findall(chunk) for chunk in self._unknown(set().union(*chunks))}
        if words := self._unknown(set().union(*split.values())):
            self._keep(self._merged(sorted(words)))
        self._keep({chunk: b"".join(map(self.kept.__getitem__, words)) for chunk, words in split.items()
                    if chunk not in self.kept})
        return [b"".join(map(self.kept.__getitem__, some)) for some in chunks]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's token ids stand for."""
        size = np.array([len(i) // 4 for i in ids], np.int64)
        tokens = pd.DataFrame({"text": np.repeat(np.arange(len(ids)), size), "place": np.arange(size.sum()),
                               "token": np.frombuffer(b"".join(ids), "<u4").astype(np.int32)})
        self.tables.register("tokens", tokens)
        found = dict(self.tables.execute(DECODE).fetchall())
        self.tables.unregister("tokens")
        return [found.get(k, "").encode("latin-1") for k in range(len(ids))]


@lru_cache(maxsize=1)
def load(path: str) -> TableBpe:
    """The vocabulary at ``path``, read once in each Python process."""
    return TableBpe(path)


def _portions(values: pd.Series, most: int) -> Iterator[list]:
    """Neighbouring values of together about ``most`` characters or bytes; nulls count as empty."""
    portion, size = [], 0
    for value in values:
        portion.append(value or type(value)() if value is not None else None)
        size += len(value or "")
        if size >= most:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def encode(text: Column | str, ranks: str | None = None) -> Column:
    """Token ids of a string column, as binary."""
    path = ranks or default_ranks()

    @F.pandas_udf("binary")
    def ids_of(texts: pd.Series) -> pd.Series:
        return pd.Series([i for some in _portions(texts, CHARS_AT_ONCE) for i in load(path).encode([t or "" for t in some])],
                         dtype=object)

    return ids_of.asNondeterministic()(text)


def decode(ids: Column | str, ranks: str | None = None) -> Column:
    """The bytes that a binary column of token ids stands for."""
    path = ranks or default_ranks()

    @F.pandas_udf("binary")
    def bytes_of(values: pd.Series) -> pd.Series:
        return pd.Series([d for some in _portions(values, CHARS_AT_ONCE) for d in load(path).decode([i or b"" for i in some])],
                         dtype=object)

    return bytes_of.asNondeterministic()(ids)


def round_trip(text: Column | str, ranks: str | None = None) -> Column:
    """A struct of a text's token ids and of the bytes they decode to, in one step, so that each task holds one vocabulary."""
    path = ranks or default_ranks()

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        ids, decoded = [], []
        for some in _portions(texts, CHARS_AT_ONCE):
            ids += load(path).encode([t or "" for t in some])
            decoded += load(path).decode(ids[-len(some):])
        return pd.DataFrame({"ids": ids, "decoded": decoded}, dtype=object)

    return both.asNondeterministic()(text)

"""Byte-level BPE encoding and decoding, equal to the ``tokenizers`` library.

Each pre-token is a doubly linked list of symbols. A priority queue holds the rank of every
adjacent pair that has a merge; the lowest rank is merged first, and entries that an earlier
merge made stale are skipped. Decoding concatenates the byte strings of the vocabulary.

Token ids travel between Spark and Python as binary values: one little-endian unsigned
32-bit integer per token.

Null texts count as empty: no tokens, and an empty decoded text.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"

#: The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A pre-token always starts at a space that a visible character follows.
WORD_SPACE = re.compile(r" (?=\S)")

#: Marks that form one pre-token when they end a word.
MARKS = ".,;:!?#$%&*|)"

#: Texts whose ids each cache of a Python process holds, and the longest of them.
CACHED_PIECES = 100_000
CACHED_PIECE_CHARS = 40


def default_tokenizer() -> str:
    """Path of the vocabulary file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _SpaceRun(Exception):
    """A space is followed by white space or by the end, so it starts no word."""


class _Cache(dict):
    """Token ids by text; forgets everything when full, so its memory is bounded."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> bytes:
        ids = self.compute(text)
        if len(text) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[text] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.strings = [b""] * self.size
        for token, i in vocab.items():
            self.strings[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left] * self.size + vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.pre_tokens = _Cache(self._merge)
        self.words = _Cache(self._word)

    def _merge(self, pre_token: str) -> bytes:
        """Ids of one pre-token: merge the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.byte_ids[b] for b in pre_token.encode("utf-8", "replace")]
        n, size, rank_of = len(ids), self.size, self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is rank * n + position, so that plain integers sort by rank and then position.
        queue = [rank * n + i for i in range(n - 1) if (rank := rank_of(ids[i] * size + ids[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if j >= n or ids[i] < 0 or rank_of(ids[i] * size + ids[j]) != rank:
                continue
            merged = self.merged[rank]
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(merged * size + ids[k])) is not None:
                    heapq.heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0 and (rank := rank_of(ids[h] * size + merged)) is not None:
                heapq.heappush(queue, rank * n + h)
        return array("I", [i for i in ids if i >= 0]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        if word.isalpha():
            return self._merge(" " + word)
        if not word or word[0].isspace():
            raise _SpaceRun
        letters = word.rstrip(MARKS)
        if letters.isalpha():
            return self.words[letters] + self.pre_tokens[word[len(letters):]]
        return self._plain(" " + word)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.pre_tokens.__getitem__, PRE_TOKEN.findall(text)))

    def _segment(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self._plain(first) + b"".join(map(self.words.__getitem__, words))
        except _SpaceRun:
            first, *words = WORD_SPACE.split(text)
            return self._plain(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``; a special token's string in it becomes that token."""
        if self.special_split is None or not self.special_split.search(text):
            return self._segment(text)
        return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self._segment(part)
                        for part in self.special_split.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class LibraryBpe(ByteBpe):
    """The same ids, with the merges of each new word done by the tiktoken library.

    For jobs that only need ids quickly.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        special = set(self.special.values())
        ranks = {token: i for i, token in enumerate(self.strings) if token and i not in special}
        self.library = tiktoken.Encoding("words", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})

    def _word(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _SpaceRun
        return array("I", self.library.encode_ordinary(" " + word)).tobytes()

    def _merge(self, pre_token: str) -> bytes:
        return array("I", self.library.encode_ordinary(pre_token)).tobytes()


@lru_cache(maxsize=2)
def load(path: str, kind: type[ByteBpe] = ByteBpe) -> ByteBpe:
    """The vocabulary at ``path``, read once in each Python process."""
    return kind(path)


def encode(text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids of a string column, as binary."""
    path = tokenizer or default_tokenizer()

    @F.pandas_udf("binary")
    def ids_of(texts: pd.Series) -> pd.Series:
        bpe = load(path)
        return pd.Series([bpe.encode(t or "") for t in texts], dtype=object)

    return ids_of.asNondeterministic()(text)


def decode(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text of a binary column of token ids."""
    path = tokenizer or default_tokenizer()

    @F.pandas_udf("string")
    def text_of(values: pd.Series) -> pd.Series:
        bpe = load(path)
        return pd.Series([bpe.decode(v or b"") for v in values], dtype=object)

    return text_of.asNondeterministic()(ids)


def round_trip(text: Column | str, tokenizer: str | None = None) -> Column:
    """A struct of a text's token ids and the text they decode to, in one step, so that each task holds one vocabulary."""
    path = tokenizer or default_tokenizer()

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        bpe = load(path)
        ids = [bpe.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": map(bpe.decode, ids)}, dtype=object)

    return both.asNondeterministic()(text)

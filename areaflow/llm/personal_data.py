"""Finding personal data by its anchors.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, URL schemes and words
that announce an identifier. At each anchor a small parser finds the borders of an e-mail
address, IP address, card or phone number, login URL, bank account or secret, and checks it.

Spans are (kind, start, end) in code points, end exclusive. Spans of one kind don't overlap;
spans of different kinds may. Null and empty texts have none.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"
#: Kinds in the order in which their spans are listed.
KINDS = ("email", "ip", "card", "phone", "login_url", "iban", "secret")

EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN_URL = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s\"'<>]+")
SCHEME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
IBAN = re.compile(r"[\s:#=\"']{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
SECRET = re.compile(r"[\s:=\"']{1,6}([A-Za-z0-9_\-+/]{16,})")

#: Words after which an account number or a secret may stand.
IBAN_CUES = ("iban",)
SECRET_CUES = ("token", "secret", "api_key", "apikey", "password")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((str(d), "digit") for d in range(10)),
                       *((w, "iban") for w in IBAN_CUES), *((w, "secret") for w in SECRET_CUES)]:
        for form in {word, word.upper(), word.capitalize()}:
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _valid_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of ``text``, by kind and then by start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    past = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        past[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (kind, width) in _anchors().iter(text):
        at = last - width + 1
        if kind == "digit":
            starts_run = at == 0 or not "0" <= text[at - 1] <= "9"
            if starts_run and at >= past["ip"] and (m := IP.match(text, at)):
                add("ip", at, m.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))))
            if at >= past["card"]:
                m = CARD.match(text, at)
                digits = re.sub("[ -]", "", m[0]) if m else ""
                add("card", at, m.end() if m else at + 1, 16 <= len(digits) <= 19 and _luhn(digits))
        elif kind == "at":
            start = at
            while start > past["email"] and text[start - 1] in EMAIL_NAME:
                start -= 1
            if start < at and (m := EMAIL_HOST.match(text, at)):
                add("email", start, m.end())
        elif kind == "plus" and at >= past["phone"] and (m := PHONE.match(text, at)):
            add("phone", at, m.end(), 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15)
        elif kind == "scheme" and at >= past["login_url"] and (m := LOGIN_URL.match(text, at)):
            start = at
            while start > past["login_url"] and text[start - 1] in SCHEME_CHARS:
                start -= 1
            add("login_url", start, m.end())
        elif kind == "iban" and (m := IBAN.match(text, last + 1)) and m.start(1) >= past["iban"]:
            add("iban", m.start(1), m.end(1), _valid_iban(m[1]))
        elif kind == "secret" and (m := SECRET.match(text, last + 1)) and m.start(1) >= past["secret"]:
            add("secret", m.start(1), m.end(1), any(c.isdigit() for c in m[1]))
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def spans(text: Column | str) -> Column:
    """The personal data of a string column, as an array of (kind, start, end)."""
    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t or "")] for t in texts],
                         dtype=object)

    return of.asNondeterministic()(text)


def _masked(text: str) -> str:
    kept, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in find_spans(text)):
        if start >= at:
            kept += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def masked(text: Column | str) -> Column:
    """The text with each span of personal data replaced by its kind in angle brackets; null stays null."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _masked(t) for t in texts], dtype=object)

    return of(text)


def _listed(found: str) -> str:
    return f"array_join(transform({found}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One row per document: the number of spans of the main kinds, their digest, and all spans as text."""
    main = "filter(found, s -> s.kind in ('email', 'ip', 'card', 'phone'))"
    return documents.select("doc_id", spans("text").alias("found")).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(F.expr(_listed(main)), 256).alias("base_sha256"), F.expr(_listed("found")).alias("spans"))

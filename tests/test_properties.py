"""Scalar functions against Python's own definitions, on generated input."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from areaflow.functions import UNICODE_WHITESPACE, clean_text, plain_int, plain_long, strip_text

TEXT = st.text(alphabet=st.sampled_from(list("0123456789-+ ,a٣\n\t　\xa0")), max_size=12)


def _plain(s, bits):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def test_whitespace_set_is_pythons():
    assert set(UNICODE_WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_plain_integers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r) for r in df.select(plain_int("s"), plain_long("s")).collect()]
    assert got == [(_plain(v, 32), _plain(v, 64)) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_strip_and_clean_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r) for r in df.select(strip_text("s"), clean_text("s")).collect()]
    assert got == [(v.strip(), v.strip() or None) for v in values]

"""Lenient number parsing follows the JVM parsers' accepted forms."""

from __future__ import annotations

import math
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidlake.functions.numbers import lenient_double, lenient_int

INT_CASES = {
    "12": 12, "+7": 7, "-3": -3, "007": 7, "-0": 0, "2147483647": 2147483647,
    "-2147483648": -2147483648, "１２": 12, "٣": 3, "-０07": -7,
    "": 0, " 1": 0, "1 ": 0, "1.0": 0, "1e3": 0, "abc": 0, "2147483648": 0, "+": 0, "-": 0,
    "\t2\n": 0, "0x10": 0, "1_0": 0, "\U0001D7CF": 0,
}

DOUBLE_CASES = {
    " 1.5 ": 1.5, "1.5d": 1.5, "1.5F": 1.5, ".5": 0.5, "5.": 5.0, "1e3": 1000.0, "0x1p3": 8.0,
    "0x1.8p1": 3.0, "-2": -2.0, "+0.25": 0.25, "\t7\n": 7.0,
    "NaN": math.nan, "-NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf,
    " Infinity ": math.inf,
    "": 0.0, "abc": 0.0, "nan": 0.0, "inf": 0.0, "+inf": 0.0, "infinity": 0.0, "NAN": 0.0,
    "-": 0.0, ".": 0.0, "1,5": 0.0, "１": 0.0,
}


def _parse(spark, values, fn, kind):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("x")).orderBy("i").collect()
    return [r.x for r in rows]


def _same(a, b):
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    return a == b


def test_int_cases(spark):
    values = list(INT_CASES)
    got = _parse(spark, values, lenient_int, "int")
    assert {v: g for v, g in zip(values, got)} == INT_CASES


def test_double_cases(spark):
    values = list(DOUBLE_CASES)
    got = _parse(spark, values, lenient_double, "double")
    bad = {v: g for v, g in zip(values, got) if not _same(g, DOUBLE_CASES[v])}
    assert not bad


def _java_int(text: str) -> int:
    """Plain-Python statement of the int rule, for property tests."""
    sign, digits = (text[0], text[1:]) if text[:1] in ("+", "-") else ("", text)
    if not digits or not all(unicodedata.category(c) == "Nd" and ord(c) < 0x10000 for c in digits):
        return 0
    value = int(sign + "".join(str(unicodedata.decimal(c)) for c in digits))
    return value if -(2**31) <= value < 2**31 else 0


@settings(max_examples=40, deadline=None)
@given(st.lists(
    st.one_of(
        st.integers(min_value=-(2**33), max_value=2**33).map(str),
        st.text(alphabet="0123456789+- .e１٣", max_size=8),
    ),
    min_size=1, max_size=30,
))
def test_int_rule_matches_plain_statement(spark, values):
    got = _parse(spark, values, lenient_int, "int")
    assert got == [_java_int(v) for v in values]


_JAVA_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?", re.ASCII)
_JAVA_HEX = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?", re.ASCII)


def _java_double(text: str) -> float:
    """Plain-Python statement of the double rule, for property tests."""
    t = text.strip("".join(chr(c) for c in range(33)))
    if re.fullmatch(r"[+-]?NaN", t):
        return math.nan
    if re.fullmatch(r"[+-]?Infinity", t):
        return -math.inf if t.startswith("-") else math.inf
    body = t[:-1] if t[-1:] in ("f", "F", "d", "D") else t
    if _JAVA_DECIMAL.fullmatch(t):
        return float(body)
    if _JAVA_HEX.fullmatch(t):
        return float.fromhex(body)
    return 0.0


@settings(max_examples=40, deadline=None)
@given(st.lists(
    st.one_of(
        st.floats(allow_nan=True, allow_infinity=True).map(repr),
        st.text(alphabet="0123456789+-.eEdDfxXpPaNI inity\t", max_size=10),
        st.sampled_from(["NaN", "-Infinity", " 0x1.8p1 ", "1e3d", "nan", "inf", "Infinity ", "+NaN"]),
    ),
    min_size=1, max_size=30,
))
def test_double_rule_matches_plain_statement(spark, values):
    got = _parse(spark, values, lenient_double, "double")
    want = [_java_double(v) for v in values]
    assert all(_same(g, w) for g, w in zip(got, want)), [
        (v, g, w) for v, g, w in zip(values, got, want) if not _same(g, w)
    ]

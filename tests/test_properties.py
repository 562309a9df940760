"""Property tests: Spark cleaning expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.functions import cleaning as C

WHOLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIRST = re.compile(r"[-+]?[0-9]*\.?[0-9]+")


def py_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if WHOLE.fullmatch(t):
        x = float(t)
        if math.isfinite(x):
            return x
    m = FIRST.search(text)
    if m:
        x = float(m.group())
        return x if math.isfinite(x) else None
    return None


def py_bit(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v").lower()
    return 1.0 if t in spec.TRUE_TOKENS else 0.0 if t in spec.FALSE_TOKENS else None


CELL = st.one_of(st.none(), st.text(alphabet="0123456789.,-+eE \tayesnoYESNOtfí", max_size=12))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(CELL, min_size=1, max_size=60))
def test_numbers_and_bits_match_python_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.orderBy("i").select(C.extract_number(F.col("t")), C.binary_bit(F.col("t"))).collect()
    for text, row in zip(texts, rows):
        assert row[0] == py_number(text), text
        assert row[1] == py_bit(text), text


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([a for v in spec.HEADER_ALIASES.values() for a in v]),
                          st.sampled_from(["", " ", "  ", "\t"]), st.booleans()), min_size=1, max_size=30))
def test_alias_spellings_resolve_whatever_case_and_spacing(spark, items):
    headers = []
    for alias, pad, upper in items:
        text = pad + (alias.upper() if upper else alias.title()) + pad
        headers.append(text)
    df = spark.createDataFrame([(i, h) for i, h in enumerate(headers)], "i int, h string")
    got = [r[0] for r in df.orderBy("i").select(C.header_canonical(F.col("h"))).collect()]
    keys = spec.alias_keys()
    assert got == [keys[spec.header_key(h)] for h in headers]


@SETTINGS
@given(st.lists(CELL, min_size=1, max_size=40))
def test_cleaning_is_idempotent(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    once = df.select("i", C.binary_bit(F.col("t")).alias("b"), C.extract_number(F.col("t")).alias("x"))
    twice = once.select("i", C.binary_bit(F.col("b").cast("string")).alias("b2"), "b",
                        C.extract_number(F.col("x").cast("string")).alias("x2"), "x")
    for r in twice.collect():
        assert r["b2"] == r["b"]
        assert r["x2"] == r["x"]

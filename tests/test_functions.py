"""Column expressions: white space, number and limit parsing, ratios and rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from soilscreen.functions import WHITESPACE, norm_key, parse_limit, parse_number, ratio, round2, strip

INF = float("inf")


def test_whitespace_set_is_python_isspace():
    expected = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
    assert WHITESPACE == expected


def test_strip_and_normalise(spark):
    texts = ["\t LEAD ", "Lead ", "　zinc ", None, "", " \u001c "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(strip("t"), norm_key("t")).collect()]
    want = [(t.strip() if t is not None else None, t.strip().lower() if t is not None else None) for t in texts]
    assert got == want


LIMIT_CASES = [
    ("22", None, 22.0),
    (" 22 ", None, 22.0),
    ("1e3", None, 1000.0),
    ("6-8.5", 6.0, 8.5),
    ("6 - 8.5", 6.0, 8.5),
    ("8.5-6", 8.5, 6.0),
    ("-5", None, None),
    ("5-", None, None),
    ("-", None, None),
    ("1e-3", None, None),
    ("1-2-3", None, None),
    ("6-x", None, None),
    (None, None, None),
    ("", None, None),
    ("2,000", None, None),
    ("6–8.5", None, None),
    ("1d", None, None),
    ("nan", None, None),
    ("NGR", None, None),
    (".5", None, 0.5),
    ("5.", None, 5.0),
    ("+3", None, 3.0),
]


def test_parse_limit(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in LIMIT_CASES], "v string")
    lim = parse_limit("v")
    got = [tuple(r) for r in df.select(lim["guideline_min"], lim["guideline_max"]).collect()]
    assert got == [(lo, hi) for _, lo, hi in LIMIT_CASES]


def test_parse_number_rejects_java_forms(spark):
    df = spark.createDataFrame([("1d",), ("0x1p3",), ("1f",), ("Infinity",), ("1_000",), (" 7 ",)], "v string")
    assert [r[0] for r in df.select(parse_number("v")).collect()] == [None, None, None, None, None, 7.0]


RATIO_CASES = [
    (30.0, 20.0, 1.5),
    (20.0, 20.0, 1.0),
    (10.0, 20.0, 0.5),
    (None, 20.0, None),
    (float("nan"), 20.0, None),
    (30.0, None, None),
    (1.0, 0.0, INF),
    (-1.0, 0.0, -INF),
    (0.0, 0.0, None),
    (9.0, 8.0, 1.12),
    (1.015, 1.0, 1.01),
    (0.125, 1.0, 0.12),
    (0.135, 1.0, 0.14),
]


def test_ratio_round_half_even(spark):
    df = spark.createDataFrame([(v, g) for v, g, _ in RATIO_CASES], "v double, g double")
    got = [r[0] for r in df.select(round2(ratio("v", "g"))).collect()]
    assert got == [want for _, _, want in RATIO_CASES]


@pytest.mark.parametrize("n", [2000])
def test_round2_matches_python_round_half_even(spark, n):
    values = [i / 1000 for i in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round2(F.col("v") * 1.0)).collect()]
    import numpy as np

    assert got == [float(np.round(v, 2)) for v in values]

"""Property tests: random inputs against plain-Python reference rules.

Each example is a batch of values evaluated in one Spark job.
"""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from soilscreen.functions import WHITESPACE, norm_key, parse_limit, strip
from soilscreen.operators import reports, screening
from soilscreen.sources.tables import read_screening_tables
from tests.conftest import assert_same_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

limit_text = st.one_of(
    st.text(alphabet="0123456789.-+eE ,–\t xN", max_size=12),
    st.builds(lambda a, b: f"{a}-{b}", st.floats(0, 100, allow_nan=False), st.floats(0, 100, allow_nan=False)),
    st.none(),
)


def _number(t: str):
    t = t.strip()
    return float(t) if NUMBER.fullmatch(t) else None


def _limit(v):
    if v is None:
        return (None, None)
    t = v.strip()
    if "-" in t:
        parts = t.split("-")
        if len(parts) == 2 and _number(parts[0]) is not None and _number(parts[1]) is not None:
            return (_number(parts[0]), _number(parts[1]))
        return (None, None)
    return (None, _number(t))


@SETTINGS
@given(st.lists(limit_text, min_size=1, max_size=60))
def test_parse_limit_matches_python_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    lim = parse_limit("v")
    got = [tuple(r) for r in df.select(lim["guideline_min"], lim["guideline_max"]).collect()]
    assert got == [_limit(v) for v in values]


padded = st.builds(
    lambda pre, core, post: pre + core + post,
    st.text(alphabet=WHITESPACE, max_size=3),
    st.text(alphabet="abcLEADµγ /-" + WHITESPACE, max_size=8),
    st.text(alphabet=WHITESPACE, max_size=3),
)


@SETTINGS
@given(st.lists(st.one_of(padded, st.none()), min_size=1, max_size=60))
def test_normalising_matches_python_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(strip("v"), norm_key("v"), norm_key(norm_key("v"))).collect()
    for v, (s1, n1, n2) in zip(values, rows):
        assert s1 == (None if v is None else v.strip())
        assert n1 == n2 == (None if v is None else v.strip().lower())


field = st.one_of(
    st.text(alphabet='ab1.,"- ', max_size=6),
    st.builds(lambda t: '"' + t.replace('"', '""') + '"', st.text(alphabet='ab,"1 ', max_size=6)),
    st.just(""),
)


def _fields(line: str):
    out, cur, quoted, inq, i = [], "", False, False, 0
    while i < len(line):
        ch = line[i]
        if inq:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur += '"'
                    i += 2
                    continue
                inq = False
            else:
                cur += ch
            i += 1
            continue
        if ch == '"':
            inq = quoted = True
        elif ch == ",":
            out.append(cur if (quoted or cur) else None)
            cur, quoted = "", False
        else:
            cur += ch
        i += 1
    if inq:
        return None
    out.append(cur if (quoted or cur) else None)
    return out


def test_repartitioning_changes_nothing(spark, odd_dir):
    results, samples, guidelines = read_screening_tables(spark, odd_dir)
    base = screening.exceedances(results, samples, guidelines)
    shuffled = screening.exceedances(results.repartition(13), samples.repartition(3), guidelines.repartition(2))
    assert_same_rows([tuple(r) for r in shuffled.collect()], [tuple(r) for r in base.collect()])
    counts = reports.fails_per_parameter(base)
    total = base.where(F.col("parameter").isNotNull()).count()
    assert counts.agg(F.sum("fail_count")).first()[0] == total
    assert not any(math.isnan(r.concentration_value) for r in base.select("concentration_value").collect())

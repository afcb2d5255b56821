"""CSV and JDBC round trips, and catalog jobs that change stored tables.

Text values here are made up for the test.
"""

from __future__ import annotations

import math

import pytest
from soilscreen.sources.csv import read_csv, scan_csv, sink_csv

ODD_ROWS = [
    (1, None, 1.5, True),
    (2, "", float("inf"), False),
    (3, " lead ", float("nan"), None),
    (4, 'a,"b"\nc', -0.0, True),
    (5, "tab\tx µg/g γ", None, False),
    (6, "—", -1e-300, True),
    (7, "a\rb", 1.0, False),
    (8, "line\r\n", 2.0, True),
    (9, "\ttabbed\t", 3.0, None),
]


def _same(a, b):
    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    return sorted(map(key, a), key=repr) == sorted(map(key, b), key=repr)


def test_csv_round_trip_keeps_nulls_apart_from_empty_text(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, "id long, s string, v double, b boolean")
    path = str(tmp_path / "out")
    sink_csv(df, path)
    sink_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    assert _same([tuple(r) for r in back], ODD_ROWS)


def test_csv_text_format(spark, tmp_path):
    df = spark.createDataFrame([(1, None, True), (2, "", False), (3, 'x,"y"', None)], "id long, s string, b boolean")
    path = tmp_path / "fmt"
    sink_csv(df.coalesce(1), str(path), sort_by=["id"])
    text = next(path.glob("part-*")).read_text()
    assert text == 'id,s,b\n1,,true\n2,"",false\n3,"x,""y""",\n'


def test_scan_csv_infers_types(spark, tmp_path):
    path = str(tmp_path / "infer")
    sink_csv(spark.createDataFrame([(1, 2.5, "a", True)], "i long, d double, s string, b boolean"), path)
    types = dict(scan_csv(spark, path).dtypes)
    assert types == {"i": "int", "d": "double", "s": "string", "b": "boolean"}

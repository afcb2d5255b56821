"""Trends, runs of failing days, censored means and name suggestions on small made rows, against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from soilscreen.operators import names, statistics
from soilscreen.plans.lineage import running_total


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_are_the_nearest_names(spark):
    rng = random.Random(9)
    limits = ["benzene", "toluene", "α-hch", "β-hch", "γ-hch", "lead", "ph", "b", "xylenes", "1,2-dichloroethane", "zinc", "tin"]
    used = limits[:3] + [None, "", "  "]
    for name in limits * 12:
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "e", "γ"])
        used.append(" " + "".join(letters).upper())
    split = len(used) // 2
    tables = [spark.createDataFrame([(u,) for u in part], "parameter string") for part in (used[:split], used[split:])]
    found = names.parameter_name_suggestions(tables, spark.createDataFrame([(x,) for x in limits + [None, "Lead "]], "parameter string"))
    known = [u.strip().lower() for u in used if u and u.strip()]
    expected = set()
    for name in set(known) - set(limits):
        distance = {x: plain_distance(name, x) for x in limits}
        least = min(distance.values())
        expected |= {(name, x, d, known.count(name)) for x, d in distance.items() if d == least <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(expected) > 40 and sorted(rows) == sorted(expected)


def test_nondetects_count_as_less_than_their_limit(spark):
    rows = [("lead", "mg/kg", 1.0, 2.0), ("lead", "mg/kg", 3.0, 2.0), ("lead", "mg/kg", 5.0, 2.0), ("lead", "mg/kg", 0.5, 4.0)]
    rows += [("zinc", None, 1.0, None), ("zinc", None, 2.0, float("nan")), ("zinc", None, 6.0, float("inf")), ("zinc", None, float("nan"), 1.0)]
    rows += [("tin", "%", 1.0, 2.0), (None, "%", 1.0, 0.5)]
    results = spark.createDataFrame(rows, "parameter string, units string, concentration_value double, detection_limit double")
    found = {r.parameter: tuple(r)[2:] for r in statistics.nondetect_adjusted_mean(results).collect()}
    # 5 holds 1/4.  Of the rest, 3 holds 1/2, as one of the two values known to be 3 or less; the last 3/8 lie at 2.
    assert found == {"lead": (4, 2, pytest.approx(5 / 4 + 3 * 3 / 8 + 2 * 3 / 8), 3.0), "zinc": (3, 0, pytest.approx(3.0), 2.0)}


def test_running_total_equals_a_window(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, at int, n long").repartition(5)
    for descending in (False, True):
        total, expected = {}, {}
        for g, at, n in sorted(rows, key=lambda r: r[1], reverse=descending):
            expected[at] = total[g] = total.get(g, 0) + n
        assert {r.at: r.total for r in running_total(df, ["g"], "at", {"total": "n"}, descending).collect()} == expected

"""Confidence limits, stored quantile summaries and frequent sets on small made rows, against plain versions."""

from __future__ import annotations

import random
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest

from soilscreen.operators import confidence, patterns, statistics

RESULTS = "parameter string, units string, concentration_value double"


@pytest.mark.parametrize("normal_enough, values_at_once", [(confidence.NORMAL_ENOUGH, 4096), (0.0, 40), (0.5, 4096)])
def test_upper_limit_of_the_mean(spark, normal_enough, values_at_once):
    rng = np.random.default_rng(5)
    groups = {("lead", "mg/kg"): rng.lognormal(0, 1.5, 300), ("lead", None): rng.normal(5, 1, 2000), ("zinc", "%"): np.array([1.0, 2.0, 9.0])}
    groups |= {("tin", "%"): np.full(7, 3.5), ("ph", None): np.array([7.0]), ("iron", "%"): np.repeat([0.0, 4.0], [90, 10])}
    rows = [(p.upper() + " ", u, float(v)) for (p, u), values in groups.items() for v in values]
    rows += [("lead", "mg/kg", v) for v in (None, float("nan"), float("inf"))] + [(None, "%", 1.0), ("gone", "%", None)]
    results = spark.createDataFrame(rows, RESULTS)

    def run():
        return {(r.parameter, r.units): r for r in confidence.mean_upper_limit(results, normal_enough, values_at_once).collect()}

    found, again = run(), run()
    assert set(found) == set(groups)
    allowed = 0.04 if normal_enough < 0.1 else 0.05
    for key, values in groups.items():
        row = found[key]
        assert (row.n, row.mean) == (len(values), pytest.approx(values.mean()))
        assert again[key].upper_limit == pytest.approx(row.upper_limit, rel=1e-12)
        means = rng.choice(values, (20000, len(values))).mean(axis=1)
        off = 1e-9 * abs(row.upper_limit)
        assert (means < row.upper_limit - off).mean() <= 0.95 + allowed
        assert (means <= row.upper_limit + off).mean() >= 0.95 - allowed
    assert found["tin", "%"].upper_limit == 3.5
    assert confidence.mean_upper_limit(results.limit(0)).count() == 0


def test_quantiles_of_any_months_from_stored_summaries(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["lead", "Lead ", "zinc"]), datetime(2023, rng.randint(1, 12), 5), rng.lognormvariate(0, 2)) for _ in range(6000)]
    rows += [("tin", datetime(2023, 3, 1), float("inf")), ("tin", datetime(2023, 3, 31), 1.0), ("tin", None, 9.0), (None, datetime(2023, 3, 1), 9.0)]
    rows += [("tin", datetime(2023, 3, 1), float("nan")), ("tin", datetime(2023, 3, 1), None)]
    measured = spark.createDataFrame(rows, "parameter string, collection_date timestamp_ntz, concentration_value double")
    ranges = [("spring", date(2023, 3, 1), date(2023, 5, 1)), ("year", date(2023, 1, 1), date(2023, 12, 1)), ("later", date(2024, 1, 1), date(2024, 2, 1))]
    periods = spark.createDataFrame(ranges, "period string, first_month date, last_month date")
    summaries = statistics.monthly_summaries(measured)
    assert summaries.count() == 25
    found = {(r.parameter, r.period): r for r in statistics.period_quantiles(summaries, periods).collect()}
    assert set(found) == {(p, when) for p in ("lead", "zinc", "tin") for when in ("spring", "year")}
    for (parameter, period), row in found.items():
        months = range(3, 6) if period == "spring" else range(1, 13)
        values = sorted(v for p, at, v in rows if p and p.strip().lower() == parameter and at and at.month in months and v is not None and v == v)
        assert row.n == len(values)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert min(abs(i - np.ceil(q * row.n)) for i in ranks) <= max(1, 0.02 * row.n)


def test_sets_of_parameters_that_fail_together(spark):
    rng = random.Random(4)
    fails = {i: {p for p in "abcdefg" if rng.random() < 0.35} for i in range(300)}
    rows = [(i, p) for i, names in fails.items() for p in names for _ in range(rng.randint(1, 3))] + [(900, None), (901, "a"), (1, None)]
    failures = spark.createDataFrame(rows, "sample_id long, parameter string")
    samples = {i: {p for j, p in rows if j == i and p} for i, _ in rows}
    for per_thousand in (5, 40, 300):
        expected = {}
        for size in range(2, 8):
            for names in combinations("abcdefg", size):
                n = sum(set(names) <= s for s in samples.values())
                if n >= 2 and n * 1000 >= per_thousand * len(samples):
                    expected[names] = (n, n / len(samples))
        found = patterns.parameters_failing_together(failures, per_thousand).collect()
        assert {tuple(r.parameters): (r.samples, r.share) for r in found} == expected and len(found) == len(expected)
    assert patterns.parameters_failing_together(failures.where("sample_id > 900")).count() == 0
    assert patterns.parameters_failing_together(failures.limit(0)).count() == 0

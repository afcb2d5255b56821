"""Sample analytics and statistics against brute-force versions on built rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from soilscreen.operators import quality, reports, statistics
from soilscreen.sources.tables import RESULTS_SCHEMA


def _sample(sid, original, stype="duplicate"):
    return (sid, f"S{sid}", stype, original, 1.0, "Zone-1", "Agricultural", None)


def _roots_brute(links: dict[int, int | None]):
    out = {}
    for s, link in links.items():
        if link is None:
            continue
        seen, cur, depth = {s}, link, 1
        while True:
            if cur not in links:
                out[s] = (None, None, "broken")
                break
            if cur in seen:
                out[s] = (None, None, "cycle")
                break
            if links[cur] is None:
                out[s] = (cur, depth, "ok")
                break
            seen.add(cur)
            cur, depth = links[cur], depth + 1
    return out


def _results(spark, rows):
    return spark.createDataFrame(rows, RESULTS_SCHEMA)


@pytest.mark.parametrize("accuracy,max_walk", [(10_000, 1_000_000), (10, 3)], ids=["walk", "narrowed"])
def test_exact_median_with_hot_group_and_ties(spark, accuracy, max_walk):
    rnd = random.Random(5)
    rows = []
    rid = 0
    for p, n in [("Lead", 4000), ("Zinc", 7), ("Boron", 1), ("pH", 10)]:
        for _ in range(n):
            rid += 1
            v = rnd.choice([1.0, 2.0, 2.0, 3.5]) if p == "pH" else round(rnd.lognormvariate(0, 1), 3)
            rows.append((rid, 1, p, v, None, "Fine", None if rid % 2 else "mg/kg"))
    rows.append((rid + 1, 1, "Lead", float("nan"), None, "Fine", "mg/kg"))
    rows.append((rid + 2, 1, None, 5.0, None, "Fine", "mg/kg"))
    stats = statistics.parameter_statistics(_results(spark, rows), accuracy=accuracy, max_walk_values=max_walk)
    got = {(r.parameter, r.units): (r.n, r.median) for r in stats.collect()}
    groups = defaultdict(list)
    for r in rows:
        if r[2] is not None and not math.isnan(r[3]):
            groups[(r[2].lower(), r[6])].append(r[3])
    want = {k: (len(v), float(np.median(v))) for k, v in groups.items()}
    assert got == want


def test_approx_quantiles_rank_bound(spark):
    rnd = random.Random(9)
    values = [rnd.random() * 100 for _ in range(5000)]
    rows = [(i, 1, "Lead", v, None, "Fine", "mg/kg") for i, v in enumerate(values)]
    r = statistics.approx_concentration_quantiles(_results(spark, rows)).first()
    ordered = sorted(values)
    n = len(values)
    assert r.n == n
    for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
        exact_rank = math.ceil(q * n)
        rank = ordered.index(got) + 1
        assert abs(rank - exact_rank) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    rows = [(i, i % 3000, "lead", 1.0, "fine", "natural area", "1", True) for i in range(20000)]
    exc = spark.createDataFrame(
        [(r[1], f"S{r[1]}", r[2], r[4], r[5], r[3], r[6], r[7]) for r in rows],
        "sample_id long, sample_name string, parameter string, soil_type string, land_use string, "
        "concentration_value double, guideline_value string, exceeds boolean",
    )
    got = reports.approx_distinct_failing_samples(exc).first().failing_samples
    assert abs(got - 3000) <= 0.05 * 3000


def test_top_exceedances_keep_ties(spark):
    rows = []
    for i, v in enumerate([50, 40, 40, 40, 30, 20, 20, 10, 10, 10, 10, 9, 8, 5, 5]):
        rows.append((i, f"S{i}", "lead", "fine", "agricultural", float(v), "2", True))
    rows.append((99, "S99", "ph", "fine", "agricultural", 9.0, "6-8.5", True))
    exc = spark.createDataFrame(
        rows,
        "sample_id long, sample_name string, parameter string, soil_type string, land_use string, "
        "concentration_value double, guideline_value string, exceeds boolean",
    )
    got = sorted((r.rank, r.concentration_value) for r in reports.top_exceedances_per_parameter(exc, n=10).collect())
    values = [r[5] for r in rows if r[2] == "lead"]
    want = sorted((1 + sum(x > v for x in values), v) for v in values if 1 + sum(x > v for x in values) <= 10)
    assert got == want and len(got) == 11


def test_results_are_dealt_out_before_repeats_are_looked_for(spark):
    row = (1, 1, "lead", float("nan"), None, "clay", "")
    rows = [row, row, (1, 1, "lead", 0.0, None, "clay", ""), (1, 1, "Lead", 0.0, None, "clay", "")]
    distinct = quality.results_dedupe(spark.createDataFrame(rows, RESULTS_SCHEMA))
    assert distinct.count() == 3
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]

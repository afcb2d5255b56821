"""Screening rules on small hand-built tables, and the shape of the plans."""

from __future__ import annotations

import pytest

from soilscreen.operators import reports, screening
from soilscreen.sources.tables import GUIDELINES_SCHEMA, RESULTS_SCHEMA, SAMPLES_SCHEMA

NAN = float("nan")


@pytest.fixture(scope="module")
def tables(spark):
    samples = spark.createDataFrame(
        [
            (1, "BH1", "regular", None, 1.0, "Zone-1", "Natural Area", None),
            (2, "BH2", "regular", None, 1.0, "Zone-2", None, None),
            (3, "BH3", "duplicate", 1, 1.0, "Zone-1", " INDUSTRIAL ", None),
        ],
        SAMPLES_SCHEMA,
    )
    results = spark.createDataFrame(
        [
            (10, 1, "\t LEAD ", 30.0, 1.0, "Fine", "mg/kg"),
            (11, 1, "Lead", 10.0, 1.0, "fine", "mg/kg"),
            (12, 2, "Zinc", 500.0, 1.0, "Coarse", "mg/kg"),
            (13, 99, "Lead", 500.0, 1.0, "Fine", "mg/kg"),
            (14, 1, "Unlisted", 1e9, 1.0, "Fine", "mg/kg"),
            (15, 1, "Lead", NAN, 1.0, "Fine", "mg/kg"),
            (16, 1, "pH (in 0.01M CaCl2)", 5.0, None, "Fine", "pH units"),
            (17, 3, "Cadmium", 2.0, 1.0, "Coarse", "mg/kg"),
            (18, 3, "Cadmium", 2.0, 1.0, "Coarse", "mg/kg"),
        ],
        RESULTS_SCHEMA,
    )
    guidelines = spark.createDataFrame(
        [
            (1, "Lead", "Fine", "Natural Area", "20", "mg/kg", None),
            (2, "Zinc", "Coarse", None, "200", "mg/kg", None),
            (3, "pH (in 0.01M CaCl2)", "Fine", "Natural Area", "6-8.5", "pH units", None),
            (4, "Cadmium", "Coarse", "Industrial", "1.4", "mg/kg", None),
            (5, "Cadmium", "Coarse", "industrial ", "1.4", "mg/kg", None),
        ],
        GUIDELINES_SCHEMA,
    )
    return results, samples, guidelines


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_exceedances_rules(tables):
    e = screening.exceedances(*tables)
    assert _rows(e, "sample_id", "parameter", "soil_type", "land_use", "concentration_value") == [
        (1, "lead", "fine", "natural area", 30.0),
        (2, "zinc", "coarse", None, 500.0),
        (3, "cadmium", "coarse", "industrial", 2.0),
        (3, "cadmium", "coarse", "industrial", 2.0),
        (3, "cadmium", "coarse", "industrial", 2.0),
        (3, "cadmium", "coarse", "industrial", 2.0),
    ]


def test_ph_range_rule_only_when_asked(tables):
    default = screening.exceedances(*tables).where("parameter like 'ph%'").count()
    ranged = screening.exceedances_ph_range(*tables).where("parameter like 'ph%'").count()
    assert (default, ranged) == (0, 1)


def test_pass_fail_statuses(tables):
    pf = screening.pass_fail_report(*tables)
    got = {(r.result_id, r.status) for r in pf.collect()}
    assert (11, "pass") in got and (10, "fail") in got
    assert (13, "no_limit") in got and (14, "no_limit") in got and (15, "no_value") in got
    missing = pf.where("result_id = 13").first()
    assert missing.sample_name is None and missing.land_use is None


def test_pivot_fills_zero(tables):
    p = reports.pivot_parameter_soil(screening.exceedances(*tables))
    assert _rows(p, "parameter", "coarse", "fine") == [("cadmium", 4, 0), ("lead", 0, 1), ("zinc", 1, 0)]


def test_counts_add_up(tables):
    e = screening.exceedances(*tables)
    total = e.where("parameter is not null").count()
    per = reports.fails_per_parameter(e).groupBy().sum("fail_count").first()[0]
    pivot = reports.pivot_parameter_soil(e)
    cells = sum(r.coarse + r.fine for r in pivot.collect())
    assert per == total == cells


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exceedance_plan_broadcasts_limits_and_runs_no_python(tables):
    plan = _plan(screening.exceedances(*tables))
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_pivot_columns_from_limits_match_data_driven_pivot(tables):
    results, samples, guidelines = tables
    e = screening.exceedances(results, samples, guidelines)
    by_limits = reports.pivot_parameter_soil_by_limits(e, guidelines)
    plain = reports.pivot_parameter_soil(e)
    assert by_limits.columns == plain.columns == ["parameter", "coarse", "fine"]
    assert sorted(tuple(r) for r in by_limits.collect()) == sorted(tuple(r) for r in plain.collect())
    only_fine = reports.pivot_parameter_soil_by_limits(e.where("soil_type = 'fine'"), guidelines)
    assert only_fine.columns == ["parameter", "fine"]


def test_converted_units_screening(spark):
    samples = spark.createDataFrame([(1, "BH1", "regular", None, 1.0, "Z", "Natural Area", None)], SAMPLES_SCHEMA)
    results = spark.createDataFrame(
        [
            (1, 1, "Lead", 30_000.0, None, "Fine", "ug/kg"),
            (2, 1, "Lead", 10_000.0, None, "Fine", "ug/kg"),
            (3, 1, "Lead", 30.0, None, "Fine", " MG/KG"),
            (4, 1, "Lead", 30.0, None, "Fine", "µg/g"),
            (5, 1, "Lead", 30.0, None, "Fine", "%"),
            (6, 1, "Lead", 30.0, None, "Fine", None),
            (7, 1, "pH", 9.0, None, "Fine", "pH units"),
        ],
        RESULTS_SCHEMA,
    )
    guidelines = spark.createDataFrame(
        [(1, "Lead", "Fine", "Natural Area", "20", "mg/kg", None), (2, "pH", "Fine", "Natural Area", "8.5", "pH units", None)],
        GUIDELINES_SCHEMA,
    )
    got = sorted(
        (r.concentration_value, r.result_units, r.converted_value)
        for r in screening.exceedances_converted_units(results, samples, guidelines).collect()
    )
    assert got == [(9.0, "ph units", 9.0), (30.0, "mg/kg", 30.0), (30.0, "µg/g", 30.0), (30_000.0, "ug/kg", 30.0)]

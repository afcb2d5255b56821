"""Corrected limits, results that change their verdict, and typed CSV loads, on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from soilscreen import jobs
from soilscreen.operators import  screening
from soilscreen.sources.csv import sink_csv
from soilscreen.sources.tables import (
    GUIDELINES_SCHEMA,
    RESULT_UPLOADS_SCHEMA,
    RESULTS_SCHEMA,
    SAMPLES_SCHEMA,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _limits(spark, *rows):
    return spark.createDataFrame([(i, p, s, u, v, "mg/kg", None) for i, (p, s, u, v) in enumerate(rows)], GUIDELINES_SCHEMA)


def _samples(spark, *rows):
    return spark.createDataFrame([(i, name, None, origin, 1.0, "A", "Industrial", None) for i, name, origin in rows], SAMPLES_SCHEMA)


def _results(spark, *rows):
    return spark.createDataFrame([(i, s, p, v, None, "Fine", "mg/kg") for i, s, p, v in rows], RESULTS_SCHEMA)


def test_delivery_changes_report_only_changed_verdicts(spark, tmp_path):
    tables = {
        "guidelines": _limits(spark, ("Lead", "Fine", "Industrial", "10")),
        "samples": _samples(spark, (1, "a", None)),
        "results": _results(spark, (1, 1, "Lead", 5.0), (2, 1, "Lead", 50.0), (3, 1, "Lead", 50.0), (4, 1, "Lead", 50.0)),
        "result_uploads": spark.createDataFrame(
            [("f", i, line, None) for i, line in enumerate([
                "result_id,sample_id,parameter,concentration_value,detection_limit,soil_type,units",
                "1,1,LEAD,11,,Fine,mg/kg", "2,1,Lead,NaN,,Fine,mg/kg", "3,1,Lead,60,,Fine,mg/kg",
                "9,1,Lead,70,,Fine,mg/kg", "8,1,Lead,7,,Fine,mg/kg", "4,1,Lead,x,,Fine,mg/kg"], 1)],
            RESULT_UPLOADS_SCHEMA).withColumn("received_at", F.lit("2024-01-01").cast("timestamp_ntz")),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.delivery_exceedance_changes_job(spark, str(tmp_path))
    assert _rows(found) == [(1, 1, "new", "lead", 11.0), (2, 1, "cleared", "lead", None), (9, 1, "new", "lead", 70.0)]


def test_a_delivery_screens_no_stored_result_that_cannot_fail(spark, tmp_path, monkeypatch):
    lines = ["result_id", "1,1,Lead,11,,Fine,mg/kg", "2,1,Lead,5,,Fine,mg/kg", "3,1,Lead,60,,Fine,mg/kg", "2,2,Lead,60,,Fine,mg/kg"]
    tables = {
        "guidelines": _limits(spark, ("Lead", "Fine", "Industrial", "10")),
        "samples": _samples(spark, (1, "a", None)),
        "results": _results(spark, (1, 1, "Lead", 5.0), (1, 1, "Lead", 5.0), (2, 1, "Lead", 50.0), (2, 1, "Lead", 5.0), (3, 1, "Lead", 50.0),
                            (5, 1, "Lead", 5.0), (6, 1, "Lead", 50.0), (6, 1, "Lead", 50.0), (None, 1, "Lead", 70.0), (7, 1, None, 50.0),
                            (8, 1, "Lead", None)),
        "result_uploads": spark.createDataFrame([("f", i, line, None) for i, line in enumerate(lines, 1)], RESULT_UPLOADS_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    screened, written, screen = [], [], screening.screen

    def noted_screen(results, *others):
        screened.extend(r.result_id for r in results.select("result_id").collect())
        return screen(results, *others)

    monkeypatch.setattr(screening, "screen", noted_screen)
    monkeypatch.setattr(jobs, "sink_csv", lambda df, path: written.extend(df.select("sample_id", "concentration_value").collect()))
    found = jobs.delivery_exceedance_changes_job(spark, str(tmp_path))
    assert _rows(found) == [(1, 1, "new", "lead", 11.0), (2, 1, "cleared", "lead", 5.0)]
    assert sorted(tuple(r) for r in written) == [(1, 11.0), (1, 50.0), (1, 50.0), (1, 60.0), (1, 70.0)]
    assert sorted(screened, key=str) == [1, 2, 2, 2, 3, 3, 6, 6, None]


def test_measurement_load_sets_refused_rows_aside(spark, tmp_path):
    samples = _samples(
        spark, (1, "a", None), (2, "b", 1), (3, None, None), (4, "child of 3", 3), (5, "grandchild of 3", 4),
        (6, "circle", 7), (7, "circle", 6), (8, "self", 8), (9, "twice", None), (9, "twice", None),
        (10, "of missing", 99), (11, "x" * 256, None), (12, "y" * 255 + "  ", None),
    )
    results = _results(
        spark, *[(i, i, "Lead", 1.5) for i in range(1, 13)], (20, 1, None, 1.0), (21, 1, "", float("nan")),
        (22, 1, "Zinc", 1.0), (22, 1, "Zinc", 2.0), (23, 99, "Zinc", 1.0),
    )
    paths = [str(tmp_path / n) for n in ("samples", "results", "bad")]
    sink_csv(samples, paths[0])
    sink_csv(results, paths[1])
    loaded = jobs.load_measurements_csv(spark, paths[0], paths[1])
    assert sorted(r.result_id for r in loaded.collect()) == [1, 2, 6, 7, 8, 12, 21]
    assert loaded.where("result_id = 21").first().parameter == ""
    db = max((d for d in spark.catalog.listDatabases() if d.name.startswith("soilscreen_measurements_")),
             key=lambda d: spark.table(f"{d.name}.results_quarantine").count()).name
    assert sorted(r.sample_id for r in spark.table(f"{db}.samples_quarantine").collect()) == [3, 4, 5, 9, 9, 10, 11]
    assert spark.table(f"{db}.results_quarantine").count() == results.count() - 7

    sink_csv(results.withColumn("concentration_value", F.lit("high")), paths[2])
    with pytest.raises(Exception):
        jobs.load_measurements_csv(spark, paths[0], paths[2])


def test_only_results_above_some_limit_can_fail(spark):
    limits = spark.createDataFrame(
        [(1, "Lead", "Coarse", "Industrial", "100", "mg/kg"), (2, "lead", "coarse", "Commercial", "10-50", "mg/kg")],
        "guideline_id long, parameter string, soil_type string, land_use string, guideline_value string, units string",
    )
    rows = [(1, " LEAD", "coarse", 60.0), (2, "lead", "coarse", 50.0), (3, "lead", "fine", 500.0), (4, "lead", "coarse", float("nan"))]
    results = spark.createDataFrame(rows, "result_id long, parameter string, soil_type string, concentration_value double")
    assert [tuple(r) for r in screening.possible_failures(results, limits).collect()] == rows[:1]

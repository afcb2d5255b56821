"""Jobs that write: outputs exist, are sorted where promised, and re-runs replace them."""

from __future__ import annotations

import csv
from pathlib import Path

from soilscreen import jobs
from soilscreen.sources.csv import read_csv
from soilscreen.sources.tables import read_table


def _part_rows(folder: Path, header: list[str]) -> list[list[str]]:
    """Data rows of every part file, in part order; each part starts with the header."""
    rows = []
    for part in sorted(folder.glob("part-*")):
        with part.open(newline="") as f:
            parsed = list(csv.reader(f))
        assert parsed[0] == header
        rows.extend(parsed[1:])
    return rows


def test_report_bundle_writes_sorted_reports_and_replaces_them(spark, small_dir, tmp_path):
    out = tmp_path / "bundle"
    failures = jobs.report_bundle(spark, small_dir, str(out))
    first = sorted(tuple(r) for r in failures.collect())
    again = jobs.report_bundle(spark, small_dir, str(out))
    assert sorted(tuple(r) for r in again.collect()) == first
    names = ["exceedances", "fails_per_parameter", "fails_per_sample_name", "fails_per_soil_type",
             "fails_per_land_use", "pivot_parameter_soil"]
    assert sorted(p.name for p in out.iterdir()) == sorted(names)
    for key in ["parameter", "sample_name", "soil_type", "land_use"]:
        report = read_csv(spark, str(out / f"fails_per_{key}"), failures.select(key).schema.add("fail_count", "long"))
        rows = report.collect()
        assert sum(r.fail_count for r in rows) == sum(1 for r in first if r[failures.columns.index(key)] is not None)
        keys = [row[0] for row in _part_rows(out / f"fails_per_{key}", [key, "fail_count"])]
        assert len(keys) == len(rows)
        assert keys == sorted(keys)


def test_load_results_csv_appends_accepted_rows(spark, small_dir):
    loaded = jobs.load_results_csv_job(spark, small_dir)
    assert set(loaded.columns) >= {"file_name", "received_at", "line_no", "result_id"}
    db = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("soilscreen_load_")][-1]
    stored = spark.table(f"{db}.results").count()
    assert stored == read_table(spark, small_dir, "results").count() + loaded.count()


def test_command_line_runs_a_job(spark, small_dir, tmp_path, capsys):
    from soilscreen.__main__ import available_jobs, main

    assert "exceedances" in available_jobs() and "daily_upload_volume" in available_jobs()
    main(["--list"])
    assert "exceedances" in capsys.readouterr().out
    out = tmp_path / "exc"
    main(["exceedances", small_dir, str(out)])
    assert spark.read.parquet(str(out)).count() == jobs.exceedances_job(spark, small_dir).count()


def test_time_based_jobs_do_not_depend_on_session_time_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    picked = [jobs.daily_upload_volume_job, jobs.monthly_exceedance_trend_job, jobs.upload_file_summary_job]
    try:
        outcomes = []
        for tz in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            outcomes.append([sorted((tuple(r) for r in job(spark, small_dir).collect()), key=repr) for job in picked])
        assert outcomes[0] == outcomes[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

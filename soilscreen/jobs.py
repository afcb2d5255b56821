"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the stored tables as ``<name>.parquet``.  Jobs that
write (CSV reports, catalog tables, stream sinks and checkpoints) put their
outputs in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilscreen.operators import guidelines as gl
from soilscreen.operators import assessment, confidence, names, patterns, quality, reports, revisions, samples as sa, screening, series, severity, statistics
from soilscreen.plans.joins import enough_tasks, skew_split_join
from soilscreen.plans.lineage import materialize
from soilscreen.session import checkpoint_root, work_path
from soilscreen.sources import catalog, uploads as up
from soilscreen.sources.csv import load_csv_typed, read_csv, scan_csv, sink_csv
from soilscreen.sources.jdbc import read_screening_tables_jdbc
from soilscreen.sources.tables import (
    RESULTS_SCHEMA,
    SAMPLES_SCHEMA,
    SCHEMAS,
    read_screening_tables,
    read_table,
    table_path,
)
from soilscreen.streaming import jobs as streams


def _tables(spark: SparkSession, tables_dir: str):
    return read_screening_tables(spark, tables_dir)


def _exceedances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.exceedances(*_tables(spark, tables_dir))


def _screened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing screening rows with the sample attributes the reports group by."""
    return screening.screen(*_tables(spark, tables_dir))


def _pass_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.pass_fail_report(*_tables(spark, tables_dir))


def _write_read(spark: SparkSession, df: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header and return the file read back with its schema."""
    path = work_path(spark, name)
    sink_csv(df, path, sort_by)
    return read_csv(spark, path, df.schema)


def _fresh_database(spark: SparkSession, tag: str) -> str:
    name = f"soilscreen_{tag}_{uuid.uuid4().hex[:8]}"
    return catalog.create_database(spark, name, work_path(spark, name))


# -- screening -----------------------------------------------------------------


def exceedances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results above their limit maximum; the rows are also written as CSV."""
    return _write_read(spark, _exceedances(spark, tables_dir), "exceedances")


def exceedances_ph_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures under the pH range rule: pH fails below its minimum or above its maximum, other parameters above
    their maximum.
    """
    return screening.exceedances_ph_range(*_tables(spark, tables_dir))


def exceedances_converted_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures after converting each value to its limit's units; unconvertible unit pairs are not screened."""
    return screening.exceedances_converted_units(*_tables(spark, tables_dir))


def nondetect_exceedances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures without non-detects: a value below its detection limit never fails."""
    return screening.nondetect_exceedances(*_tables(spark, tables_dir))


def pass_fail_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every screened result with a status (fail, pass, no_value, no_limit), not only the failures."""
    return _pass_fail(spark, tables_dir)


def unscreened_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results that match no limit at all, counted by parameter, soil type and land use, to show coverage gaps."""
    return screening.unscreened_results(*_tables(spark, tables_dir))


def unit_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched result-limit pairs whose units differ, counted per unit pair, so unit errors surface before they
    flip verdicts.
    """
    return screening.unit_mismatches(*_tables(spark, tables_dir))


def screen_all_land_uses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if screening: screened pairs and failures per sample under each of the five land uses."""
    results, _, guidelines = _tables(spark, tables_dir)
    return screening.screen_all_land_uses(results, guidelines)


def guideline_limits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The limits as a lookup table: normalised keys with numeric minimum and maximum."""
    return screening.guideline_limits(read_table(spark, tables_dir, "guidelines"))


def limit_parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limits whose text gives no usable bound, which screening would otherwise skip silently."""
    return screening.limit_parse_failures(read_table(spark, tables_dir, "guidelines"))


# -- severity and reports ------------------------------------------------------------


def exceedance_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded distinct exceedances, written as CSV with a header."""
    return _write_read(spark, severity.exceedance_table(_exceedances(spark, tables_dir)), "exceedance_table")


def exceedance_table_range_aware_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of the pH range screening graded against both bounds of their limit."""
    return severity.exceedance_table_range_aware(screening.exceedances_ph_range(*_tables(spark, tables_dir)))


def exceedance_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failing parameter: number of failures, largest and mean ratio of value to limit."""
    return severity.exceedance_summary(_exceedances(spark, tables_dir))


def _count_report(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    df = reports.fail_counts(_exceedances(spark, tables_dir), key)
    return _write_read(spark, df, f"fails_per_{key}", sort_by=[key])


def fails_per_parameter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per parameter, written as CSV sorted by parameter."""
    return _count_report(spark, tables_dir, "parameter")


def fails_per_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per sample name, written as CSV sorted by name."""
    return _count_report(spark, tables_dir, "sample_name")


def fails_per_soil_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per soil type, written as CSV sorted by soil type."""
    return _count_report(spark, tables_dir, "soil_type")


def fails_per_land_use_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per land use, written as CSV sorted by land use."""
    return _count_report(spark, tables_dir, "land_use")


def pivot_parameter_soil_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures as parameters by soil types (zeros filled), written as CSV sorted by parameter."""
    results, samples, guidelines = _tables(spark, tables_dir)
    exc = screening.exceedances(results, samples, guidelines)
    pivot = reports.pivot_parameter_soil_by_limits(exc, guidelines)
    return _write_read(spark, pivot, "pivot_parameter_soil", sort_by=["parameter"])


def report_bundle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen once; write the failures and five count reports as CSV; return the failures.

    The failures are staged once as Parquet and every file is written from there.
    The files go to ``out_dir``, by default ``report_bundle`` in the folder that
    ``spark.checkpoint.dir`` names; running the job again replaces them.
    """
    out = (out_dir or f"{checkpoint_root(spark)}/report_bundle").rstrip("/")
    failures = materialize(_exceedances(spark, tables_dir), "failures")
    sink_csv(failures, f"{out}/exceedances")
    for key in ["parameter", "sample_name", "soil_type", "land_use"]:
        sink_csv(reports.fail_counts(failures, key), f"{out}/fails_per_{key}", sort_by=[key])
    pivot = reports.pivot_parameter_soil_by_limits(failures, read_table(spark, tables_dir, "guidelines"))
    sink_csv(pivot, f"{out}/pivot_parameter_soil", sort_by=["parameter"])
    return failures


def report_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting entry point: screen once, write failures and five count reports, return the failures."""
    return report_bundle(spark, tables_dir)


def exceedance_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts for every subset of parameter, soil type and land use, with subtotals and the grand total."""
    return reports.exceedance_cube(_exceedances(spark, tables_dir))


def exceedance_rate_by_parameter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parameter: screenable results, failures and the failure share."""
    return reports.exceedance_rate_by_parameter(_pass_fail(spark, tables_dir))


def sample_pass_fail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample verdict for reporting: fail, pass or unscreened."""
    return reports.sample_pass_fail(_pass_fail(spark, tables_dir))


def sample_exceedance_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failing sample: failures, distinct failing parameters and the worst ratio."""
    return reports.sample_exceedance_profile(_exceedances(spark, tables_dir))


def location_risk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling locations ranked by failure count, with failing samples and the worst ratio."""
    return reports.location_risk_summary(_screened(spark, tables_dir))


def monthly_exceedance_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per parameter and collection month, with the change from the month before."""
    return reports.monthly_exceedance_trend(_screened(spark, tables_dir))


def first_exceedance_per_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and in which sample each parameter first failed at each location."""
    return reports.first_exceedance_per_location(_screened(spark, tables_dir))


def exceedances_by_sample_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures split by sample type, so failing duplicates and blanks show next to regular samples."""
    return reports.exceedances_by_sample_type(_screened(spark, tables_dir))


def top_exceedances_per_parameter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten worst failures of each parameter by ratio to the limit, ties kept."""
    return reports.top_exceedances_per_parameter(_exceedances(spark, tables_dir))


def approx_distinct_failing_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct failing samples per parameter (about 1% error)."""
    return reports.approx_distinct_failing_samples(_exceedances(spark, tables_dir))


# -- guidelines ------------------------------------------------------------------------


def extract_guidelines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limit rows from extracted cells of the limit pages, written as CSV with a header."""
    cells = read_table(spark, tables_dir, "guideline_cells")
    return _write_read(spark, gl.extract_guidelines(cells), "extract_guidelines")


def extract_guidelines_keep_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limit extraction where a placeholder keeps its land use empty instead of shifting later values."""
    return gl.extract_guidelines(read_table(spark, tables_dir, "guideline_cells"), keep_positions=True)


def extraction_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extracted table row classified, with the limits it yields and the values it loses."""
    return gl.extraction_review(read_table(spark, tables_dir, "guideline_cells"))


def guideline_key_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys held by several limit rows (which multiply screening rows), flagged when values disagree."""
    return gl.guideline_key_duplicates(read_table(spark, tables_dir, "guidelines"))


def guideline_grid_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limits pivoted back into the published grid: one row per parameter and soil type, a column per land use."""
    return gl.guideline_grid_wide(read_table(spark, tables_dir, "guidelines"))


def load_guidelines(spark: SparkSession, table: str, cells: DataFrame) -> int:
    """Append freshly extracted limits to ``table`` with new serial ids, all or nothing.

    Returns the number of rows appended (0 when the load was rejected).
    """
    extracted = gl.extract_guidelines(cells, with_order=True)
    extracted = gl.empty_to_null(extracted, gl.EXTRACTED_COLUMNS)
    first_id = spark.table(table).agg(F.coalesce(F.max("guideline_id"), F.lit(0))).first()[0] + 1
    numbered = gl.number_new_guidelines(extracted, first_id)
    try:
        return catalog.append_validated(spark, table, numbered, gl.guideline_violations)
    except catalog.LoadRejected:
        return 0


def load_limits_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV of limits without ids into a new typed table, numbering its rows from 1 in file order.

    One row that breaks a column rule leaves the table empty.
    """
    db = _fresh_database(spark, "limits_csv")
    catalog.create_tables(spark, db)
    table = f"{db}.guidelines"
    try:
        catalog.load_csv_columns(spark, table, path, gl.EXTRACTED_COLUMNS, "guideline_id", gl.guideline_violations)
    except catalog.LoadRejected:
        pass
    return spark.table(table)


def guideline_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limits that the plain extraction loses, invents or misplaces; all corrected limits are written as CSV."""
    cells = read_table(spark, tables_dir, "guideline_cells")
    sink_csv(gl.corrected_guidelines(cells), work_path(spark, "corrected_guidelines"))
    return gl.guideline_corrections(cells)


def limit_revision_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results that would start or stop failing if newly extracted limits replaced the stored ones."""
    revised = gl.extract_guidelines(read_table(spark, tables_dir, "guideline_cells"), keep_positions=True)
    return revisions.limit_revision_impact(*_tables(spark, tables_dir), revised)


def location_limit_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, the share of failing results before and after each change of a limit."""
    results, samples, _ = _tables(spark, tables_dir)
    return revisions.location_limit_history(results, samples, spark.read.parquet(table_path(tables_dir, "guideline_revisions")))


def load_guidelines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limits extracted from the cells appended to a copy of the stored limits with new ids, all or nothing."""
    db = _fresh_database(spark, "limits")
    table = f"{db}.guidelines"
    catalog.save_table(read_table(spark, tables_dir, "guidelines"), table)
    load_guidelines(spark, table, read_table(spark, tables_dir, "guideline_cells"))
    return spark.table(table)


# -- data quality ------------------------------------------------------------------------


def _table_dict(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    results, samples, guidelines = _tables(spark, tables_dir)
    return {"results": results, "samples": samples, "guidelines": guidelines}


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows breaking a not-null rule of the table definitions."""
    return quality.check_not_null(_table_dict(spark, tables_dir))


def check_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored texts longer than their declared maximum length."""
    return quality.check_length(_table_dict(spark, tables_dir))


def check_primary_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key values held by several rows or with a null part, per table."""
    return quality.check_primary_key(_table_dict(spark, tables_dir))


def check_foreign_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results whose sample does not exist."""
    results, samples, _ = _tables(spark, tables_dir)
    return quality.check_foreign_key(results, samples)


def check_self_reference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose original sample does not exist."""
    return quality.check_self_reference(read_table(spark, tables_dir, "samples"))


def validate_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken table rules per stored result, written to a quarantine table."""
    results, samples, _ = _tables(spark, tables_dir)
    db = _fresh_database(spark, "quarantine")
    catalog.save_table(quality.validate_results(results, samples), f"{db}.results_quarantine")
    return spark.table(f"{db}.results_quarantine")


def samples_without_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with no lab result at all, as a completeness check."""
    results, samples, _ = _tables(spark, tables_dir)
    return quality.samples_without_results(samples, results)


def results_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct result rows, written as the de-duplicated results table."""
    db = _fresh_database(spark, "dedupe")
    catalog.save_table(quality.results_dedupe(read_table(spark, tables_dir, "results")), f"{db}.results")
    return spark.table(f"{db}.results")


def parameter_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings per normalised parameter name in results and limits, with row counts."""
    results, _, guidelines = _tables(spark, tables_dir)
    return quality.parameter_name_variants(results, guidelines)


# -- samples and statistics ------------------------------------------------------------


def sample_duplicate_roots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate chains resolved to the field sample they copy; broken and circular chains flagged."""
    return sa.sample_duplicate_roots(read_table(spark, tables_dir, "samples"))


def duplicate_rpd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-duplicate precision: relative percent difference between duplicate and original results."""
    results, samples, _ = _tables(spark, tables_dir)
    return sa.duplicate_rpd(samples, results)


def duplicate_rpd_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of field-duplicate pairs per parameter that differ by more than 30 percent."""
    return sa.duplicate_rpd_summary(duplicate_rpd_job(spark, tables_dir), 30.0)


def blank_adjusted_exceedances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceedances that may stem from contamination: a contaminated blank covered the same location and day."""
    visits = spark.read.parquet(f"{tables_dir}/blank_visits.parquet")
    found = sa.blank_adjusted_exceedances(
        _screened(spark, tables_dir), blank_contamination_job(spark, tables_dir), visits
    )
    return found.select(*screening.EXCEEDANCE_COLUMNS, "location", "collection_date", "same_parameter")


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every screened result with a limit and a value, failing or not."""
    screened = screening.screen(*_tables(spark, tables_dir), failing_only=False)
    return screened.where(F.col("guideline_max").isNotNull() & F.col("value").isNotNull())


def _qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = spark.read.parquet(table_path(tables_dir, "blank_visits"))
    columns = ["result_id", *screening.EXCEEDANCE_COLUMNS, "value", "detection_limit", "result_units", "guideline_units", "location", "collection_date"]
    # Each is read several times while it is sized up and joined, so each is computed once and stored.
    screened = materialize(_screened(spark, tables_dir).select(*columns), "screened")
    covered = materialize(sa.contaminated_days(blank_contamination_job(spark, tables_dir), visits), "contaminated_days")
    pairs = materialize(duplicate_rpd_job(spark, tables_dir), "duplicate_pairs")
    return assessment.qualified_exceedances(screened, covered, pairs)


def qualified_exceedances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exceedance with the doubts about it (non-detect, units, blank, duplicate), written as CSV with a header."""
    columns = ["result_id", *[c for c in screening.EXCEEDANCE_COLUMNS if c != "exceeds"], *assessment.DOUBTS, "confirmed"]
    return _write_read(spark, _qualified(spark, tables_dir).select(*columns), "qualified_exceedances")


def location_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data set of a site dashboard, stored as a table: how often, how badly, how deep and since when each parameter fails."""
    columns = ["location", "parameter", "collection_date", "depth_m", "concentration_value", "guideline_value", "exceeds"]
    judged = materialize(_judged(spark, tables_dir).select(*columns), "judged")
    report = assessment.location_report(
        _qualified(spark, tables_dir), series.exceedance_episodes(judged), reports.vertical_delineation(judged)
    )
    table = f"{_fresh_database(spark, 'site')}.location_report"
    catalog.save_table(report, table)
    return spark.table(table)


def vertical_delineation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each parameter fails at each location, and where clean soil begins beneath."""
    return reports.vertical_delineation(_judged(spark, tables_dir))


def blank_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field, trip and equipment blank results above their detection limit."""
    results, samples, _ = _tables(spark, tables_dir)
    return sa.blank_contamination(samples, results)


def parameter_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum, maximum, mean and exact median of measured values per parameter and unit."""
    return statistics.parameter_statistics(read_table(spark, tables_dir, "results"))


def approx_concentration_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per parameter in one pass."""
    return statistics.approx_concentration_quantiles(read_table(spark, tables_dir, "results"))


def nondetect_adjusted_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median per parameter and unit that don't take values below detection at face value."""
    return statistics.nondetect_adjusted_mean(read_table(spark, tables_dir, "results"))


def mean_upper_limit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% upper confidence limit of the mean per parameter and unit, to compare with a limit for a whole site."""
    return confidence.mean_upper_limit(read_table(spark, tables_dir, "results"))


def quantiles_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly summaries of measured values and answer every calendar year's quantiles from them."""
    results, samples, _ = _tables(spark, tables_dir)
    dated = samples.select("sample_id", "collection_date").where("collection_date is not null")
    measured = results.select("sample_id", "parameter", "concentration_value")
    table = f"{_fresh_database(spark, 'summaries')}.monthly_values"
    catalog.save_table(statistics.monthly_summaries(skew_split_join(measured, dated, "sample_id", "inner", hot_source=results)), table)
    summaries = spark.table(table)
    year = F.year("month").alias("year")
    years = summaries.select(year).distinct().select(
        "year", F.make_date("year", F.lit(1), F.lit(1)).alias("first_month"), F.make_date("year", F.lit(12), F.lit(1)).alias("last_month")
    )
    return statistics.period_quantiles(summaries, years)


def parameters_failing_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of parameters that often fail in the same sample, a hint at a common source."""
    return patterns.parameters_failing_together(_exceedances(spark, tables_dir))


def last_blank_before_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest blank visit at each field sample's location before its collection, to show gaps in blank coverage."""
    return sa.last_blank_before_sample(read_table(spark, tables_dir, "samples"), spark.read.parquet(table_path(tables_dir, "blank_visits")))


def location_trend_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each parameter rises or falls over time at each location, beyond what chance explains."""
    results, samples, _ = _tables(spark, tables_dir)
    places = samples.select("sample_id", "location", "collection_date").where("location is not null and collection_date is not null")
    measured = results.select("sample_id", "parameter", "units", "concentration_value")
    with enough_tasks(spark, results.count()):
        return materialize(series.location_trends(skew_split_join(measured, places, "sample_id", "inner", hot_source=results)), "trends")


def exceedance_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of failing days per location and parameter: when it began and ended, and how bad it got."""
    return series.exceedance_episodes(_judged(spark, tables_dir))


def parameter_name_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The limit names that misspelt parameters of results and limit revisions were probably meant for."""
    used = [read_table(spark, tables_dir, "results"), spark.read.parquet(table_path(tables_dir, "guideline_revisions"))]
    return names.parameter_name_suggestions(used, read_table(spark, tables_dir, "guidelines"))


# -- uploads ---------------------------------------------------------------------------


def _parsed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.parse_uploads(read_table(spark, tables_dir, "result_uploads"))


def upload_rejections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: upload lines that cannot be loaded, with the reason."""
    return up.upload_rejections(_parsed_uploads(spark, tables_dir))


def upload_file_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lab delivery: data lines, bad lines, whether it loads, and which copy of its file it is."""
    return up.delivery_summary(_parsed_uploads(spark, tables_dir))


def load_results_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of clean deliveries, appended to a results table; returns the loaded rows."""
    db = _fresh_database(spark, "load")
    table = f"{db}.results"
    catalog.save_table(read_table(spark, tables_dir, "results"), table)
    staging = f"{db}.accepted_uploads"
    # Parsed once and written: the verdict per delivery and the rows both read it.
    parsed = materialize(_parsed_uploads(spark, tables_dir), "parsed_uploads")
    catalog.save_table(up.accepted_deliveries(parsed), staging)
    accepted = spark.table(staging)
    accepted.select(*spark.table(table).columns).write.insertInto(table)
    return accepted


def upsert_results_from_uploads(
    spark: SparkSession, table: str, uploads: DataFrame, quarantine_table: str
) -> DataFrame:
    """Merge good upload lines into ``table``; bad lines go to ``quarantine_table``.

    Merging the same uploads again leaves both tables unchanged.  Returns the rows merged in.
    """
    parsed = materialize(up.parse_uploads(uploads), "parsed_uploads")
    rejected = up.upload_rejections(parsed)
    if catalog.table_exists(spark, quarantine_table):
        known = spark.table(quarantine_table).join(rejected, ["file_name", "received_at", "line_no"], "left_anti")
        catalog.replace_table(spark, quarantine_table, known.select(rejected.columns).unionByName(rejected))
    else:
        catalog.save_table(rejected, quarantine_table)
    winners = materialize(up.latest_deliveries(up.good_lines(parsed)), "latest_deliveries")
    catalog.replace_table(spark, table, up.merge_results(spark.table(table), winners))
    return winners


def upsert_results_from_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the results table after merging good upload lines: the latest delivered line per key wins."""
    db = _fresh_database(spark, "merge")
    table = f"{db}.results"
    catalog.save_table(read_table(spark, tables_dir, "results"), table)
    upsert_results_from_uploads(spark, table, read_table(spark, tables_dir, "result_uploads"), f"{db}.upload_quarantine")
    return spark.table(table)


def delivery_exceedance_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new uploads into a copy of the results, screen again, and report results that start or stop failing.

    Only stored results above some limit can fail, before or after the merge, so the results are searched for these
    once.  Those that an upload replaced are screened as they were, the others together with the merged rows.
    """
    results, samples, guidelines = _tables(spark, tables_dir)
    db = _fresh_database(spark, "delivery")
    table = f"{db}.results"
    catalog.save_table(results, table)
    uploads = read_table(spark, tables_dir, "result_uploads")
    updated = upsert_results_from_uploads(spark, table, uploads, f"{db}.upload_quarantine")
    key = ["result_id", "sample_id"]
    possible = screening.possible_failures(results, guidelines).join(updated.select(*key, F.lit(True).alias("replaced")), key, "left")
    possible = materialize(possible, "possible_failures")
    replaced, kept = possible.where("replaced"), possible.where("replaced is null")
    current = kept.select(*updated.columns).unionByName(updated)
    after = screening.screen(current, samples, guidelines).select("result_id", *screening.EXCEEDANCE_COLUMNS)
    after = materialize(after, "failures")
    sink_csv(after.select(*screening.EXCEEDANCE_COLUMNS), work_path(spark, "delivery_exceedances"))
    return revisions.exceedance_changes(updated, screening.screen(replaced, samples, guidelines), after)


def redelivered_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result keys delivered more than once, with value spread and arrival span."""
    good = up.good_lines(_parsed_uploads(spark, tables_dir))
    return up.redelivered_results(good, read_table(spark, tables_dir, "results"))


# -- catalog and connectors --------------------------------------------------------------


def drop_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three tables into a namespace, drop samples and results, list what is left."""
    db = _fresh_database(spark, "reset")
    for name in ["guidelines", "samples", "results"]:
        catalog.save_table(read_table(spark, tables_dir, name), f"{db}.{name}")
    catalog.drop_tables(spark, [f"{db}.samples", f"{db}.results"])
    return catalog.table_counts(spark, db)


def drop_column_rewrite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove ``notes`` from a stored guidelines table and keep the table's name."""
    db = _fresh_database(spark, "rewrite")
    table = f"{db}.guidelines"
    catalog.save_table(read_table(spark, tables_dir, "guidelines"), table)
    catalog.drop_column_rewrite(spark, table, "notes")
    return spark.table(table)


def load_samples(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Load samples into a new table; a column that the source lacks takes the table default."""
    db = _fresh_database(spark, "defaults")
    catalog.save_table(catalog.apply_defaults(source, "samples"), f"{db}.samples")
    return spark.table(f"{db}.samples")


def load_measurements_csv(spark: SparkSession, samples_csv: str, results_csv: str) -> DataFrame:
    """Load sample and result CSV files into new typed tables; return the loaded results with their samples.

    Both files are read whole before anything is loaded, so a field that doesn't fit its
    column's type raises and loads nothing.  Rows that break a table rule go to
    ``samples_quarantine`` and ``results_quarantine`` beside the tables.
    """
    samples = materialize(load_csv_typed(spark, samples_csv, SAMPLES_SCHEMA), "samples_csv")
    results = materialize(load_csv_typed(spark, results_csv, RESULTS_SCHEMA), "results_csv")
    db = _fresh_database(spark, "measurements")
    catalog.create_tables(spark, db)
    quality.loadable_samples(samples).write.insertInto(f"{db}.samples")
    loaded_samples = spark.table(f"{db}.samples")
    quality.loadable_results(results, loaded_samples).write.insertInto(f"{db}.results")
    loaded_results = spark.table(f"{db}.results")
    # Loaded keys are unique in their files, so what is not loaded was refused.
    refused = skew_split_join(results, loaded_results.select("result_id", "sample_id"), ["result_id", "sample_id"], "left_anti")
    refused_samples = skew_split_join(samples, loaded_samples.select("sample_id"), "sample_id", "left_anti")
    catalog.save_table(refused_samples, f"{db}.samples_quarantine")
    catalog.save_table(refused, f"{db}.results_quarantine")
    return skew_split_join(loaded_results, loaded_samples, "sample_id", "inner").select(
        *RESULTS_SCHEMA.fieldNames(), *[c for c in SAMPLES_SCHEMA.fieldNames() if c != "sample_id"]
    )


def sink_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceedances written as a CSV folder (replacing it) and read back unchanged."""
    exc = _exceedances(spark, tables_dir)
    path = work_path(spark, "sink_csv")
    sink_csv(exc, path)
    return read_csv(spark, path, exc.schema)


def scan_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceedances written as CSV, re-read with a header and inferred column types."""
    path = work_path(spark, "scan_csv")
    sink_csv(_exceedances(spark, tables_dir), path)
    return scan_csv(spark, path)


def exceedances_from_database(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    """Screening over the three tables of a relational database, read whole in parallel ranges."""
    return screening.exceedances(*read_screening_tables_jdbc(spark, url, properties))


# -- streaming ---------------------------------------------------------------------------------


# Bytes of files per micro-batch: a backlog is worked off in several batches of bounded size, however small its files are.
BYTES_PER_BATCH = 256 << 20


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return streams.read_table_stream(spark, tables_dir, name, SCHEMAS[name], BYTES_PER_BATCH)


def streaming_exceedances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table screened as a stream into an exactly-once sink, read back when the stream is done."""
    checkpoint_root(spark)
    out, cp = work_path(spark, "stream_exceedances"), work_path(spark, "stream_exceedances_cp")
    _, samples, guidelines = _tables(spark, tables_dir)
    streams.screen_stream(_stream_of(spark, tables_dir, "results"), samples, guidelines, out, cp)
    return spark.read.parquet(out)


def streaming_fail_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running failure counts per parameter kept in streaming state, newest counts read back."""
    out, cp = work_path(spark, "stream_counts"), work_path(spark, "stream_counts_cp")
    _, samples, guidelines = _tables(spark, tables_dir)
    streams.fail_counts_stream(_stream_of(spark, tables_dir, "results"), samples, guidelines, out, cp)
    return streams.latest_counts(spark, out)


def late_sample_screening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results and samples both read as streams and screened as soon as both are there; waiting results are stored too."""
    checkpoint_root(spark)
    out, cp = work_path(spark, "late_samples"), work_path(spark, "late_samples_cp")
    results, samples = (_stream_of(spark, tables_dir, name) for name in ("results", "samples"))
    streams.late_sample_stream(results, samples, read_table(spark, tables_dir, "guidelines"), out, cp)
    materialize(streams.waiting_results(spark, cp), "waiting_results")
    return spark.read.parquet(out).select(*screening.EXCEEDANCE_COLUMNS)


def exceedance_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for parameters that fail on three measured days in a row at a location, kept up to date by a stream."""
    checkpoint_root(spark)
    days, alerts, cp = (work_path(spark, name) for name in ("alert_days", "alerts", "alerts_cp"))
    _, samples, guidelines = _tables(spark, tables_dir)
    streams.alerts_stream(_stream_of(spark, tables_dir, "results"), samples, guidelines, days, alerts, cp)
    return streams.current_alerts(spark, alerts)


def streaming_upload_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload lines ingested as a stream: good lines to a results sink, bad lines to quarantine."""
    good, bad = work_path(spark, "ingest_results"), work_path(spark, "ingest_quarantine")
    cp = work_path(spark, "ingest_cp")
    streams.upload_ingest_stream(_stream_of(spark, tables_dir, "result_uploads"), good, bad, cp)
    return spark.read.parquet(good).drop(streams.BATCH_ID)


def daily_upload_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily upload volume in event-time windows over a stream that includes late files."""
    out, cp = work_path(spark, "daily_volume"), work_path(spark, "daily_volume_cp")
    streams.daily_volume_stream(_stream_of(spark, tables_dir, "result_uploads"), out, cp)
    return streams.daily_totals(spark, out)

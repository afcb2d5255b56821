"""Reports on depth, blanks and duplicates, table replacement and upload edge cases, with rows written out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from soilscreen.operators import reports
from tests.conftest import canon


def test_depth_of_failures_and_clean_soil_beneath(spark):
    rows = [
        ("Zone-1 ", "lead", 1.0, True), ("zone-1", "lead", 2.0, True), ("zone-1", "lead", 2.0, False),
        ("zone-1", "lead", 3.5, False), ("zone-1", "lead", 3.0, False), ("zone-1", "zinc", 1.0, False),
        ("zone-2", "lead", 1.0, True), ("zone-2", "lead", -4.0, False), ("zone-2", "lead", float("nan"), False),
        (None, "lead", 1.0, True),
    ]
    frame = spark.createDataFrame(rows, "location string, parameter string, depth_m double, exceeds boolean")
    assert canon(map(tuple, reports.vertical_delineation(frame).collect())) == canon(
        [("zone-1", "lead", 2.0, 3.0), ("zone-2", "lead", 1.0, None)]
    )


def test_months_after_a_gap_start_from_zero(spark):
    days = [("lead", d) for d in (datetime(2020, 1, 5), datetime(2020, 1, 6), datetime(2020, 2, 1), datetime(2020, 4, 1))]
    frame = spark.createDataFrame([*days, (None, datetime(2020, 4, 2)), ("lead", None)], "parameter string, collection_date timestamp")
    got = {(r.parameter, r.month.month): (r.fail_count, r.prev_fail_count, r.change) for r in reports.monthly_exceedance_trend(frame).collect()}
    assert got == {("lead", 1): (2, 0, 2), ("lead", 2): (1, 2, -1), ("lead", 4): (1, 0, 1), (None, 4): (1, 0, 1)}


def test_pivot_takes_any_soil_type_as_a_column(spark):
    failures = spark.createDataFrame([("lead", "silt.loam", 1), ("lead", "a`b", 2)], "parameter string, soil_type string, sample_id long")
    limits = spark.createDataFrame([("Silt.Loam",), ("a`b",), ("fine",)], "soil_type string")
    got = reports.pivot_parameter_soil_by_limits(failures, limits)
    assert got.columns == ["parameter", "a`b", "silt.loam"] and tuple(got.first()) == ("lead", 1, 1)

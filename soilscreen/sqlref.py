"""Building blocks for the reference SQL kept beside each job.

Each job that can be stated in plain SQL carries a DuckDB statement over the
stored tables (registered as views named ``results``, ``samples``,
``guidelines``, ``guideline_cells`` and ``result_uploads``).  The tests run
both and compare.  These fragments spell the shared rules once.
"""

from __future__ import annotations

from soilscreen.functions.text import WHITESPACE

# White-space set as a SQL string literal (it holds no quote character).
WS = "'" + WHITESPACE + "'"

NUMBER_REGEX = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def norm(x: str) -> str:
    return f"lower(trim({x}, {WS}))"


def num(x: str) -> str:
    """Text to double when it is one plain number, else NULL."""
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, {NUMBER_REGEX}) THEN TRY_CAST({s} AS DOUBLE) END)"


def nan_null(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


def limit_min(x: str) -> str:
    s = strip(x)
    parts = f"string_split({s}, '-')"
    a, b = num(f"{parts}[1]"), num(f"{parts}[2]")
    return f"(CASE WHEN contains({s}, '-') AND len({parts}) = 2 AND {a} IS NOT NULL AND {b} IS NOT NULL THEN {a} END)"


def limit_max(x: str) -> str:
    s = strip(x)
    parts = f"string_split({s}, '-')"
    a, b = num(f"{parts}[1]"), num(f"{parts}[2]")
    return (
        f"(CASE WHEN contains({s}, '-') THEN (CASE WHEN len({parts}) = 2 AND {a} IS NOT NULL "
        f"AND {b} IS NOT NULL THEN {b} END) ELSE {num(x)} END)"
    )


def ratio(v: str, g: str) -> str:
    """value / limit with +-infinity for a zero limit and NULL for 0/0."""
    return (
        f"(CASE WHEN {v} IS NULL OR {g} IS NULL THEN NULL WHEN {g} = 0 THEN "
        f"(CASE WHEN {v} > 0 THEN 'Infinity'::DOUBLE WHEN {v} < 0 THEN '-Infinity'::DOUBLE END) "
        f"ELSE {v} / {g} END)"
    )


# Normalised screening inputs shared by the screening statements.
SCREENING_CTES = f"""
lim AS (
    SELECT guideline_id, {norm('parameter')} AS gp, {norm('soil_type')} AS gs, {norm('land_use')} AS gl,
           guideline_value, {norm('units')} AS gu,
           {limit_min('guideline_value')} AS gmin, {limit_max('guideline_value')} AS gmax
    FROM guidelines
),
rs AS (
    SELECT r.result_id, r.sample_id, s.sample_name, s.sample_type, s.location, s.collection_date,
           {norm('r.parameter')} AS parameter, {norm('r.soil_type')} AS soil_type,
           {norm('s.land_use')} AS land_use, r.concentration_value,
           {nan_null('r.concentration_value')} AS v, r.detection_limit, {norm('r.units')} AS ru
    FROM results r LEFT JOIN samples s ON r.sample_id = s.sample_id
),
pairs AS (
    SELECT rs.*, lim.guideline_id, lim.guideline_value, lim.gu, lim.gmin, lim.gmax
    FROM rs JOIN lim ON rs.parameter IS NOT DISTINCT FROM lim.gp
                    AND rs.soil_type IS NOT DISTINCT FROM lim.gs
                    AND rs.land_use IS NOT DISTINCT FROM lim.gl
)
"""

"""Screening: match every lab result to its limits and flag failures.

``soil_type`` belongs to the result and ``land_use`` to the sample, so a result
first takes its sample's name and land use (a left join on ``sample_id``; a
missing sample leaves both null), then matches every limit whose normalised
(parameter, soil type, land use) equals its own, null matching null.  Limits
are parsed once on the small guideline side (a ``lo-hi`` range or one maximum)
and broadcast after a size check.

Plan shape at scale: results are first semi-joined to the broadcast limits on
(parameter, soil type) with the failure test, so only rows that can fail under
some land use travel through the shuffle join with ``samples``; hot
``sample_id`` values (a monitoring composite holds a tenth of all rows) are
salted over many tasks.  No Python code runs in the plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilscreen import sqlref
from soilscreen.functions import nan_to_null, norm_key, parse_limit
from soilscreen.plans.joins import broadcast_if_bounded, skew_split_join

# Parameters screened against both bounds of a range limit, in the form the
# limit tables publish them.
PH_RANGE_PARAMETERS = ("pH (in 0.01M CaCl2)",)

# A result meets the limits that share these keys.
SCREENING_KEYS = ["parameter", "soil_type", "land_use"]

EXCEEDANCE_COLUMNS = [
    "sample_id",
    "sample_name",
    "parameter",
    "soil_type",
    "land_use",
    "concentration_value",
    "guideline_value",
    "exceeds",
]


def guideline_limits(guidelines: DataFrame) -> DataFrame:
    """Lookup form of the limits: normalised keys with numeric minimum and maximum."""
    lim = parse_limit("guideline_value")
    return guidelines.select(
        "guideline_id",
        norm_key("parameter").alias("parameter"),
        norm_key("soil_type").alias("soil_type"),
        norm_key("land_use").alias("land_use"),
        lim["guideline_min"].alias("guideline_min"),
        lim["guideline_max"].alias("guideline_max"),
    )


def limit_parse_failures(guidelines: DataFrame) -> DataFrame:
    """Limits whose text yields no usable bound; screening would silently skip them."""
    lim = parse_limit("guideline_value")
    return guidelines.where(lim["guideline_min"].isNull() & lim["guideline_max"].isNull()).select(
        "guideline_id", "parameter", "guideline_value"
    )


def limit_lookup(guidelines: DataFrame, range_parameters: Iterable[str] = ()) -> DataFrame:
    """Guideline side of the match, prefixed ``g_`` where names would clash."""
    ranged = [p.strip().lower() for p in range_parameters]
    lim = parse_limit("guideline_value")
    p = norm_key("parameter")
    return guidelines.select(
        "guideline_id",
        p.alias("g_parameter"),
        norm_key("soil_type").alias("g_soil_type"),
        norm_key("land_use").alias("g_land_use"),
        "guideline_value",
        norm_key("units").alias("guideline_units"),
        lim["guideline_min"].alias("guideline_min"),
        lim["guideline_max"].alias("guideline_max"),
        (p.isin(ranged) if ranged else F.lit(False)).alias("is_range"),
    )


def normalised_results(results: DataFrame) -> DataFrame:
    """Results with normalised keys; ``value`` is the concentration with NaN as null."""
    return results.select(
        "result_id",
        "sample_id",
        norm_key("parameter").alias("parameter"),
        norm_key("soil_type").alias("soil_type"),
        "concentration_value",
        nan_to_null("concentration_value").alias("value"),
        "detection_limit",
        norm_key("units").alias("result_units"),
    )


def attach_samples(
    results_n: DataFrame, samples: DataFrame, how: str = "left", hot_source: DataFrame | None = None
) -> DataFrame:
    """Add each result's sample attributes; one row per matching samples row.

    ``hot_source`` (the stored results) is sampled for hot sample ids.
    """
    dim = samples.select(
        "sample_id",
        "sample_name",
        norm_key("land_use").alias("land_use"),
        "sample_type",
        "location",
        "collection_date",
        "depth_m",
    )
    return skew_split_join(results_n, dim, "sample_id", how=how, hot_source=hot_source)


def fails(value: Column, gmin: Column, gmax: Column, is_range: Column) -> Column:
    """Failure test; any comparison with a null side is false."""
    ranged = F.coalesce(value < gmin, F.lit(False)) | F.coalesce(value > gmax, F.lit(False))
    return F.when(is_range, ranged).otherwise(F.coalesce(value > gmax, F.lit(False)))


def key_match(left: DataFrame, lim: DataFrame, keys: Iterable[str]) -> Column:
    """Equal normalised keys, null matching null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(lim[f"g_{k}"])
        cond = c if cond is None else cond & c
    return cond


def _strictest_limits(guidelines: DataFrame, range_parameters: Iterable[str] = ()) -> DataFrame:
    """The strictest bounds of each (parameter, soil type) under any land use; small however many limits there are."""
    return broadcast_if_bounded(
        limit_lookup(guidelines, range_parameters)
        .groupBy("g_parameter", "g_soil_type", "is_range")
        .agg(F.min("guideline_max").alias("guideline_max"), F.max("guideline_min").alias("guideline_min"))
    )


def possible_failures(results: DataFrame, guidelines: DataFrame) -> DataFrame:
    """The stored results above some maximum of their parameter and soil type: only these can fail, whatever their land use."""
    strictest = _strictest_limits(guidelines)
    same = norm_key("parameter").eqNullSafe(strictest["g_parameter"]) & norm_key("soil_type").eqNullSafe(strictest["g_soil_type"])
    return results.join(strictest, same & (nan_to_null("concentration_value") > strictest["guideline_max"]), "left_semi")


def screen(
    results: DataFrame,
    samples: DataFrame,
    guidelines: DataFrame,
    *,
    range_parameters: Iterable[str] = (),
    failing_only: bool = True,
    keep_unmatched: bool = False,
    known_samples_only: bool = False,
) -> DataFrame:
    """Wide screening rows: one per (result, samples row, matched limit).

    ``failing_only`` keeps only failing pairs (and prunes results that cannot
    fail before the sample join); ``keep_unmatched`` adds one row with null
    limit columns for each result that matches no limit;
    ``known_samples_only`` leaves out results without a samples row.
    """
    lim = broadcast_if_bounded(limit_lookup(guidelines, range_parameters))
    r = normalised_results(results)
    if failing_only:
        # Drop results that fail no limit of their (parameter, soil type) under
        # any land use before they are shuffled for the sample join.
        strictest = _strictest_limits(guidelines, range_parameters)
        pre = key_match(r, strictest, ["parameter", "soil_type"]) & fails(
            r["value"], strictest["guideline_min"], strictest["guideline_max"], strictest["is_range"]
        )
        r = r.join(strictest, pre, "left_semi")
    elif not keep_unmatched:
        # Results without any limit of their (parameter, soil type) don't travel either.
        limited = broadcast_if_bounded(lim.select("g_parameter", "g_soil_type").distinct())
        r = r.join(limited, key_match(r, limited, ["parameter", "soil_type"]), "left_semi")
    rs = attach_samples(r, samples, "inner" if known_samples_only else "left", hot_source=results)
    cond = key_match(rs, lim, SCREENING_KEYS)
    if failing_only:
        cond = cond & fails(rs["value"], lim["guideline_min"], lim["guideline_max"], lim["is_range"])
        out = rs.join(lim, cond, "inner")
    else:
        out = rs.join(lim, cond, "left" if keep_unmatched else "inner")
    out = out.withColumn(
        "exceeds", fails(F.col("value"), F.col("guideline_min"), F.col("guideline_max"), F.col("is_range"))
    )
    return out.drop("g_parameter", "g_soil_type", "g_land_use")


def exceedances(
    results: DataFrame,
    samples: DataFrame,
    guidelines: DataFrame,
    range_parameters: Iterable[str] = (),
) -> DataFrame:
    """Results above their maximum (or outside a range for ``range_parameters``).

    By default every parameter, pH included, is checked against the maximum
    only, which is how the original screening behaves; pass
    :data:`PH_RANGE_PARAMETERS` for the documented pH range rule.
    """
    return screen(results, samples, guidelines, range_parameters=range_parameters).select(*EXCEEDANCE_COLUMNS)


def exceedances_ph_range(results: DataFrame, samples: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Screening where pH fails below its minimum or above its maximum."""
    return exceedances(results, samples, guidelines, PH_RANGE_PARAMETERS)


def nondetect_exceedances(results: DataFrame, samples: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Exceedances without non-detects: a value below its detection limit never fails."""
    s = screen(results, samples, guidelines)
    dl = nan_to_null("detection_limit")
    keep = dl.isNull() | ~(F.col("value") < dl)
    return s.where(keep).select(*EXCEEDANCE_COLUMNS, "detection_limit")


def pass_fail_report(results: DataFrame, samples: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Every screened result with a status: fail, pass, no_value or no_limit."""
    s = screen(results, samples, guidelines, failing_only=False, keep_unmatched=True)
    status = (
        F.when(F.col("guideline_max").isNull(), "no_limit")
        .when(F.col("value").isNull(), "no_value")
        .when(F.col("value") > F.col("guideline_max"), "fail")
        .otherwise("pass")
    )
    return s.select(
        "result_id",
        "sample_id",
        "sample_name",
        "parameter",
        "soil_type",
        "land_use",
        "concentration_value",
        "guideline_value",
        status.alias("status"),
    )


def unscreened_results(results: DataFrame, samples: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Results matching no limit at all, counted by their normalised keys."""
    lim = broadcast_if_bounded(limit_lookup(guidelines))
    rs = attach_samples(normalised_results(results), samples, hot_source=results)
    cond = key_match(rs, lim, SCREENING_KEYS)
    return (
        rs.join(lim, cond, "left_anti")
        .groupBy("parameter", "soil_type", "land_use")
        .agg(F.count(F.lit(1)).alias("result_rows"))
    )


def unit_mismatches(results: DataFrame, samples: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Matched result-limit pairs whose normalised units differ, counted per unit pair."""
    s = screen(results, samples, guidelines, failing_only=False)
    return (
        s.where(~F.col("result_units").eqNullSafe(F.col("guideline_units")))
        .groupBy("parameter", "result_units", "guideline_units")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


# The land uses of the limit tables, in their published column order.
LAND_USES = ("Natural Area", "Agricultural", "Residential/Parkland", "Commercial", "Industrial")


def screen_all_land_uses(results: DataFrame, guidelines: DataFrame) -> DataFrame:
    """What-if screening of every result under each of the five land uses.

    The recorded land use is ignored, so no sample join is needed: results
    left-join the broadcast limits on (parameter, soil type), one aggregation
    per sample counts screened pairs and failures for each land use, and the
    five counts are unpivoted into five rows.  Every sample in ``results``
    gets five rows, zero where nothing matched; a hot sample is reduced by
    the partial aggregation before the shuffle.
    """
    uses = [u.lower() for u in LAND_USES]
    lim = broadcast_if_bounded(limit_lookup(guidelines).where(F.col("g_land_use").isin(uses)))
    r = normalised_results(results)
    pairs = r.join(lim, key_match(r, lim, ["parameter", "soil_type"]), "left")
    screened = F.col("guideline_max").isNotNull() & F.col("value").isNotNull()
    failed = F.col("value") > F.col("guideline_max")
    aggs = []
    for i, u in enumerate(uses):
        here = F.col("g_land_use") == u
        aggs.append(F.count(F.when(here & screened, 1)).alias(f"s{i}"))
        aggs.append(F.count(F.when(here & failed, 1)).alias(f"f{i}"))
    per_sample = pairs.groupBy("sample_id").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(u).alias("land_use"), F.col(f"s{i}").alias("screened"), F.col(f"f{i}").alias("fail_count"))
                for i, u in enumerate(uses)
            ]
        )
    )
    return per_sample.select("sample_id", rows.alias("r")).select(
        "sample_id", "r.land_use", "r.screened", "r.fail_count"
    )


# Mass-fraction units and their factor to mg/kg (normalised labels).
MASS_FRACTION_UNITS = {
    "mg/kg": 1.0,
    "µg/g": 1.0,
    "ug/g": 1.0,
    "ppm": 1.0,
    "ug/kg": 0.001,
    "µg/kg": 0.001,
    "ppb": 0.001,
    "g/kg": 1000.0,
    "mg/g": 1000.0,
}


def unit_factor(units: Column) -> Column:
    """Factor from a normalised unit label to mg/kg, null when it is not a known mass fraction."""
    return F.element_at(F.create_map(*[F.lit(x) for kv in MASS_FRACTION_UNITS.items() for x in kv]), units)


def exceedances_converted_units(results: DataFrame, samples: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Screening with each value converted to its limit's units first.

    Equal unit labels need no conversion; two known mass-fraction units
    (mg/kg, ug/kg, ug/g, ...) convert by their factors; any other pair cannot
    be compared and is left out (see ``unit_mismatches``), so a value in ug/kg
    no longer fails a mg/kg limit a thousand times too easily.  Max-only rule;
    the converted value is returned beside the measured one.
    """
    lim = broadcast_if_bounded(limit_lookup(guidelines))
    r = normalised_results(results)

    def converted(value: Column, result_units: Column, guideline_units: Column) -> Column:
        factor = F.when(result_units.eqNullSafe(guideline_units), F.lit(1.0)).otherwise(
            unit_factor(result_units) / unit_factor(guideline_units)
        )
        return value * factor

    def fails_converted(left: DataFrame) -> Column:
        v = converted(left["value"], left["result_units"], lim["guideline_units"])
        return F.coalesce(v > lim["guideline_max"], F.lit(False))

    r = r.join(lim, key_match(r, lim, ["parameter", "soil_type"]) & fails_converted(r), "left_semi")
    rs = attach_samples(r, samples, hot_source=results)
    cond = key_match(rs, lim, SCREENING_KEYS) & fails_converted(rs)
    out = rs.join(lim, cond, "inner").withColumn(
        "converted_value", converted(F.col("value"), F.col("result_units"), F.col("guideline_units"))
    )
    return out.select(
        *EXCEEDANCE_COLUMNS[:-1],
        "result_units",
        "guideline_units",
        "converted_value",
        F.lit(True).alias("exceeds"),
    )


EXCEEDANCES_SQL = f"""
WITH {sqlref.SCREENING_CTES}
SELECT sample_id, sample_name, parameter, soil_type, land_use, concentration_value, guideline_value,
       true AS exceeds
FROM pairs WHERE v > gmax
"""

EXCEEDANCES_PH_RANGE_SQL = f"""
WITH {sqlref.SCREENING_CTES}
SELECT sample_id, sample_name, parameter, soil_type, land_use, concentration_value, guideline_value,
       true AS exceeds
FROM pairs
WHERE CASE WHEN parameter = 'ph (in 0.01m cacl2)' THEN coalesce(v < gmin, false) OR coalesce(v > gmax, false)
           ELSE coalesce(v > gmax, false) END
"""

NONDETECT_EXCEEDANCES_SQL = f"""
WITH {sqlref.SCREENING_CTES}
SELECT sample_id, sample_name, parameter, soil_type, land_use, concentration_value, guideline_value,
       true AS exceeds, detection_limit
FROM pairs
WHERE v > gmax AND NOT coalesce(v < {sqlref.nan_null('detection_limit')}, false)
"""

PASS_FAIL_REPORT_SQL = f"""
WITH {sqlref.SCREENING_CTES}
SELECT rs.result_id, rs.sample_id, rs.sample_name, rs.parameter, rs.soil_type, rs.land_use,
       rs.concentration_value, lim.guideline_value,
       CASE WHEN lim.gmax IS NULL THEN 'no_limit' WHEN rs.v IS NULL THEN 'no_value'
            WHEN rs.v > lim.gmax THEN 'fail' ELSE 'pass' END AS status
FROM rs LEFT JOIN lim ON rs.parameter IS NOT DISTINCT FROM lim.gp
                     AND rs.soil_type IS NOT DISTINCT FROM lim.gs
                     AND rs.land_use IS NOT DISTINCT FROM lim.gl
"""

def _unit_factor_sql(u: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in MASS_FRACTION_UNITS.items())
    return f"(CASE {u} {cases} END)"


EXCEEDANCES_CONVERTED_UNITS_SQL = f"""
WITH {sqlref.SCREENING_CTES},
c AS (SELECT *, v * CASE WHEN ru IS NOT DISTINCT FROM gu THEN 1.0
                         ELSE {_unit_factor_sql('ru')} / {_unit_factor_sql('gu')} END AS converted_value
      FROM pairs)
SELECT sample_id, sample_name, parameter, soil_type, land_use, concentration_value, guideline_value,
       ru AS result_units, gu AS guideline_units, converted_value, true AS exceeds
FROM c WHERE converted_value > gmax
"""

GUIDELINE_LIMITS_SQL = f"""
SELECT guideline_id, {sqlref.norm('parameter')} AS parameter, {sqlref.norm('soil_type')} AS soil_type,
       {sqlref.norm('land_use')} AS land_use,
       {sqlref.limit_min('guideline_value')} AS guideline_min, {sqlref.limit_max('guideline_value')} AS guideline_max
FROM guidelines
"""

LIMIT_PARSE_FAILURES_SQL = f"""
SELECT guideline_id, parameter, guideline_value FROM guidelines
WHERE {sqlref.limit_min('guideline_value')} IS NULL AND {sqlref.limit_max('guideline_value')} IS NULL
"""

UNSCREENED_RESULTS_SQL = f"""
WITH {sqlref.SCREENING_CTES}
SELECT parameter, soil_type, land_use, count(*) AS result_rows
FROM rs WHERE NOT EXISTS (
    SELECT 1 FROM lim WHERE rs.parameter IS NOT DISTINCT FROM lim.gp
                        AND rs.soil_type IS NOT DISTINCT FROM lim.gs
                        AND rs.land_use IS NOT DISTINCT FROM lim.gl)
GROUP BY ALL
"""

UNIT_MISMATCHES_SQL = f"""
WITH {sqlref.SCREENING_CTES}
SELECT parameter, ru AS result_units, gu AS guideline_units, count(*) AS pairs
FROM pairs WHERE ru IS DISTINCT FROM gu
GROUP BY ALL
"""

SCREEN_ALL_LAND_USES_SQL = f"""
WITH {sqlref.SCREENING_CTES},
uses AS (SELECT unnest(['natural area', 'agricultural', 'residential/parkland', 'commercial', 'industrial']) AS land_use),
r AS (SELECT sample_id, {sqlref.norm('parameter')} AS parameter, {sqlref.norm('soil_type')} AS soil_type,
             {sqlref.nan_null('concentration_value')} AS v FROM results),
p AS (
    SELECT r.sample_id, lim.gl AS land_use,
           count(CASE WHEN lim.gmax IS NOT NULL AND r.v IS NOT NULL THEN 1 END) AS screened,
           count(CASE WHEN r.v > lim.gmax THEN 1 END) AS fail_count
    FROM r JOIN lim ON r.parameter IS NOT DISTINCT FROM lim.gp AND r.soil_type IS NOT DISTINCT FROM lim.gs
    WHERE lim.gl IN (SELECT land_use FROM uses)
    GROUP BY ALL
)
SELECT s.sample_id, uses.land_use, coalesce(p.screened, 0) AS screened, coalesce(p.fail_count, 0) AS fail_count
FROM (SELECT DISTINCT sample_id FROM results) s CROSS JOIN uses
LEFT JOIN p ON p.sample_id = s.sample_id AND p.land_use = uses.land_use
"""

"""Reports over screening rows: counts, pivots, cubes, rankings, trends.

Every report starts from exceedance rows (or the pass/fail report) and is a
single aggregation with map-side partial aggregation, so a hot group (one
parameter or one location holding a large share of the rows) is reduced to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soilscreen.functions.numbers import nan_to_null

from soilscreen import sqlref
from soilscreen.functions import norm_key, norm_sample_type, ratio, single_limit
from soilscreen.operators import screening
from soilscreen.plans.lineage import descending_rank, materialize


def fail_counts(exceedances: DataFrame, key: str) -> DataFrame:
    """Failures per non-null value of ``key`` (rows with a null key are left out)."""
    return exceedances.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fail_count"))


def fails_per_parameter(exceedances: DataFrame) -> DataFrame:
    return fail_counts(exceedances, "parameter")


def fails_per_sample(exceedances: DataFrame) -> DataFrame:
    """Failures per sample *name*; two ids sharing a name form one group."""
    return fail_counts(exceedances, "sample_name")


def fails_per_soil(exceedances: DataFrame) -> DataFrame:
    return fail_counts(exceedances, "soil_type")


def fails_per_land_use(exceedances: DataFrame) -> DataFrame:
    return fail_counts(exceedances, "land_use")


def _quoted(column: str) -> str:
    """A column name that may hold dots, spaces or backticks, as a reference to it."""
    return "`" + column.replace("`", "``") + "`"


def pivot_parameter_soil(exceedances: DataFrame, soil_types: list[str] | None = None) -> DataFrame:
    """Failures as parameters by soil types; empty cells are 0.

    ``soil_types`` fixes the columns.  Without it Spark's pivot first finds
    the distinct soil types present, which costs an extra pass over the
    input; :func:`pivot_parameter_soil_by_limits` avoids that.
    """
    e = exceedances.where(F.col("parameter").isNotNull() & F.col("soil_type").isNotNull())
    grouped = e.groupBy("parameter")
    pivoted = (grouped.pivot("soil_type", soil_types) if soil_types else grouped.pivot("soil_type")).agg(
        F.count("sample_id")
    )
    value_cols = [c for c in pivoted.columns if c != "parameter"]
    return pivoted.select(
        "parameter", *[F.coalesce(F.col(_quoted(c)), F.lit(0)).cast("bigint").alias(c) for c in value_cols]
    )


def pivot_parameter_soil_by_limits(exceedances: DataFrame, guidelines: DataFrame) -> DataFrame:
    """The failure pivot with columns taken from the soil types the limits know.

    A failure matched a limit, so its soil type is one of the limits'
    normalised soil types: those (a handful, from the small limit table) are
    the candidate columns.  The pivot is aggregated once and written to the
    checkpoint folder, and columns with no failure at all are dropped, so the
    columns are exactly the soil types present.
    """
    candidates = sorted(
        r[0]
        for r in guidelines.select(norm_key("soil_type").alias("s"))
        .where(F.col("s").isNotNull())
        .distinct()
        .collect()
    )
    if not candidates:
        return pivot_parameter_soil(exceedances)
    pivot = materialize(pivot_parameter_soil(exceedances, candidates), "pivot")
    totals = pivot.agg(*[F.sum(F.col(_quoted(c))).alias(c) for c in candidates]).first()
    present = [c for c in candidates if totals[c]]
    return pivot.select("parameter", *[F.col(_quoted(c)) for c in present])


def exceedance_cube(exceedances: DataFrame) -> DataFrame:
    """Failure counts for every subset of (parameter, soil type, land use) with totals.

    Rows are first counted per full (parameter, soil type, land use) group,
    so the cube's eight-fold expansion runs over those few counts rather than
    over every failure row.
    """
    keys = ["parameter", "soil_type", "land_use"]
    base = exceedances.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return base.cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping"), F.sum("n").cast("bigint").alias("fail_count")
    )


def exceedance_rate_by_parameter(pass_fail: DataFrame) -> DataFrame:
    """Per parameter: screenable results, failures and the failure share."""
    screened = F.col("status").isin("pass", "fail")
    out = (
        pass_fail.where(F.col("parameter").isNotNull() & screened)
        .groupBy("parameter")
        .agg(
            F.count(F.lit(1)).alias("screened"),
            F.count(F.when(F.col("status") == "fail", 1)).alias("failed"),
        )
    )
    return out.withColumn("fail_rate", F.col("failed") / F.col("screened"))


def sample_pass_fail(pass_fail: DataFrame) -> DataFrame:
    """Per sample verdict: fail, pass or unscreened."""
    out = pass_fail.groupBy("sample_id").agg(
        F.count(F.when(F.col("status") == "fail", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "pass", 1)).alias("passed"),
        F.count(F.when(F.col("status").isin("no_limit", "no_value"), 1)).alias("unscreened"),
    )
    verdict = F.when(F.col("failed") > 0, "fail").when(F.col("passed") > 0, "pass").otherwise("unscreened")
    return out.withColumn("verdict", verdict)


def _unrounded_ratio() -> F.Column:
    return ratio("concentration_value", single_limit("guideline_value"))


def sample_exceedance_profile(exceedances: DataFrame) -> DataFrame:
    """Per failing sample: failures, distinct failing parameters, worst ratio."""
    return exceedances.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("fail_count"),
        F.countDistinct("parameter").alias("failing_parameters"),
        F.max(_unrounded_ratio()).alias("max_exceedance_ratio"),
    )


def location_risk_summary(exceedances_with_location: DataFrame) -> DataFrame:
    """Rank sampling locations by failure count (1 + locations with more failures).

    The rank is computed without gathering the locations in one partition
    (:func:`soilscreen.plans.lineage.descending_rank`).
    """
    agg = (
        exceedances_with_location.withColumn("location", norm_key("location"))
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.countDistinct("sample_id").alias("failing_samples"),
            F.count(F.lit(1)).alias("fail_count"),
            F.max(_unrounded_ratio()).alias("max_exceedance_ratio"),
        )
    )
    # Written first, as the ranks and the rows that get them both read the counts.
    ranked = descending_rank(materialize(agg, "location-counts"), "fail_count", "rank")
    return ranked.select("location", "failing_samples", "fail_count", "max_exceedance_ratio", "rank")


def monthly_exceedance_trend(exceedances_with_date: DataFrame) -> DataFrame:
    """Failures per parameter and collection month, with the change from the month before.

    The row before it in the monthly counts counts as the previous month only if
    it is the month right before; after a gap the previous count is 0.
    """
    monthly = (
        exceedances_with_date.where(F.col("collection_date").isNotNull())
        .groupBy("parameter", F.trunc(F.to_date("collection_date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("fail_count"))
    )
    by_month = Window.partitionBy("parameter").orderBy("month")
    adjacent = F.add_months(F.lag("month").over(by_month), 1) == F.col("month")
    previous = F.when(adjacent, F.lag("fail_count").over(by_month)).otherwise(0)
    counted = monthly.withColumn("prev_fail_count", previous)
    return counted.select(
        "parameter", "month", "fail_count", "prev_fail_count", (F.col("fail_count") - F.col("prev_fail_count")).alias("change")
    )


def vertical_delineation(screened: DataFrame) -> DataFrame:
    """Per location and failing parameter: the deepest failure, and the shallowest pass beneath it (null: none).

    ``screened`` holds every screened result with a limit and a value, its
    ``exceeds`` flag, and its sample's location and depth.  Rows without a
    location or with a missing or negative depth don't count.
    """
    depths = (
        screened.select(norm_key("location").alias("location"), "parameter", nan_to_null("depth_m").alias("depth_m"), "exceeds")
        .where(F.col("location").isNotNull() & (F.col("depth_m") >= 0))
        .groupBy("location", "parameter", "depth_m")
        .agg(F.bool_or("exceeds").alias("_fail"), F.bool_or(~F.col("exceeds")).alias("_pass"))
    )
    deepest = F.max(F.when(F.col("_fail"), F.col("depth_m"))).over(Window.partitionBy("location", "parameter"))
    below = depths.withColumn("deepest_fail_m", deepest).where(F.col("deepest_fail_m").isNotNull())
    clean = F.when(F.col("_pass") & (F.col("depth_m") > F.col("deepest_fail_m")), F.col("depth_m"))
    return below.groupBy("location", "parameter").agg(
        F.first("deepest_fail_m").alias("deepest_fail_m"), F.min(clean).alias("clean_below_m")
    )


def first_exceedance_per_location(exceedances_with_location: DataFrame) -> DataFrame:
    """When and where each parameter first failed at each location.

    The earliest (date, sample id) is the minimum of a struct, an ordinary
    partial aggregate, so a hot location needs no sort of its rows.
    """
    e = exceedances_with_location.withColumn("location", norm_key("location")).where(
        F.col("location").isNotNull() & F.col("collection_date").isNotNull()
    )
    agg = e.groupBy("location", "parameter").agg(
        F.min(F.struct("collection_date", "sample_id")).alias("first"),
        F.count(F.lit(1)).alias("fail_count"),
    )
    return agg.select(
        "location",
        "parameter",
        F.col("first.collection_date").alias("first_date"),
        F.col("first.sample_id").alias("first_sample_id"),
        "fail_count",
    )


def exceedances_by_sample_type(exceedances_with_type: DataFrame) -> DataFrame:
    """Failures split by normalised sample type and parameter."""
    return (
        exceedances_with_type.withColumn("sample_type", norm_sample_type("sample_type"))
        .groupBy("sample_type", "parameter")
        .agg(F.count(F.lit(1)).alias("fail_count"), F.countDistinct("sample_id").alias("failing_samples"))
    )


TOP_N_BUCKETS = 64


def top_exceedances_per_parameter(exceedances: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` worst exceedances of each parameter by unrounded ratio, ties kept.

    rank = 1 + rows of the parameter with a strictly greater ratio.  A row
    whose rank is at most ``n`` also ranks at most ``n`` inside any subset
    holding it, so rows are first ranked within (parameter, hash bucket)
    partitions and only those candidates are ranked per parameter.  A hot
    parameter is thus sorted by many tasks, and the final window sees at most
    about ``n`` rows (plus ties) per bucket.
    """
    e = exceedances.withColumn("exceedance_ratio", _unrounded_ratio()).where(
        F.col("exceedance_ratio").isNotNull()
    )
    bucket = F.pmod(F.xxhash64(*exceedances.columns), F.lit(TOP_N_BUCKETS))
    local = Window.partitionBy("parameter", "_bucket").orderBy(F.desc("exceedance_ratio"))
    candidates = (
        e.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.rank().over(local))
        .where(F.col("_local_rank") <= n)
        .drop("_bucket", "_local_rank")
    )
    final = Window.partitionBy("parameter").orderBy(F.desc("exceedance_ratio"))
    ranked = candidates.withColumn("rank", F.rank().over(final).cast("int")).where(F.col("rank") <= n)
    return ranked.select(
        "parameter",
        "rank",
        "sample_id",
        "sample_name",
        "soil_type",
        "land_use",
        "concentration_value",
        "guideline_value",
        "exceedance_ratio",
    )


def approx_distinct_failing_samples(exceedances: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct failing samples per parameter (HyperLogLog++, ~1% error)."""
    return exceedances.groupBy("parameter").agg(
        F.approx_count_distinct("sample_id", rsd).alias("failing_samples")
    )


_EXC = f"WITH e AS ({screening.EXCEEDANCES_SQL})"


def _count_sql(key: str) -> str:
    return f"{_EXC} SELECT {key}, count(*) AS fail_count FROM e WHERE {key} IS NOT NULL GROUP BY {key}"


FAILS_PER_PARAMETER_SQL = _count_sql("parameter")
FAILS_PER_SAMPLE_SQL = _count_sql("sample_name")
FAILS_PER_SOIL_SQL = _count_sql("soil_type")
FAILS_PER_LAND_USE_SQL = _count_sql("land_use")

PIVOT_PARAMETER_SOIL_SQL = f"""{_EXC}
SELECT parameter, count(CASE WHEN soil_type = 'coarse' THEN sample_id END) AS coarse,
       count(CASE WHEN soil_type = 'fine' THEN sample_id END) AS fine
FROM e WHERE parameter IS NOT NULL AND soil_type IS NOT NULL GROUP BY parameter
"""

EXCEEDANCE_CUBE_SQL = f"""{_EXC}
SELECT parameter, soil_type, land_use, CAST(grouping(parameter, soil_type, land_use) AS INTEGER) AS grouping,
       count(*) AS fail_count
FROM e GROUP BY CUBE (parameter, soil_type, land_use)
"""

_PF = f"WITH pf AS ({screening.PASS_FAIL_REPORT_SQL})"

EXCEEDANCE_RATE_BY_PARAMETER_SQL = f"""{_PF}
SELECT parameter, count(*) AS screened, count(CASE WHEN status = 'fail' THEN 1 END) AS failed,
       count(CASE WHEN status = 'fail' THEN 1 END) / count(*) AS fail_rate
FROM pf WHERE parameter IS NOT NULL AND status IN ('pass', 'fail') GROUP BY parameter
"""

SAMPLE_PASS_FAIL_SQL = f"""{_PF}
SELECT sample_id, count(CASE WHEN status = 'fail' THEN 1 END) AS failed,
       count(CASE WHEN status = 'pass' THEN 1 END) AS passed,
       count(CASE WHEN status IN ('no_limit', 'no_value') THEN 1 END) AS unscreened,
       CASE WHEN count(CASE WHEN status = 'fail' THEN 1 END) > 0 THEN 'fail'
            WHEN count(CASE WHEN status = 'pass' THEN 1 END) > 0 THEN 'pass' ELSE 'unscreened' END AS verdict
FROM pf GROUP BY sample_id
"""

_RATIO = sqlref.ratio("concentration_value", sqlref.num("guideline_value"))

SAMPLE_EXCEEDANCE_PROFILE_SQL = f"""{_EXC}
SELECT sample_id, count(*) AS fail_count, count(DISTINCT parameter) AS failing_parameters,
       max({_RATIO}) AS max_exceedance_ratio
FROM e GROUP BY sample_id
"""

_PAIRS_FAILING = f"""WITH {sqlref.SCREENING_CTES},
e AS (SELECT *, guideline_value FROM pairs WHERE v > gmax)"""

LOCATION_RISK_SUMMARY_SQL = f"""{_PAIRS_FAILING},
a AS (SELECT {sqlref.norm('location')} AS location, count(DISTINCT sample_id) AS failing_samples,
             count(*) AS fail_count, max({_RATIO}) AS max_exceedance_ratio
      FROM e WHERE {sqlref.norm('location')} IS NOT NULL GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY fail_count DESC) AS INTEGER) AS rank FROM a
"""

MONTHLY_EXCEEDANCE_TREND_SQL = f"""{_PAIRS_FAILING},
m AS (SELECT parameter, CAST(date_trunc('month', collection_date) AS DATE) AS month, count(*) AS fail_count
      FROM e WHERE collection_date IS NOT NULL GROUP BY ALL)
SELECT m.parameter, m.month, m.fail_count, coalesce(p.fail_count, 0) AS prev_fail_count,
       m.fail_count - coalesce(p.fail_count, 0) AS change
FROM m LEFT JOIN m p ON m.parameter IS NOT DISTINCT FROM p.parameter
                    AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

FIRST_EXCEEDANCE_PER_LOCATION_SQL = f"""{_PAIRS_FAILING},
l AS (SELECT {sqlref.norm('location')} AS location, parameter, collection_date, sample_id FROM e
      WHERE {sqlref.norm('location')} IS NOT NULL AND collection_date IS NOT NULL),
f AS (SELECT location, parameter, min(collection_date) AS first_date, count(*) AS fail_count FROM l GROUP BY ALL)
SELECT f.location, f.parameter, f.first_date,
       (SELECT min(sample_id) FROM l WHERE l.location = f.location AND l.parameter IS NOT DISTINCT FROM f.parameter
          AND l.collection_date = f.first_date) AS first_sample_id,
       f.fail_count
FROM f
"""

EXCEEDANCES_BY_SAMPLE_TYPE_SQL = f"""{_PAIRS_FAILING}
SELECT replace({sqlref.norm('sample_type')}, '_', ' ') AS sample_type, parameter, count(*) AS fail_count,
       count(DISTINCT sample_id) AS failing_samples
FROM e GROUP BY ALL
"""

TOP_EXCEEDANCES_PER_PARAMETER_SQL = f"""{_EXC},
r AS (SELECT *, {_RATIO} AS exceedance_ratio FROM e),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY parameter ORDER BY exceedance_ratio DESC) AS INTEGER) AS rank
      FROM r WHERE exceedance_ratio IS NOT NULL)
SELECT parameter, rank, sample_id, sample_name, soil_type, land_use, concentration_value, guideline_value,
       exceedance_ratio
FROM k WHERE rank <= 10
"""

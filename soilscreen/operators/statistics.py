"""Descriptive statistics of measured values per parameter (and unit)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soilscreen import sqlref
from soilscreen.functions import nan_to_null, norm_key
from soilscreen.plans.joins import broadcast_if_bounded
from soilscreen.plans.lineage import materialize, running_total
from soilscreen.session import checkpoint_root

# Rank accuracy of the approximate quantiles: the returned value's rank lies
# within n / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000
# Size of a stored quantile summary: ranks are off by about 0.4% of the values at most, merged or not.
SUMMARY_SIZE = 800
# Shares are products of many factors; a share this close to a half counts as a half.
SHARE_TOLERANCE = 1e-9


def _values(results: DataFrame, keys: list[str]) -> DataFrame:
    cols = {"parameter": norm_key("parameter").alias("parameter"), "units": norm_key("units").alias("units")}
    return results.select(*[cols[k] for k in keys], nan_to_null("concentration_value").alias("value")).where(
        F.col("parameter").isNotNull() & F.col("value").isNotNull()
    )


def _eq(a: DataFrame, b: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    return cond


def _keyed_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Null-safe join on ``keys``; the right side is the small per-group table."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_b_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_b_{k}"])
        cond = c if cond is None else cond & c
    return left.join(broadcast_if_bounded(r), cond, "inner").drop(*[f"_b_{k}" for k in keys])


def group_summary(values: DataFrame, keys: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: n, min, max, mean, the 1-based middle ranks k1/k2 and a bracket lo..hi.

    ``percentile_approx`` places lo and hi within n/accuracy ranks of their
    targets, which sit 3n/accuracy ranks either side of the middle.
    """
    margin = 3.0 / accuracy
    qs = F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin)))
    agg = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", qs, accuracy).alias("pa"),
    )
    n = F.col("n")
    return agg.select(
        *keys,
        "n",
        "min",
        "max",
        "mean",
        F.col("pa")[0].alias("lo"),
        F.col("pa")[1].alias("hi"),
        F.floor((n + 1) / 2).cast("long").alias("k1"),
        (F.floor(n / 2) + 1).cast("long").alias("k2"),
    )


def _bracket_counts(values: DataFrame, bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Rows below the bracket and above it per group, and counts per distinct value inside it."""
    v = _keyed_join(values, bounds.select(*keys, "lo", "hi"), keys)
    place = F.when(F.col("value") < F.col("lo"), "below").when(F.col("value") > F.col("hi"), "above").otherwise("in")
    return (
        v.select(*keys, place.alias("place"), F.when(place == "in", F.col("value")).alias("value"))
        .groupBy(*keys, "place", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )


# Most distinct values one ordered walk may see per group; wider brackets are
# narrowed first by equal-width histogram passes over the counted values.
MAX_WALK_VALUES = 1_000_000
NARROW_BUCKETS = 1024


def _keyed_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_b_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_b_{k}"])
        cond = c if cond is None else cond & c
    return left.join(broadcast_if_bounded(r), cond, "left_anti")


def select_rank(
    inside: DataFrame, meta: DataFrame, keys: list[str], max_values: int = MAX_WALK_VALUES, narrow: bool = True
) -> DataFrame:
    """Value at a 1-based rank per group, from distinct values with counts.

    ``inside`` holds ``keys, value, c`` (distinct values in a window and how
    often each occurs); ``meta`` holds ``keys, below, rank``, where ``below``
    counts the group's rows under the window.  While a group has more than
    ``max_values`` distinct values, its window is cut into equal-width buckets
    (a small histogram per group) and only the bucket holding the rank is
    kept, so the final ordered walk is bounded for every group.  Each round
    works on the counted values, not the raw rows, and is written to the
    shared checkpoint folder.
    """
    cur, m = inside, meta
    for _ in range(64 if narrow else 0):
        sizes = cur.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_values"), F.min("value").alias("lo"), F.max("value").alias("hi")
        )
        finite = ~F.isnan(F.col("hi") - F.col("lo")) & (F.abs(F.col("hi") - F.col("lo")) < float("inf"))
        big = sizes.where((F.col("n_values") > max_values) & finite).select(*keys, "lo", "hi")
        if big.limit(1).count() == 0:
            break
        frac = (F.col("value") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        bucket = F.least(F.floor(frac * NARROW_BUCKETS), F.lit(NARROW_BUCKETS - 1)).cast("int")
        rows = _keyed_join(cur, big, keys).withColumn("bucket", bucket)
        hist = rows.groupBy(*keys, "bucket").agg(F.sum("c").alias("n"))
        w = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = _keyed_join(hist.withColumn("upto", F.sum("n").over(w)), m, keys)
        target = F.col("rank") - F.col("below")
        chosen = hist.where((F.col("upto") - F.col("n") < target) & (F.col("upto") >= target)).select(
            *keys, F.col("bucket").alias("chosen"), (F.col("below") + F.col("upto") - F.col("n")).alias("new_below")
        )
        narrowed = _keyed_join(rows, chosen, keys).where(F.col("bucket") == F.col("chosen")).select(*keys, "value", "c")
        cur = materialize(_keyed_anti(cur, big, keys).unionByName(narrowed), "median")
        moved = _keyed_join(m.select(*keys, "rank"), chosen.select(*keys, F.col("new_below").alias("below")), keys)
        m = materialize(
            _keyed_anti(m, big, keys).unionByName(moved.select(*keys, "below", "rank")), "median"
        )
    w = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = _keyed_join(cur, m, keys).withColumn("upto", F.col("below") + F.sum("c").over(w))
    hit = (F.col("upto") - F.col("c") < F.col("rank")) & (F.col("upto") >= F.col("rank"))
    return walked.where(hit).select(*keys, "value")


def _median_from_counts(
    counts: DataFrame, bounds: DataFrame, keys: list[str], max_values: int, narrow: bool = True
) -> DataFrame:
    """Median per group from bracket counts: the mean of the values at ranks k1 and k2."""
    below = counts.where(F.col("place") == "below").select(*keys, F.col("c").alias("below"))
    inside = counts.where(F.col("place") == "in").select(*keys, "value", "c")
    b = bounds.select(*keys, "k1", "k2")
    b = b.join(below, _eq(b, below, keys), "left").select(
        *[b[k] for k in keys], "k1", "k2", F.coalesce("below", F.lit(0)).alias("below")
    )
    v1 = select_rank(inside, b.select(*keys, "below", F.col("k1").alias("rank")), keys, max_values, narrow)
    v2 = select_rank(inside, b.select(*keys, "below", F.col("k2").alias("rank")), keys, max_values, narrow)
    # For an odd count both ranks are the same row; the mean of the two is the median.
    return v1.unionByName(v2).groupBy(*keys).agg(F.avg("value").alias("median"))


def exact_median(
    values: DataFrame, keys: list[str], accuracy: int = QUANTILE_ACCURACY, max_values: int = MAX_WALK_VALUES
) -> DataFrame:
    """Exact median per group; no group is ever gathered in one place.

    Two passes over the values: :func:`group_summary` brackets the middle
    rank per group, then one aggregate counts the rows below the bracket and
    the rows per distinct value inside it (about 6n/accuracy values).  That
    small table is written to the checkpoint folder, checked (a group whose bracket misses the
    middle, which the quantile guarantee rules out, is recounted over its
    full range), and the middle ranks are selected by :func:`select_rank`.
    """
    checkpoint_root(values.sparkSession)
    summary = materialize(group_summary(values, keys, accuracy), "median")
    return _median_from_summary(values, summary, keys, max_values)


def _median_from_summary(values: DataFrame, bounds: DataFrame, keys: list[str], max_values: int) -> DataFrame:
    """Median per group given the materialised output of :func:`group_summary`."""
    counts = materialize(_bracket_counts(values, bounds, keys), "median")
    per_group = counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("place") == "below", F.col("c")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("place") == "in", F.col("c")).otherwise(0)).alias("inside"),
        F.count(F.when(F.col("place") == "in", 1)).alias("n_values"),
    )
    check = bounds.join(per_group, _eq(bounds, per_group, keys), "left").select(
        *[bounds[k] for k in keys],
        ((F.coalesce("below", F.lit(0)) < F.col("k1"))
         & (F.coalesce("below", F.lit(0)) + F.coalesce("inside", F.lit(0)) >= F.col("k2"))).alias("ok"),
        (F.coalesce("n_values", F.lit(0)) > max_values).alias("wide"),
    )
    # One tiny job decides the plan: any bracket that missed, any too wide to walk.
    any_missed, any_wide = check.agg(F.max((~F.col("ok")).cast("int")), F.max(F.col("wide").cast("int"))).first()
    missed = check.where(~F.col("ok")).select(*keys)
    if not any_missed:
        return _median_from_counts(counts, bounds, keys, max_values, narrow=bool(any_wide))
    # Recount the missed groups over their whole range.
    ok_keys = check.where("ok").select(*keys)
    wide = _keyed_join(bounds, missed, keys).withColumn("lo", F.col("min")).withColumn("hi", F.col("max"))
    good = _median_from_counts(_keyed_join(counts, ok_keys, keys), _keyed_join(bounds, ok_keys, keys), keys, max_values)
    return good.unionByName(_median_from_counts(_bracket_counts(values, wide, keys), wide, keys, max_values))


def parameter_statistics(
    results: DataFrame, accuracy: int = QUANTILE_ACCURACY, max_walk_values: int = MAX_WALK_VALUES
) -> DataFrame:
    """Count, minimum, maximum, mean and exact median per (parameter, units)."""
    keys = ["parameter", "units"]
    vals = _values(results, keys)
    checkpoint_root(results.sparkSession)
    summary = materialize(group_summary(vals, keys, accuracy), "median")
    med = _median_from_summary(vals, summary, keys, max_walk_values)
    return summary.join(med, _eq(summary, med, keys), "inner").select(
        summary["parameter"], summary["units"], "n", "min", "max", "mean", "median"
    )


def approx_concentration_quantiles(results: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile per parameter, in one pass."""
    vals = _values(results, ["parameter"])
    q = F.percentile_approx("value", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (
        vals.groupBy("parameter")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("parameter", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def monthly_summaries(results_with_samples: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """One small summary of the measured values per parameter and calendar month, to be stored.

    Rows without parameter, date or value are left out; infinite values and repeated rows count.
    """
    month = F.trunc("collection_date", "month").alias("month")
    values = results_with_samples.select(norm_key("parameter").alias("parameter"), month, nan_to_null("concentration_value").alias("value"))
    sketch = F.kll_sketch_agg_double("value", F.lit(size)).alias("sketch")
    return values.dropna().groupBy("parameter", "month").agg(F.count(F.lit(1)).alias("n"), sketch)


def period_quantiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Count, median, 90th and 99th percentile per parameter for any ranges of months, from stored summaries alone.

    ``periods`` holds the first and last month of each range (``first_month``, ``last_month``) and columns that name it; ranges
    may overlap.  A range without values has no row.
    """
    named = [c for c in periods.columns if c not in ("first_month", "last_month")]
    covered = summaries.join(broadcast_if_bounded(periods), F.col("month").between(F.col("first_month"), F.col("last_month")))
    merged = covered.groupBy("parameter", *named).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
    ]
    return merged.select("parameter", *named, "n", *quantiles)


def nondetect_adjusted_mean(results: DataFrame) -> DataFrame:
    """Mean and median per parameter and unit that take a value below its detection limit as "less than" the limit.

    The distribution is the Kaplan-Meier estimate for values known only from above: going down
    from the largest value, each detected value y takes the share d/r of what is left, where d values
    equal it and r values are y or less for all that is known.  What is left below the smallest detected value lies at
    the smallest limit.  Null, NaN and infinite values are left out, and such limits don't count.  Repeated rows count.
    ``median`` is null where half of the values or more lie below every detected one.  Groups without a detected
    value have no row.
    """
    keys = ["parameter", "units"]
    infinity = float("inf")
    value, limit = nan_to_null("concentration_value"), nan_to_null("detection_limit")
    hidden = F.coalesce((F.abs(limit) < infinity) & (value < limit), F.lit(False))
    known = results.select(
        norm_key("parameter").alias("parameter"),
        norm_key("units").alias("units"),
        F.when(hidden, limit).otherwise(value).alias("value"),
        hidden.alias("hidden"),
    ).where((F.abs(value) < infinity) & F.col("parameter").isNotNull())
    counted = known.groupBy(*keys, "value").agg(F.count_if(~F.col("hidden")).alias("detected"), F.count_if("hidden").alias("hidden"))
    ranked = running_total(counted.withColumn("rows", F.col("detected") + F.col("hidden")), keys, "value", {"at_most": "rows"})
    # The share left below a detected value that nothing lies under is 0; as a logarithm it would spoil the sum.
    left = 1 - F.col("detected") / F.col("at_most")
    factors = ranked.withColumn("factor", F.when(left > 0, F.log(left)).otherwise(0.0)).withColumn("left", left)
    shares = running_total(factors, keys, "value", {"upto": "factor"}, descending=True)
    share = F.exp(F.col("upto") - F.col("factor"))
    found = shares.withColumn("share", share).groupBy(*keys).agg(
        F.sum("rows").alias("n"),
        F.sum("hidden").alias("nondetects"),
        F.sum(F.col("value") * F.col("share") * F.col("detected") / F.col("at_most")).alias("of_detected"),
        F.min(F.when(F.col("detected") > 0, F.struct("value", (F.col("share") * F.col("left")).alias("below")))).alias("least"),
        F.min(F.when(F.col("hidden") > 0, F.col("value"))).alias("least_limit"),
        F.min(F.when((F.col("detected") > 0) & (F.col("share") >= 0.5 - SHARE_TOLERANCE), F.col("value"))).alias("middle"),
    )
    below = F.col("least.below")
    return found.where("least is not null").select(
        *keys,
        "n",
        "nondetects",
        (F.col("of_detected") + F.when(below > 0, below * F.col("least_limit")).otherwise(0.0)).alias("mean"),
        F.when(below < 0.5 - SHARE_TOLERANCE, F.col("middle")).alias("median"),
    )


NONDETECT_ADJUSTED_MEAN_SQL = f"""
WITH v AS (
    SELECT {sqlref.norm('parameter')} AS parameter, {sqlref.norm('units')} AS units, concentration_value AS v,
           coalesce(isfinite(detection_limit) AND concentration_value < detection_limit, false) AS hidden, detection_limit AS dl
    FROM results WHERE isfinite(concentration_value) AND parameter IS NOT NULL),
c AS (SELECT parameter, units, CASE WHEN hidden THEN dl ELSE v END AS x, count(*) FILTER (NOT hidden) AS d, count(*) AS n,
             count(*) FILTER (hidden) AS h
      FROM v GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY parameter, units ORDER BY x) AS r FROM c),
s AS (SELECT *, coalesce(product(1 - d / r) OVER (PARTITION BY parameter, units ORDER BY x DESC
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS share FROM r),
g AS (SELECT parameter, units, CAST(sum(n) AS BIGINT) AS n, CAST(sum(h) AS BIGINT) AS nondetects, sum(x * share * d / r) AS m,
             arg_min(share * (1 - d / r), x) FILTER (d > 0) AS below, min(x) FILTER (h > 0) AS least_limit,
             min(x) FILTER (d > 0 AND share >= 0.5 - 1e-9) AS middle
      FROM s GROUP BY ALL HAVING sum(d) > 0)
SELECT parameter, units, n, nondetects, m + CASE WHEN below > 0 THEN below * least_limit ELSE 0 END AS mean,
       CASE WHEN below < 0.5 - 1e-9 THEN middle END AS median
FROM g
"""

PARAMETER_STATISTICS_SQL = f"""
SELECT {sqlref.norm('parameter')} AS parameter, {sqlref.norm('units')} AS units, count(*) AS n,
       min(concentration_value) AS min, max(concentration_value) AS max, avg(concentration_value) AS mean,
       median(concentration_value) AS median
FROM results
WHERE parameter IS NOT NULL AND concentration_value IS NOT NULL AND NOT isnan(concentration_value)
GROUP BY 1, 2
"""

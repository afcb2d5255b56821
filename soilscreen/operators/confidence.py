"""Upper confidence limit of a mean, found by drawing the measured values again at random."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilscreen.functions import nan_to_null, norm_key
from soilscreen.plans.joins import broadcast_if_bounded
from soilscreen.plans.lineage import materialize

RESAMPLES = 1000
CONFIDENCE = 0.95
# 95th percentile of the standard normal distribution.
NORMAL_QUANTILE = 1.6448536269514722
# Berry-Esseen constant: the distribution of a mean of n values is at most this times
# E|x - mean|^3 / (deviation^3 * sqrt(n)) away from the normal distribution.
BERRY_ESSEEN = 0.4748
# Largest such distance at which the normal distribution stands in for drawing again.
NORMAL_ENOUGH = 0.025
# Distinct values drawn from together; bounds the memory of a task.
VALUES_AT_ONCE = 4096
# Parts drawn from by one task, each within about half a second.
PARTS_PER_TASK = 32


def share_out(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of each resample's values come from each part of a group; one row per part."""
    for batch in groups:
        for seed, parts in zip(batch["seed"], batch["parts"]):
            sizes = np.array([p["size"] for p in parts])
            drawn = np.random.default_rng(seed).multinomial(int(sizes.sum()), sizes / sizes.sum(), size=RESAMPLES)
            yield pd.DataFrame({"seed": seed, "part": [p["part"] for p in parts], "wanted": list(drawn.T)})


def draw_sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the values that each resample draws from a part, which holds distinct values and their counts."""
    for batch in parts:
        for seed, part, values, wanted in zip(batch["seed"], batch["part"], batch["values"], batch["wanted"]):
            counts = np.array([v["rows"] for v in values])
            drawn = np.random.default_rng([seed, part + 1]).multinomial(np.asarray(wanted), counts / counts.sum())
            yield pd.DataFrame({"seed": seed, "draw": np.arange(RESAMPLES), "total": drawn @ np.array([v["value"] for v in values])})


def mean_upper_limit(results: DataFrame, normal_enough: float = NORMAL_ENOUGH, values_at_once: int = VALUES_AT_ONCE) -> DataFrame:
    """Mean per parameter and unit with its one-sided 95% upper confidence limit (bootstrap).

    The limit is the 95th percentile of the means of resamples, each drawn from the group's n values with replacement.
    Where n is large enough for the spread of the values, those means provably follow the normal distribution
    to within ``normal_enough``, and one aggregation gives the limit.  Other groups are drawn from 1000 times: their distinct
    values are dealt into parts of bounded size, and each part draws its share.  Seeds come from the group, so the same
    table gives the same limits.  Null, NaN and infinite values and null parameters are left out; repeated rows count.
    """
    keys = ["parameter", "units"]
    value = nan_to_null("concentration_value")
    values = results.select(norm_key("parameter").alias("parameter"), norm_key("units").alias("units"), value.alias("value")).where(
        F.col("parameter").isNotNull() & (F.abs("value") < float("inf"))
    )
    # Seeds are kept positive, as the random generator wants them.
    seed = F.shiftrightunsigned(F.xxhash64(*keys, F.col("units").isNull()), 1)
    moments = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("least"),
        F.max("value").alias("largest"),
        F.stddev_pop("value").alias("deviation"),
        F.kurtosis("value").alias("kurtosis"),
    )
    # E|x - mean|^3 is at most deviation^3 times the root of the fourth standardised moment.
    distance = BERRY_ESSEEN * F.sqrt(F.col("kurtosis") + 3) / F.sqrt("n")
    way = F.when(F.col("least") == F.col("largest"), "equal").when(distance <= normal_enough, "normal").otherwise("draw")
    groups = materialize(moments.select("*", way.alias("way"), seed.alias("seed")), "means")

    drawn = broadcast_if_bounded(groups.where("way = 'draw'").select(F.col("parameter").alias("_p"), F.col("units").alias("_u"), "seed"))
    counted = (
        values.join(drawn, F.col("parameter").eqNullSafe(F.col("_p")) & F.col("units").eqNullSafe(F.col("_u")))
        .groupBy("seed", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    counted = materialize(counted, "counted-values")
    parts = counted.groupBy("seed").agg(F.ceil(F.count(F.lit(1)) / values_at_once).alias("parts"))
    dealt = counted.join(broadcast_if_bounded(parts), "seed").withColumn("part", F.pmod(F.xxhash64("value"), "parts").cast("int"))
    held = materialize(
        dealt.groupBy("seed", "part").agg(F.sum("rows").alias("size"), F.sort_array(F.collect_list(F.struct("value", "rows"))).alias("values")),
        "parts",
    )
    sizes = held.groupBy("seed").agg(F.sort_array(F.collect_list(F.struct("part", "size"))).alias("parts"))
    wanted = sizes.mapInPandas(share_out, "seed long, part int, wanted array<long>")
    # Few bytes cost much time here, so tasks are counted by parts and not left to their size.
    tasks = -(-held.count() // PARTS_PER_TASK) or 1
    totals = held.join(wanted, ["seed", "part"]).repartition(tasks, "seed", "part").mapInPandas(draw_sums, "seed long, draw int, total double")
    sums = totals.groupBy("seed", "draw").agg(F.sum("total").alias("total"))
    limits = materialize(sums.groupBy("seed").agg(F.sort_array(F.collect_list("total")).alias("totals")), "resamples")
    resampled = F.element_at("totals", math.ceil(CONFIDENCE * RESAMPLES)) / F.col("n")
    upper = (
        F.when(F.col("way") == "equal", F.col("largest"))
        .when(F.col("way") == "normal", F.col("mean") + NORMAL_QUANTILE * F.col("deviation") / F.sqrt("n"))
        .otherwise(resampled)
    )
    return groups.join(broadcast_if_bounded(limits), "seed", "left").select(*keys, "n", "mean", upper.alias("upper_limit"))

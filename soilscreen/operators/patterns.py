"""Parameters that fail together, which hints at a common source."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilscreen import sqlref
from soilscreen.plans.lineage import materialize

# Share of all failing samples that a set of parameters must fail in, as samples per thousand.
FREQUENT_PER_THOUSAND = 5


def parameters_failing_together(failures: DataFrame, per_thousand: int = FREQUENT_PER_THOUSAND) -> DataFrame:
    """Every set of two or more parameters that fail together in many samples.

    A set is listed if at least ``per_thousand`` of 1000 failing samples, and at least two, fail all of its parameters,
    whatever else they fail.  Repeated failures change nothing; failures without a parameter only count as failing samples.
    """
    # One sample fails a bounded number of parameters, however many results it has.
    sets = materialize(failures.groupBy("sample_id").agg(F.array_sort(F.collect_set("parameter")).alias("items")), "failing-samples")
    total = sets.count()
    least = max(2, -(-total * per_thousand // 1000))
    several = sets.where(F.size("items") > 1)
    # Half a sample less than wanted, so that rounding the share up gives the wanted number again.
    share = min(1.0, (least - 0.5) / max(several.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(several).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("parameters"), F.col("freq").alias("samples"), (F.col("freq") / total).alias("share")
    )


PARAMETERS_FAILING_TOGETHER_SQL = f"""
WITH RECURSIVE {sqlref.SCREENING_CTES},
f AS MATERIALIZED (SELECT DISTINCT sample_id, parameter FROM pairs WHERE v > gmax),
t AS (SELECT count(DISTINCT sample_id) AS total FROM f),
sets AS (
    SELECT [parameter] AS parameters, list(sample_id) AS ids FROM f WHERE parameter IS NOT NULL GROUP BY parameter
    UNION ALL
    SELECT parameters || [parameter], ids FROM (
        SELECT s.parameters, f.parameter, list(f.sample_id) AS ids
        FROM (SELECT parameters, unnest(ids) AS id FROM sets) s JOIN f ON f.sample_id = s.id AND f.parameter > s.parameters[-1]
        GROUP BY ALL)
    WHERE len(ids) >= 2 AND len(ids) * 1000 >= 5 * (SELECT total FROM t))
SELECT parameters, len(ids) AS samples, len(ids) / total AS share FROM sets, t WHERE len(parameters) > 1
"""

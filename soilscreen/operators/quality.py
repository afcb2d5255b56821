"""Data-quality checks: the table rules of the screening database as reports.

Parquet tables do not enforce ``NOT NULL``, ``VARCHAR(n)``, primary or foreign
keys, so each rule becomes a query returning the rows that break it; a load
that finds any is rejected (see :mod:`soilscreen.sources.catalog`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilscreen import sqlref
from soilscreen.functions import norm_key, stored_length
from soilscreen.operators.samples import sample_duplicate_roots
from soilscreen.plans.joins import skew_split_join
from soilscreen.plans.lineage import materialize
from soilscreen.sources.tables import MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS

FIRST_COLUMN = {"samples": "sample_id", "results": "result_id", "guidelines": "guideline_id"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (stored row, not-null rule it breaks)."""
    frames = []
    for table, cols in NOT_NULL.items():
        for c in cols:
            frames.append(
                tables[table]
                .where(F.col(c).isNull())
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(FIRST_COLUMN[table]).alias("record_id"),
                )
            )
    return _union(frames)


def check_length(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (stored row, text column longer than its declared maximum)."""
    frames = []
    for table, limits in MAX_LENGTHS.items():
        for c, n in limits.items():
            length = stored_length(c)
            frames.append(
                tables[table]
                .where(length > n)
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(FIRST_COLUMN[table]).alias("record_id"),
                    length.cast("int").alias("length"),
                )
            )
    return _union(frames)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, and key values with a null part."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        id2 = F.col(key[1]) if len(key) > 1 else F.lit(None).cast("bigint")
        grouped = (
            tables[table]
            .select(F.col(key[0]).alias("id1"), id2.alias("id2"))
            .groupBy("id1", "id2")
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        has_null = F.col("id1").isNull() | (F.col("id2").isNull() if len(key) > 1 else F.lit(False))
        frames.append(
            grouped.where((F.col("occurrences") > 1) | has_null).select(
                F.lit(table).alias("table_name"), "id1", "id2", "occurrences"
            )
        )
    return _union(frames)


def check_foreign_key(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Results whose sample_id names no sample (a null sample_id passes)."""
    ids = samples.select("sample_id").where(F.col("sample_id").isNotNull()).distinct()
    r = results.where(F.col("sample_id").isNotNull()).select("result_id", "sample_id")
    return skew_split_join(r, ids, "sample_id", how="left_anti").select("result_id", "sample_id")


def check_self_reference(samples: DataFrame) -> DataFrame:
    """Samples whose original_sample_id names no existing sample."""
    ids = samples.select(F.col("sample_id").alias("original_sample_id")).distinct()
    s = samples.where(F.col("original_sample_id").isNotNull()).select("sample_id", "original_sample_id")
    return skew_split_join(s, ids, "original_sample_id", how="left_anti").select("sample_id", "original_sample_id")


def validate_results(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Every broken rule of every stored result row, with a reason code."""
    ids = samples.select("sample_id").distinct().withColumn("_known", F.lit(True))
    # Keys held by two or more rows: a partial aggregate, written once to be counted and joined back with
    # hot keys salted over many tasks (a window would put a hot key's rows in one task).
    repeated = materialize(
        results.groupBy("result_id", "sample_id")
        .agg(F.count(F.lit(1)).alias("_key_rows"))
        .where(F.col("_key_rows") >= 2),
        "repeated-keys",
    )
    r = skew_split_join(results, repeated, ["result_id", "sample_id"], how="left", hot_source=results)
    r = skew_split_join(r, ids, "sample_id", how="left")
    checks = [
        ("parameter_null", F.col("parameter").isNull()),
        ("parameter_too_long", stored_length("parameter") > 255),
        ("soil_type_too_long", stored_length("soil_type") > 50),
        ("units_too_long", stored_length("units") > 50),
        ("duplicate_key", F.col("_key_rows").isNotNull()),
        ("missing_sample", F.col("_known").isNull() & F.col("sample_id").isNotNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return r.select("result_id", "sample_id", F.explode(reasons).alias("reason"))


def rows_with_unique_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key occurs once; a repeated key shrinks to one row per task before the shuffle."""
    others = [c for c in df.columns if c not in key]
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*others)).alias("_row"))
    return grouped.where("_rows = 1").select(*[F.col(c if c in key else f"_row.{c}").alias(c) for c in df.columns])


def _keeps_column_rules(table: str) -> Column:
    """True for rows without a null or an overlong text where the table definition forbids one."""
    given = [F.col(c).isNotNull() for c in NOT_NULL[table]]
    short = [F.coalesce(stored_length(c) <= n, F.lit(True)) for c, n in MAX_LENGTHS[table].items()]
    return reduce(lambda a, b: a & b, given + short)


def loadable_samples(samples: DataFrame) -> DataFrame:
    """Samples that keep every table rule, the original they name being loadable too.

    A refused sample refuses its duplicates and theirs; samples that only point at each
    other in a circle are loadable.
    """
    sound = materialize(rows_with_unique_key(samples, PRIMARY_KEYS["samples"]).where(_keeps_column_rules("samples")), "sound")
    broken = sample_duplicate_roots(sound).where("status = 'broken'").select("sample_id")
    return skew_split_join(sound, broken, "sample_id", "left_anti").select(samples.columns)


def loadable_results(results: DataFrame, loaded_samples: DataFrame) -> DataFrame:
    """Results that keep every table rule and belong to a loaded sample."""
    sound = rows_with_unique_key(results, PRIMARY_KEYS["results"]).where(_keeps_column_rules("results"))
    known = skew_split_join(sound, loaded_samples.select("sample_id"), "sample_id", "left_semi", hot_source=results)
    return known.select(results.columns)


def samples_without_results(samples: DataFrame, results: DataFrame) -> DataFrame:
    """Samples with no lab result at all."""
    measured = results.select("sample_id").distinct()
    return samples.join(measured, "sample_id", "left_anti").select("sample_id", "sample_name", "sample_type")


def results_dedupe(results: DataFrame) -> DataFrame:
    """Distinct result rows over all columns; re-analyses differing anywhere stay.

    Rows are dealt out by key first.  Most differ, so a task that looked for repeats in its part of the
    file would hold all of that part in memory.
    """
    return results.repartition("result_id", "sample_id").distinct()


def parameter_name_variants(results: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Raw spellings per normalised parameter name across results and limits."""
    both = results.select(F.col("parameter").alias("raw"), F.lit(1).alias("in_results")).unionByName(
        guidelines.select(F.col("parameter").alias("raw"), F.lit(0).alias("in_results"))
    )
    return (
        both.where(F.col("raw").isNotNull())
        .withColumn("parameter", norm_key("raw"))
        .groupBy("parameter")
        .agg(
            F.countDistinct("raw").alias("spellings"),
            F.sum("in_results").cast("bigint").alias("result_rows"),
            F.sum(1 - F.col("in_results")).cast("bigint").alias("guideline_rows"),
        )
    )


def _table_rules_sql(kind: str) -> str:
    frames = []
    for table, cols in (NOT_NULL.items() if kind == "null" else MAX_LENGTHS.items()):
        for c in cols:
            if kind == "null":
                frames.append(
                    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {FIRST_COLUMN[table]} AS record_id "
                    f"FROM {table} WHERE {c} IS NULL"
                )
            else:
                n = cols[c]
                frames.append(
                    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {FIRST_COLUMN[table]} AS record_id, "
                    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM {table} WHERE length(rtrim({c}, ' ')) > {n}"
                )
    return "\nUNION ALL\n".join(frames)


CHECK_NOT_NULL_SQL = _table_rules_sql("null")
CHECK_LENGTH_SQL = _table_rules_sql("length")

CHECK_PRIMARY_KEY_SQL = """
SELECT 'samples' AS table_name, sample_id AS id1, CAST(NULL AS BIGINT) AS id2, count(*) AS occurrences
FROM samples GROUP BY sample_id HAVING count(*) > 1 OR sample_id IS NULL
UNION ALL
SELECT 'results', result_id, sample_id, count(*) FROM results GROUP BY result_id, sample_id
HAVING count(*) > 1 OR result_id IS NULL OR sample_id IS NULL
UNION ALL
SELECT 'guidelines', guideline_id, NULL, count(*) FROM guidelines GROUP BY guideline_id
HAVING count(*) > 1 OR guideline_id IS NULL
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT result_id, sample_id FROM results r
WHERE sample_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM samples s WHERE s.sample_id = r.sample_id)
"""

CHECK_SELF_REFERENCE_SQL = """
SELECT sample_id, original_sample_id FROM samples a
WHERE original_sample_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM samples b WHERE b.sample_id = a.original_sample_id)
"""

VALIDATE_RESULTS_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY result_id, sample_id) AS key_rows,
                  sample_id IN (SELECT sample_id FROM samples) AS known FROM results)
SELECT result_id, sample_id, 'parameter_null' AS reason FROM r WHERE parameter IS NULL
UNION ALL SELECT result_id, sample_id, 'parameter_too_long' FROM r WHERE length(rtrim(parameter, ' ')) > 255
UNION ALL SELECT result_id, sample_id, 'soil_type_too_long' FROM r WHERE length(rtrim(soil_type, ' ')) > 50
UNION ALL SELECT result_id, sample_id, 'units_too_long' FROM r WHERE length(rtrim(units, ' ')) > 50
UNION ALL SELECT result_id, sample_id, 'duplicate_key' FROM r WHERE key_rows >= 2
UNION ALL SELECT result_id, sample_id, 'missing_sample' FROM r WHERE sample_id IS NOT NULL AND NOT known
"""

SAMPLES_WITHOUT_RESULTS_SQL = """
SELECT sample_id, sample_name, sample_type FROM samples s
WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.sample_id = s.sample_id)
"""

RESULTS_DEDUPE_SQL = "SELECT DISTINCT * FROM results"

PARAMETER_NAME_VARIANTS_SQL = f"""
WITH b AS (SELECT parameter AS raw, 1 AS in_results FROM results WHERE parameter IS NOT NULL
           UNION ALL SELECT parameter, 0 FROM guidelines WHERE parameter IS NOT NULL)
SELECT {sqlref.norm('raw')} AS parameter, count(DISTINCT raw) AS spellings,
       CAST(sum(in_results) AS BIGINT) AS result_rows, CAST(sum(1 - in_results) AS BIGINT) AS guideline_rows
FROM b GROUP BY 1
"""

"""Join strategies that stay safe when tables grow and keys are skewed.

* :func:`broadcast_if_bounded` broadcasts a side only after counting that it holds at most ``max_rows`` rows;
  beyond that the join is left to a shuffle (and to adaptive execution).
* :func:`skew_split_join` joins a large fact table to a dimension on a key
  when a few key values may hold a large share of the fact rows (sample 1, a
  long-running monitoring composite, holds a tenth of all results).  Hot keys
  are found from a Bernoulli sample of the key column; each gets as many salt
  values as its own size needs, its fact rows are spread over them and its
  dimension rows repeated per salt.  No key, row or salt count is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilscreen.plans.lineage import materialize

# Largest side (rows) the library broadcasts without a shuffle: about 50 MB
# of hash table for the ~100-byte dimension rows joined here.
DEFAULT_BROADCAST_ROWS = 500_000

# A key is hot when it holds more fact rows than one task should process.
DEFAULT_HOT_KEY_ROWS = 2_000_000

# Rows that one task should sort or group at once.
ROWS_PER_TASK = 1_000_000

# Fraction of fact rows sampled to find hot keys.
DEFAULT_SAMPLE_FRACTION = 0.002


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends back one number."""
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    Large inputs already arrive in many file splits and pass through
    untouched; a small file with one row group would otherwise leave a
    CPU-heavy projection (such as text parsing) to a single task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@contextmanager
def enough_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffles that run meanwhile deal ``rows`` over so many tasks that each gets about ``ROWS_PER_TASK``.

    Spark's own number of tasks stays the same however large a table grows; it is kept where it suffices.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(usual), -(-rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def _key_list(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def find_hot_keys(
    fact: DataFrame,
    key: str | list[str],
    hot_rows: int = DEFAULT_HOT_KEY_ROWS,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 17,
) -> DataFrame:
    """Keys expected to hold more than ``hot_rows`` fact rows, with the salt values each needs (``_salts``).

    The threshold is absolute (rows per task), so the check needs no total count.
    A table of n rows has at most about n / ``hot_rows`` hot keys.
    """
    fraction = min(1.0, fraction)
    keys = _key_list(key)
    sampled = fact.select(*keys).dropna().sample(withReplacement=False, fraction=fraction, seed=seed)
    counted = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= max(1, int(hot_rows * fraction)))
    return counted.select(*keys, F.greatest(F.lit(2), F.ceil(F.col("_n") / fraction / hot_rows)).cast("int").alias("_salts"))


def skew_split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    how: str = "left",
    hot_rows: int = DEFAULT_HOT_KEY_ROWS,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` that stays balanced when a few keys hold many fact rows.

    ``how`` is ``"left"``, ``"inner"``, ``"left_semi"`` or ``"left_anti"``
    (the fact table is the preserved side).  A dimension proven small is
    simply broadcast.  Otherwise hot keys are estimated from a sample of
    ``fact``, or of ``hot_source``: the stored table that ``fact`` was derived from
    without a shuffle.  The join runs once, in one pass over ``fact``, on (key, salt).
    A fact row of a hot key gets a salt from its content and its position, so exact
    repeats are spread too.  Only stored rows keep their position when a task is
    repeated after the loss of an executor, so without ``hot_source`` the facts are
    written first if any key is hot.  The dimension rows of a hot key are repeated
    once per salt value of that key.  Other rows keep salt 0.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError("skew_split_join supports left, inner, left_semi and left_anti joins")
    if is_bounded(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), key, how)
    # Spark may judge a compressed file of many rows small enough to broadcast; its rows were counted, and they are not.
    large = dim.hint("merge")
    if fact.isStreaming:
        # A micro-batch is bounded; its shuffle join needs no sampling pass.
        return fact.join(large, key, how)

    keys = _key_list(key)
    hot = materialize(find_hot_keys(fact if hot_source is None else hot_source, key, hot_rows, fraction), "hot-keys")
    if hot.isEmpty():
        return fact.join(large, key, how)
    if hot_source is None:
        fact = materialize(fact, "salted-facts")
    hot = broadcast_if_bounded(hot, max(max_broadcast_rows, 1))
    salts = F.coalesce("_salts", F.lit(1))
    spot = F.xxhash64(*fact.columns, F.monotonically_increasing_id())
    salted_fact = fact.withColumn("_spot", spot).join(hot, keys, "left").withColumn("_salt", F.pmod("_spot", salts).cast("int"))
    salted_dim = dim.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    joined = salted_fact.drop("_spot", "_salts").join(salted_dim.drop("_salts").hint("merge"), [*keys, "_salt"], how)
    return joined.drop("_salt")

"""Cutting lineage with a written table in the shared checkpoint folder.

``Dataset.checkpoint()`` computes its plan once for the eager count and again
to write the checkpoint files.  :func:`materialize` writes the rows once, as
Parquet under ``spark.checkpoint.dir`` (shared by all nodes, so the rows
survive the loss of an executor), and reads them back: one job, and the
result's lineage starts at the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilscreen.session import work_path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def consecutive_ids(df: DataFrame, id_col: str, first_id: int, order: list[str] | None = None) -> DataFrame:
    """Number rows ``first_id, first_id + 1, ...`` in ``order`` (or in input order).

    After a range-partitioned sort, ``monotonically_increasing_id`` holds the
    partition index in its upper bits and the position inside the partition
    in the lower 33 bits.  The tagged rows are written once (so the tags
    cannot change if a task is recomputed), the rows per partition are
    counted (one row per partition comes back to the driver), and each
    partition's offset is added.  Every step runs in the JVM, in parallel.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order) if order else df
    tagged = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()), "numbering")
    part = F.shiftright(F.col("_mid"), 33)
    sizes = sorted((r[0], r[1]) for r in tagged.groupBy(part.alias("p")).count().collect())
    offsets, total = [], 0
    for p, n in sizes:
        offsets.append((p, total))
        total += n
    starts = spark.createDataFrame(offsets or [(0, 0)], "_p long, _offset long")
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = tagged.join(F.broadcast(starts), part == F.col("_p"), "inner")
    return numbered.select((F.lit(first_id) + F.col("_offset") + pos).alias(id_col), *df.columns)


def running_total(df: DataFrame, keys: list[str], order: str, totals: dict[str, str], descending: bool = False) -> DataFrame:
    """Add running sums over each group's rows in ``order``: ``totals`` maps new columns to the columns they sum up.

    ``order`` must be unique in a group; null keys form a group.
    """
    return _running(df, keys, order, totals, descending, F.sum, lambda before, here: F.coalesce(before, F.lit(0)) + here)


def running_max(df: DataFrame, keys: list[str], order: str, largest: dict[str, str]) -> DataFrame:
    """Add the largest value so far over each group's rows in ``order`` (null while there is none).

    ``largest`` maps new columns to the columns they are taken from; null keys form a group.
    """
    return _running(df, keys, order, largest, False, F.max, F.greatest)


def _running(
    df: DataFrame,
    keys: list[str],
    order: str,
    columns: dict[str, str],
    descending: bool,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """The same values as a window over the whole group, without moving a group into one task.

    Rows are range-sorted and written, each part aggregates its own rows, and the values of a group's
    earlier parts, at most one row per part and group, are combined with them.
    """
    from soilscreen.plans.joins import broadcast_if_bounded

    ordered = df.orderBy(*keys, F.desc(order) if descending else F.asc(order))
    tagged = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()), "running")
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33))
    earlier_parts = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = tagged.groupBy(*keys, "_part").agg(*[aggregate(source).alias(f"_{name}") for name, source in columns.items()])
    before = per_part.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_part").alias("_p"),
        *[aggregate(f"_{name}").over(earlier_parts).alias(f"_{name}") for name in columns],
    )
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    in_part = Window.partitionBy("_part", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    added = [combine(F.col(f"_{name}"), aggregate(source).over(in_part)).alias(name) for name, source in columns.items()]
    return tagged.join(broadcast_if_bounded(before), same).select(*df.columns, *added)


def descending_rank(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``value`` is strictly larger (ties share a rank).

    The same numbers as ``rank()`` over a window ordered by ``value``
    descending, without moving every row into one partition: the distinct
    values are counted, range-sorted and tagged, each partition's running
    count comes from a window within that partition plus the totals of the
    partitions before it, and the ranks are joined back by value.  ``value``
    must not be null.
    """
    from soilscreen.plans.joins import skew_split_join

    spark = df.sparkSession
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    tagged = materialize(hist.orderBy(F.desc(value)).withColumn("_mid", F.monotonically_increasing_id()), "rank")
    part = F.shiftright(F.col("_mid"), 33)
    totals = sorted((r[0], r[1]) for r in tagged.groupBy(part.alias("p")).agg(F.sum("_n")).collect())
    starts, before = [], 0
    for p, n in totals:
        starts.append((p, before))
        before += n
    offsets = spark.createDataFrame(starts or [(0, 0)], "_p long, _before long")
    earlier = Window.partitionBy(part).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    ranked = tagged.join(F.broadcast(offsets), part == F.col("_p"), "inner").select(
        value, (F.col("_before") + F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return skew_split_join(df, ranked, value, "left")

"""Guess which limit a misspelt parameter name was meant for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilscreen.functions import norm_key

MAX_DISTANCE = 2


def _names(df: DataFrame) -> DataFrame:
    return df.select(norm_key("parameter").alias("parameter")).where("parameter <> ''")


def _part(size: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Where a part of a name of ``size`` characters begins (from 0), and its length."""
    start, end = F.floor(size * number / parts).cast("int"), F.floor(size * (number + 1) / parts).cast("int")
    return start, end - start


def parameter_name_suggestions(used: list[DataFrame], guidelines: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Limit names that are nearest to each name without a limit, at most ``max_distance`` edits away.

    ``used`` are tables with a ``parameter`` column; ``uses`` counts their rows with the name.  An edit inserts,
    deletes or replaces one character.  Equally near names are all kept; null and empty names are left out.

    A limit name is cut into one part more than edits are allowed, so one part stays whole in every name
    near enough, shifted by at most as many characters.  Names only meet where they share such a part and
    their lengths are close, and only those are compared letter by letter.
    """
    parts = max_distance + 1
    limits = _names(guidelines).distinct().withColumnRenamed("parameter", "suggestion")
    counted = [_names(df).groupBy("parameter").agg(F.count(F.lit(1)).alias("uses")) for df in used]
    names = counted[0]
    for more in counted[1:]:
        names = names.unionByName(more)
    names = names.groupBy("parameter").agg(F.sum("uses").alias("uses"))
    unknown = names.join(limits, names["parameter"] == limits["suggestion"], "left_anti")

    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    start, length = _part(F.col("size"), F.col("part"), parts)
    cut = limits.select("suggestion", F.length("suggestion").alias("size"), every_part.alias("part"))
    cut = cut.withColumn("piece", F.substring("suggestion", start + 1, length))

    def around(value: Column) -> Column:
        return F.explode(F.sequence(value - max_distance, value + max_distance))

    tried = unknown.select("parameter", "uses", around(F.length("parameter")).alias("size")).where("size > 0")
    tried = tried.select("*", every_part.alias("part")).select("*", around(start).alias("at"))
    tried = tried.where((F.col("at") >= 0) & (F.col("at") + length <= F.length("parameter")))
    tried = tried.withColumn("piece", F.substring("parameter", F.col("at") + 1, length))
    pairs = tried.join(cut, ["size", "part", "piece"]).select("parameter", "suggestion", "uses").distinct()
    near = pairs.withColumn("distance", F.levenshtein("parameter", "suggestion")).where(F.col("distance") <= max_distance)
    found = near.groupBy("parameter", "uses").agg(F.collect_list(F.struct("distance", "suggestion")).alias("near"))
    nearest = F.array_min(F.transform("near", lambda x: x.distance))
    best = found.withColumn("_least", nearest).select("parameter", "uses", F.explode(F.filter("near", lambda x: x.distance == F.col("_least"))).alias("s"))
    return best.select("parameter", "s.suggestion", "s.distance", "uses")


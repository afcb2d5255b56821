"""The skew-aware join gives exactly the plain join's rows on every path."""

from __future__ import annotations

import pytest
from soilscreen.plans.joins import find_hot_keys, is_bounded, skew_split_join
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def fact(spark):
    # key 1 is hot (a third of the rows); key None and a key with no dimension row are included
    rows = [(i, 1 if i % 3 == 0 else (i % 17) + 2, f"f{i}") for i in range(600)]
    rows += [(1000, None, "nullkey"), (1001, 999, "orphan"), (1002, 1, "f-dup")]
    return spark.createDataFrame(rows, "fid long, k long, note string")


def _dim(spark, copies_of_hot: int):
    rows = [(1, f"hot{c}") for c in range(copies_of_hot)] + [(k, f"d{k}") for k in range(2, 19)]
    return spark.createDataFrame(rows, "k long, label string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "copies,max_rows",
    [(1, 1000), (1, 5), (8, 5)],
    ids=["broadcast-all", "salted-hot", "salted-hot-many-dimension-rows"],
)
def test_skew_split_join_equals_plain_join(spark, fact, how, copies, max_rows):
    dim = _dim(spark, copies)
    got = skew_split_join(fact, dim, "k", how=how, hot_rows=50, fraction=1.0, max_broadcast_rows=max_rows)
    want = fact.join(dim, "k", how)
    cols = want.columns
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in want.collect()])


def test_hot_keys_found_from_sample(spark, fact):
    assert [tuple(r) for r in find_hot_keys(fact, "k", hot_rows=50, fraction=1.0).collect()] == [(1, 5)]
    assert find_hot_keys(fact, "k", hot_rows=10_000, fraction=1.0).isEmpty()


def test_exact_repeats_of_a_hot_key_are_spread(spark):
    fact = spark.range(5000, numPartitions=3).selectExpr("1 AS k", "'same' AS v")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, d string")
    joined = skew_split_join(fact, dim, "k", "left", hot_rows=500, fraction=1.0, max_broadcast_rows=1)
    assert joined.where("d = 'a'").count() == 5000
    # The exchange deals by (key, salt): its plan names both, and rows of one key reach several partitions.
    plan = joined._jdf.queryExecution().toString()
    assert "_salt" in plan and "monotonically_increasing_id" in plan


def test_multi_column_keys(spark):
    fact = spark.createDataFrame([(i, "a" if i % 2 else "b", i % 2) for i in range(200)], "id long, f string, r long")
    dim = spark.createDataFrame([("a", 1, "x"), ("b", 0, "y"), ("b", 0, "y2"), ("c", 5, "z")], "f string, r long, v string")
    got = skew_split_join(fact, dim, ["f", "r"], "left", hot_rows=20, fraction=1.0, max_broadcast_rows=2)
    want = fact.join(dim, ["f", "r"], "left")
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def test_is_bounded(spark):
    df = spark.range(10)
    assert is_bounded(df, 10) and not is_bounded(df, 9)


def test_consecutive_ids_follow_the_order(spark):
    from soilscreen.plans.lineage import consecutive_ids

    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "(id * 7919) % 5000 AS k").repartition(5)
    got = sorted(consecutive_ids(df, "n", 100, order=["k"]).collect(), key=lambda r: r.n)
    assert [r.n for r in got] == list(range(100, 5100))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_hot_keys_sampled_from_source_table(spark, fact):
    dim = _dim(spark, 1)
    pruned = fact.where("fid % 2 = 0")
    got = skew_split_join(pruned, dim, "k", "left", hot_rows=50, fraction=1.0, max_broadcast_rows=5, hot_source=fact)
    want = pruned.join(dim, "k", "left")
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def test_descending_rank_matches_window_rank(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from soilscreen.plans.lineage import descending_rank

    rnd = random.Random(3)
    rows = [(i, rnd.choice([1, 1, 1, 2, 5, 5, 9, 40, rnd.randint(0, 1000)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(6)
    got = sorted((r.id, r.rank) for r in descending_rank(df, "v").collect())
    want = sorted(
        (r.id, r.rank) for r in df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("v")))).collect()
    )
    assert got == want


def test_a_hash_near_the_largest_number_gets_a_salt(spark):
    # The hash of (1, 41025874) is so large that a row number added to it would not fit.
    fact = spark.range(200, numPartitions=200).selectExpr("1 AS k", "CAST(41025874 AS bigint) AS v")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k int, d string")
    joined = skew_split_join(fact, dim, "k", "left", hot_rows=50, fraction=1.0, max_broadcast_rows=1, hot_source=fact)
    assert len(joined.where("d = 'a'").collect()) == 200


def test_a_side_counted_as_large_is_not_broadcast_for_its_small_file(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/dim")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        joined = skew_split_join(spark.range(5000), spark.read.parquet(f"{tmp_path}/dim"), "id", "left_semi", max_broadcast_rows=100)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan

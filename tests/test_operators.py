"""Table operators: id assignment, newest-version lookup, joined update, merge and delete."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from codesync.operators.ids import assign_ids
from codesync.operators.latest import latest_per_key
from codesync.operators.merge import delete_where, update_from, upsert


@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.tuples(st.integers(0, 5), st.integers(-50, 50)), unique=True, max_size=60),
       parts=st.integers(1, 7), buckets=st.integers(1, 5), after=st.integers(0, 1000))
def test_assign_ids_equals_a_global_row_number(spark, keys, parts, buckets, after):
    df = spark.createDataFrame(keys or [(0, 0)], "a int, b int")
    if not keys:
        df = df.limit(0)
    df = df.repartition(parts)
    got = sorted(assign_ids(df, ["a", "b"], after, "id", buckets).collect())
    expected = sorted(df.select((F.row_number().over(Window.orderBy("a", "b")) + after).cast("long").alias("id"),
                                "a", "b").collect())
    assert got == expected


def test_latest_per_key_takes_highest_id_and_counts(spark):
    df = spark.createDataFrame([(1, 10, "x"), (1, 12, "y"), (2, None, "n"), (2, 3, "z"), (None, 5, "k"), (None, 6, "m")],
                               "k int, id int, v string")
    got = sorted(latest_per_key(df, ["k"], "id", count_as="n").collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.id, r.v, r.n) for r in got] == [(1, 12, "y", 2), (2, 3, "z", 2), (None, 6, "m", 2)]


def test_update_from_null_overwrites_and_newest_source_wins(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, v string")
    source = spark.createDataFrame([(1, None, 5), (2, "old", 1), (2, "new", 9), (None, "x", 10)], "k int, nv string, o int")
    got = sorted(update_from(target, source, "k", "k", {"v": "nv"}, "o").collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in got] == [(1, None), (2, "new"), (3, "c"), (None, "d")]


def test_upsert_updates_every_open_match_and_never_matches_null(spark):
    target = spark.createDataFrame([(1, 10, "a", 0), (2, 10, "b", 0), (3, None, "c", 0), (4, 10, "d", 1)],
                                   "id long, k int, v string, done int")
    source = spark.createDataFrame([(10, "new"), (None, "n2"), (20, "n3")], "k int, v string")
    got = upsert(target, source, ["k"], ["v"], F.col("done") == 0, "id", ["k"]).collect()
    rows = {r.id: (r.k, r.v, r.done) for r in got}
    assert rows[1] == (10, "new", 0) and rows[2] == (10, "new", 0) and rows[4] == (10, "d", 1)
    assert rows[3] == (None, "c", 0)
    assert rows[5][1] == "n2" and rows[6] == (20, "n3", None)


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert sorted(r.x or 0 for r in delete_where(df, F.col("x") > 2).collect()) == [0, 1]


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(random.Random(7).randint(0, 10**6) + i, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b int")
    one = sorted(assign_ids(df.coalesce(1), ["a"], 0, "id").collect())
    many = sorted(assign_ids(df.repartition(9), ["a"], 0, "id", buckets=6).collect())
    assert one == many


@pytest.mark.parametrize("buckets", [8, 200])
def test_ids_of_many_rows_are_consecutive_in_order(spark, buckets):
    df = spark.range(200_000).select(F.xxhash64("id").alias("a"), F.repeat(F.lit("x"), 50).alias("text"))
    got = assign_ids(df, ["a"], 0, "id", buckets).select("id", "a", "text").toPandas().sort_values("a")
    assert got["id"].tolist() == list(range(1, 200_001))


def test_numbering_a_few_rows_takes_one_task(spark):
    df = spark.range(20).repartition(3)
    assert assign_ids(df.withColumnRenamed("id", "a"), ["a"], 0, "id").rdd.getNumPartitions() == 1

import random

from manaflow.operators import keys
from manaflow.operators.keys import assign_sequential_ids, new_rows, unmatched_rows


def test_sequential_ids_follow_order_whatever_the_partitioning(spark):
    names = [f"k{random.Random(7).random()}{i}" for i in range(500)] + ["", "Z", "a", "é"]
    expected = {n: 100 + i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode()))}
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(n,) for n in names], "name string").repartition(parts)
        got = {r["name"]: r["id"] for r in assign_sequential_ids(df, ["name"], 100).collect()}
        assert got == expected


def test_sequential_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "name string")
    assert assign_sequential_ids(df, ["name"], 5).count() == 0


def test_new_rows_compare_nulls_as_equal(spark):
    incoming = spark.createDataFrame([(1, None), (1, "a"), (2, "b")], "k long, v string")
    stored = spark.createDataFrame([(1, None), (2, "b")], "k long, v string")
    got = new_rows(incoming, stored, [("k", "k"), ("v", "v")]).collect()
    assert [tuple(r) for r in got] == [(1, "a")]


def test_unmatched_rows_keep_rows_seen_exactly_once(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "v string")
    b = spark.createDataFrame([("x",), ("z",)], "v string")
    assert sorted(str(r[0]) for r in unmatched_rows(a, b).collect()) == ["None", "z"]


def test_only_possible_matches_reach_the_join_of_new_rows(spark, monkeypatch):
    joined, join = [], keys.stored_matches_removed
    monkeypatch.setattr(keys, "stored_matches_removed",
                        lambda rows, *rest: joined.append(rows.count()) or join(rows, *rest))
    stored = spark.range(20_000).selectExpr("id AS k", "IF(id % 2 = 0, string(id), NULL) AS v")
    incoming = spark.range(19_000, 60_000).selectExpr("int(id) AS k", "IF(id % 2 = 0, string(id), NULL) AS w")
    got = new_rows(incoming, stored, [("k", "k"), ("w", "v")])
    assert got.columns == ["k", "w"]
    assert sorted(r.k for r in got.collect()) == list(range(20_000, 60_000))
    assert 1_000 <= joined[0] < 1_100
    assert new_rows(incoming, stored.limit(0), [("k", "k"), ("w", "v")]).count() == 41_000 and joined[1] == 0

"""Joins and ranks that share common keys and large groups among tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordqa.functions.joins import join_common
from recordqa.functions.spans import ranked, stored


@pytest.mark.parametrize("size", [None, "n"])
def test_common_keys_join_where_their_rows_are(spark, size):
    rows = stored(spark.range(4000).select("id", F.when(F.col("id") % 4 < 3, "the").otherwise(
        F.concat(F.lit("w"), F.col("id") % 97)).alias("term")).repartition(8), "rows")
    lookup = stored(rows.groupBy("term").agg(F.count("*").alias("n")), "lookup")
    joined = join_common(rows, lookup, ["term"], size, least=500)
    found = joined.select("id", "term", "n", F.spark_partition_id().alias("task")).collect()
    counts = Counter(r.term for r in rows.collect())
    assert sorted((r.id, r.n) for r in found) == sorted((r.id, counts[r.term]) for r in rows.collect())
    per_task = Counter(r.task for r in found if r.term == "the")
    assert len(per_task) >= 4 and max(per_task.values()) < 1500


def test_left_join_keeps_rows_without_a_match(spark):
    rows = stored(spark.createDataFrame([(i, k) for i, k in enumerate(["a"] * 9 + ["b", "c", None])], "id int, k string"), "rows")
    lookup = stored(spark.createDataFrame([("b", 2)], "k string, v int"), "lookup")
    found = {r.id: r.v for r in join_common(rows, lookup, ["k"], how="left", least=5).collect()}
    assert found == {i: 2 if i == 9 else None for i in range(12)}


def test_rank_of_a_group_larger_than_a_task(spark):
    rng = random.Random(1)
    rows = [("all" if i % 5 else rng.choice(["x", None, "y"]), rng.randrange(50), f"p{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, n int, name string").repartition(7)
    placed = ranked(df, ["g"], [F.desc("n"), F.col("name")])
    got = {(r.g, r.name): r["rank"] for r in placed.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((-n, name) for h, n, name in rows if h == g)
        expected |= {(g, name): i for i, (_, name) in enumerate(ordered, 1)}
    assert got == expected

"""Exact ranks and running sums, stratified split quotas and folds, checked against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import sequence
from riskloom.operators.sampling import holdout_quotas, stratified_folds, stratified_split


def test_sequence_matches_sorted_order_across_buckets(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 1), rng.random(), rng.randint(1, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, grp int, key double, w long").repartition(7)
    got = sequence(df, key="key", ties=["id"], partition_by=["grp"], running={"cum": "w"}, rows_per_bucket=150)
    result = {r["id"]: (r["seq"], r["cum"]) for r in got.collect()}
    for g in (0, 1):
        members = sorted((k, i, w) for i, gg, k, w in rows if gg == g)
        total = 0
        for pos, (_, i, w) in enumerate(members):
            total += w
            assert result[i] == (pos, total)


def test_sequence_descending_single_bucket(spark):
    df = spark.createDataFrame([(0.1,), (0.4,), (0.35,), (0.8,)], "s double")
    got = [(r["s"], r["seq"]) for r in sequence(df, key="s", descending=True).orderBy("seq").collect()]
    assert got == [(0.8, 0), (0.4, 1), (0.35, 2), (0.1, 3)]


@pytest.mark.parametrize(
    "counts,expected",
    [({0: 1346, 1: 337}, {0: 270, 1: 67}), ({0: 90, 1: 10}, {0: 18, 1: 2}), ({0: 5, 1: 5}, {0: 1, 1: 1}),
     ({0: 3, 1: 0}, {0: 1, 1: 0})],
)
def test_holdout_quotas(counts, expected):
    quotas = holdout_quotas(counts)
    assert quotas == expected
    n = sum(counts.values())
    assert sum(quotas.values()) == -(-n * 2 // 10)


def test_holdout_total_for_1683_rows():
    assert sum(holdout_quotas({0: 1000, 1: 683}).values()) == 337


def test_split_and_folds_are_exact_and_layout_independent(spark):
    rng = random.Random(3)
    rows = [(i + 1, 1 if rng.random() < 0.3 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "row_id long, cancer int")
    a = {r["row_id"]: r["split"] for r in stratified_split(df).collect()}
    b = {r["row_id"]: r["split"] for r in stratified_split(df.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b and len(a) == 1000
    counts = {c: sum(1 for _, y in rows if y == c) for c in (0, 1)}
    quotas = holdout_quotas(counts)
    for c in (0, 1):
        assert sum(1 for rid, y in rows if y == c and a[rid] == "test") == quotas[c]
    train = df.where(F.col("row_id").isin([rid for rid, s in a.items() if s == "train"]))
    folds = stratified_folds(train).collect()
    assert len(folds) == sum(1 for s in a.values() if s == "train")
    for c in (0, 1):
        sizes = [sum(1 for r in folds if r["cancer"] == c and r["fold"] == k) for k in range(3)]
        assert max(sizes) - min(sizes) <= 1
    again = {r["row_id"]: r["fold"] for r in stratified_folds(train.repartition(3)).collect()}
    assert again == {r["row_id"]: r["fold"] for r in folds}


def test_sequence_over_hash_range_buckets_matches_sorted_order(spark):
    from riskloom.operators.ordering import HASH_RANGE

    df = spark.range(0, 3000).select(F.col("id"), F.xxhash64(F.lit(5), F.col("id")).alias("h"))
    got = sequence(df, key="h", ties=["id"], rows_per_bucket=200, key_range=HASH_RANGE)
    result = {r["id"]: r["seq"] for r in got.collect()}
    expected = {i: pos for pos, (_, i) in enumerate(sorted((r["h"], r["id"]) for r in df.collect()))}
    assert result == expected


def test_old_rows_keep_their_side_when_others_arrive(spark):
    old = spark.range(4000).select(F.col("id").alias("value"), (F.col("id") % 3 == 0).cast("int").alias("cancer"))
    new = spark.range(10_000, 10_200).select(F.col("id").alias("value"), (F.col("id") % 2).cast("int").alias("cancer"))

    def sides(rows):
        # The row ids change with every arrival, as ranks do.
        numbered = rows.withColumn("row_id", F.row_number().over(Window.orderBy(F.xxhash64("value"))))
        split = stratified_split(numbered, identity=("value",)).join(numbered.select("row_id", "value"), "row_id")
        return {row["value"]: row["split"] for row in split.collect()}

    before, after = sides(old), sides(old.unionByName(new))
    assert sum(after[value] != side for value, side in before.items()) < 40

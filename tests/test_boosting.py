"""Trees that grow together against trees grown alone, in several blocks, and by MLlib. All rows are made up."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.operators.boosting import BINS, Block, Fit, Tree, _whole_models, grow_together

SETTINGS = {"n_estimators": 6, "max_depth": 3, "learning_rate": 0.1, "subsample": 1.0, "colsample": 1.0, "min_child_weight": 1.0, "gamma": 0.0}


def settings(**changed) -> tuple:
    return tuple(sorted((SETTINGS | changed).items()))


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    made = []
    for k in range(600):
        a, b, c = rng.randrange(9), rng.randrange(5), rng.random()
        made.append((k, float(a), float(b), c, int(rng.random() < 1 / (1 + math.exp(3 - a / 2 - b * (c > 0.5)))), k % 3))
    return spark.createDataFrame(made, "row_id long, a double, b double, c double, cancer int, fold int").cache()


def scores(grown) -> dict:
    return {(r["fit"], r["row_id"]): r["score"] for r in grown.scores.collect()}


def test_equals_mllib_on_few_distinct_values(spark, rows, tmp_path):
    weight = F.when(F.col("cancer") == 1, 1.5).otherwise(1.0)
    grown = grow_together(rows, [([F.col("a"), F.col("b")], weight)], [Fit(0, settings())], f"{tmp_path}/one")
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows.withColumn("weight", weight).coalesce(1))
    own = GBTClassifier(labelCol="cancer", weightCol="weight", maxIter=6, maxDepth=3, stepSize=0.1, lossType="logistic").fit(vectors)
    saved = grown.save(0, f"{tmp_path}/model")
    found = {}
    for name, model in (("own", own), ("saved", saved)):
        found[name] = {r["row_id"]: r["p"] for r in model.transform(vectors).select("row_id", vector_to_array("probability")[1].alias("p")).collect()}
    assert found["saved"] == pytest.approx(found["own"], abs=1e-4)
    assert {k: 1 / (1 + math.exp(-2 * s)) for (_, k), s in scores(grown).items()} == pytest.approx(found["saved"], abs=1e-9)
    loss = grown.losses.where("tree = 5").first()["fit_loss"]
    y = {r["row_id"]: r["cancer"] for r in rows.collect()}
    assert loss == pytest.approx(sum(-math.log(p if y[k] else 1 - p) for k, p in found["saved"].items()) / len(y), abs=1e-5)


def test_together_equals_one_by_one_and_block_by_block(rows, tmp_path):
    inputs = [F.col("a"), F.col("b"), F.col("c")]
    views = [(inputs, F.when(F.col("fold") != k, 1.0).otherwise(0.0)) for k in range(2)]
    fits = [Fit(k, settings(**more)) for k in range(2) for more in ({"subsample": 0.7, "colsample": 0.6}, {"max_depth": 2, "n_estimators": 4, "gamma": 0.01, "min_child_weight": 5.0})]
    together = grow_together(rows, views, fits, f"{tmp_path}/together")
    wanted = scores(together)
    assert len(wanted) == 4 * 600
    for k, fit in enumerate(fits):
        alone = scores(grow_together(rows, [views[fit.view]], [Fit(0, fit.params)], f"{tmp_path}/alone{k}"))
        assert {key[1]: s for key, s in wanted.items() if key[0] == k} == {key[1]: s for key, s in alone.items()}
    blocks = grow_together(rows, views, fits, f"{tmp_path}/blocks", rows_per_block=150)
    assert scores(blocks) == wanted
    assert sorted(map(tuple, blocks.losses.collect())) == sorted(map(tuple, together.losses.collect()))
    assert blocks.trees.count() == together.trees.count() == 2 * (6 + 4)


def test_features_share_passes_over_the_rows():
    rng = np.random.default_rng(5)
    bins = np.stack([rng.integers(0, size, 40_000) for size in (32, 20, 2, 2, 3, 2, 9)], axis=1).astype(np.uint8)
    fit = Fit(0, settings())
    block = Block(np.arange(40_000), rng.integers(0, 2, 40_000).astype(float), [bins], [np.ones(40_000)], {0: fit}, 1)
    assert len(block.joined[0]) == 2
    tree = Tree.empty(3)
    tree.feature[:2], tree.bin[:2] = [0, 6], [9, 4]  # the root and its left child split, the right child does not
    for level in range(3):
        node = tree.place(bins, level) - (2**level - 1)
        found = block.sums(0, tree, level, 0)
        for k in range(2**level):
            for feature in range(7):
                at = bins[node == k, feature]
                assert found[k, feature, :, 0].tolist() == np.bincount(at, minlength=BINS).tolist()
                assert found[k, feature, :, 2].tolist() == np.bincount(at, block.signs[node == k], BINS).tolist()


def test_many_blocks_need_one_job_for_each_level(spark, rows, tmp_path):
    def jobs(trees: int) -> int:
        group = f"boosting-{trees}"
        spark.sparkContext.setJobGroup(group, "")
        views = [([F.col("a"), F.col("b")], F.lit(1.0))]
        grow_together(rows, views, [Fit(0, settings(n_estimators=trees, max_depth=2))], f"{tmp_path}/{trees}", rows_per_block=300)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(7) - jobs(2) == 5 * 2


def test_a_loaded_model_makes_no_python_object_for_each_tree(rows, tmp_path):
    grown = grow_together(rows, [([F.col("a"), F.col("b")], F.lit(1.0))], [Fit(0, settings(n_estimators=3, max_depth=2))], f"{tmp_path}/grown")
    model = grown.save(0, f"{tmp_path}/model")
    assert "trees" not in vars(model)  # where PySpark keeps them once they were made
    assert (model.getNumTrees, model.getMaxDepth(), len(model.trees)) == (3, 2, 3)


def test_heavy_weights_are_added_up_exactly():
    bins = (np.arange(3000) % 3).reshape(-1, 1).astype(np.uint8)
    for weight in (1.5, 2.0**33):
        block = Block(np.arange(3000), np.ones(3000), [bins], [np.full(3000, weight)], {0: Fit(0, settings())}, 1)
        assert block.sums(0, Tree.empty(3), 0, 0)[0, 0, :4].tolist() == [[1000, 1000 * weight, 1000 * weight]] * 3 + [[0, 0, 0]]


def test_a_tree_takes_few_passes_over_the_rows(monkeypatch):
    rng = np.random.default_rng(5)
    bins = np.stack([rng.integers(0, size, 40_000) for size in (32, 20, 2, 2, 3, 2, 9)], axis=1).astype(np.uint8)
    block = Block(np.arange(40_000), rng.integers(0, 2, 40_000).astype(float), [bins], [np.ones(40_000)], {0: Fit(0, settings(n_estimators=1))}, 1)
    counted, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda at, *rest: counted.append(len(at)) or bincount(at, *rest))
    _whole_models(block, 7)
    # Two groups of features, and two sums for each: all rows at the root, at most half of them on each further level.
    assert sum(counted) <= 2 * 2 * 40_000 * (1 + 2 / 2)


def test_growing_needs_little_memory_beside_the_rows():
    rng = np.random.default_rng(5)
    bins = np.stack([rng.integers(0, size, 400_000) for size in (32, 20, 2, 2, 3, 2, 9)], axis=1).astype(np.uint8)
    fit = Fit(0, settings(n_estimators=2, subsample=0.9))
    block = Block(np.arange(400_000), rng.integers(0, 2, 400_000).astype(float), [bins], [np.ones(400_000)], {0: fit}, 1)
    tracemalloc.start()
    _whole_models(block, 7)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 75 * 400_000


def test_a_million_rows_need_no_job_for_each_level(spark, tmp_path):
    made = spark.range(600_000).select(F.col("id").alias("row_id"), (F.col("id") % 9).cast("double").alias("a"), (F.col("id") % 9 > 5).cast("int").alias("cancer"))

    def jobs(trees: int) -> int:
        group = f"one-block-{trees}"
        spark.sparkContext.setJobGroup(group, "")
        grow_together(made, [([F.col("a")], F.lit(1.0))], [Fit(0, settings(n_estimators=trees, max_depth=2))], f"{tmp_path}/{trees}")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(4) == jobs(1)

"""Boosted trees that grow together: many settings and many views of the rows from one table of binned features.

A search fits the same rows over and over, with other settings and other folds left out. MLlib's learner runs several
Spark jobs for each tree of each fit, so a search is mostly waiting. Here the rows are binned once, and the next level
of the next tree of every fit comes from one pass over them: each block of rows sums its residuals by fit, node,
feature and bin, the sums of all blocks are added, and the best splits go back to the blocks. While all rows fit one
block there is nothing to add, so the tasks grow their share of the fits without coming back after each level.

The trees are those of gradient boosting with logistic loss on labels -1 and 1: the first tree fits the labels, each
further one the residuals, and splits are chosen by how much they lower the weighted variance. Residuals are rounded to
whole multiples of 2**-20, so that sums, and with them the trees, do not depend on how the rows are dealt out.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators.ordering import sequence
from riskloom.session import checkpoint_root, ship_package

BINS = 32
#: One task grows trees over so many rows faster than several tasks that add up their sums after each level.
ROWS_PER_BLOCK = 1 << 20
#: Most cells of a joint histogram of several features.
JOINT_CELLS = 8192
#: So many rows at a time stay in a processor's cache over several steps.
ROWS_IN_CACHE = 1 << 14
#: Sums of so many blocks and fits are added up without a shuffle.
FEW_SUMS = 64
#: Trees after which the blocks' state is written to the checkpoint folder, which cuts its lineage.
TREES_PER_CHECKPOINT = 20
UNIT = 2.0**20
#: Weights are whole multiples of 1 / WEIGHT_UNIT. Times COUNT, and with 1 added for the row itself, they are added up together with the rows.
WEIGHT_UNIT = 1024
COUNT = 2.0**21
#: The loss of a probability of 1e-15, at which probabilities are clipped.
LARGEST_LOSS = -math.log(1e-15)
NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
         "gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


class BoostedModel(GBTClassificationModel):
    """MLlib's boosted trees, with Python objects for the single trees only when someone asks for them.

    PySpark looks at every attribute of a model that it loads, except properties. MLlib's own class keeps ``trees`` as
    something else, so that loading hundreds of trees takes far longer than scoring with them.
    """

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return GBTClassificationModel.trees.func(self)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        model = cls(spark.sparkContext._jvm.org.apache.spark.ml.classification.GBTClassificationModel.load(path))
        model._transfer_params_from_java()
        return model


@dataclass(frozen=True)
class Fit:
    """One model to grow: the view of the rows that it learns from, and its settings (named as in the tuning grid)."""

    view: int
    params: tuple[tuple[str, float], ...]

    def __getitem__(self, name: str) -> float:
        return dict(self.params)[name]


def _take(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of these rows, which are known to exist: looking that up again takes as long as the rest."""
    return values.take(rows, mode="clip")


@dataclass
class Tree:
    """A tree as arrays in level order: the children of node k are 2k + 1 and 2k + 2."""

    feature: np.ndarray  # -1 for a leaf
    bin: np.ndarray  # values in this bin or below go left
    sums: np.ndarray  # rows, weight and weighted residual of each node
    gain: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        size = 2 ** (depth + 1) - 1
        return cls(np.full(size, -1), np.zeros(size, int), np.zeros((size, 3)), np.full(size, -1.0))

    def value(self) -> np.ndarray:
        """The mean residual of each node."""
        return self.sums[:, 2] / np.maximum(self.sums[:, 1], 1 / UNIT)

    def parts(self, bins: np.ndarray, levels: int, parts: dict[int, np.ndarray] | None = None) -> dict[int, np.ndarray]:
        """The rows of each node that is reached within so many levels, from the root or from ``parts``."""
        parts = {0: np.arange(len(bins))} if parts is None else parts
        for _ in range(levels):
            above, parts = parts, {}
            for node, rows in above.items():
                if self.feature[node] < 0:
                    parts[node] = rows
                else:
                    right = _take(bins[:, self.feature[node]], rows) > self.bin[node]
                    parts[2 * node + 1], parts[2 * node + 2] = rows.compress(~right), rows.compress(right)
        return parts

    def place(self, bins: np.ndarray, levels: int, parts: dict[int, np.ndarray] | None = None) -> np.ndarray:
        """The node that each row reaches within so many levels, from the root or from ``parts``."""
        placed = np.zeros(len(bins), int)
        for node, rows in self.parts(bins, max(levels - 1, 0), parts).items():
            # The last level needs no lists of rows.
            split = levels > 0 and self.feature[node] >= 0
            placed[rows] = 2 * node + 1 + (_take(bins[:, self.feature[node]], rows) > self.bin[node]) if split else node
        return placed


def _mixed(ids: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit number for each row id, the same wherever the row lies."""
    x = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((salt * 0xBF58476D1CE4E5B9 + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _limit(share: float) -> np.uint64:
    """The first 64-bit number that is not below this share of 2**64 once it is rounded to a double."""
    end = share * 2.0**64
    middle = (int(math.nextafter(end, 0)) + int(end)) // 2
    return np.uint64(middle + (float(middle) < end))


@lru_cache(maxsize=10_000)
def _columns(fit: Fit, number: int, features: int, seed: int) -> np.ndarray:
    """The features that this tree may split on."""
    order = np.random.default_rng([seed, number]).permutation(features)
    return np.sort(order[: math.ceil(fit["colsample"] * features)])


def _joined(bins: np.ndarray) -> list[tuple[np.ndarray, list[tuple[int, int]]]]:
    """Features in groups: each row's joint bin, and the features with their numbers of bins.

    One histogram of joint bins holds those of all features of its group, so the rows are passed over less often.
    """
    sizes, most = bins.max(axis=0, initial=0).astype(int) + 1, min(JOINT_CELLS, max(BINS, len(bins) // 32))
    groups: list[list[int]] = []
    for feature in np.argsort(-sizes, kind="stable").tolist():
        group = next((g for g in groups if sizes[g].prod() * sizes[feature] <= most), None)
        if group is None:
            groups.append([feature])
        else:
            group.append(feature)
    return [(np.ravel_multi_index(bins[:, g].T, sizes[g]).astype(np.int16), [(f, int(sizes[f])) for f in g]) for g in groups]


@dataclass
class Growing:
    """What a block remembers of a tree between its levels."""

    learned: list[np.ndarray]  # what is added up: rows and weight, in one if they are not too many (see COUNT), and weighted residual
    parts: dict[int, np.ndarray]  # the rows of each node, without those that have no weight
    level: int = 0
    sums: np.ndarray | None = None  # of the level above


class Block:
    """Some rows: their bins in each view, their weights there, and each fit's score so far."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, bins: list[np.ndarray], weights: list[np.ndarray], fits: dict[int, Fit], seed: int):
        self.ids, self.signs, self.weights, self.fits, self.seed = ids, 2.0 * labels - 1, weights, fits, seed
        self.bins = [np.asfortranarray(view) for view in bins]
        self.joined = [_joined(view) for view in bins]
        self.growing: dict[int, Growing] = {}
        self.scores = {number: np.zeros(len(ids)) for number in fits}
        self.residuals: dict[int, np.ndarray] = {}  # after the first tree
        self.trees: list[tuple[int, int, Tree]] = []
        self.losses: dict[tuple[int, int], np.ndarray] = {}

    def _begin(self, number: int, count: int) -> Growing:
        fit = self.fits[number]
        weight, residual = self.weights[fit.view], self.residuals.get(number, self.signs)
        joint = weight.sum() * WEIGHT_UNIT * COUNT < 2.0**52 and len(weight) < COUNT
        learned = [np.empty(len(weight)) for _ in range(2 if joint else 3)]
        for k in range(0, len(weight), ROWS_IN_CACHE):
            part = slice(k, k + ROWS_IN_CACHE)
            some = weight[part]
            if fit["subsample"] < 1:
                some = some * (_mixed(self.ids[part], self.seed + count) < _limit(fit["subsample"]))
            rows = some > 0
            learned[-1][part] = np.round(some * residual[part] * UNIT) / UNIT
            if joint:
                learned[0][part] = some * (WEIGHT_UNIT * COUNT) + rows
            else:
                learned[0][part], learned[1][part] = rows, some
        return Growing(learned, {0: np.flatnonzero(weight > 0)})

    def sums(self, number: int, tree: Tree, level: int, count: int) -> np.ndarray:
        """Rows, weight and weighted residual by node of this level, feature and bin."""
        fit = self.fits[number]
        bins, nodes = self.bins[fit.view], 2**level
        if number not in self.growing:
            self.growing[number] = self._begin(number, count)
        now = self.growing[number]
        above = now.sums if now.level == level - 1 else None
        now.parts, now.level = tree.parts(bins, level - now.level, now.parts), level
        columns = _columns(fit, count, bins.shape[1], self.seed)
        found = np.zeros((nodes, len(columns), BINS, 3))
        for left in range(nodes - 1, 2 * nodes - 1, 2) if level else [0]:
            pair = [node for node in (left, left + 1) if node in now.parts]
            if above is not None and len(pair) == 2:
                # The smaller child of each node is counted; the other one has the rest of its parent's rows.
                small, large = sorted(pair, key=lambda node: len(now.parts[node]))
                found[small - nodes + 1] = self._histogram(fit.view, now, small)[columns]
                found[large - nodes + 1] = above[(left - nodes + 1) // 2] - found[small - nodes + 1]
            else:
                for node in pair:
                    found[node - nodes + 1] = self._histogram(fit.view, now, node)[columns]
        now.sums = found
        return found

    def _histogram(self, view: int, now: Growing, node: int) -> np.ndarray:
        """Rows, weight and weighted residual of one node by feature and bin."""
        out, rows = np.zeros((self.bins[view].shape[1], BINS, 3)), now.parts[node]
        every = len(rows) == len(self.ids)
        learned = now.learned if every else [_take(part, rows) for part in now.learned]
        for joint, features in self.joined[view]:
            cells = math.prod(size for _, size in features)
            at = (joint if every else _take(joint, rows)).astype(np.intp)
            found = np.stack([np.bincount(at, part, cells) for part in learned])
            for feature, size in features:
                found = found.reshape(len(learned), size, -1)
                out[feature, :size, -len(learned):] = found.sum(axis=2).T
                found = found.sum(axis=1)
        if len(learned) == 2:
            weight = np.floor(out[:, :, 1] / COUNT)
            out[:, :, 0], out[:, :, 1] = out[:, :, 1] - weight * COUNT, weight / WEIGHT_UNIT
        return out

    def add(self, number: int, tree: Tree, count: int) -> None:
        """The tree's share in the score of every row, those without weight included; then the loss on both kinds of rows."""
        fit = self.fits[number]
        rate = 1.0 if count == 0 else fit["learning_rate"]
        now = self.growing.pop(number, None)
        bins, depth = self.bins[fit.view], int(fit["max_depth"])
        if now:
            node = tree.place(bins, depth - now.level, now.parts)
            others = np.flatnonzero(self.weights[fit.view] <= 0)
            if len(others):
                # Rows outside the given ones count as placed in node 0.
                node += tree.place(bins, depth, {0: others})
        else:
            node = tree.place(bins, depth)
        score, residual, used = self.scores[number], np.empty(len(self.ids)), self.weights[fit.view] > 0
        values, losses = rate * tree.value(), np.zeros(2)
        for k in range(0, len(score), ROWS_IN_CACHE):
            part = slice(k, k + ROWS_IN_CACHE)
            score[part] += _take(values, node[part])
            odds = np.exp(-np.clip(2 * self.signs[part] * score[part], -LARGEST_LOSS, LARGEST_LOSS))
            residual[part] = 4 * self.signs[part] * odds / (1 + odds)
            # Whole multiples of 1 / UNIT: their sums are exact in any order.
            loss = np.round(np.log(1 + odds) * UNIT) / UNIT
            fitted = (loss * used[part]).sum()
            losses += fitted, loss.sum() - fitted
        self.residuals[number] = residual
        n_used = np.count_nonzero(used)
        self.losses[number, count] = np.array([n_used, losses[0], len(used) - n_used, losses[1]])


def _split(fit: Fit, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node of a level: its sums, and the best split's gain (-1: none), column, bin and left sums."""
    left = sums.cumsum(axis=2)
    whole = left[:, :, -1:, :]
    right = whole - left

    def spread(part: np.ndarray) -> np.ndarray:
        return part[..., 2] ** 2 / np.maximum(part[..., 1], 1 / UNIT)

    gain = (spread(left) + spread(right) - spread(whole)) / np.maximum(whole[..., 1], 1 / UNIT)
    least = max(1.0, round(fit["min_child_weight"]))
    gain[(left[..., 0] < least) | (right[..., 0] < least) | (gain < max(fit["gamma"], 1e-12))] = -1.0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    column, cut = np.divmod(best, BINS)
    nodes = np.arange(len(gain))
    return whole[:, 0, 0, :], flat[nodes, best], column, cut, left[nodes, column, cut]


def _grow(fits: dict[int, Fit], features: int, seed: int, splits: Callable, finish: Callable) -> Iterator[tuple[int, int, Tree]]:
    """Every fit's trees, one after another: (fit, place in the model, tree).

    ``splits(trees, level, count)`` finds the best splits of the trees' next level over all rows, and
    ``finish(trees, count)`` adds the complete trees to the scores.
    """
    for count in range(int(max((fit["n_estimators"] for fit in fits.values()), default=0))):
        growing = {number: fit for number, fit in fits.items() if count < fit["n_estimators"]}
        trees = {number: Tree.empty(int(fit["max_depth"])) for number, fit in growing.items()}
        waiting = dict(trees)
        for level in range(int(max(fit["max_depth"] for fit in growing.values()))):
            waiting = {number: tree for number, tree in waiting.items() if level < fits[number]["max_depth"]}
            if not waiting:
                break
            for number, (sums, gain, column, cut, left) in splits(waiting, level, count).items():
                tree, first = trees[number], 2**level - 1
                at = first + np.arange(2**level)
                if level == 0:
                    tree.sums[0] = sums[0]
                split = np.flatnonzero(gain > 0)
                parent = at[split]
                tree.feature[parent] = _columns(fits[number], count, features, seed)[column[split]]
                tree.bin[parent], tree.gain[parent] = cut[split], gain[split]
                tree.sums[2 * parent + 1], tree.sums[2 * parent + 2] = left[split], tree.sums[parent] - left[split]
                if not len(split):
                    waiting.pop(number)
        finish(trees, count)
        yield from ((number, count, tree) for number, tree in trees.items())


def _whole_models(block: Block, features: int) -> Block:
    """Grows the block's fits when it holds all rows."""
    def splits(trees: dict[int, Tree], level: int, count: int) -> dict[int, tuple]:
        return {number: _split(block.fits[number], block.sums(number, tree, level, count)) for number, tree in trees.items()}

    def finish(trees: dict[int, Tree], count: int) -> None:
        for number, tree in trees.items():
            block.add(number, tree, count)

    block.trees = list(_grow(block.fits, features, block.seed, splits, finish))
    return block


class _ManyBlocks:
    """Trees over many blocks: a job for each level adds up the blocks' sums, and the scores stay with the blocks.

    Complete trees are added to the scores by the job that starts the next ones.
    """

    def __init__(self, blocks, partitions: int, n_blocks: int):
        self.blocks, self.partitions, self.n_blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK), partitions, n_blocks
        self.before = None

    def splits(self, trees: dict[int, Tree], level: int, count: int) -> dict[int, tuple]:
        def sums(block: Block):
            return [(number, (block.fits[number], block.sums(number, tree, level, count))) for number, tree in trees.items() if number in block.fits]

        def add(a: tuple, b: tuple) -> tuple:
            return a[0], a[1] + b[1]

        found = self.blocks.flatMap(sums)
        if len(trees) * self.n_blocks <= FEW_SUMS:
            added: dict[int, tuple] = {}
            for number, part in found.collect():  # at most FEW_SUMS rows
                added[number] = add(added[number], part) if number in added else part
            best = {number: _split(*part) for number, part in added.items()}
        else:
            best = found.reduceByKey(add, self.partitions).mapValues(lambda part: _split(*part)).collectAsMap()  # one row for each fit
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return best

    def finish(self, trees: dict[int, Tree], count: int) -> None:
        def add(block: Block) -> Block:
            for number, tree in trees.items():
                if number in block.fits:
                    block.add(number, tree, count)
            return block

        self.before, self.blocks = self.blocks, self.blocks.map(add).persist(StorageLevel.MEMORY_AND_DISK)
        if (count + 1) % TREES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()


def thresholds(rows: DataFrame, views: list[tuple[list[Column], Column]]) -> list[list[list[float]]]:
    """For each view and feature, at most ``BINS - 1`` values that cut its weighted rows into about equal parts."""
    values = rows.select(F.inline(F.flatten(F.array(*[
        F.when(weight > 0, F.array(*[F.struct(F.lit(v).alias("view"), F.lit(k).alias("feature"), x.cast("double").alias("value"))
                                     for k, x in enumerate(features)])).otherwise(F.array())
        for v, (features, weight) in enumerate(views)
    ]))))
    counts = values.groupBy("view", "feature", "value").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    totals = counts.groupBy("view", "feature").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("values"))
    ranked = sequence(counts, key="value", partition_by=["view", "feature"], running={"upto": "n"}).join(totals, ["view", "feature"])
    # Of few distinct values each is a cut; of many, the first value of each part but the first.
    part = F.when(F.col("values") <= BINS, F.col("seq") + 1).otherwise(F.floor(F.col("upto") * BINS / F.col("total")))
    cuts = ranked.where((F.col("upto") < F.col("total")) & (part > 0)).groupBy("view", "feature", part.alias("part")).agg(F.min("value").alias("cut"))
    found = [[[] for _ in features] for features, _ in views]
    for row in cuts.collect():  # fewer than BINS rows for each feature of each view
        found[row["view"]][row["feature"]].append(row["cut"])
    counts.unpersist()
    return [[sorted(cuts) for cuts in features] for features in found]


def _pack(frames: Iterator[pd.DataFrame], cuts: list[list[list[float]]]) -> Iterator[pd.DataFrame]:
    """Binned rows of one partition as one pickled block."""
    parts = [frame for frame in frames if len(frame)]
    if parts:
        frame = pd.concat(parts).sort_values("row_id")
        bins = [
            np.stack([np.searchsorted(edges, values, side="left") for edges, values in zip(features, np.stack(frame[f"x{v}"]).T, strict=True)], axis=1).astype(np.uint8)
            for v, features in enumerate(cuts)
        ]
        weights = [np.round(frame[f"w{v}"].to_numpy(float) * WEIGHT_UNIT) / WEIGHT_UNIT for v in range(len(cuts))]
        yield pd.DataFrame({"block": [pickle.dumps((frame["row_id"].to_numpy(), frame["y"].to_numpy(float), bins, weights))]})


def _nodes(tree: Tree, edges: list[list[float]]) -> list[tuple]:
    """The tree's nodes for MLlib, numbered parents first."""
    out, value = [], tree.value()

    def visit(node: int) -> int:
        number, (rows, weight, total), feature = len(out), tree.sums[node].tolist(), int(tree.feature[node])
        out.append(())
        split, left, right = (-1, [], -1), -1, -1
        if feature >= 0:
            split, left, right = (feature, [edges[feature][tree.bin[node]]], -1), visit(2 * node + 1), visit(2 * node + 2)
        out[number] = (number, float(value[node]), 0.0, [weight, total, 0.0], int(rows), float(tree.gain[node]), left, right, split)
        return number

    visit(0)
    return out


@dataclass
class Grown:
    """Models that were grown together, as tables.

    ``trees`` has the trees of each fit; ``scores`` each row's score by each fit, half of its log-odds, and whether the fit
    learned from it; ``losses`` the log loss after each tree, on the rows that the fit learned from and on the others.
    """

    fits: list[Fit]
    cuts: list[list[list[float]]]
    trees: DataFrame
    scores: DataFrame
    losses: DataFrame

    def save(self, number: int, path: str, n_trees: int | None = None) -> BoostedModel:
        """One fit's model, or its first trees only, saved as MLlib's own boosted trees, which any job can load."""
        spark, fit = self.trees.sparkSession, self.fits[number]
        size, edges = int(n_trees or fit["n_estimators"]), self.cuts[fit.view]
        rows = self.trees.where((F.col("fit") == number) & (F.col("tree") < size)).collect()  # one model
        nodes = [(row["tree"], node) for row in rows for node in _nodes(pickle.loads(row["data"]), edges)]
        spark.createDataFrame(nodes, NODES, verifySchema=False).coalesce(1).write.parquet(f"{path}/data")

        def described(kind: str, uid: str, settings: dict, **more: int) -> str:
            settings = {"featuresCol": "features", "labelCol": spec.LABEL_COLUMN, "predictionCol": "prediction", "maxDepth": int(fit["max_depth"])} | settings
            return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                               "paramMap": settings, "defaultParamMap": {"leafCol": "", "impurity": "variance"}, **more})

        tree = described("regression.DecisionTreeRegressionModel", "dtr_grown_together", {})
        weights = [(k, tree, 1.0 if k == 0 else float(fit["learning_rate"])) for k in range(size)]
        spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        settings = {"rawPredictionCol": "rawPrediction", "probabilityCol": "probability", "maxIter": size, "stepSize": float(fit["learning_rate"])}
        model = described("classification.GBTClassificationModel", "gbtc_grown_together", settings, numFeatures=len(edges), numTrees=size)
        spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{path}/metadata")
        return BoostedModel.load(spark, path)


def grow_together(rows: DataFrame, views: list[tuple[list[Column], Column]], fits: list[Fit], path: str, seed: int = spec.SEED,
                  rows_per_block: int = ROWS_PER_BLOCK) -> Grown:
    """Fit all models at once; what comes of it is written under ``path``.

    ``rows`` holds ``row_id`` and the 0/1 label. A view is the features as a fit should see them, never null, and the
    weight of each row: 0 keeps a row out of the fit, but it is scored all the same.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    cuts, features = thresholds(rows, views), len(views[0][0])
    seen = rows.select("row_id", F.col(spec.LABEL_COLUMN).alias("y"), *[
        column for v, (inputs, weight) in enumerate(views)
        for column in (F.array(*[x.cast("double") for x in inputs]).alias(f"x{v}"), weight.cast("double").alias(f"w{v}"))
    ])
    n_blocks = max(1, math.ceil(rows.count() / rows_per_block))
    if n_blocks > 1:
        n_blocks = max(n_blocks, spark.sparkContext.defaultParallelism)
    # Costly fits first, dealt out in turn, so that the groups take about equally long.
    order = sorted(range(len(fits)), key=lambda k: (-fits[k]["n_estimators"] * fits[k]["max_depth"], k))
    groups = min(len(fits), spark.sparkContext.defaultParallelism)
    shares = [{k: fits[k] for k in order[g::groups]} for g in range(groups)]
    seen.repartition(n_blocks, "row_id").mapInPandas(lambda frames: _pack(frames, cuts), "block binary").write.parquet(f"{path}/blocks")
    dealt = spark.read.parquet(f"{path}/blocks").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt = dealt.repartition(n_blocks * groups, "share", F.xxhash64("block")) if n_blocks > 1 else dealt.repartitionByRange(groups, "share")
    blocks = dealt.rdd.map(lambda row: Block(*pickle.loads(row["block"]), shares[row["share"]], seed))
    grown = []
    if n_blocks == 1:
        blocks = blocks.map(lambda block: _whole_models(block, features))
    else:
        many = _ManyBlocks(blocks, groups, n_blocks)
        grown = [(number, count, pickle.dumps(tree)) for number, count, tree in _grow(dict(enumerate(fits)), features, seed, many.splits, many.finish)]
        blocks = many.blocks
    spark.createDataFrame(blocks.map(lambda block: (pickle.dumps(block),)), "block binary").write.parquet(f"{path}/grown")
    finished = spark.read.parquet(f"{path}/grown")

    def table(make: Callable[[Block], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for data in frame["block"]:
                    yield from make(pickle.loads(data))
        return finished.mapInPandas(run, schema)

    def trees(block: Block) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame([(number, count, pickle.dumps(tree)) for number, count, tree in block.trees], columns=["fit", "tree", "data"])

    def scores(block: Block) -> Iterator[pd.DataFrame]:
        for number, score in block.scores.items():
            learned = block.weights[block.fits[number].view] > 0
            yield pd.DataFrame({"fit": number, "row_id": block.ids, "y": (block.signs > 0).astype(int), "score": score, "learned": learned})

    def losses(block: Block) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame([(*key, *sums) for key, sums in block.losses.items()], columns=["fit", "tree", "n_fit", "fit_loss", "n_other", "other_loss"])

    tree_schema = "fit int, tree int, data binary"
    summed = table(losses, "fit int, tree int, n_fit double, fit_loss double, n_other double, other_loss double").groupBy("fit", "tree").agg(
        F.try_divide(F.sum("fit_loss"), F.sum("n_fit")).alias("fit_loss"), F.try_divide(F.sum("other_loss"), F.sum("n_other")).alias("other_loss")
    )
    return Grown(
        fits, cuts, spark.createDataFrame(grown, tree_schema) if grown else table(trees, tree_schema),
        table(scores, "fit int, row_id long, y int, score double, learned boolean"), summed,
    )

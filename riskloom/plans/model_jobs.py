"""Training, cross-validation, tuning and model scoring jobs.

``train_risk_model`` fits the preprocessing on the training split only,
trains class-weighted boosted trees, evaluates the hold-out and writes the
bundle; the scoring jobs load that bundle (training it first when absent).
"""

from __future__ import annotations

import hashlib
import json
import random
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators import evaluation as EV
from riskloom.operators import features as FT
from riskloom.operators import requests as RQ
from riskloom.operators import scoring as SC
from riskloom.operators import training as TR
from riskloom.operators.boosting import Fit, grow_together
from riskloom.operators.explanation import contributions
from riskloom.plans.layers import COHORT_TABLES, REQUEST_TABLES, Layers
from riskloom.plans.request_jobs import RequestLayers, _lifestyle, with_thresholds
from riskloom.session import checkpoint_root, finished_runs, input_key, materialize, model_workspace, path_exists, publish

KEEP = ("row_id", spec.LABEL_COLUMN)
METRICS_SCHEMA = (
    "accuracy double, precision double, recall double, f1 double, roc_auc double, "
    "optimal_threshold double, n_train bigint, n_test bigint"
)


def _params_key(params: dict) -> str:
    return hashlib.sha1(json.dumps(params, sort_keys=True).encode()).hexdigest()[:10]


def fold_view(rows: DataFrame, fitted: Column | None = None) -> tuple[FT.PreprocessingState, tuple[list[Column], Column]]:
    """Preprocessing fitted on the rows where ``fitted`` holds (all when omitted), and how a fit on them sees the rows."""
    chosen = rows if fitted is None else rows.where(fitted)
    state = FT.fit_preprocessing(chosen)
    counts = chosen.agg(
        F.count_if(F.col(spec.LABEL_COLUMN) == 0).alias("neg"), F.count_if(F.col(spec.LABEL_COLUMN) == 1).alias("pos")
    ).first()
    weight = TR.row_weight(TR.class_weight(int(counts["neg"]), int(counts["pos"])))
    return state, (TR.input_columns(state), weight if fitted is None else F.when(fitted, weight).otherwise(0.0))


def fit_settings(params: dict, view: int = 0) -> Fit:
    return Fit(view, tuple(sorted(params.items())))


def growing_folder(spark: SparkSession) -> str:
    """A new folder for what a fit writes on its way."""
    return f"{checkpoint_root(spark).rstrip('/')}/boosting-{uuid.uuid4().hex}"


def fit_model(train_rows: DataFrame, params: dict) -> tuple:
    """Fit preprocessing and weighted boosted trees on ``train_rows``; returns (model, state)."""
    state, view = fold_view(train_rows)
    folder = growing_folder(train_rows.sparkSession)
    return grow_together(train_rows, [view], [fit_settings(params)], folder).save(0, f"{folder}/model"), state


def evaluate_holdout(scored: DataFrame) -> dict:
    """Hold-out figures of a (y, s) frame: metrics at 0.5, ROC AUC and the Youden threshold."""
    counts = EV.confusion_counts(scored, spec.PREDICTION_CUT)
    metrics = EV.binary_metrics(counts).first().asDict()
    auc = EV.roc_auc(scored).first()["roc_auc"]
    best = EV.youden_threshold(scored).first()["threshold"]
    if best is None or best != best or best in (float("inf"), float("-inf")):
        best = spec.PREDICTION_CUT
    return {**metrics, "roc_auc": auc, "optimal_threshold": float(best)}


class ModelRun:
    """Train, evaluate and save the bundle of one parameter set.

    The newest saved run is used as it is, whatever has arrived since, until
    ``train`` is called: that trains anew when the cohort's tables have changed.

    Everything a run writes (bundle, metrics, per-class report) goes to a
    staging folder that is renamed into place at the end, so a concurrent or
    interrupted run never leaves a half-written bundle for readers.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, params: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.layers = Layers(spark, tables_dir)
        self.params = dict(params or spec.DEFAULT_MODEL_PARAMS)
        self.base = model_workspace(spark, tables_dir, _params_key(self.params))
        saved = [path for path in finished_runs(spark, self.base) if path_exists(spark, f"{path}/metrics/_SUCCESS")]
        self.run_path = saved[-1] if saved else self._path_of_present_cohort()

    def _path_of_present_cohort(self) -> str:
        return f"{self.base}/run-{input_key(self.spark, self.tables_dir, COHORT_TABLES)}"

    def train(self) -> "ModelRun":
        """The run on the present cohort, trained unless it was already."""
        self.run_path = self._path_of_present_cohort()
        return self.ensure()

    def result_path(self, name: str, inputs: tuple[str, ...]) -> str:
        """Where this run's results on the present state of some input tables are written."""
        return f"{self.ensure().run_path}/{name}-{input_key(self.spark, self.tables_dir, inputs)}"

    @property
    def bundle_path(self) -> str:
        return f"{self.run_path}/bundle"

    def _train_and_save(self, target: str) -> None:
        data = self.layers.labelled_with_split()
        train_rows = data.where(F.col("split") == "train")
        test_rows = data.where(F.col("split") == "test")
        model, state = fit_model(train_rows, self.params)
        scored = TR.score(model, state, test_rows, KEEP).select(
            F.col(spec.LABEL_COLUMN).alias("y"), F.col("proba").alias("s")
        )
        scored.write.parquet(f"{target}/holdout_scores")
        scored = self.spark.read.parquet(f"{target}/holdout_scores")
        figures = evaluate_holdout(scored)
        n_train, n_test = train_rows.count(), test_rows.count()
        row = (figures["accuracy"], figures["precision"], figures["recall"], figures["f1"], figures["roc_auc"],
               figures["optimal_threshold"], n_train, n_test)
        TR.Bundle(model, state, figures["optimal_threshold"], spec.FEATURES, self.params).save(
            self.spark, f"{target}/bundle"
        )
        self.spark.createDataFrame([row], METRICS_SCHEMA).coalesce(1).write.parquet(f"{target}/metrics")
        report = EV.classification_report(EV.confusion_counts(scored, spec.PREDICTION_CUT))
        report.coalesce(1).write.parquet(f"{target}/classification_report")

    def ensure(self) -> "ModelRun":
        if not path_exists(self.spark, f"{self.run_path}/metrics/_SUCCESS"):
            staging = f"{self.base}/staging-{uuid.uuid4().hex[:8]}"
            self._train_and_save(staging)
            publish(self.spark, staging, self.run_path)
        return self

    def metrics(self) -> DataFrame:
        return self.ensure().spark.read.parquet(f"{self.run_path}/metrics")

    def bundle(self) -> TR.Bundle:
        self.ensure()
        return TR.Bundle.load(self.spark, self.bundle_path)


def train_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default model on the training split and return its hold-out figures."""
    return ModelRun(spark, tables_dir).train().metrics()


def score_cohort_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability and hard prediction at 0.5 for every labelled row, from the saved bundle."""
    run = ModelRun(spark, tables_dir)
    bundle = run.bundle()
    layers = Layers(spark, tables_dir)

    def build() -> DataFrame:
        scored = TR.score(bundle.model, bundle.state, layers.labelled, KEEP)
        return scored.select(
            "row_id", F.col(spec.LABEL_COLUMN).cast("int"), "proba",
            (F.col("proba") >= spec.PREDICTION_CUT).cast("int").alias("pred"),
        )

    return materialize(spark, run.result_path("cohort_predictions", COHORT_TABLES), build)


def scored_requests(spark: SparkSession, tables_dir: str, bundle: TR.Bundle | None = None) -> DataFrame:
    """Every distinct request scored by the bundle, or its quarantine reason as ``error``."""
    bundle = bundle or ModelRun(spark, tables_dir).bundle()
    req = RequestLayers(spark, tables_dir)
    return assess(req.decoded, bundle)


def assess(dec: DataFrame, bundle: TR.Bundle) -> DataFrame:
    """Assessment of decoded requests: probability, band, percent, cuts, advice codes, or an error.

    One projection over all requests: a quarantined request passes through
    the model on filled values and then has every output set to NULL, advice
    included, so bodies are decoded once and nothing is unioned or joined.
    """
    cleaned = RQ.cleaned_features(dec, keep=("request_id", "site_id", "kind", "threshold_high", "threshold_medium"))
    cleaned = cleaned.select(*[F.col(c).alias(f"raw_{c}") if c in spec.FEATURES else F.col(c) for c in cleaned.columns])
    scored = TR.score(bundle.model, bundle.state, cleaned, keep=list(cleaned.columns), source_prefix="raw_")
    scored = with_thresholds(scored, bundle.threshold)
    error = F.when(F.col("kind").isin(*RQ.BAD_REASONS), F.col("kind"))
    ok = error.isNull()
    band = SC.risk_band(F.col("proba"), F.col("threshold_high"), F.col("threshold_medium"))
    return scored.select(
        "request_id", "site_id",
        F.when(ok, F.col("proba")).alias("proba"),
        F.when(ok, SC.band_prediction(band)).alias("pred"),
        F.when(ok, SC.percent(F.col("proba"), 2)).alias("risk_percent"),
        F.when(ok, band).alias("risk_category"),
        "threshold_high", "threshold_medium",
        F.when(ok, _lifestyle("raw_")).alias("lifestyle"),
        F.when(ok, SC.medical_codes(F.col("proba"), F.col("raw_nrelbc"))).alias("medical"),
        error.alias("error"),
    )


def score_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessments of every distinct request from the saved model, written keyed by request_id.

    Requests that cannot be scored are written to the quarantine table with their reason.
    """
    run = ModelRun(spark, tables_dir)
    bundle = run.bundle()
    Layers(spark, tables_dir).quarantined_requests  # written here, once
    path = run.result_path("request_assessments", REQUEST_TABLES)
    return materialize(spark, path, lambda: scored_requests(spark, tables_dir, bundle))


def explain_request_scores(spark: SparkSession, tables_dir: str, params: dict | None = None) -> DataFrame:
    """How much each feature raised or lowered the log-odds of every request that has a score.

    ``base`` and the contributions add up to ``log_odds``. Written keyed by request_id.
    """
    run = ModelRun(spark, tables_dir, params)
    bundle = run.bundle()

    def build() -> DataFrame:
        answered = RQ.accepted(RequestLayers(spark, tables_dir).decoded)
        cleaned = RQ.cleaned_features(answered).select("request_id", *[F.col(f).alias(f"raw_{f}") for f in spec.FEATURES])
        scored = TR.score(bundle.model, bundle.state, cleaned, keep=cleaned.columns, source_prefix="raw_")
        rows = scored.select("request_id", F.log(F.col("proba") / (1 - F.col("proba"))).alias("log_odds"),
                             F.array(*TR.input_columns(bundle.state, "raw_")).alias("inputs"))
        saved = spark.read.parquet(f"{run.bundle_path}/model/data").groupBy("treeID").agg(F.collect_list("nodeData").alias("nodes"))
        weights = spark.read.parquet(f"{run.bundle_path}/model/treesMetadata").select(F.col("_1").alias("treeID"), F.col("_3").alias("weight"))
        feature_of = [spec.FEATURES.index(f) for f in TR.INPUT_FEATURES]
        return contributions(rows, saved.join(weights, "treeID"), feature_of, spec.FEATURES, keep=("request_id", "log_odds"))

    return materialize(spark, run.result_path("request_explanations", REQUEST_TABLES), build)


def site_risk_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending site, the share of each risk band (NULL for requests with an error)."""
    from pyspark.sql import Window

    rows = score_requests_batch(spark, tables_dir)
    counts = rows.groupBy("site_id", "risk_category").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "site_id", "risk_category", F.col("n").cast("bigint"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("site_id"))).alias("share"),
    )


def model_bundle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the bundle to a new folder, load it back, and compare both models' scores on every labelled row."""
    run = ModelRun(spark, tables_dir)
    bundle = run.bundle()
    copy_path = f"{run.run_path}/roundtrip"
    bundle.save(spark, copy_path)
    loaded = TR.Bundle.load(spark, copy_path)
    labelled = Layers(spark, tables_dir).labelled
    first = TR.score(bundle.model, bundle.state, labelled, ["row_id"]).withColumnRenamed("proba", "p1")
    second = TR.score(loaded.model, loaded.state, labelled, ["row_id"]).withColumnRenamed("proba", "p2")
    compared = first.join(second, "row_id")
    return compared.agg(
        F.lit(copy_path).alias("bundle_path"),
        F.lit(len(loaded.features)).alias("n_features"),
        F.lit(loaded.threshold).alias("threshold"),
        F.lit(loaded.model.getNumTrees).alias("n_trees"),
        F.count(F.lit(1)).cast("bigint").alias("rows_scored"),
        F.max(F.abs(F.col("p1") - F.col("p2"))).alias("max_abs_difference"),
    )


def export_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of every tree of the saved model: split, gain, impurity, prediction and row count."""
    run = ModelRun(spark, tables_dir).ensure()
    nodes = spark.read.parquet(f"{run.bundle_path}/model/data")
    weights = spark.read.parquet(f"{run.bundle_path}/model/treesMetadata").select(
        F.col("_1").alias("treeID"), F.col("_3").alias("tree_weight")
    )
    # One weight per tree: bounded by the model's tree count, so it is broadcast.
    return nodes.join(F.broadcast(weights), "treeID", "left").select(
        F.col("treeID").cast("int").alias("tree_id"),
        "tree_weight",
        F.col("nodeData.id").alias("node_id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurity").alias("impurity"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.rawCount").alias("raw_count"),
        F.col("nodeData.leftChild").alias("left_child"),
        F.col("nodeData.rightChild").alias("right_child"),
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        F.when(F.col("nodeData.split.featureIndex") >= 0,
               F.element_at(F.array(*[F.lit(c) for c in TR.VECTOR_INPUTS]),
                            F.col("nodeData.split.featureIndex") + 1)).alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("left_categories_or_threshold"),
    )


def search_folds(train: DataFrame, candidates: list[dict]) -> DataFrame:
    """(candidate, fold, n_fit, n_valid, average_precision) of every setting on every fold.

    Preprocessing is fitted on the other folds only. All candidates and folds
    grow together, and each fold's held-out rows are scored on the way.
    """
    views = [fold_view(train, F.col("fold") != k)[1] for k in range(spec.N_FOLDS)]
    fits = [fit_settings(params, k) for params in candidates for k in range(spec.N_FOLDS)]
    scores = grow_together(train, views, fits, growing_folder(train.sparkSession)).scores
    counts = scores.groupBy("fit").agg(F.count_if("learned").alias("n_fit"), F.count_if(~F.col("learned")).alias("n_valid"))
    probability = 1 / (1 + F.exp(-2 * F.col("score")))
    held_out = scores.where(~F.col("learned")).select("fit", "y", probability.alias("s"))
    return counts.join(EV.average_precision_by(held_out, "fit"), "fit", "left").select(
        F.floor(F.col("fit") / spec.N_FOLDS).cast("int").alias("candidate"), (F.col("fit") % spec.N_FOLDS).alias("fold"),
        "n_fit", "n_valid", "average_precision",
    )


def cross_validate_fixed_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold stratified cross-validation of the default settings, average precision per fold."""
    layers = Layers(spark, tables_dir)
    path = layers.path(f"cross_validation-{_params_key(spec.DEFAULT_MODEL_PARAMS)}")
    train = layers.labelled_with_split().where(F.col("split") == "train")
    return materialize(spark, path, lambda: search_folds(train, [spec.DEFAULT_MODEL_PARAMS]).drop("candidate"))


def draw_candidates(n: int = spec.TUNING_CANDIDATES, seed: int = spec.SEED) -> list[dict]:
    """``n`` distinct settings drawn with a seeded generator from the tuning grid."""
    keys = list(spec.TUNING_GRID)
    sizes = [len(spec.TUNING_GRID[k]) for k in keys]
    total = 1
    for s in sizes:
        total *= s
    rng = random.Random(seed)
    picks = rng.sample(range(total), min(n, total))
    out = []
    for code in picks:
        params = {}
        for k, size in zip(keys, sizes):
            params[k] = spec.TUNING_GRID[k][code % size]
            code //= size
        out.append(params)
    return out


TUNING_SCHEMA = (
    "candidate int, n_estimators int, max_depth int, learning_rate double, subsample double, colsample double, "
    "min_child_weight double, gamma double, mean_average_precision double, rank int"
)


def _search(spark: SparkSession, tables_dir: str, candidates: list[dict]) -> DataFrame:
    train = Layers(spark, tables_dir).labelled_with_split().where(F.col("split") == "train")
    precision = F.avg(F.coalesce("average_precision", F.lit(0.0)))
    found = search_folds(train, candidates).groupBy("candidate").agg(precision.alias("mean")).collect()  # a row for each candidate
    means = {row["candidate"]: row["mean"] for row in found}
    order = sorted(means, key=lambda c: (-means[c], c))
    rows = [
        (c, int(p["n_estimators"]), int(p["max_depth"]), float(p["learning_rate"]), float(p["subsample"]),
         float(p["colsample"]), float(p["min_child_weight"]), float(p["gamma"]), means[c], order.index(c) + 1)
        for c, p in enumerate(candidates)
    ]
    ModelRun(spark, tables_dir, candidates[order[0]]).train()
    return spark.createDataFrame(rows, TUNING_SCHEMA)


def tune_risk_model(spark: SparkSession, tables_dir: str, candidates: list[dict] | None = None) -> DataFrame:
    """Randomised search of 20 grid settings by 3-fold stratified CV on average precision; best refitted.

    ``candidates`` replaces the settings drawn from the grid. All of them grow
    together on all folds. The best settings are refitted on all training rows
    and saved as a bundle.
    """
    candidates = candidates or draw_candidates()
    key = hashlib.sha1(json.dumps(candidates, sort_keys=True).encode()).hexdigest()[:10]
    path = Layers(spark, tables_dir).path(f"tuning-{key}")
    return materialize(spark, path, lambda: _search(spark, tables_dir, candidates))


def model_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained model's per-class report on the hold-out at the cut 0.5, as written by training."""
    run = ModelRun(spark, tables_dir).ensure()
    return spark.read.parquet(f"{run.run_path}/classification_report")


def model_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the trained model's hold-out probabilities at every cut 0, 0.01, ..., 1."""
    predictions = score_cohort_batch(spark, tables_dir)
    test = Layers(spark, tables_dir).split.where(F.col("split") == "test").select("row_id")
    holdout = predictions.join(test, "row_id").select(F.col(spec.LABEL_COLUMN).alias("y"), F.col("proba").alias("s"))
    return EV.threshold_sweep(holdout)


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed diagnosis rate per tenth of the trained model's hold-out probability."""
    predictions = score_cohort_batch(spark, tables_dir)
    test = Layers(spark, tables_dir).split.where(F.col("split") == "test").select("row_id")
    holdout = predictions.join(test, "row_id").select(
        F.col(spec.LABEL_COLUMN).alias("y"), F.col("proba").alias("s"), (F.col("proba") * 100.0).alias("points")
    )
    return EV.score_deciles(holdout)


def site_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: its hold-out rows, their positive share and the trained model's ROC AUC on them.

    A hold-out cohort row counts for every site whose files hold a row with
    its values (equal rows from different sites were merged by harmonising).
    Sites with rows of one class only get a NULL AUC.
    """
    from riskloom.operators import harmonise as H

    layers = Layers(spark, tables_dir)
    predictions = score_cohort_batch(spark, tables_dir)
    holdout = (
        layers.labelled.join(layers.split.where(F.col("split") == "test").select("row_id"), "row_id")
        .join(predictions.select("row_id", "proba"), "row_id")
    )
    site_rows = (
        layers.cleaned.where(H.any_feature() & F.col(spec.LABEL_COLUMN).isin(0, 1))
        .select("site_id", *spec.COHORT_COLUMNS)
        .dropDuplicates()
    )
    same = [site_rows[c].eqNullSafe(holdout[c]) for c in spec.COHORT_COLUMNS]
    linked = site_rows.join(holdout, same).select(
        site_rows["site_id"], holdout[spec.LABEL_COLUMN].alias("y"), F.col("proba").alias("s")
    )
    fit = EV.roc_auc_by(linked, "site_id")
    return fit.select(
        "site_id",
        (F.col("positives") + F.col("negatives")).alias("holdout_rows"),
        (F.col("positives") / (F.col("positives") + F.col("negatives"))).alias("positive_share"),
        "roc_auc",
    )

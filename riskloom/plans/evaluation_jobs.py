"""Evaluation jobs on the labelled cohort, scored by the transparent stand-in score.

The stand-in score (see ``functions.cleaning.stand_in_score``) lets every
evaluation operator be checked exactly without a trained model; the same
operators evaluate the model's probabilities in the training job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.functions.cleaning import stand_in_points
from riskloom.operators import evaluation as EV
from riskloom.operators import scoring as SC
from riskloom.plans.layers import Layers


def scored_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_id, y, points, s): label and stand-in score of every labelled row."""
    labelled = Layers(spark, tables_dir).labelled
    points = stand_in_points()
    return labelled.select(
        "row_id", F.col(spec.LABEL_COLUMN).alias("y"), points.alias("points"), (points / 100.0).alias("s")
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by actual label and prediction at the cut 0.5, zero cells included."""
    return EV.confusion_matrix(EV.confusion_counts(scored_cohort(spark, tables_dir), spec.PREDICTION_CUT))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 at the cut 0.5."""
    return EV.binary_metrics(EV.confusion_counts(scored_cohort(spark, tables_dir), spec.PREDICTION_CUT))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return EV.classification_report(EV.confusion_counts(scored_cohort(spark, tables_dir), spec.PREDICTION_CUT))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points at every distinct score, collinear points thinned."""
    return EV.roc_curve(scored_cohort(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve, ties counted half."""
    return EV.roc_auc(scored_cohort(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision without interpolation."""
    return EV.average_precision(scored_cohort(spark, tables_dir))


def youden_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold that maximises Youden's J on the ROC points."""
    return EV.youden_threshold(scored_cohort(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean logistic loss of the score as a probability."""
    return EV.log_loss(scored_cohort(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts at every cut 0, 0.01, ..., 1."""
    return EV.threshold_sweep(scored_cohort(spark, tables_dir))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC from at most 1,000 score bins, and the bins used."""
    return EV.binned_roc_auc(scored_cohort(spark, tables_dir))


def band_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed diagnosis rate per tenth of the score."""
    return EV.score_deciles(scored_cohort(spark, tables_dir))


def risk_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and observed rate per risk band after merging the sites' files."""
    scored = scored_cohort(spark, tables_dir)
    band = SC.risk_band(F.col("s"), F.lit(spec.DEFAULT_THRESHOLD_HIGH), F.lit(spec.DEFAULT_THRESHOLD_MEDIUM))
    return (
        scored.groupBy(band.alias("risk_category"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y") == 1).alias("positives"))
        .select("risk_category", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
                (F.col("positives") / F.col("rows")).alias("observed_rate"))
    )

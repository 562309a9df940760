"""Evaluating a score against a 0/1 label: confusion counts, ratios, ROC and precision curves.

Every operator takes a DataFrame with a label column ``y`` (0/1) and a score
column ``s``, so the same code checks a trained model's probabilities or any
stand-in score. Curves are computed over the distinct scores (one row per
score value), ranked with ``ordering.sequence``; raw rows are only ever
aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import sequence

POS_INF = float("inf")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, cut: float = 0.5) -> DataFrame:
    """One row: tp, fp, tn, fn and n for ``s >= cut`` against ``y``."""
    pred = F.col("s") >= F.lit(cut)
    return df.agg(
        F.count_if((F.col("y") == 1) & pred).alias("tp"),
        F.count_if((F.col("y") == 0) & pred).alias("fp"),
        F.count_if((F.col("y") == 0) & ~pred).alias("tn"),
        F.count_if((F.col("y") == 1) & ~pred).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """(actual, predicted, n): the four cells of the confusion counts, zeros included."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return counts.select(F.inline(cells)).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint")
    )


def binary_metrics(counts: DataFrame) -> DataFrame:
    """One row: accuracy, and precision, recall and F1 of class 1 (0 when undefined)."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return counts.select(
        ratio(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and support-weighted averages."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = ratio(tp + tn, n)

    def weighted(a: Column, b: Column) -> Column:
        return ratio(a * s0 + b * s1, n)

    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted(p0, p1).alias("precision"),
                 weighted(r0, r1).alias("recall"), weighted(f1_0, f1_1).alias("f1"), n.alias("support")),
    )
    return counts.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("bigint")
    )


def class_totals(df: DataFrame) -> tuple[int, int]:
    """(positives, negatives) of the label."""
    row = df.agg(F.count_if(F.col("y") == 1).alias("p"), F.count_if(F.col("y") == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def score_steps(df: DataFrame) -> DataFrame:
    """One row per distinct score, descending: its positives and negatives, running tp and fp, and seq."""
    groups = df.groupBy("s").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    return sequence(groups, key="s", descending=True, running={"tp": "pos", "fp": "neg"})


def roc_points(df: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """(point, threshold, tp, fp): from (+inf, 0, 0) through each distinct score, descending.

    A point other than the first and last is dropped when the steps of fp and
    tp into it equal those out of it (it lies on a straight segment).
    """
    steps = score_steps(df)
    if drop_intermediate:
        after = steps.select((F.col("seq") - 1).alias("seq"), F.col("pos").alias("next_pos"),
                             F.col("neg").alias("next_neg"))
        joined = steps.join(after, "seq", "left")
        same = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
        steps = joined.where(F.col("next_pos").isNull() | ~same)
    kept = sequence(steps.select("s", "tp", "fp"), key="s", descending=True, out="point")
    first = df.sparkSession.createDataFrame([(0, POS_INF, 0, 0)], "point long, s double, tp long, fp long")
    return first.unionByName(kept.select((F.col("point") + 1).alias("point"), "s", "tp", "fp")).select(
        F.col("point").cast("int"), F.col("s").alias("threshold"), "tp", "fp"
    )


def _rate(count: str, total: int) -> Column:
    return (F.col(count) / F.lit(float(total))) if total else F.lit(None).cast("double")


def roc_curve(df: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """(point, threshold, fpr, tpr) of the ROC curve; rates are NULL when a class is absent."""
    p, n = class_totals(df)
    return roc_points(df, drop_intermediate).select(
        "point", "threshold", _rate("fp", n).alias("fpr"), _rate("tp", p).alias("tpr")
    )


def youden_threshold(df: DataFrame) -> DataFrame:
    """One row: the ROC point with the largest tpr - fpr; on a tie the earliest (highest threshold).

    Points are compared exactly on tp·N - fp·P rather than on rounded rates.
    """
    p, n = class_totals(df)
    points = roc_points(df)
    key = (F.col("tp").cast("decimal(38,0)") * F.lit(n) - F.col("fp").cast("decimal(38,0)") * F.lit(p))
    best = points.agg(F.max_by(F.struct("threshold", "tp", "fp"), F.struct(key, -F.col("point"))).alias("b"))
    fpr = (F.col("b.fp") / F.lit(float(n))) if n else F.lit(None).cast("double")
    tpr = (F.col("b.tp") / F.lit(float(p))) if p else F.lit(None).cast("double")
    return best.select(F.col("b.threshold").alias("threshold"), (tpr - fpr).alias("j"), fpr.alias("fpr"),
                       tpr.alias("tpr"))


def roc_auc(df: DataFrame) -> DataFrame:
    """One row: trapezoid area under the full ROC curve (ties count half); NULL if a class is absent."""
    p, n = class_totals(df)
    steps = score_steps(df)
    area = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0))
    value = area / F.lit(float(p) * float(n)) if p and n else F.lit(None).cast("double")
    return steps.agg(value.cast("double").alias("roc_auc"))


def average_precision(df: DataFrame) -> DataFrame:
    """One row: sum over thresholds of the recall step times precision, with no interpolation."""
    p, _ = class_totals(df)
    steps = score_steps(df)
    value = F.sum((F.col("pos") / F.lit(float(p))) * (F.col("tp") / (F.col("tp") + F.col("fp")))) if p else None
    return steps.agg((value if value is not None else F.lit(None)).cast("double").alias("average_precision"))


def log_loss(df: DataFrame, eps: float = 1e-15) -> DataFrame:
    """One row: mean logistic loss of ``s`` as a probability, clipped to [eps, 1 - eps], and n."""
    p = F.least(F.greatest(F.col("s"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))
    return df.agg(F.avg(loss).alias("log_loss"), F.count(F.lit(1)).cast("bigint").alias("n"))


def threshold_sweep(df: DataFrame, steps: int = 100) -> DataFrame:
    """(threshold, tp, fp, tn, fn) at every cut k / steps for k = 0..steps.

    Each row is counted once, at the index of the largest cut not above its
    score (-1 below the first cut); running sums over that small histogram
    give the counts at every cut.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    s = F.col("s")
    guess = F.floor(s * steps).cast("int")
    up = F.when((guess + 1) / F.lit(float(steps)) <= s, guess + 1).otherwise(guess)
    idx = F.when(up / F.lit(float(steps)) > s, up - 1).otherwise(up)
    idx = F.least(F.greatest(idx, F.lit(-1)), F.lit(steps))
    hist = df.select(idx.alias("k"), "y").groupBy("k").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    grid = spark.range(-1, steps + 1).select(F.col("id").cast("int").alias("k"))
    above = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    swept = (
        grid.join(hist, "k", "left")
        .select("k", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg"))
        .select(
            "k",
            F.sum("pos").over(above).alias("tp"),
            F.sum("neg").over(above).alias("fp"),
            F.sum("pos").over(whole).alias("P"),
            F.sum("neg").over(whole).alias("N"),
        )
        .where(F.col("k") >= 0)
    )
    return swept.select(
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        F.col("tp").cast("bigint"),
        F.col("fp").cast("bigint"),
        (F.col("N") - F.col("fp")).cast("bigint").alias("tn"),
        (F.col("P") - F.col("tp")).cast("bigint").alias("fn"),
    )


def binned_roc_auc(df: DataFrame, bins: int = 1000) -> DataFrame:
    """One row: ROC AUC after grouping scores into at most ``bins`` equal-width bins, and the bins used."""
    p, n = class_totals(df)
    rng = df.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    spark = df.sparkSession
    if not p or not n or lo is None:
        return spark.createDataFrame([(None, 0)], "roc_auc_approx double, n_bins int")
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col("s") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("double")
    binned = df.select(b.alias("s"), "y")
    steps = score_steps(binned)
    area = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)) / F.lit(float(p) * float(n))
    return steps.agg(area.alias("roc_auc_approx"), F.count(F.lit(1)).cast("int").alias("n_bins"))


def score_deciles(df: DataFrame) -> DataFrame:
    """(bucket, rows, positives, mean_score, observed_rate) per tenth of ``points`` (0..100)."""
    bucket = F.least(F.lit(9), F.floor(F.col("points") / 10)).cast("int")
    return (
        df.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y") == 1).alias("positives"),
             F.avg("s").alias("mean_score"))
        .select("bucket", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"), "mean_score",
                (F.col("positives") / F.col("rows")).alias("observed_rate"))
    )


def roc_auc_by(df: DataFrame, group: str) -> DataFrame:
    """(group, positives, negatives, roc_auc) per group: trapezoid ROC AUC within each group, ties half.

    Distinct scores are ranked within each group by the bucketed sequence, so
    no group is collected into one task beyond its distinct scores.
    """
    groups = df.groupBy(group, "s").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    steps = sequence(groups, key="s", partition_by=[group], descending=True, running={"tp": "pos", "fp": "neg"})
    per_group = steps.groupBy(group).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)).alias("_area"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives") * F.col("negatives")))
    return per_group.select(group, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                            auc.cast("double").alias("roc_auc"))


def average_precision_by(df: DataFrame, group: str) -> DataFrame:
    """(group, average_precision) per group, as ``average_precision``; NULL without a positive row."""
    groups = df.groupBy(group, "s").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    steps = sequence(groups, key="s", partition_by=[group], descending=True, running={"tp": "pos", "fp": "neg"})
    gained = F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp")))
    return steps.groupBy(group).agg(F.try_divide(gained, F.max("tp")).alias("average_precision"))

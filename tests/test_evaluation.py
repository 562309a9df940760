"""Evaluation operators against worked examples and brute-force computations."""

from __future__ import annotations

import math
import random

import pytest

from riskloom.operators import evaluation as EV


@pytest.fixture()
def four_rows(spark):
    return spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")


def test_roc_curve_example(four_rows):
    pts = [(r["fpr"], r["tpr"]) for r in EV.roc_curve(four_rows).orderBy("point").collect()]
    assert pts == [(0.0, 0.0), (0.0, 0.5), (0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_auc_ap_youden_example(four_rows):
    assert EV.roc_auc(four_rows).first()[0] == pytest.approx(0.75)
    assert EV.average_precision(four_rows).first()[0] == pytest.approx(0.833333, abs=1e-6)
    best = EV.youden_threshold(four_rows).first()
    assert best["threshold"] == 0.8 and best["j"] == pytest.approx(0.5)


def rows_from_matrix(tn, fp, fn, tp):
    return [(0, 0.0)] * tn + [(0, 1.0)] * fp + [(1, 0.0)] * fn + [(1, 1.0)] * tp


def test_report_reproduces_published_figures(spark):
    df = spark.createDataFrame(rows_from_matrix(90, 17, 7, 223), "y int, s double")
    counts = EV.confusion_counts(df)
    m = EV.binary_metrics(counts).first()
    assert (round(m["accuracy"], 4), round(m["precision"], 4), round(m["recall"], 4), round(m["f1"], 4)) == (
        0.9288, 0.9292, 0.9696, 0.9489)
    rep = {r["label"]: r for r in EV.classification_report(counts).collect()}
    assert [round(rep["0"][k], 2) for k in ("precision", "recall", "f1")] == [0.93, 0.84, 0.88]
    assert [round(rep["macro avg"][k], 2) for k in ("precision", "recall", "f1")] == [0.93, 0.91, 0.92]
    assert [round(rep["weighted avg"][k], 2) for k in ("precision", "recall", "f1")] == [0.93, 0.93, 0.93]
    assert rep["accuracy"]["precision"] is None and rep["1"]["support"] == 230
    cells = {(r["actual"], r["predicted"]): r["n"] for r in EV.confusion_matrix(counts).collect()}
    assert cells == {(0, 0): 90, (0, 1): 17, (1, 0): 7, (1, 1): 223}


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_auc_ap_sweep_logloss_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(1 if rng.random() < 0.35 else 0, rng.randint(0, 40) / 40) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, s double").repartition(4)
    assert EV.roc_auc(df).first()[0] == pytest.approx(brute_auc(rows))
    approx = EV.binned_roc_auc(df).first()
    assert abs(approx["roc_auc_approx"] - brute_auc(rows)) <= 0.005 and approx["n_bins"] <= 1000
    # average precision from its definition
    p_total = sum(y for y, _ in rows)
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y == 0)
        recall = tp / p_total
        ap += (recall - prev_recall) * (tp / (tp + fp))
        prev_recall = recall
    assert EV.average_precision(df).first()[0] == pytest.approx(ap)
    sweep = {round(r["threshold"], 2): r for r in EV.threshold_sweep(df).collect()}
    assert len(sweep) == 101
    for k in (0, 13, 50, 100):
        t = k / 100.0
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y == 0)
        assert (sweep[round(t, 2)]["tp"], sweep[round(t, 2)]["fp"]) == (tp, fp)
        assert sweep[round(t, 2)]["tn"] + sweep[round(t, 2)]["fn"] + tp + fp == len(rows)
    eps = 1e-15
    expected = sum(-(y * math.log(min(max(s, eps), 1 - eps)) + (1 - y) * math.log(1 - min(max(s, eps), 1 - eps)))
                   for y, s in rows) / len(rows)
    assert EV.log_loss(df).first()["log_loss"] == pytest.approx(expected)


def test_single_class_gives_null_rates(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.3)], "y int, s double")
    assert EV.roc_auc(df).first()[0] is None
    assert EV.average_precision(df).first()[0] is None
    assert all(r["tpr"] is None for r in EV.roc_curve(df).collect())


def test_deciles_cover_all_rows(spark):
    df = spark.createDataFrame([(1, 100.0, 1.0), (0, 95.0, 0.95), (0, 3.0, 0.03)], "y int, points double, s double")
    got = {r["bucket"]: (r["rows"], r["positives"]) for r in EV.score_deciles(df).collect()}
    assert got == {9: (2, 1), 0: (1, 0)}


def test_grouped_auc_matches_per_group_brute_force(spark):
    rng = random.Random(5)
    rows = [(g, 1 if rng.random() < 0.4 else 0, rng.randint(0, 10) / 10) for g in (1, 2, 3) for _ in range(120)]
    rows += [(4, 0, 0.5), (4, 0, 0.7)]
    df = spark.createDataFrame(rows, "g int, y int, s double")
    got = {r["g"]: r["roc_auc"] for r in EV.roc_auc_by(df, "g").collect()}
    for g in (1, 2, 3):
        assert got[g] == pytest.approx(brute_auc([(y, s) for gg, y, s in rows if gg == g]))
    assert got[4] is None

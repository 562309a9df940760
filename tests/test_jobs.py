"""End-to-end jobs on the smallest tables and on the odd copy: laws that must hold on any input."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators import training as TR
from riskloom.plans import cohort_jobs, evaluation_jobs, intake_jobs, model_jobs
from riskloom.plans.layers import Layers

SMALL_MODEL = dict(spec.DEFAULT_MODEL_PARAMS, n_estimators=5)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root, workspace_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_cohort_laws(spark, tables):
    files = intake_jobs.ingest_intake_files(spark, tables)
    ok_rows = files.where(F.col("status") == "ok").agg(F.sum("n_rows")).first()[0] or 0
    report = intake_jobs.dedup_report(spark, tables).first()
    assert report["rows_read"] == ok_rows
    cohort = cohort_jobs.harmonise_cohort(spark, tables)
    rows = cohort.collect()
    assert len(rows) == report["rows_kept"] == len(set(rows))
    assert all(any(r[c] is not None for c in spec.FEATURES) for r in rows)
    labelled = cohort_jobs.build_labelled_cohort(spark, tables).collect()
    assert len(labelled) == sum(1 for r in rows if r["cancer"] is not None)
    assert len({r["row_id"] for r in labelled}) == len(labelled)
    split = cohort_jobs.stratified_split(spark, tables).collect()
    assert sum(1 for r in split if r["split"] == "test") == math.ceil(0.2 * len(labelled))
    counts = evaluation_jobs.confusion_matrix(spark, tables).agg(F.sum("n")).first()[0]
    assert counts == len(labelled)
    profile = cohort_jobs.profile_cohort(spark, tables).collect()
    assert all(p["non_null"] + p["missing"] == len(rows) for p in profile)


def test_site_reports_are_consistent(spark, tables):
    quality = {r["site_id"]: r for r in intake_jobs.site_quality_report(spark, tables).collect()}
    sites = Layers(spark, tables).sites.count()
    assert len(quality) == sites
    report = intake_jobs.dedup_report(spark, tables).first()
    assert sum(r["rows_read"] for r in quality.values()) == report["rows_read"]
    empty = intake_jobs.drop_empty_columns(spark, tables).collect()
    assert all(r["empty"] == (r["non_null"] == 0) for r in empty)


def test_model_bundle_scores_and_round_trips(spark, tables):
    run = model_jobs.ModelRun(spark, tables, SMALL_MODEL)
    metrics = run.metrics().first()
    for name in ("accuracy", "precision", "recall", "f1", "roc_auc", "optimal_threshold"):
        assert 0.0 <= metrics[name] <= 1.0
    bundle = run.bundle()
    labelled = Layers(spark, tables).labelled
    scored = TR.score(bundle.model, bundle.state, labelled, ["row_id"])
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan
    first = {r["row_id"]: r["proba"] for r in scored.collect()}
    path = os.path.join(spark.conf.get("riskloom.workspace.dir"), "roundtrip-test")
    bundle.save(spark, path)
    loaded = TR.Bundle.load(spark, path)
    second = {r["row_id"]: r["proba"] for r in TR.score(loaded.model, loaded.state, labelled, ["row_id"]).collect()}
    assert first == second and all(0.0 <= p <= 1.0 for p in first.values())
    assessed = model_jobs.scored_requests(spark, tables, bundle).collect()
    distinct = Layers(spark, tables).requests.select("request_id").distinct().count()
    assert len(assessed) == distinct
    for r in assessed:
        if r["error"] is None:
            assert 0.0 <= r["proba"] <= 1.0
            expected = ("high" if r["proba"] >= r["threshold_high"] else
                        "medium" if r["proba"] >= r["threshold_medium"] else "low")
            assert r["risk_category"] == expected and r["pred"] == (0 if expected == "low" else 1)
        else:
            given = ("proba", "pred", "risk_percent", "risk_category", "lifestyle", "medical")
            assert [r[name] for name in given] == [None] * 6

"""Streams keep requests that arrive in any order, and written state follows the tables it was made from."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom import session, spec
from riskloom.plans import model_jobs, request_jobs
from riskloom.plans.layers import Layers

TINY_MODEL = dict(spec.DEFAULT_MODEL_PARAMS, n_estimators=2)


@pytest.fixture()
def staged(tables_small, workspace_root):
    """A fresh input folder whose requests are a folder of several files, newest first."""
    root = tempfile.mkdtemp(prefix="riskloom-state-input-")
    for name in ("sites", "uploads"):
        shutil.copy(os.path.join(tables_small, f"{name}.parquet"), root)
    table = pq.read_table(os.path.join(tables_small, "assessment_requests.parquet")).sort_by([("received_at", "descending")])
    os.makedirs(os.path.join(root, "assessment_requests.parquet"))
    size = -(-table.num_rows // 4)
    for k in range(4):
        add_requests(root, k, table.slice(k * size, size))
    return root


def add_requests(root: str, number: int, rows: pa.Table) -> None:
    pq.write_table(rows, os.path.join(root, "assessment_requests.parquet", f"part-{number:03d}.parquet"))


def frozen(rows) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows)


def daily_bands(spark, root) -> Counter:
    bands = request_jobs.assign_risk_band(spark, root).select("request_id", "risk_category")
    bad = request_jobs.quarantine_bad_requests(spark, root).select("request_id", F.lit("error").alias("risk_category"))
    days = Layers(spark, root).requests.dropDuplicates(["request_id"]).select("request_id", F.to_date("received_at").alias("day"))
    return frozen(bands.unionByName(bad).join(days, "request_id").groupBy("day", "risk_category").count().collect())


def test_new_requests_show_at_once_and_train_nothing(spark, staged, monkeypatch):
    run = model_jobs.ModelRun(spark, staged, TINY_MODEL).ensure()
    before = request_jobs.late_requests_by_site(spark, staged).agg(F.sum("requests")).first()[0]
    first = pq.read_table(os.path.join(staged, "assessment_requests.parquet", "part-000.parquet")).slice(0, 5)
    ids = pa.array([10**12 + k for k in range(5)])
    add_requests(staged, 8, first.set_column(first.schema.get_field_index("request_id"), "request_id", ids))
    assert request_jobs.late_requests_by_site(spark, staged).agg(F.sum("requests")).first()[0] == before + 5

    monkeypatch.setattr(model_jobs, "fit_model", lambda *a: pytest.fail("trained again"))
    assert model_jobs.ModelRun(spark, staged, TINY_MODEL).ensure().run_path == run.run_path


def test_training_is_the_same_in_fresh_workspaces(spark, tables_small, workspace_root):
    rows = []
    for partitions in ("3", "8"):
        spark.conf.set("riskloom.workspace.dir", tempfile.mkdtemp(prefix="riskloom-test-train-"))
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows.append(model_jobs.ModelRun(spark, tables_small, TINY_MODEL).train().metrics().first())
    spark.conf.set("riskloom.workspace.dir", workspace_root)
    assert rows[0] == rows[1]


def test_search_ranks_its_candidates_and_saves_the_best(spark, tables_small, workspace_root):
    candidates = [dict(spec.DEFAULT_MODEL_PARAMS, n_estimators=3, max_depth=depth) for depth in (2, 4)]
    found = model_jobs.tune_risk_model(spark, tables_small, candidates=candidates).collect()
    assert sorted(row["rank"] for row in found) == [1, 2]
    best, second = sorted(found, key=lambda row: row["rank"])
    assert best["mean_average_precision"] >= second["mean_average_precision"]
    winner = candidates[best["candidate"]]
    path = model_jobs.ModelRun(spark, tables_small, winner).run_path
    assert session.path_exists(spark, f"{path}/metrics/_SUCCESS")

"""Row tracing, drift, site matrices, unseen sites and retraining against plain statements of their rules."""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter, defaultdict

import pytest

from riskloom import spec
from riskloom.plans import cohort_jobs, request_jobs
from riskloom.plans.drift_jobs import request_drift_report
from riskloom.plans.layers import Layers
from riskloom.plans.site_matrix_jobs import site_feature_matrix

TINY_MODEL = dict(spec.DEFAULT_MODEL_PARAMS, n_estimators=2)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root, workspace_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_drift_equals_its_definition(spark, tables):
    cohort = cohort_jobs.build_labelled_cohort(spark, tables).collect()
    arrived = {r["request_id"]: r["received_at"].date().replace(day=1) for r in Layers(spark, tables).requests.select("request_id", "received_at").collect()}
    months = defaultdict(list)
    for row in request_jobs.clean_request_features(spark, tables).collect():
        months[arrived[row["request_id"]]].append(row)
    found = {(row["month"], row["feature"]): row for row in request_drift_report(spark, tables).collect()}
    assert set(found) == {(month, feature) for month in months for feature in spec.FEATURES}
    for feature in spec.FEATURES:
        known = sorted(row[feature] for row in cohort if row[feature] is not None)
        cuts = sorted({known[-(-k * len(known) // 10) - 1] for k in range(1, 10)}) if known else []

        def shares(rows):
            groups = Counter(-1 if row[feature] is None else sum(cut < row[feature] for cut in cuts) for row in rows)
            return [(groups[k] + 0.5) / (len(rows) + 0.5 * (len(cuts) + 2)) for k in range(-1, len(cuts) + 1)]

        for month, rows in months.items():
            row, values = found[month, feature], [r[feature] for r in rows if r[feature] is not None]
            assert row["requests"] == len(rows)
            assert row["missing_share"] == pytest.approx(1 - len(values) / len(rows))
            assert row["mean"] == (pytest.approx(statistics.fmean(values)) if values else None)
            assert row["psi"] == pytest.approx(sum((p - q) * math.log(p / q) for p, q in zip(shares(rows), shares(cohort), strict=True)))

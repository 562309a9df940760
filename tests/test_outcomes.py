"""Reported diagnoses: the current one per request, the live quality report and the numeric label codes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskloom.plans import intake_jobs


def test_missing_cells_count_as_none_lost(spark, tables_small, workspace_root):
    for row in intake_jobs.lost_values_by_site(spark, tables_small).collect():
        assert 0 <= row["lost"] <= row["raw_values"]
        assert (row["lost_share"] is None) == (row["raw_values"] == 0)
    assert intake_jobs.lost_values_by_site(spark, tables_small).where(F.col("feature").isNull()).count() == 0

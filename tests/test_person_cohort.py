"""The person-level cohort and the profile history against plain statements of their rules."""

from __future__ import annotations

import bisect
import os
import shutil
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom import spec
from riskloom.plans import cohort_jobs, intake_jobs
from riskloom.plans.history_jobs import cohort_profile_history
from riskloom.plans.layers import Layers
from riskloom.plans.person_jobs import person_level_cohort, record_lines
from riskloom.sources import intake


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root, workspace_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_only_copies_of_a_record_collapse(spark, tables):
    cells = defaultdict(list)
    sites = {row["upload_id"]: row["site_id"] for row in Layers(spark, tables).files.collect()}
    for row in intake_jobs.read_upload_cells(spark, tables).distinct().collect():
        cells[row["upload_id"], row["row_number"]].append((row["col_number"], row["header"], row["value"]))
    copies, records = Counter(), defaultdict(set)
    for row in record_lines(spark, tables).collect():
        place = row["upload_id"], row["row_number"]
        copies[row["source_key"]] += 1
        records[sites[place[0]], tuple(sorted(cells[place], key=lambda cell: cell[0]))].add(row["source_key"])
    assert all(len(keys) == 1 for keys in records.values())
    assert len(records) == len(copies)

    cohort = person_level_cohort(spark, tables).collect()
    assert {row["source_key"]: row["copies"] for row in cohort} == dict(copies) and len(cohort) == len(copies)
    answers = {tuple(row[c] for c in spec.COHORT_COLUMNS) for row in cohort}
    assert answers == {tuple(row) for row in cohort_jobs.harmonise_cohort(spark, tables).collect()}


def check_history(spark, tables):
    layers = Layers(spark, tables)
    readable = {row["upload_id"] for row in intake.file_headers(layers.records).collect()}
    modified = {row["upload_id"]: row["modified_at"] for row in layers.uploads.select("upload_id", "modified_at").collect()}
    rows = defaultdict(list)
    for row in layers.cleaned.collect():
        rows[row["upload_id"]].append(row)
    months = {modified[upload].date().replace(day=1) for upload in readable if modified[upload]}
    found = {(row["month"], row["feature"]): row for row in cohort_profile_history(spark, tables).collect()}
    assert set(found) == {(month, feature) for month in months for feature in spec.FEATURES}
    for (month, feature), row in found.items():
        so_far = [r[feature] for upload in readable if modified[upload] and modified[upload].date().replace(day=1) <= month for r in rows[upload]]
        known = sorted(value for value in so_far if value is not None)
        assert (row["rows"], row["non_null"]) == (len(so_far), len(known))
        if not known:
            assert (row["distinct_values"], row["median"], row["common_value"]) == (0, None, None)
            continue
        counts, n = Counter(known), len(known)
        assert abs(row["distinct_values"] - len(counts)) <= 0.05 * len(counts)
        lowest, highest = bisect.bisect_left(known, row["median"]) + 1, bisect.bisect_right(known, row["median"])
        assert lowest <= highest and lowest - 0.01 * n - 1 <= n / 2 <= highest + 0.01 * n + 1
        assert counts[row["common_value"]] >= max(counts.values()) - 0.01 * n


def test_history_equals_its_definition(spark, data_root, workspace_root):
    check_history(spark, os.path.join(data_root, "sf0.001"))


def test_new_files_are_added_and_withdrawn_ones_left_out(spark, tables_small, workspace_root, tmp_path, monkeypatch):
    shutil.copy(os.path.join(tables_small, "sites.parquet"), tmp_path / "sites.parquet")
    uploads = pq.read_table(os.path.join(tables_small, "uploads.parquet"))
    folder, n = tmp_path / "uploads.parquet", uploads.num_rows
    folder.mkdir()
    pq.write_table(uploads.slice(0, n - 3), folder / "part-0.parquet")
    check_history(spark, str(tmp_path))
    pq.write_table(uploads.slice(n - 3), folder / "part-1.parquet")
    check_history(spark, str(tmp_path))
    # The first two uploads are withdrawn: no file is read for that.
    pq.write_table(pa.concat_tables([uploads.slice(2, n - 5)]), folder / "part-0.parquet")
    spark.catalog.refreshByPath(str(folder))
    Layers(spark, str(tmp_path)).cleaned.count()
    Layers(spark, str(tmp_path)).records.count()
    monkeypatch.setattr(intake, "parse_uploads", lambda *_: pytest.fail("a file was read again"))
    check_history(spark, str(tmp_path))

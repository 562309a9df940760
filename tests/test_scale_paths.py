"""The paths taken beyond the broadcast limits give the same rows as the broadcast paths."""

from __future__ import annotations

import random
from collections import Counter


from riskloom.operators import harmonise as H
from riskloom.operators import ordering
from riskloom.plans.layers import Layers
from riskloom.sources import intake


def cleaned_rows(layers: Layers):
    rows = H.clean_rows(H.canonical_raw_rows(layers.rows, layers.headers, layers.sites), layers.sites)
    return Counter(tuple(r) for r in rows.collect())


def test_shuffle_joins_beyond_broadcast_limits_match(spark, tables_small, workspace_root, monkeypatch):
    layers = Layers(spark, tables_small)
    broadcast = cleaned_rows(layers)
    monkeypatch.setattr(intake, "MAX_BROADCAST_FILES", 0)
    monkeypatch.setattr(H, "MAX_BROADCAST_SITES", 0)
    shuffled = H.clean_rows(H.canonical_raw_rows(layers.rows, layers.headers, layers.sites), layers.sites)
    assert Counter(tuple(r) for r in shuffled.collect()) == broadcast


def test_sequence_with_joined_offsets_matches_broadcast(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, rng.random()) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, key double")
    small = {r["id"]: r["seq"] for r in ordering.sequence(df, key="key", ties=["id"], rows_per_bucket=100).collect()}
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BUCKETS", 0)
    joined = {r["id"]: r["seq"] for r in ordering.sequence(df, key="key", ties=["id"], rows_per_bucket=100).collect()}
    expected = {i: pos for pos, (_, i) in enumerate(sorted((k, i) for i, k in rows))}
    assert small == joined == expected

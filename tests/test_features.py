"""Fitted fills, scaling, side dictionary and single-row versus batch transforms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators import features as FT

SCHEMA = ", ".join(f"{c} double" for c in spec.FEATURES) + ", breast_side string, cancer int"


def frame(spark, rows):
    full = []
    for r in rows:
        d = {c: None for c in spec.FEATURES}
        d.update(r)
        full.append(tuple(d[c] for c in spec.FEATURES) + (r.get("breast_side"), r.get("cancer", 0)))
    return spark.createDataFrame(full, SCHEMA)


def test_median_mode_and_empty_column(spark):
    rows = [{"age": 1.0, "menopause": 1.0}, {"age": 2.0, "menopause": 0.0}, {"age": 3.0, "menopause": 1.0},
            {"age": 4.0, "menopause": 0.0}, {"age": None, "menopause": None}]
    state = FT.fit_preprocessing(frame(spark, rows))
    assert state.fills["age"] == 2.5
    assert state.fills["menopause"] == 0.0
    assert state.fills["menarche"] == 0.0 and state.means["menarche"] == 0.0 and state.scales["menarche"] == 1.0
    assert state.n_values["age"] == 4


def test_scaler_uses_population_sigma(spark):
    state = FT.fit_preprocessing(frame(spark, [{"age": float(x)} for x in (1, 2, 3, 4)]))
    assert state.means["age"] == 2.5
    assert state.scales["age"] == pytest.approx(1.118034, abs=1e-6)


def test_transform_row_alone_equals_batch_and_keeps_nrelbc_null(spark):
    rows = [{"age": 30.0, "nrelbc": None, "tobacco": 1.0}, {"age": None, "nrelbc": 2.0}, {"age": 50.0}]
    df = frame(spark, rows).withColumn("row_id", F.monotonically_increasing_id())
    state = FT.fit_preprocessing(df)
    batch = {r["row_id"]: r for r in state.transform(df, keep=["row_id"]).collect()}
    for rid in batch:
        alone = state.transform(df.where(F.col("row_id") == rid), keep=["row_id"]).first()
        assert alone == batch[rid]
    nulls = [c for r in batch.values() for c in spec.FEATURES if r[c] is None]
    assert set(nulls) <= {"nrelbc"}


def test_side_dictionary_always_has_unknown(spark):
    df = frame(spark, [{"breast_side": "right"}, {"breast_side": None}, {"breast_side": "left"}])
    got = [(r["value"], r["code"]) for r in FT.side_dictionary(df).orderBy("code").collect()]
    assert got == [("left", 0), ("right", 1), ("unknown", 2)]


def test_whole_table_fill_leaves_empty_columns(spark):
    df = frame(spark, [{"age": 1.0}, {"age": 3.0}, {"age": None}])
    medians = FT.whole_table_medians(df, spec.FEATURES)
    filled = FT.fill_with(df, medians).collect()
    assert [r["age"] for r in filled] == [1.0, 3.0, 2.0]
    assert all(r["menarche"] is None for r in filled)


def test_side_encoding_maps_unseen_and_missing_to_unknown(spark):
    fit = frame(spark, [{"breast_side": "right"}, {"breast_side": "left"}])
    dictionary = FT.side_dictionary(fit)
    new = spark.createDataFrame([("left",), (None,), ("middle",), ("right",)], "breast_side string")
    got = [r["breast_side_code"] for r in FT.encode_side(new, dictionary).collect()]
    codes = {r["value"]: r["code"] for r in dictionary.collect()}
    assert sorted(got) == sorted([codes["left"], codes["unknown"], codes["unknown"], codes["right"]])

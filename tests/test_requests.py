"""Request decoding, quarantine reasons, cleaning, thresholds, bands, percentages and advice codes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators import requests as RQ
from riskloom.operators import scoring as SC

NAMED = ('{"age": 45, "menarche": "13", "menopause": 1.0, "agefirst": 22, "children": 2, "breastfeeding": "Sí",'
         ' "nrelbc": 0, "imc": 23.50, "weight": 60, "exercise": true, "alcohol": null, "bmi": 99, "age": " 46 "}')


def test_decode_named_keeps_text_as_written_and_last_duplicate():
    kind, n, *vals = RQ.decode_one(NAMED)
    got = dict(zip(spec.FEATURES, vals))
    assert kind == "named" and n is None
    assert got["age"] == " 46 " and got["menopause"] == "1.0" and got["imc"] == "23.50"
    assert got["breastfeeding"] == "Sí" and got["exercise"] == "true"
    assert got["alcohol"] is None and got["tobacco"] is None


@pytest.mark.parametrize(
    "body,kind",
    [(None, "empty"), ("   ", "empty"), ('{"age": 4', "invalid_json"), ('{"a":1} x', "invalid_json"),
     ('{"age": NaN}', "invalid_json"), ("null", "not_object"), ("[]", "not_object"), ('"x"', "not_object"),
     ("{}", "named"), ('{"data": 45}', "named"), ('{"data": [1, 2]}', "bad_length"),
     ('{"data": [' + ",".join(["1"] * 13) + "]}", "positional")],
)
def test_decode_kinds(body, kind):
    assert RQ.decode_one(body)[0] == kind


def test_positional_twelve_values_skip_exercise():
    body = '{"data": [45, 12, 1, 24, 2, 1, 0, 28, 65, 0, "", null], "v": 2}'
    kind, n, *vals = RQ.decode_one(body)
    got = dict(zip(spec.FEATURES, vals))
    assert (kind, n) == ("positional", 12)
    assert got["exercise"] is None and got["alcohol"] == "0" and got["tobacco"] == "" and got["allergies"] is None


def test_named_and_positional_clean_to_the_same_row(spark):
    values = ["45", "13", "1", "22", "2", "1", "0", "23.5", "60", "1", "0", "0", "0"]
    named = "{" + ", ".join(f'"{f}": "{v}"' for f, v in zip(spec.FEATURES, values)) + "}"
    positional = '{"data": [' + ", ".join(f'"{v}"' for v in values) + "]}"
    df = spark.createDataFrame([(1, named), (2, positional)], "request_id long, body string")
    dec = df.withColumn("_d", RQ.decode_body(F.col("body"))).select("request_id", "_d.*")
    rows = RQ.cleaned_features(dec).orderBy("request_id").collect()
    assert tuple(rows[0])[1:] == tuple(rows[1])[1:]


def test_thresholds_bands_and_percent(spark):
    df = spark.createDataFrame(
        [(0.3499, None, None), (0.35, "", "abc"), (0.6, "NaN", "0,75"), (0.834748387336731, " 0.65 ", None),
         (0.3, "0.2", "1e-1")],
        "p double, high string, medium string",
    )
    high, _ = SC.resolved_threshold(F.col("high"), spec.DEFAULT_THRESHOLD_HIGH)
    medium, _ = SC.resolved_threshold(F.col("medium"), spec.DEFAULT_THRESHOLD_MEDIUM)
    band = SC.risk_band(F.col("p"), high, medium)
    got = [(r[0], r[1]) for r in df.select(band, SC.band_prediction(band)).collect()]
    assert got == [("low", 0), ("medium", 1), ("medium", 1), ("high", 1), ("high", 1)]
    pct = spark.createDataFrame([(0.8347483,), (0.5,)], "s double").select(
        SC.percent(F.col("s"), 2), SC.percent(F.col("s"), 1)).collect()
    assert [tuple(r) for r in pct] == [(83.47, 83.5), (50.0, 50.0)]


def test_advice_codes(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None, 0.5, 1.0), (1.0, 1.0, 1.0, 24.9, 1.0, 2.0, 0.2, None),
         (0.0, 0.0, 0.0, 25.0, 0.0, 1.0, 0.4, 0.0), (0.0, 0.0, 1.0, 30.0, None, None, 0.9, 2.0)],
        "tobacco double, alcohol double, exercise double, imc double, breastfeeding double, children double, "
        "score double, nrelbc double",
    )
    c = F.col
    rows = df.select(
        SC.lifestyle_codes(c("tobacco"), c("alcohol"), c("exercise"), c("imc"), c("breastfeeding"), c("children")),
        SC.medical_codes(c("score"), c("nrelbc")),
    ).collect()
    assert [list(r[0]) for r in rows] == [["exercise"], ["stop_smoking", "reduce_alcohol"],
                                          ["exercise", "balanced_diet", "breastfeeding"], ["lose_weight"]]
    assert [list(r[1]) for r in rows] == [["consult", "imaging", "genetic_counselling"], ["routine_screening"],
                                          ["screening_interval"], ["consult", "imaging", "genetic_counselling"]]


def test_form_violations(spark):
    schema = ", ".join(f"{f} double" for f in spec.FEATURES)
    good = [45.0, 13.0, 1.0, 22.0, 2.0, 1.0, 0.0, 23.5, 60.3, 1.0, 0.0, 0.0, 0.0]
    bad = [None, -1.0, 0.5, 22.0, 2.0, 1.0, 0.0, 23.55, 60.0, 1.0, 0.0, 0.0, 0.0]
    df = spark.createDataFrame([tuple(good), tuple(bad)], schema)
    got = [list(r[0]) for r in df.select(RQ.form_violations()).collect()]
    assert got == [[], ["age:missing", "menarche:negative", "menopause:step", "imc:step"]]


def test_cut_off_unicode_escape_stays_storable(spark):
    # made up for the test: a body whose escape pair was cut in half
    body = '{"age": "4\\ud83d5", "menarche": "13"}'
    kind, _, *vals = RQ.decode_one(body)
    assert kind == "named" and vals[1] == "13"
    df = spark.createDataFrame([(1, body)], "request_id long, body string")
    row = df.select(RQ.decode_body(F.col("body")).alias("d")).first()["d"]
    assert row["menarche"] == "13" and row["age"].startswith("4")


def test_nested_values_keep_their_text_at_any_depth():
    deep = "[" * 4000 + "]" * 4000
    assert RQ.decode_one(f'{{"age": {deep}}}')[2] == deep
    written = '{"a":[1.50,null,true,{"b é":"x\\"y","c":[]},{}],"d":false}'
    assert RQ.decode_one(f'{{"age": {written}}}')[2] == written

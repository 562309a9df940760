"""Cleaning rules for numeric cells, yes/no tokens, sides, labels and headers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.functions import cleaning as C


def values(spark, col_fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(col_fn(F.col("t"))).collect()]


def test_extract_number_cases(spark):
    texts = ["45 years", " 45\t", "23,5", "40-49", "3+", "-.5", "1.2.3", "1e-05", "unknown", None, "", "1e999",
             "60 kg", "+7", "5."]
    got = values(spark, C.extract_number, texts)
    assert got == [45.0, 45.0, 23.0, 40.0, 3.0, -0.5, 1.2, 0.00001, None, None, None, 1.0, 60.0, 7.0, 5.0]


def test_white_space_is_trimmed_without_a_pattern_for_each_cell(spark):
    spaces = [chr(k) for k in range(0x3001) if chr(k).isspace() and not 0x1C <= k <= 0x1F]
    letters = ["\u200b", "\x1c", "\u180e", "a"]
    texts = [*(f"{x}a b{x}{x}" for x in spaces), *(f" {x} " for x in letters), "".join(spaces), None]
    assert len(spaces) == 25
    assert values(spark, C.strip_space, texts) == ["a b"] * 25 + letters + ["", None]
    assert "regexp" not in str(C.strip_space("t"))


def test_strict_number_rejects_partial_text(spark):
    got = values(spark, C.strict_number, [" 0.65 ", "0,75", "abc", "NaN", "", None, "1e-1", "Infinity"])
    assert got == [0.65, None, None, None, None, None, 0.1, None]


def test_binary_tokens_are_case_and_space_blind_and_idempotent(spark):
    texts = ["SÍ", " Yes ", "Ya", "Tidak", "#", "unknown", "1.0", "0.0", "t", "F", "\tno\t", None, "2"]
    got = values(spark, C.binary_bit, texts)
    assert got == [1.0, 1.0, None, None, None, None, 1.0, 0.0, 1.0, 0.0, 0.0, None, None]
    # cleaning a cleaned value again changes nothing
    again = values(spark, C.binary_bit, [str(x) for x in got if x is not None])
    assert again == [x for x in got if x is not None]


def test_side_values(spark):
    got = values(spark, C.side_value, ["R", "l", "Both", "#", " Left ", "unknown", "RIGHT"])
    assert got == ["right", "left", "bilateral", "#", "left", "unknown", "right"]


def test_missing_tokens_are_exact(spark):
    got = values(spark, C.null_missing_tokens, ["NA", "na", "", " ", "#", "null", "None", "NaN", "-"])
    assert got == [None, "na", None, " ", "#", None, None, None, "-"]


@pytest.mark.parametrize(
    "header,label_header,expected",
    [
        ("Family_History_BC", None, "nrelbc"),
        ("Age (years)", None, "age"),
        ("Body-Mass_Index", None, "imc"),
        ("Lactancia", None, None),
        ("Diagnosis Result", "Diagnosis Result", "cancer"),
        ("diagnosis  result", "Diagnosis Result", "cancer"),
        ("Diagnosis Result", None, None),
        ("  AGE ", None, "age"),
        ("Age_First_Child", None, "agefirst"),
        ("relatives-bc", None, "nrelbc"),
        ("Side", None, "breast_side"),
        ("Classification", "Classification", "cancer"),
        ("Berat", None, None),
    ],
)
def test_header_canonical(spark, header, label_header, expected):
    df = spark.createDataFrame([(header, label_header)], "h string, l string")
    got = df.select(C.header_canonical(F.col("h"), F.col("l"))).first()[0]
    assert got == expected


def test_normalised_header(spark):
    got = values(spark, C.normalise_header, ["  Age_at-Menarche ", "Body  Mass\tIndex"])
    assert got == ["age at menarche", "body mass index"]


def test_label_bit_uses_site_tokens(spark):
    df = spark.createDataFrame(
        [("Malignant ", ["Malignant"], ["Benign"]), ("benign", ["Malignant"], ["Benign"]),
         ("?", ["Malignant"], ["Benign"]), ("1", None, None), ("Sí", ["1", "Sí"], ["0", "No"])],
        "v string, pos array<string>, neg array<string>",
    )
    got = [r[0] for r in df.select(C.label_bit(F.col("v"), F.col("pos"), F.col("neg"))).collect()]
    assert got == [1, 0, None, None, 1]


def test_stand_in_score_clamps(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), (90.0, 3.0, 1.0, 0.0), (20.0, 0.0, 0.0, 1.0), (45.0, 1.0, 1.0, 1.0)],
        "age double, nrelbc double, tobacco double, exercise double",
    )
    got = [r[0] for r in df.select(C.stand_in_score()).collect()]
    assert got == [0.25, 1.0, 0.0, 0.45]


def test_label_binarisation_forms(spark):
    from riskloom.operators import recipes

    df = spark.createDataFrame([(1.0,), (2.0,), (2.0000000001,), (None,)], "x double")
    mapped = [r[0] for r in df.select(recipes.label_from_map(F.col("x"), {1.0: 0, 2.0: 1})).collect()]
    assert mapped == [0, 1, None, None]
    near = [r[0] for r in df.select(recipes.label_not_close_to(F.col("x"), 2.0)).collect()]
    assert near == [1, 0, 0, None]
    top = [r["label"] for r in recipes.label_is_maximum(df, "x").collect()]
    assert top == [0, 0, 1, None]

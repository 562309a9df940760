"""Class-weighted boosted trees on the preprocessed features, and the saved model bundle.

The model is an MLlib ``GBTClassificationModel`` over the 13 transformed
features, grown by ``riskloom.operators.boosting``. Its trees cannot route
missing values, so nrelbc, which is never imputed, enters as its value (or -1
when missing) plus a 0/1 missing flag. Positive rows carry the imbalance weight.

A bundle is the fitted model, the fitted preprocessing state, the feature
order and the decision threshold, written under one folder on the shared
file system so that any job can load it once and score with it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators.boosting import BoostedModel
from riskloom.operators.features import PreprocessingState

MISSING_SENTINEL = -1.0
VECTOR_INPUTS = tuple(f for f in spec.FEATURES if f not in spec.PASSTHROUGH_FEATURES) + tuple(
    x for f in spec.PASSTHROUGH_FEATURES for x in (f"{f}_value", f"{f}_missing")
)


def class_weight(negatives: int, positives: int) -> float:
    """Weight of a positive row: negatives over positives, never below 1."""
    return max(1.0, negatives / max(1, positives))


def row_weight(weight: float, label: str = spec.LABEL_COLUMN) -> Column:
    """The weight of a row by its class."""
    return F.when(F.col(label) == 1, F.lit(float(weight))).otherwise(F.lit(1.0))


#: The feature that each input belongs to.
INPUT_FEATURES = tuple(f for f in spec.FEATURES if f not in spec.PASSTHROUGH_FEATURES) + tuple(
    f for f in spec.PASSTHROUGH_FEATURES for _ in range(2)
)


def input_columns(state: PreprocessingState, source_prefix: str = "") -> list[Column]:
    """The model's inputs in vector order, as expressions over the raw features."""
    named = dict(zip(spec.FEATURES, state.columns(source_prefix), strict=True))
    for f in spec.PASSTHROUGH_FEATURES:
        value = named.pop(f)
        named |= {f"{f}_value": F.coalesce(value, F.lit(MISSING_SENTINEL)), f"{f}_missing": value.isNull().cast("double")}
    return [named[name] for name in VECTOR_INPUTS]


def assemble(transformed: DataFrame) -> DataFrame:
    """Add the ``features`` vector; nrelbc becomes its value (sentinel when missing) and a missing flag."""
    frame = transformed
    for f in spec.PASSTHROUGH_FEATURES:
        frame = frame.withColumn(f"{f}_value", F.coalesce(F.col(f), F.lit(MISSING_SENTINEL))).withColumn(
            f"{f}_missing", F.col(f).isNull().cast("double")
        )
    return VectorAssembler(inputCols=list(VECTOR_INPUTS), outputCol="features").transform(frame)


def probability() -> F.Column:
    """Class-1 probability from MLlib's probability vector."""
    return vector_to_array(F.col("probability")).getItem(1)


def score(model: GBTClassificationModel, state: PreprocessingState, rows: DataFrame,
          keep: list[str] | tuple[str, ...], source_prefix: str = "") -> DataFrame:
    """``keep`` columns plus ``proba``: preprocess with the stored state (never refitted), then predict."""
    transformed = assemble(state.transform(rows, keep=keep, source_prefix=source_prefix))
    return model.transform(transformed).select(*keep, probability().alias("proba"))


@dataclass
class Bundle:
    model: GBTClassificationModel
    state: PreprocessingState
    threshold: float
    features: tuple[str, ...] = spec.FEATURES
    params: dict | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        manifest = [(list(self.features), float(self.threshold), self.state.to_json(),
                     json.dumps(self.params or {}))]
        spark.createDataFrame(
            manifest, "features array<string>, threshold double, state string, params string"
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """Load a bundle; a missing or non-finite threshold falls back to 0.5."""
        model = BoostedModel.load(spark, f"{path}/model")
        row = spark.read.parquet(f"{path}/manifest").first()
        threshold = row["threshold"]
        if threshold is None or threshold != threshold or threshold in (float("inf"), float("-inf")):
            threshold = spec.PREDICTION_CUT
        return cls(model, PreprocessingState.from_json(row["state"]), float(threshold),
                   tuple(row["features"]), json.loads(row["params"] or "{}"))

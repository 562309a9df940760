"""Fitted preprocessing: median and mode fills, standardisation and the side dictionary.

Fitting runs two aggregate passes over the fitting rows (fill values, then
the moments of the filled values); only those few statistics reach the
driver. Applying the state is a single projection of literals, with no
shuffle and no refitting, so it is the same for one row, a batch or a stream.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators.ordering import sequence


def exact_medians(df: DataFrame, columns: list[str] | tuple[str, ...]) -> dict[str, float | None]:
    """Median of each column (None for an empty one), from the running counts of its distinct values."""
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("column"), F.col(c).cast("double").alias("value")) for k, c in enumerate(columns)
    ]))).where(F.col("value").isNotNull())
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = sequence(counts, key="value", partition_by=["column"], running={"upto": "n"})
    totals = counts.groupBy("column").agg(F.sum("n").alias("total"))
    middle = ranked.join(totals, "column").groupBy("column").agg(
        F.min(F.when(F.col("upto") >= F.floor((F.col("total") + 1) / 2), F.col("value"))).alias("low"),
        F.min(F.when(F.col("upto") >= F.floor((F.col("total") + 2) / 2), F.col("value"))).alias("high"),
    )
    found = {r["column"]: (r["low"] + r["high"]) / 2 for r in middle.collect()}
    return {c: found.get(k) for k, c in enumerate(columns)}


def fill_statistics(df: DataFrame) -> DataFrame:
    """One row: mode of each binary feature, and the count of values of each filled feature."""
    aggs = [F.count(F.col(c)).alias(f"n_{c}") for c in spec.SCALED_FEATURES]
    for c in spec.BINARY_FEATURES:
        aggs += [F.mode(F.col(c), True).cast("double").alias(f"fill_{c}"), F.count(F.col(c)).alias(f"n_{c}")]
    return df.agg(*aggs)


def scaling_statistics(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """One row: mean and population standard deviation of each scaled feature after filling."""
    aggs = []
    for c in spec.SCALED_FEATURES:
        filled = F.coalesce(F.col(c), F.lit(float(fills[c])))
        aggs += [F.avg(filled).alias(f"mean_{c}"), F.stddev_pop(filled).alias(f"std_{c}")]
    return df.agg(*aggs)


@dataclass
class PreprocessingState:
    """Fill values, means and scales in feature order; nrelbc passes through."""

    fills: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    n_values: dict[str, int] = field(default_factory=dict)

    @staticmethod
    def role(feature: str) -> str:
        if feature in spec.SCALED_FEATURES:
            return "numeric"
        if feature in spec.BINARY_FEATURES:
            return "binary"
        return "passthrough"

    def rows(self) -> list[tuple]:
        """(feature, position, role, fill, mean, scale) per feature in model order."""
        return [
            (f, i + 1, self.role(f), self.fills.get(f), self.means.get(f), self.scales.get(f))
            for i, f in enumerate(spec.FEATURES)
        ]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.rows(), "feature string, position int, role string, fill double, mean double, scale double"
        )

    @classmethod
    def from_frame(cls, saved: DataFrame) -> "PreprocessingState":
        """The state that ``frame`` holds (without the counts of fitted values)."""
        rows = {r["feature"]: r for r in saved.collect()}
        numeric = [f for f in rows if rows[f]["role"] == "numeric"]
        return cls(
            {f: r["fill"] for f, r in rows.items() if r["fill"] is not None},
            {f: rows[f]["mean"] for f in numeric}, {f: rows[f]["scale"] for f in numeric},
        )

    def columns(self, source_prefix: str = "") -> list[Column]:
        """The 13 transformed feature columns, as literal arithmetic on the raw ones.

        Raw values are read from ``source_prefix + feature``, so cleaned values
        can stay beside the transformed ones under another name.
        """
        out = []
        for f in spec.FEATURES:
            raw = F.col(source_prefix + f)
            role = self.role(f)
            if role == "numeric":
                filled = F.coalesce(raw, F.lit(float(self.fills[f])))
                out.append(((filled - F.lit(float(self.means[f]))) / F.lit(float(self.scales[f]))).alias(f))
            elif role == "binary":
                out.append(F.coalesce(raw, F.lit(float(self.fills[f]))).alias(f))
            else:
                out.append(raw.cast("double").alias(f))
        return out

    def transform(self, df: DataFrame, keep: list[str] | tuple[str, ...] = (), source_prefix: str = "") -> DataFrame:
        """``keep`` columns followed by the 13 transformed features."""
        return df.select(*[F.col(c) for c in keep], *self.columns(source_prefix))

    def to_json(self) -> str:
        return json.dumps({"fills": self.fills, "means": self.means, "scales": self.scales,
                           "n_values": self.n_values})

    @classmethod
    def from_json(cls, text: str) -> "PreprocessingState":
        d = json.loads(text)
        return cls(d["fills"], d["means"], d["scales"], d.get("n_values", {}))


def fit_preprocessing(df: DataFrame) -> PreprocessingState:
    """Fit fills (median, or mode for 0/1 features; 0 when a column is empty), then means and scales."""
    row = fill_statistics(df).first()
    state = PreprocessingState()
    medians = exact_medians(df, spec.SCALED_FEATURES)
    for c in spec.SCALED_FEATURES + spec.BINARY_FEATURES:
        value = medians[c] if c in medians else row[f"fill_{c}"]
        state.fills[c] = 0.0 if value is None else float(value)
        state.n_values[c] = int(row[f"n_{c}"])
    moments = scaling_statistics(df, state.fills).first()
    for c in spec.SCALED_FEATURES:
        mean, std = moments[f"mean_{c}"], moments[f"std_{c}"]
        state.means[c] = 0.0 if mean is None else float(mean)
        state.scales[c] = 1.0 if (std is None or std == 0.0) else float(std)
    return state


def whole_table_medians(df: DataFrame, columns: list[str] | tuple[str, ...]) -> dict[str, float | None]:
    """Median of each column over all rows (None for an empty column)."""
    return exact_medians(df, columns)


def fill_with(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace NULLs of each column by its fill; a column whose fill is NULL stays as it is."""
    return df.select(*[
        (F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if fills.get(c) is not None else F.col(c))
        for c in df.columns
    ])


def side_dictionary(df: DataFrame, column: str = spec.SIDE_COLUMN, unknown: str = "unknown") -> DataFrame:
    """(value, code): distinct values with NULL read as ``unknown``, plus ``unknown``, coded in code-point order.

    The distinct values of a category are few, so the final numbering runs
    over that small table only.
    """
    spark = df.sparkSession
    values = df.select(F.coalesce(F.col(column), F.lit(unknown)).alias("value")).distinct()
    values = values.unionByName(spark.createDataFrame([(unknown,)], "value string")).distinct()
    return values.select("value", (F.row_number().over(Window.orderBy("value")) - 1).cast("int").alias("code"))


MAX_BROADCAST_CATEGORIES = 1_000_000


def encode_side(df: DataFrame, dictionary: DataFrame, column: str = spec.SIDE_COLUMN, unknown: str = "unknown",
                out: str = "breast_side_code") -> DataFrame:
    """Add ``out``: the dictionary code of ``column``; NULL and values not in the dictionary take unknown's code.

    The dictionary holds one row per distinct category, so it is broadcast
    after checking its size and joined by shuffle beyond that.
    """
    unknown_row = dictionary.where(F.col("value") == unknown).select("code").first()
    unknown_code = None if unknown_row is None else unknown_row["code"]
    renamed = dictionary.select(F.col("value").alias("_dict_value"), F.col("code").alias("_dict_code"))
    side = F.broadcast(renamed) if renamed.count() <= MAX_BROADCAST_CATEGORIES else renamed
    joined = df.join(side, F.col(column) == F.col("_dict_value"), "left")
    code = F.coalesce(F.col("_dict_code"), F.lit(unknown_code).cast("int"))
    return joined.withColumn(out, code).drop("_dict_value", "_dict_code")

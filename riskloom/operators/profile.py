"""Profiling operators: counts, missing values, distinct values and quantiles in one pass each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, position, data_type, n_rows, non_null, missing) from one aggregate pass."""
    columns = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, c in enumerate(columns)
    ])
    return agg.select(F.col("_n").alias("n_rows"), F.inline(rows)).select(
        "column",
        F.col("position").cast("int"),
        "data_type",
        F.col("n_rows").cast("bigint"),
        F.col("non_null").cast("bigint"),
        (F.col("n_rows") - F.col("non_null")).cast("bigint").alias("missing"),
    )


def number_text(c: Column) -> Column:
    """Text of a number: whole numbers without decimals (1.0 gives '1'), others in shortest form."""
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e15))
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, n_rows) for every distinct value of each column, NULL included, as text."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def as_text(c: str) -> Column:
        col = F.col(c)
        if types[c] in ("double", "float"):
            return number_text(col)
        return col.cast("string")

    pairs = F.array(*[F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def unpivot_counts(df: DataFrame, id_cols: list[str], columns: list[str], value_name: str,
                   agg_fn) -> DataFrame:
    """Group by ``id_cols`` and turn one aggregate per column into rows of (column, value)."""
    agg = df.groupBy(*id_cols).agg(F.count(F.lit(1)).alias("_rows"),
                                   *[agg_fn(c).alias(f"_v{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_v{i}").alias(value_name))
                      for i, c in enumerate(columns)])
    return agg.select(*id_cols, "_rows", F.inline(pairs))


def approx_quartiles(df: DataFrame, columns: list[str], probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """(feature, q, value, n): approximate quantiles (rank error 1/accuracy) and exact non-null counts."""
    agg = df.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(f"_q{i}") for i, c in enumerate(columns)],
                 *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    items = []
    for i, c in enumerate(columns):
        for j, p in enumerate(probs):
            items.append(F.struct(
                F.lit(c).alias("feature"),
                F.lit(float(p)).alias("q"),
                F.col(f"_q{i}")[j].cast("double").alias("value"),
                F.col(f"_n{i}").cast("bigint").alias("n"),
            ))
    return agg.select(F.inline(F.array(*items)))

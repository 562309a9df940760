"""Exact ranks and running totals over a global order, without a single-task window.

A window with no partition key runs in one task. Instead the rows are cut
into order-preserving buckets (equal slices of the key's range for hash
keys, else ranges taken from approximate quantiles), each bucket is
totalled, the small table of bucket totals (one row per bucket, about one
per million input rows) is prefix-summed and broadcast back as offsets, and
the window runs inside each bucket only. The result is exact and
independent of how the input is partitioned; nothing but the optional
quantile cuts reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
# Cuts taken from a quantile sketch are bounded, since the sketch's size grows with their number;
# keys known to be spread evenly over a range (hashes) are cut arithmetically and need no bound.
MAX_SKETCH_BUCKETS = 10_000
MAX_RANGE_BUCKETS = 4_000_000
HASH_RANGE = (-(2.0 ** 63), 2.0 ** 63)
MAX_BROADCAST_BUCKETS = 100_000


def _bucketed(df: DataFrame, key: str, n_rows: int, rows_per_bucket: int,
              key_range: tuple[float, float] | None) -> tuple[DataFrame, int]:
    """The rows with an order-preserving ``_bucket`` column, and the number of buckets."""
    wanted = max(1, math.ceil(n_rows / rows_per_bucket))
    if key_range is not None:
        n_buckets = min(MAX_RANGE_BUCKETS, wanted)
        if n_buckets == 1:
            return df.withColumn("_bucket", F.lit(0.0)), 1
        lo, hi = key_range
        scaled = (F.col(key).cast("double") - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(n_buckets))
        bucket = F.least(F.greatest(F.floor(scaled), F.lit(0)), F.lit(n_buckets - 1)).cast("double")
        return df.withColumn("_bucket", bucket), n_buckets
    n_buckets = min(MAX_SKETCH_BUCKETS, wanted)
    if n_buckets == 1:
        return df.withColumn("_bucket", F.lit(0.0)), 1
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * n_buckets))))
    splits = [-float("inf")] + [c for c in cuts if math.isfinite(c)] + [float("inf")]
    splits = sorted(set(splits))
    if len(splits) < 3:
        return df.withColumn("_bucket", F.lit(0.0)), 1
    keyed = df.withColumn("_bucket_key", F.col(key).cast("double"))
    bucketed = (
        Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket", handleInvalid="keep")
        .transform(keyed)
        .drop("_bucket_key")
    )
    return bucketed, len(splits) - 1


def sequence(
    df: DataFrame,
    key: str,
    ties: list[str] | tuple[str, ...] = (),
    partition_by: list[str] | tuple[str, ...] = (),
    descending: bool = False,
    out: str = "seq",
    running: dict[str, str] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    key_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``partition_by`` in (key, ties) order.

    ``running`` maps new column names to numeric columns whose running sum up
    to and including the row is added. The order (key, ties) must be unique
    within each partition for the positions to be deterministic. Pass
    ``key_range`` when the key is spread evenly over a known range (such as
    ``HASH_RANGE`` for 64-bit hashes): buckets are then equal slices of the
    range, with no sampling pass.
    """
    running = running or {}
    parts = list(partition_by)
    n_rows = df.count()
    bucketed, n_buckets = _bucketed(df, key, n_rows, rows_per_bucket, key_range)

    totals = bucketed.groupBy(*parts, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(f"_s_{name}") for name, src in running.items()]
    )
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*parts).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in running],
    )
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in (key, *ties)]
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Few buckets: broadcast the offsets. Many, or any number of groups: Spark decides by size; a
    # shuffle join on the bucket shares its exchange with the window below.
    small = n_buckets <= MAX_BROADCAST_BUCKETS and not parts
    joined = bucketed.join(F.broadcast(offsets) if small else offsets, [*parts, "_bucket"], "inner")
    result = joined.withColumn(out, (F.row_number().over(inside) - 1 + F.col("_off")).cast("bigint"))
    for name, src in running.items():
        result = result.withColumn(name, F.sum(src).over(upto) + F.col(f"_o_{name}"))
    return result.drop("_bucket", "_off", *[f"_o_{name}" for name in running])

"""Stratified hold-out split and stratified cross-validation folds with exact quotas.

Which rows are held out is decided by a seeded hash of the row's identity,
ranked within each class, so the result does not depend on partitioning or row
order. When the identity is made of the row's own values, nearly all rows keep
their side and fold while others come and go. Class counts (one number per class) are the only values that reach
the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators.ordering import HASH_RANGE, sequence


def holdout_quotas(class_counts: dict[int, int], fraction: float = spec.TEST_FRACTION) -> dict[int, int]:
    """Hold-out rows per class: ceil(fraction·n) in total, shared by largest remainder.

    Each class gets the floor of its exact share; the rows left over go to the
    classes with the largest remainders, the larger class first on a tie.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    frac = Fraction(fraction).limit_denominator(10**9)
    total = math.ceil(frac * n)
    shares = {c: Fraction(total * k, n) for c, k in class_counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(shares[c] - quotas[c]), -class_counts[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def seeded_hash(tag: str, seed: int = spec.SEED, identity: tuple[str, ...] = ("row_id",)):
    """A 64-bit hash of the row's identity under a seed and a purpose tag."""
    return F.xxhash64(F.lit(seed), F.lit(tag), *map(F.col, identity))


def stratified_split(rows: DataFrame, label: str = spec.LABEL_COLUMN, fraction: float = spec.TEST_FRACTION,
                     seed: int = spec.SEED, identity: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """(row_id, label, split) with split 'test' for the held-out rows and 'train' for the rest."""
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(counts, fraction)
    ranked = sequence(
        rows.select("row_id", label, seeded_hash("split", seed, identity).alias("_h")),
        key="_h",
        ties=["row_id"],
        partition_by=[label],
        out="_rank",
        key_range=HASH_RANGE,
    )
    quota = F.create_map(*[x for c, q in sorted(quotas.items()) for x in (F.lit(c), F.lit(q))])
    test = F.col("_rank") < F.coalesce(F.try_element_at(quota, F.col(label)), F.lit(0))
    return ranked.select("row_id", label, F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def stratified_folds(train_rows: DataFrame, label: str = spec.LABEL_COLUMN, k: int = spec.N_FOLDS,
                     seed: int = spec.SEED, identity: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """(row_id, label, fold): each class dealt round-robin over k folds in seeded-hash order.

    Each class starts where the previous class stopped, so the overall fold
    sizes also differ by at most one.
    """
    counts = {r[label]: r["n"] for r in train_rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running % k
        running += counts[c]
    ranked = sequence(
        train_rows.select("row_id", label, seeded_hash("fold", seed, identity).alias("_h")),
        key="_h",
        ties=["row_id"],
        partition_by=[label],
        out="_rank",
        key_range=HASH_RANGE,
    )
    start = F.create_map(*[x for c, o in sorted(offsets.items()) for x in (F.lit(c), F.lit(o))])
    fold = F.pmod(F.col("_rank") + F.coalesce(F.try_element_at(start, F.col(label)), F.lit(0)), F.lit(k))
    return ranked.select("row_id", label, fold.cast("int").alias("fold"))

"""Small summaries of intake files that merge into a profile of any set of files.

A summary holds exact counts and three sketches for each feature: of its distinct
values, its quantiles and its frequent values. Summaries merge in any order, within
the same error, so a profile never needs the files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import spec

#: Sizes of the sketches. They keep distinct counts within 5%, and ranks and frequencies within 1% of the values,
#: each with a margin of several standard errors.
DISTINCT_LOG_BUCKETS = 14
QUANTILE_ITEMS = 1000
FREQUENT_ITEMS = 1000

FILE_KEY = ("upload_id", "modified_at", "length")


def summarise_files(files: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row for each file and feature: row counts and sketches.

    ``files`` holds the columns of ``FILE_KEY`` and ``readable``; ``cleaned`` the data rows of the readable ones. Files
    without rows get a summary too, so that they count as read.
    """
    values = [(F.col(feature) + F.lit(0.0)).alias(feature) for feature in spec.FEATURES]  # -0.0 and 0.0 are one value
    rows = cleaned.select("upload_id", F.lit(1).alias("data_row"), *values)
    both = rows.unionByName(files.select(*FILE_KEY, "readable"), allowMissingColumns=True)
    summaries = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.count(feature).alias("non_null"),
            F.expr(f"hll_sketch_agg(cast({feature} as string), {DISTINCT_LOG_BUCKETS})").alias("distinct_sketch"),
            F.expr(f"kll_sketch_agg_double({feature}, {QUANTILE_ITEMS})").alias("quantile_sketch"),
            F.expr(f"approx_top_k_accumulate({feature}, {FREQUENT_ITEMS}) filter (where {feature} is not null)").alias("frequent_sketch"),
        ).alias(f"of_{feature}")
        for feature in spec.FEATURES
    ]
    wide = both.groupBy("upload_id").agg(
        F.max("modified_at").alias("modified_at"), F.max("length").alias("length"), F.max("readable").alias("readable"),
        F.count("data_row").alias("rows"), *summaries,
    )
    return wide.select(*FILE_KEY, "readable", "rows", F.inline(F.array(*[f"of_{feature}" for feature in spec.FEATURES])))


#: How summaries merge: each column and the aggregate over its values.
MERGES = {
    "rows": "sum(rows)",
    "non_null": "sum(non_null)",
    "distinct_sketch": "hll_union_agg(distinct_sketch)",
    "quantile_sketch": "kll_merge_agg_double(quantile_sketch)",
    "frequent_sketch": f"approx_top_k_combine(frequent_sketch, {FREQUENT_ITEMS})",
}


def running_profile(summaries: DataFrame) -> DataFrame:
    """For each month in which a readable file was modified, each feature's profile over all files up to its end.

    The running merge sees one row for each month and feature, however many files there are.
    """
    dated = summaries.where(F.col("readable") & F.col("modified_at").isNotNull())
    monthly = dated.groupBy(F.trunc(F.to_date("modified_at"), "MM").alias("month"), "feature").agg(
        *[F.expr(merge).alias(name) for name, merge in MERGES.items()]
    )
    so_far = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.select("month", "feature", *[F.expr(merge).over(so_far).alias(name) for name, merge in MERGES.items()])
    known = F.col("non_null") > 0
    return running.select(
        "month", "feature", "rows", "non_null",
        F.when(known, F.expr("hll_sketch_estimate(distinct_sketch)")).otherwise(F.lit(0)).cast("bigint").alias("distinct_values"),
        F.when(known, F.expr("kll_sketch_get_quantile_double(quantile_sketch, 0.5D)")).alias("median"),
        F.when(known, F.expr("approx_top_k_estimate(frequent_sketch, 1)[0].item")).alias("common_value"),
    )

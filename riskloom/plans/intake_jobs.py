"""Jobs over the intake files: file status, raw cells, header resolution and cleaning checks.

Each job takes the SparkSession and the folder holding the input tables and
returns a DataFrame; the shared layers are written once (``Layers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.functions import cleaning as C
from riskloom.operators import harmonise as H
from riskloom.operators.profile import unpivot_counts
from riskloom.plans.layers import Layers


def ingest_intake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: format, status (ok, empty, unreadable, unsupported, ignored) and sizes."""
    layers = Layers(spark, tables_dir)
    return layers.files.select("upload_id", "site_id", "path", "format", "status", "n_rows", "n_columns")


def read_upload_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data cell of every readable file as raw text, keyed by file, row and column position."""
    layers = Layers(spark, tables_dir)
    return layers.cells.select("upload_id", "row_number", "col_number", "header", "value")


def resolve_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's raw headers with their normalised form, canonical column (or none) and file count."""
    layers = Layers(spark, tables_dir)
    return layers.resolved_headers.select(
        "site_id", "header", "normalised", "canonical", F.col("n_files").cast("bigint")
    )


def unmatched_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, headers that match no canonical column, with file and non-missing value counts."""
    layers = Layers(spark, tables_dir)
    unmatched = layers.resolved_headers.where(F.col("canonical").isNull())
    values = (
        layers.cells.where(F.col("value").isNotNull())
        .join(unmatched.select("site_id", "header"), ["site_id", "header"], "left_semi")
        .groupBy("site_id", "header")
        .agg(F.count(F.lit(1)).alias("n_values"))
    )
    codes = H.site_attributes(layers.sites).select("site_id", "site_code")
    return (
        unmatched.join(values, ["site_id", "header"], "left")
        .join(codes, "site_id", "left")
        .select(
            "site_id",
            "site_code",
            "header",
            F.col("n_files").cast("bigint"),
            F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        )
    )


def _cells_of(layers: Layers, canonical: tuple[str, ...], non_null: bool) -> DataFrame:
    cells = layers.resolved_cells.where(F.col("canonical").isin(*canonical))
    return cells.where(F.col("value").isNotNull()) if non_null else cells


def extract_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw texts of numeric features and the number the cleaning reads from each."""
    cells = _cells_of(Layers(spark, tables_dir), spec.NUMERIC_FEATURES, True)
    counted = cells.groupBy("value").agg(F.count(F.lit(1)).alias("n_cells"))
    return counted.select("value", C.extract_number(F.col("value")).alias("number"), "n_cells")


def binary_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw yes/no texts of binary features and the bit (1, 0 or missing) each maps to."""
    cells = _cells_of(Layers(spark, tables_dir), spec.BINARY_FEATURES, True)
    counted = cells.groupBy("value").agg(F.count(F.lit(1)).alias("n_cells"))
    return counted.select("value", C.binary_bit(F.col("value")).alias("bit"), "n_cells")


def breast_side_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw breast-side texts (missing included) and their normalised side."""
    cells = _cells_of(Layers(spark, tables_dir), (spec.SIDE_COLUMN,), False)
    counted = cells.groupBy("value").agg(F.count(F.lit(1)).alias("n_cells"))
    side = F.when(F.col("value").isNotNull(), C.side_value(F.col("value")))
    return counted.select("value", side.alias("side"), "n_cells")


def site_label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, each raw diagnosis value and the label (1, 0 or missing) the site's tokens give it."""
    layers = Layers(spark, tables_dir)
    cells = _cells_of(layers, (spec.LABEL_COLUMN,), False)
    counted = cells.groupBy("site_id", "value").agg(F.count(F.lit(1)).alias("n_cells"))
    reg = H.site_attributes(layers.sites)
    return counted.join(reg, "site_id", "left").select(
        "site_id",
        "value",
        C.label_bit(F.col("value"), F.col("positive_tokens"), F.col("negative_tokens")).alias("label"),
        "n_cells",
    )


def lost_values_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and feature, non-missing raw cells that cleaning turns into missing values."""
    cells = _cells_of(Layers(spark, tables_dir), spec.FEATURES, False)
    cleaned = F.when(
        F.col("canonical").isin(*spec.NUMERIC_FEATURES), C.extract_number(F.col("value"))
    ).otherwise(C.binary_bit(F.col("value")))
    return (
        cells.groupBy("site_id", F.col("canonical").alias("feature"))
        .agg(F.count("value").alias("raw_values"), F.count_if(F.col("value").isNotNull() & cleaned.isNull()).alias("lost"))
        .select(
            "site_id",
            "feature",
            F.col("raw_values").cast("bigint"),
            F.col("lost").cast("bigint"),
            F.try_divide(F.col("lost"), F.col("raw_values")).cast("double").alias("lost_share"),
        )
    )


def menopause_coding_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and coded menopause value, row count and mean age, to spot inverted codings."""
    layers = Layers(spark, tables_dir)
    rows = layers.cleaned.where(H.any_feature() & F.col("menopause_coded").isNotNull())
    reg = H.site_attributes(layers.sites).select(
        "site_id", (F.col("menopause_one_means") == "no").alias("flipped_by_registry")
    )
    return (
        rows.groupBy("site_id", F.col("menopause_coded").alias("menopause"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("age").alias("mean_age"))
        .join(reg, "site_id", "left")
        .select("site_id", "menopause", F.col("rows").cast("bigint"), "mean_age", "flipped_by_registry")
    )


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, which canonical columns hold no value at all in its cleaned rows."""
    layers = Layers(spark, tables_dir)
    counts = unpivot_counts(layers.cleaned, ["site_id"], list(spec.COHORT_COLUMNS), "non_null", F.count)
    return counts.select(
        "site_id",
        "column",
        F.col("non_null").cast("bigint"),
        (F.col("non_null") == 0).alias("empty"),
    )


def feature_missingness_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and feature, the share of non-empty cleaned rows whose value is missing."""
    layers = Layers(spark, tables_dir)
    rows = layers.cleaned.where(H.any_feature())
    counts = unpivot_counts(rows, ["site_id"], list(spec.FEATURES), "non_null", F.count)
    return counts.select(
        "site_id",
        F.col("column").alias("feature"),
        F.col("_rows").cast("bigint").alias("rows"),
        (F.lit(1.0) - F.col("non_null") / F.col("_rows")).alias("missing_share"),
    )


def dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, rows with no feature value, rows kept and rows removed as repeats."""
    layers = Layers(spark, tables_dir)
    read = layers.cleaned.select(F.lit(True).alias("_read"), H.any_feature().alias("_any"))
    kept = layers.cohort.select(F.lit(False).alias("_read"), F.lit(True).alias("_any"))
    totals = read.unionByName(kept).agg(
        F.count_if(F.col("_read")).alias("rows_read"),
        F.count_if(F.col("_read") & ~F.col("_any")).alias("rows_all_null"),
        F.count_if(~F.col("_read")).alias("rows_kept"),
    )
    return totals.select(
        F.col("rows_read").cast("bigint"),
        F.col("rows_all_null").cast("bigint"),
        F.col("rows_kept").cast("bigint"),
        (F.col("rows_read") - F.col("rows_all_null") - F.col("rows_kept")).cast("bigint").alias(
            "rows_removed_as_repeats"
        ),
    )


def site_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality line per registered site: files, failures, rows, labels and unmatched headers."""
    layers = Layers(spark, tables_dir)
    files = layers.files.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "ok").alias("files_ok"),
        F.count_if(F.col("status").isin("empty", "unreadable", "unsupported")).alias("files_failed"),
    )
    rows = layers.cleaned.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~H.any_feature()).alias("rows_all_null"),
        F.count_if(F.col(spec.LABEL_COLUMN).isin(0, 1)).alias("rows_labelled"),
        F.count_if(F.col(spec.LABEL_COLUMN) == 1).alias("_positives"),
    )
    unmatched = (
        layers.resolved_headers.where(F.col("canonical").isNull())
        .groupBy("site_id")
        .agg(F.countDistinct("header").alias("unmatched_headers"))
    )
    base = layers.sites.select("site_id", "site_code")
    zero = F.lit(0).cast("bigint")
    return (
        base.join(files, "site_id", "left")
        .join(rows, "site_id", "left")
        .join(unmatched, "site_id", "left")
        .select(
            "site_id",
            "site_code",
            *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("files", "files_ok", "files_failed",
                                                                          "rows_read", "rows_all_null",
                                                                          "rows_labelled")],
            F.try_divide(F.col("_positives"), F.col("rows_labelled")).cast("double").alias("positive_share"),
            F.coalesce(F.col("unmatched_headers"), zero).cast("bigint").alias("unmatched_headers"),
        )
    )


def notebook_cleaning_recipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable file's rows cleaned by the exploratory notebook's recipe (exact renames, recodes, flags)."""
    from riskloom.operators.recipes import recipe_rows

    layers = Layers(spark, tables_dir)
    return recipe_rows(layers.rows, layers.headers)


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose bytes are identical to another upload's (re-sent files), with the earliest copy.

    Files are grouped by a SHA-256 of their bytes. The per-group counts are
    pre-aggregated and joined back by hash, so a group holding many copies
    is never collected into one row (adaptive execution splits a skewed
    join partition).
    """
    uploads = Layers(spark, tables_dir).uploads.select(
        "upload_id", "site_id", "path", "modified_at", F.sha2(F.col("content"), 256).alias("content_sha256")
    )
    groups = uploads.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.min("upload_id").alias("first_upload_id")
    ).where(F.col("copies") > 1)
    return uploads.join(groups, "content_sha256").select(
        "upload_id", "site_id", "path", "modified_at", "content_sha256",
        F.col("copies").cast("bigint"), "first_upload_id",
    )


def intake_file_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that were not read, with their status and the reason (never fatal to the other files)."""
    layers = Layers(spark, tables_dir)
    return layers.files.where(F.col("status") != "ok").select("upload_id", "site_id", "path", "format", "status",
                                                              "reason")

"""Jobs over the harmonised cohort: the cohort itself, its profile, splits and fitted preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators import features as FT
from riskloom.operators.profile import approx_quartiles, distinct_values as distinct_value_counts, table_profile
from riskloom.plans.layers import Layers

LOW_CARDINALITY_COLUMNS = (
    "menopause",
    "breastfeeding",
    "exercise",
    "alcohol",
    "tobacco",
    "allergies",
    "children",
    "nrelbc",
    "breast_side",
    "cancer",
)


def harmonise_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical screening table merged from every readable intake file."""
    return Layers(spark, tables_dir).cohort.select(*spec.COHORT_COLUMNS)


def build_labelled_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows with a valid 0/1 label and a stable row id; fails when none remains."""
    return Layers(spark, tables_dir).labelled.select("row_id", *spec.COHORT_COLUMNS)


def profile_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, type, non-null and missing count of each cohort column, in table order."""
    cohort = Layers(spark, tables_dir).cohort.select(*spec.COHORT_COLUMNS)
    return table_profile(cohort, list(spec.COHORT_COLUMNS))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values (missing included) of the low-cardinality cohort columns, with row counts."""
    cohort = Layers(spark, tables_dir).cohort
    return distinct_value_counts(cohort, list(LOW_CARDINALITY_COLUMNS)).select(
        "column", "value", F.col("n_rows").cast("bigint")
    )


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and exact non-null counts of each numeric feature."""
    cohort = Layers(spark, tables_dir).cohort
    return approx_quartiles(cohort, list(spec.NUMERIC_FEATURES))


def preview_cohort(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The labelled rows with the smallest row ids (a top-n read, so the limit is the feature)."""
    return Layers(spark, tables_dir).labelled.orderBy("row_id").limit(n)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out assignment of each labelled row: 'test' for the stratified 20%, else 'train'."""
    return Layers(spark, tables_dir).split.select("row_id", F.col(spec.LABEL_COLUMN).cast("int"), "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation fold (0, 1, 2) of each training row, classes spread evenly."""
    split = Layers(spark, tables_dir).split.where(F.col("split") == "train")
    return split.select("row_id", F.col(spec.LABEL_COLUMN).cast("int"), F.col("fold").cast("int"))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each label overall and in the training and hold-out splits."""
    split = Layers(spark, tables_dir).split
    tagged = split.select(F.explode(F.array(F.lit("all"), F.col("split"))).alias("split"), spec.LABEL_COLUMN)
    counts = tagged.groupBy("split", spec.LABEL_COLUMN).agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window

    per_split = Window.partitionBy("split")
    return counts.select(
        "split",
        F.col(spec.LABEL_COLUMN).cast("int"),
        F.col("n").cast("bigint"),
        (F.col("n") / F.sum("n").over(per_split)).alias("share"),
    )


def imbalance_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class weight of the training rows: negatives over positives, never below 1."""
    train = Layers(spark, tables_dir).split.where(F.col("split") == "train")
    counts = train.agg(
        F.count_if(F.col(spec.LABEL_COLUMN) == 0).alias("negatives"),
        F.count_if(F.col(spec.LABEL_COLUMN) == 1).alias("positives"),
    )
    return counts.select(
        F.col("negatives").cast("bigint"),
        F.col("positives").cast("bigint"),
        F.greatest(F.lit(1.0), F.col("negatives") / F.greatest(F.lit(1), F.col("positives"))).alias("weight"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias(
            "notebook_weight"
        ),
    )


def whole_table_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature's missing values filled with its median over the whole labelled table."""
    labelled = Layers(spark, tables_dir).labelled
    medians = FT.whole_table_medians(labelled, spec.FEATURES)
    return FT.fill_with(labelled.select("row_id", *spec.COHORT_COLUMNS), medians)


def _fit_on_labelled(spark: SparkSession, tables_dir: str) -> FT.PreprocessingState:
    return FT.fit_preprocessing(Layers(spark, tables_dir).labelled)


def fit_median_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fill value and non-null count of each imputed numeric feature."""
    state = _fit_on_labelled(spark, tables_dir)
    rows = [(c, state.fills[c], state.n_values[c]) for c in spec.SCALED_FEATURES]
    return spark.createDataFrame(rows, "column string, fill double, n_values bigint")


def fit_mode_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value (smaller on a tie) and non-null count of each binary feature."""
    state = _fit_on_labelled(spark, tables_dir)
    rows = [(c, state.fills[c], state.n_values[c]) for c in spec.BINARY_FEATURES]
    return spark.createDataFrame(rows, "column string, fill double, n_values bigint")


def fit_standard_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each numeric feature after filling."""
    state = _fit_on_labelled(spark, tables_dir)
    rows = [(c, state.means[c], state.scales[c]) for c in spec.SCALED_FEATURES]
    return spark.createDataFrame(rows, "column string, mean double, scale double")


def fit_preprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole fitted preprocessing state in feature order, also saved for scoring."""
    return Layers(spark, tables_dir).preprocessing.frame(spark)


def apply_preprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows transformed by the saved state: filled, standardised, nrelbc as is."""
    layers = Layers(spark, tables_dir)
    transformed = layers.preprocessing.transform(layers.labelled, keep=["row_id", spec.LABEL_COLUMN])
    return transformed.select("row_id", *spec.FEATURES, F.col(spec.LABEL_COLUMN).cast("int"))


def fit_side_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-encoding dictionary of breast side, with 'unknown' always present."""
    return FT.side_dictionary(Layers(spark, tables_dir).labelled)

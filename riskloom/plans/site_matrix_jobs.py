"""Each site's whole raw table as numbers, for columns that the canonical cohort leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.functions.cleaning import strict_number
from riskloom.operators.ordering import sequence
from riskloom.plans.layers import Layers
from riskloom.session import materialize
from riskloom.sources import intake

COLUMN = ["site_id", "header"]
UNKNOWN = "unknown"


def site_cells(layers: Layers) -> DataFrame:
    """One row for each data row of a site and each header that any of its files has, the label's left out.

    A header that a file lacks is missing in its rows; of a repeated header the first counts.
    """
    labels = layers.resolved_headers.where(F.col("canonical").isNull() | (F.col("canonical") != spec.LABEL_COLUMN))
    headers = labels.groupBy("site_id").agg(F.sort_array(F.collect_set("header")).alias("columns"))
    files = intake.file_headers(layers.records).join(headers, "site_id")
    places = F.transform("columns", lambda name: F.struct(name.alias("header"), F.array_position("headers", name).cast("int").alias("at")))
    rows = intake.with_file_table(layers.rows, files.select("upload_id", places.alias("places")))
    cells = F.transform("places", lambda place: F.struct(
        place["header"].alias("header"), F.when(place["at"] > 0, F.try_element_at("values", place["at"])).alias("value")
    ))
    return rows.select("site_id", "upload_id", "row_number", F.inline(cells))


def _text_order(text: str) -> F.Column:
    """A number that grows with the first six bytes of a text, hence with its code points."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")


def column_state(counts: DataFrame) -> DataFrame:
    """Type, median, mean and deviation of each column with a value, from its (site_id, header, value, n) rows."""
    counts = counts.withColumn("number", strict_number(F.col("value")) + F.lit(0.0))
    columns = counts.groupBy(*COLUMN).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("present"),
        F.sum(F.when(F.col("number").isNotNull(), F.col("n")).otherwise(0)).alias("numbers"),
    ).where(F.col("present") > 0).withColumn("is_number", 2 * F.col("numbers") > F.col("present"))
    numbers = counts.where(F.col("number").isNotNull()).groupBy(*COLUMN, "number").agg(F.sum("n").alias("n"))
    numbers = numbers.join(columns.where("is_number"), COLUMN)
    ranked = sequence(numbers, key="number", partition_by=COLUMN, running={"upto": "n"})
    low, high = F.floor((F.col("numbers") + 1) / 2), F.floor((F.col("numbers") + 2) / 2)
    middle = ranked.groupBy(*COLUMN).agg(
        ((F.min(F.when(F.col("upto") >= low, F.col("number"))) + F.min(F.when(F.col("upto") >= high, F.col("number")))) / 2).alias("median"),
        F.sum(F.col("number") * F.col("n")).alias("total"), (F.min("number") == F.max("number")).alias("constant"),
    )
    filled = F.col("rows") - F.col("numbers")
    means = columns.join(middle, COLUMN, "left").withColumn("mean", (F.col("total") + filled * F.col("median")) / F.col("rows"))
    spread = numbers.select(*COLUMN, "number", "n").join(means.select(*COLUMN, "mean"), COLUMN).groupBy(*COLUMN).agg(
        F.sum(F.col("n") * F.pow(F.col("number") - F.col("mean"), 2)).alias("squares")
    )
    deviation = F.sqrt((F.col("squares") + filled * F.pow(F.col("median") - F.col("mean"), 2)) / F.col("rows"))
    return means.join(spread, COLUMN, "left").select(*COLUMN, "is_number", "median", "mean", "constant", deviation.alias("deviation"))


def site_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's raw table in numbers: numeric columns filled and standardised, text columns encoded.

    A column is numeric when over half of its values are. All figures come from
    the counts of distinct values, which are written once.
    """
    layers = Layers(spark, tables_dir)
    cells = site_cells(layers)
    counts = materialize(
        spark, layers.path("site_value_counts"), lambda: cells.groupBy(*COLUMN, "value").agg(F.count(F.lit(1)).alias("n"))
    )
    state = materialize(spark, layers.path("site_column_state"), lambda: column_state(counts))
    texts = state.where(~F.col("is_number")).select(*COLUMN)

    def codes() -> DataFrame:
        found = counts.join(texts, COLUMN).select(*COLUMN, F.coalesce("value", F.lit(UNKNOWN)).alias("text")).distinct()
        return sequence(found.withColumn("order", _text_order("text")), key="order", ties=["text"], partition_by=COLUMN, out="code").drop("order")

    coded = materialize(spark, layers.path("site_text_codes"), codes)
    number = F.coalesce(strict_number(F.col("value")), F.col("median"))
    scaled = F.when(F.col("constant"), 0.0).otherwise((number - F.col("mean")) / F.col("deviation"))
    keys = ["site_id", "upload_id", "row_number", "header"]
    numeric = cells.join(state.where("is_number"), COLUMN).select(*keys, F.lit("number").alias("column_type"), scaled.alias("value"))
    textual = cells.select(*keys, F.coalesce("value", F.lit(UNKNOWN)).alias("text")).join(coded, [*COLUMN, "text"])
    return numeric.unionByName(textual.select(*keys, F.lit("text").alias("column_type"), F.col("code").cast("double").alias("value")))

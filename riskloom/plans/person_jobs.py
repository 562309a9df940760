"""Jobs that keep different people with equal answers apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators import harmonise as H
from riskloom.plans.layers import Layers
from riskloom.session import materialize
from riskloom.sources import intake


def record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row with a feature: its file and line, its cleaned values, and the key of the record it is a copy of.

    The key is a digest of the site, the headers and all raw cells, patient numbers and unknown columns included, so it
    depends on no other file.
    """
    layers = Layers(spark, tables_dir)

    def build() -> DataFrame:
        headers = intake.file_headers(layers.records).dropDuplicates(["upload_id"])
        headers = headers.select("upload_id", F.sha2(F.to_json("headers"), 256).alias("header_key"))
        site = F.coalesce(F.col("site_id").cast("string"), F.lit(""))
        key = F.sha2(F.concat_ws("|", site, "header_key", F.to_json("values")), 256)
        rows = intake.with_file_table(layers.rows, headers).withColumn("source_key", key)
        raw = H.canonical_raw_rows(rows, layers.headers, layers.sites, keep=("source_key",))
        cleaned = H.clean_rows(raw, layers.sites, keep=("source_key",)).where(H.any_feature())
        return cleaned.select("source_key", "upload_id", "row_number", "site_id", *spec.COHORT_COLUMNS)

    return materialize(spark, layers.path("record_lines"), build)


def person_level_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each record that a site sent, with its number of copies over all files.

    Only copies collapse: the merged cohort keeps equal answers once, while this table keeps the people who gave them.
    ``record_lines`` leads from a record to its files and lines.
    """
    columns = ("source_key", "site_id", *spec.COHORT_COLUMNS)

    def build() -> DataFrame:
        # A record's copies have equal values, so grouping by all columns groups by the key, with small partial counts.
        copies = record_lines(spark, tables_dir).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        return copies.select(*columns, "copies")

    return materialize(spark, Layers(spark, tables_dir).path("person_cohort"), build)

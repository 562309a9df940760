"""Jobs that follow the cohort over time from saved summaries of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from riskloom.operators import harmonise as H
from riskloom.operators.file_profiles import FILE_KEY, running_profile, summarise_files
from riskloom.session import path_exists, stream_workspace
from riskloom.sources import intake
from riskloom.sources.tables import read_table


def _same_file(left: DataFrame, right: DataFrame) -> list:
    return [left[c].eqNullSafe(right[c]) for c in FILE_KEY]


def _summarise_new_files(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Read the uploads that the store lacks, and add their summaries to it."""
    uploads = read_table(spark, tables_dir, "uploads")
    fresh = uploads.select(*FILE_KEY, F.col("_metadata.file_path").alias("part"))
    if path_exists(spark, store):
        known = spark.read.parquet(store).select(*FILE_KEY).distinct()
        fresh = fresh.join(known, _same_file(fresh, known), "left_anti")
    # The uploads' bytes are read from the table's parts that hold new ones, and from no other part.
    parts = [row["part"] for row in fresh.select("part").distinct().collect()]
    if not parts:
        return
    content = spark.read.schema(uploads.schema).parquet(*parts)
    content = content.join(fresh, _same_file(content, fresh), "left_semi")
    records = intake.parse_uploads(content).persist(StorageLevel.DISK_ONLY)
    try:
        sites = read_table(spark, tables_dir, "sites")
        cleaned = H.clean_rows(H.canonical_raw_rows(intake.data_rows(records), intake.upload_headers(records), sites), sites)
        readable = intake.file_headers(records).select("upload_id", F.lit(True).alias("found")).distinct()
        files = fresh.join(readable, "upload_id", "left").select(*FILE_KEY, F.coalesce("found", F.lit(False)).alias("readable"))
        summarise_files(files, cleaned).write.mode("append").parquet(store)
    finally:
        records.unpersist()


def cohort_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how the features of all data rows received so far are distributed.

    Each file is read once and leaves a summary. A later run reads new files only, and merges the summaries of the files
    that the uploads table still lists, so a withdrawn file drops out without any reading.
    """
    store = stream_workspace(spark, tables_dir, "file_profiles")
    _summarise_new_files(spark, tables_dir, store)
    summaries = spark.read.parquet(store).dropDuplicates([*FILE_KEY, "feature"])
    listed = read_table(spark, tables_dir, "uploads").select(*FILE_KEY)
    return running_profile(summaries.join(listed, _same_file(summaries, listed), "left_semi"))

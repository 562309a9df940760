"""Loading the named input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table."""
    return spark.read.parquet(table_path(tables_dir, name))

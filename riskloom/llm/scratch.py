"""Intermediate tables that a job writes once and reads several times.

They are Parquet tables in the shared checkpoint folder, so they cut lineage, survive lost executors and give
the optimizer exact sizes. A job may drop tables it no longer reads; it removes only folders it made itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import checkpoint_root


class Scratch:
    """The intermediate tables of one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self.made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table.

        Zstandard streams each page; the default codec holds whole pages outside the heap, and pages of long texts are large.
        """
        path = f"{self.folder}/{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self.made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and reads no more."""
        jvm = self.spark.sparkContext._jvm
        for path in {f"{self.folder}/{name}" for name in names} & self.made:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self.made.discard(path)


def as_row(df: DataFrame) -> Column:
    """All columns as one struct named ``row``, so that columns added beside it cannot clash with them."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row")


def from_row(columns: list[str], **changed: Column) -> list[Column]:
    """The columns of ``row`` again, some of them changed."""
    return [changed.get(name, F.col("row")[name]).alias(name) for name in columns]

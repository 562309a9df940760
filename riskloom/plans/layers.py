"""The written tables every job builds on, each computed once per input folder.

``records``  every decoded file: status lines with headers, and data rows with their cells
``cleaned``  one cleaned row per data row, before dropping empty and repeated rows
``cohort``   the canonical cohort: non-empty rows, equal rows kept once
``labelled`` cohort rows with a 0/1 label and a stable ``row_id``
``split``    hold-out assignment and cross-validation fold of each labelled row
``decoded_requests`` one row per distinct request with its decoded body
``intake_files``, ``quarantined_requests`` the per-file status table and the set-aside requests

Each is written as Parquet under the session's checkpoint folder (see
``riskloom.session``) the first time a job needs it, which also cuts the
lineage that later jobs would otherwise recompute.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators import features as FT
from riskloom.operators import harmonise as H
from riskloom.operators import requests as RQ
from riskloom.operators.ordering import HASH_RANGE, sequence
from riskloom.operators.sampling import stratified_folds, stratified_split
from riskloom.session import materialize, workspace
from riskloom.sources import intake
from riskloom.sources.tables import read_table


#: The input tables that the cohort and all its layers are made of, and those of the request layers.
COHORT_TABLES = ("uploads", "sites")
REQUEST_TABLES = ("assessment_requests",)


class NoLabelledRows(RuntimeError):
    """Raised when harmonising leaves no row with a valid 0/1 label."""


class Layers:
    """Lazily written layers over one folder of input tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str, inputs: tuple[str, ...] = COHORT_TABLES) -> str:
        return workspace(self.spark, self.tables_dir, name, inputs=inputs)

    # ------------------------------------------------------------ inputs
    @cached_property
    def uploads(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "uploads")

    @cached_property
    def sites(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "sites")

    @cached_property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "assessment_requests")

    # ------------------------------------------------------------ intake
    @cached_property
    def records(self) -> DataFrame:
        return materialize(
            self.spark, self.path("intake_records"), lambda: intake.parse_uploads(self.uploads), ["record"]
        )

    @cached_property
    def files(self) -> DataFrame:
        return materialize(self.spark, self.path("intake_files"), lambda: intake.file_status(self.uploads, self.records))

    @cached_property
    def headers(self) -> DataFrame:
        return intake.upload_headers(self.records)

    @cached_property
    def cells(self) -> DataFrame:
        return intake.upload_cells(self.records)

    @cached_property
    def rows(self) -> DataFrame:
        return intake.data_rows(self.records)

    @cached_property
    def resolved_cells(self) -> DataFrame:
        return H.resolved_cells(self.rows, intake.file_headers(self.records), self.sites)

    @cached_property
    def resolved_headers(self) -> DataFrame:
        return H.resolve_headers(self.headers, self.sites)

    # ------------------------------------------------------------ cohort
    @cached_property
    def cleaned(self) -> DataFrame:
        return materialize(
            self.spark,
            self.path("cleaned_rows"),
            lambda: H.clean_rows(H.canonical_raw_rows(self.rows, self.headers, self.sites), self.sites),
        )

    @cached_property
    def cohort(self) -> DataFrame:
        return materialize(self.spark, self.path("cohort"), lambda: H.harmonise(self.cleaned))

    @cached_property
    def labelled(self) -> DataFrame:
        def build() -> DataFrame:
            rows = H.labelled(self.cohort).withColumn("_key", H.row_key())
            if rows.limit(1).count() == 0:
                raise NoLabelledRows("no harmonised row carries a valid 0/1 label")
            ranked = sequence(rows, key="_key", ties=list(spec.COHORT_COLUMNS), out="_seq", key_range=HASH_RANGE)
            return ranked.select((F.col("_seq") + 1).alias("row_id"), *spec.COHORT_COLUMNS)

        return materialize(self.spark, self.path("labelled_cohort"), build)

    @cached_property
    def split(self) -> DataFrame:
        def build() -> DataFrame:
            # Written first, since the folds go over it several times.
            split = materialize(self.spark, self.path("holdout"), lambda: stratified_split(self.labelled, identity=spec.COHORT_COLUMNS))
            train = self.labelled.join(split.where(F.col("split") == "train").select("row_id"), "row_id", "left_semi")
            folds = stratified_folds(train, identity=spec.COHORT_COLUMNS).select("row_id", "fold")
            return split.join(folds, "row_id", "left")

        return materialize(self.spark, self.path("split"), build)

    @cached_property
    def preprocessing(self) -> FT.PreprocessingState:
        """The preprocessing state fitted on all labelled rows, written once and then loaded."""
        saved = materialize(
            self.spark, self.path("preprocessing_state"),
            lambda: FT.fit_preprocessing(self.labelled).frame(self.spark).coalesce(1),
        )
        return FT.PreprocessingState.from_frame(saved)

    # ------------------------------------------------------------ requests
    @cached_property
    def decoded_requests(self) -> DataFrame:
        """One row per distinct request with its body decoded (kind, n_values, 13 feature texts)."""
        return materialize(
            self.spark, self.path("decoded_requests", REQUEST_TABLES), lambda: RQ.decoded(RQ.distinct_requests(self.requests))
        )

    @cached_property
    def quarantined_requests(self) -> DataFrame:
        """Requests whose body cannot become a record, with the reason."""
        return materialize(self.spark, self.path("quarantined_requests", REQUEST_TABLES), lambda: RQ.quarantined(self.decoded_requests))

    def labelled_with_split(self) -> DataFrame:
        """Labelled rows with their split and fold, joined once: a training reads them many times."""
        return materialize(
            self.spark, self.path("labelled_split"), lambda: self.labelled.join(self.split.drop(spec.LABEL_COLUMN), "row_id")
        )

"""Jobs over the assessment requests: decoding, quarantine, cleaning, bands, advice and timing.

The per-request decisions here use the stand-in score, so they can be checked
without a model; ``model_jobs`` scores the same requests with the trained model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.functions.cleaning import stand_in_points, token
from riskloom.operators import requests as RQ
from riskloom.operators import scoring as SC
from riskloom.plans.layers import Layers


class RequestLayers:
    """Decoded, de-duplicated requests of one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.layers = Layers(spark, tables_dir)

    @cached_property
    def decoded(self) -> DataFrame:
        return self.layers.decoded_requests

    @cached_property
    def accepted(self) -> DataFrame:
        return RQ.accepted(self.decoded)

    @cached_property
    def cleaned(self) -> DataFrame:
        return RQ.cleaned_features(self.accepted, keep=("request_id", "site_id", "threshold_high",
                                                         "threshold_medium", "debug", "received_at"))


def with_thresholds(frame: DataFrame, default_high: float | None = None) -> DataFrame:
    """Add resolved threshold_high / threshold_medium (and their sources) from the override texts."""
    high, high_src = SC.resolved_threshold(F.col("threshold_high"),
                                           spec.DEFAULT_THRESHOLD_HIGH if default_high is None else default_high)
    medium, medium_src = SC.resolved_threshold(F.col("threshold_medium"), spec.DEFAULT_THRESHOLD_MEDIUM)
    return (
        frame.withColumn("source_high", high_src)
        .withColumn("source_medium", medium_src)
        .withColumn("threshold_high", high)
        .withColumn("threshold_medium", medium)
    )


def _banded(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = RequestLayers(spark, tables_dir).cleaned
    scored = with_thresholds(cleaned).withColumn("score", stand_in_points() / 100.0)
    band = SC.risk_band(F.col("score"), F.col("threshold_high"), F.col("threshold_medium"))
    return scored.withColumn("risk_category", band).withColumn("pred", SC.band_prediction(F.col("risk_category")))


def quarantine_bad_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests set aside with a reason: empty, invalid_json, not_object or bad_length (a written table)."""
    return Layers(spark, tables_dir).quarantined_requests


def decode_named_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named-key bodies as one record per request, each known feature's value kept as text."""
    dec = RequestLayers(spark, tables_dir).decoded
    return dec.where(F.col("kind") == "named").select("request_id", *spec.FEATURES)


def decode_positional_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional form bodies bound to features by position (13 values, or 12 without exercise)."""
    dec = RequestLayers(spark, tables_dir).decoded
    return dec.where(F.col("kind") == "positional").select(
        "request_id", F.col("n_values").cast("int"), *spec.FEATURES
    )


def clean_request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 cleaned, unimputed features of each accepted request."""
    return RequestLayers(spark, tables_dir).cleaned.select("request_id", *spec.FEATURES)


def validate_request_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intake form's field violations of each accepted request, and whether it is valid."""
    cleaned = RequestLayers(spark, tables_dir).cleaned
    return cleaned.select("request_id", RQ.form_violations().alias("violations")).withColumn(
        "valid", F.size("violations") == 0
    )


def zero_default_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen-value form submissions with blank or unparseable fields set to 0."""
    dec = RequestLayers(spark, tables_dir).decoded
    return RQ.zero_default(dec.where((F.col("kind") == "positional") & (F.col("n_values") == 13)))


def resolve_thresholds(spark: SparkSession, tables_dir: str, default_high: float | None = None) -> DataFrame:
    """Each request's high and medium cuts from its overrides, else the defaults."""
    dec = RequestLayers(spark, tables_dir).decoded
    return with_thresholds(dec, default_high).select(
        "request_id", "threshold_high", "threshold_medium", "source_high", "source_medium"
    )


def assign_risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in score, resolved cuts, risk band and prediction of each accepted request."""
    return _banded(spark, tables_dir).select(
        "request_id", "score", "threshold_high", "threshold_medium", "risk_category", "pred"
    )


def risk_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score as a percentage rounded half up to two decimals, and to one for display."""
    banded = _banded(spark, tables_dir)
    return banded.select(
        "request_id", SC.percent(F.col("score"), 2).alias("risk_percent"),
        SC.percent(F.col("score"), 1).alias("display_percent"),
    )


def _lifestyle(prefix: str = "") -> F.Column:
    def c(name: str) -> F.Column:
        return F.col(prefix + name)

    return SC.lifestyle_codes(c("tobacco"), c("alcohol"), c("exercise"), c("imc"), c("breastfeeding"), c("children"))


def lifestyle_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered lifestyle advice codes triggered by each request's cleaned answers."""
    cleaned = RequestLayers(spark, tables_dir).cleaned
    return cleaned.select("request_id", _lifestyle().alias("lifestyle"))


def medical_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered medical advice codes from the score tier and family history."""
    banded = _banded(spark, tables_dir)
    return banded.select("request_id", "score", SC.medical_codes(F.col("score"), F.col("nrelbc")).alias("medical"))


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result screen's words: band label, risk status and advice texts."""
    banded = _banded(spark, tables_dir)
    return banded.select(
        "request_id",
        SC.band_label(F.col("risk_category")).alias("band_label"),
        SC.status_label(F.col("pred")).alias("status_label"),
        SC.advice_text(_lifestyle()).alias("lifestyle_text"),
        SC.advice_text(SC.medical_codes(F.col("score"), F.col("nrelbc"))).alias("medical_text"),
    )


def recommendation_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each advice code is given, per sending site and list."""
    banded = _banded(spark, tables_dir)
    lists = F.array(
        F.struct(F.lit("lifestyle").alias("list"), _lifestyle().alias("codes")),
        F.struct(F.lit("medical").alias("list"), SC.medical_codes(F.col("score"), F.col("nrelbc")).alias("codes")),
    )
    exploded = banded.select("site_id", F.inline(lists)).select(
        "site_id", "list", F.explode(F.array_distinct("codes")).alias("code")
    )
    return exploded.groupBy("site_id", "list", "code").agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"))


def late_requests_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending site: requests, with client time, late by over an hour, clock ahead, largest delay."""
    requests = Layers(spark, tables_dir).decoded_requests
    delay = F.expr("timestampdiff(MICROSECOND, submitted_at, received_at)")
    return (
        requests.select("site_id", "submitted_at", delay.alias("delay_us"))
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("submitted_at").alias("with_client_time"),
            F.count_if(F.col("delay_us") > 3_600_000_000).alias("late"),
            F.count_if(F.col("delay_us") < 0).alias("clock_ahead"),
            F.max("delay_us").alias("max_delay_us"),
        )
        .select(
            "site_id",
            *[F.col(c).cast("bigint") for c in ("requests", "with_client_time", "late", "clock_ahead")],
            F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def processed_feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For requests asking for debug output, the 13 feature values the model sees after preprocessing."""
    cleaned = RequestLayers(spark, tables_dir).cleaned
    state = Layers(spark, tables_dir).preprocessing
    debug = cleaned.where(token(F.col("debug")) == "true")
    transformed = state.transform(debug, keep=["request_id"])
    pairs = [x for f in spec.FEATURES for x in (F.lit(f), F.col(f))]
    return transformed.select("request_id", F.create_map(*pairs).alias("processed"))


def request_volume_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct requests per channel and sending site, with how many were quarantined."""
    dec = RequestLayers(spark, tables_dir).decoded
    return (
        dec.groupBy(F.to_date("received_at").alias("day"), "channel", "site_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("kind").isin(*RQ.BAD_REASONS)).alias("quarantined"),
        )
        .select(
            "day", "channel", "site_id", F.col("requests").cast("bigint"), F.col("quarantined").cast("bigint"),
            (F.col("quarantined") / F.col("requests")).alias("quarantine_share"),
        )
    )

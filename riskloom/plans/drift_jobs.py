"""How far live requests have moved away from the cohort that the model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.operators.ordering import sequence
from riskloom.plans.layers import Layers
from riskloom.plans.request_jobs import RequestLayers

TENTHS = 10


def _cells(*keep: Column) -> list[Column]:
    """``keep`` and one row for each feature: its name and value."""
    return [*keep, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in spec.FEATURES]))]


def decile_cuts(counts: DataFrame) -> dict[str, list[float]]:
    """Per feature, the distinct values at the ranks ceil(k n / 10), k = 1 to 9, of (feature, value, n) rows.

    At most nine values a feature reach the driver.
    """
    values = counts.where(F.col("value").isNotNull())
    ranked = sequence(values, key="value", partition_by=["feature"], running={"upto": "n"})
    totals = values.groupBy("feature").agg(F.sum("n").alias("total"))
    ranks = F.transform(F.sequence(F.lit(1), F.lit(TENTHS - 1)), lambda k: F.ceil(k * F.col("total") / TENTHS))
    hit = F.exists(ranks, lambda rank: (rank > F.col("upto") - F.col("n")) & (rank <= F.col("upto")))
    cuts: dict[str, list[float]] = {f: [] for f in spec.FEATURES}
    for row in ranked.join(totals, "feature").where(hit).select("feature", "value").collect():
        cuts[row["feature"]].append(row["value"])
    return {f: sorted(found) for f, found in cuts.items()}


def value_group(cuts: dict[str, list[float]]) -> Column:
    """0 for a missing value, else one more than the number of cuts below it."""
    per_feature = F.create_map(*[
        x for f, found in cuts.items() for x in (F.lit(f), F.array(*map(F.lit, found)).cast("array<double>"))
    ])
    below = F.size(F.filter(per_feature[F.col("feature")], lambda cut: cut < F.col("value")))
    return F.when(F.col("value").isNull(), 0).otherwise(below + 1)


def request_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and feature: missing share, mean and population stability index of live requests against the cohort.

    The index compares shares over the cohort's tenths and the missing values;
    half a row is added to each group, so that empty ones stay finite.
    """
    cohort = Layers(spark, tables_dir).labelled.select(*_cells()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    cuts = decile_cuts(cohort)
    group = value_group(cuts).alias("group")
    known = {f: [0] * (len(found) + 2) for f, found in cuts.items()}
    for row in cohort.groupBy("feature", group).agg(F.sum("n").alias("n")).collect():
        known[row["feature"]][row["group"]] = row["n"]

    def share(count: Column | float, rows: Column | float, groups: Column | int) -> Column | float:
        return (count + 0.5) / (rows + 0.5 * groups)

    expected = F.create_map(*[
        x for f, counts in known.items() for x in (F.lit(f), F.array(*[F.lit(share(n, sum(counts), len(counts))) for n in counts]))
    ])
    month = F.trunc(F.to_date("received_at"), "MM").alias("month")
    live = RequestLayers(spark, tables_dir).cleaned.select(*_cells(month))
    counted = live.groupBy("month", "feature", group).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    months = counted.groupBy("month", "feature").agg(
        F.sum("n").alias("requests"), F.coalesce(F.sum(F.when(F.col("group") == 0, F.col("n"))), F.lit(0)).alias("missing"),
        F.sum("total").alias("total"), F.map_from_entries(F.collect_list(F.struct("group", "n"))).alias("counts"),
    ).withColumn("expected", expected[F.col("feature")])

    def term(q: Column, k: Column) -> Column:
        p = share(F.coalesce(F.try_element_at("counts", k), F.lit(0)), F.col("requests"), F.size("expected"))
        return (p - q) * F.log(p / q)

    return months.select(
        "month", "feature", "requests", (F.col("missing") / F.col("requests")).alias("missing_share"),
        F.try_divide(F.col("total"), F.col("requests") - F.col("missing")).alias("mean"),
        F.aggregate(F.transform("expected", term), F.lit(0.0), lambda a, x: a + x).alias("psi"),
    )

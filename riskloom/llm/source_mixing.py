"""Mixing sources to target weights by weighted fair queueing.

The documents of each source wait in a shuffled queue, which is served again once it has been read through. A
document's virtual finish time is the number of its source's words up to and including it, divided by the
source's target. Taking documents in the order of their finish times until the budget is spent gives every
source its share. Since a source's documents finish in queue order, the outcome is one place in each queue
per pass, a small table that is then applied to the documents without moving them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch, as_row, from_row
from riskloom.operators.ordering import HASH_RANGE, sequence
from riskloom.sources.tables import read_table

#: Weights of the sources in code point order (null last), repeating.
WEIGHTS = (5, 2, 1)
#: The mix holds this many times the words of all documents.
BUDGET_SHARE = 1.5
#: How often a document may be taken.
MAX_PASSES = 2
ROWS_PER_BUCKET = 20_000


def queue_place(doc_id: Column, text: Column) -> Column:
    """Where a document stands in its source's shuffled queue: a hash, so that reruns agree."""
    return F.xxhash64(doc_id, text, F.lit("mix"))


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Id, source, size in words (0 for a null text) and queue place of every document."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
        queue_place(F.col(id_col), F.col(text_col)).alias("place"),
    )


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = BUDGET_SHARE, passes: int = MAX_PASSES) -> DataFrame:
    """Per source: its number, ``source_size`` and ``target``.

    The budget is shared by weight. A target stops at ``passes`` times its source's size and the excess goes to the
    others by weight, which is a common level of target per weight: the highest of the levels that result when the
    sources with the least room for their weight are full. One row per source is ordered, in one task.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    room = F.col("source_size") * passes
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "number")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sources.withColumn("number", number).withColumn("weight", weight).withColumn("room", room)
        .withColumn("level", level).withColumn("level", F.max("level").over(everything))
        .select("source", "number", "source_size", F.least(F.col("room").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def plan_mix(sized: DataFrame, scratch: Scratch, passes: int = MAX_PASSES, **shares) -> DataFrame:
    """The targets, with ``last_places``: for each pass, the place of the last document taken (null: none)."""
    targets = scratch.keep(source_targets(sized, passes=passes, **shares), "targets")
    numbered = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select("number", "place", "size", "source_size", "target")
    queued = scratch.keep(
        sequence(numbered, "place", ties=["size"], partition_by=["number"], running={"served": "size"},
                 rows_per_bucket=ROWS_PER_BUCKET, key_range=HASH_RANGE),
        "queued",
    )
    passing = queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    finish = (F.col("served") + F.col("pass") * F.col("source_size")) / F.col("target")
    waiting = scratch.keep(
        passing.filter("target > 0").select("number", "pass", "place", "size", finish.alias("finish")), "waiting"
    )
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    served = sequence(waiting, "finish", ties=["number", "pass", "place", "size"], running={"total": "size"}, rows_per_bucket=ROWS_PER_BUCKET)
    last = served.filter(F.col("total") <= budget).groupBy("number").pivot("pass", list(range(passes))).agg(F.max("place"))
    places = F.array(*[F.col(str(k)) for k in range(passes)])
    planned = targets.join(last, "number", "left").select("source", "source_size", "target", places.alias("last_places"))
    # Written, so that its size is known: a row per source goes to the documents, not they to it.
    return scratch.keep(planned, "plan")


def times_taken(place: Column, last_places: Column) -> Column:
    """How often the mix takes the document at this place."""
    return F.size(F.filter(last_places, lambda last: place <= last))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Rows that repeat an id and text share a place and are taken alike. Empty and null texts take no room. An empty
    table gives an empty mix.
    """
    scratch = Scratch(docs.sparkSession, "source-mixing")
    plan = plan_mix(scratch.keep(sized_documents(docs, id_col, text_col, source_col), "sized"), scratch)
    place = queue_place(docs[id_col], docs[text_col]).alias("place")
    waiting = docs.select(as_row(docs), docs[source_col].alias("queue"), place)
    mixed = waiting.join(plan, waiting["queue"].eqNullSafe(plan["source"])).withColumn("taken", times_taken(F.col("place"), F.col("last_places")))
    return mixed.filter("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("taken")))).select(*from_row(docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    scratch = Scratch(spark, "source-mixing")
    sized = scratch.keep(sized_documents(read_table(spark, tables_dir, "documents")), "sized")
    plan = plan_mix(sized, scratch)
    taken = F.col("size") * times_taken(F.col("place"), F.col("last_places"))
    return sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.cast("bigint").alias("taken")
    )

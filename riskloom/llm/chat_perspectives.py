"""Chat formatting with rotating perspectives.

A dialogue of several speakers becomes one training text for each of them: that speaker's turns are the
assistant's, the others are named users, and only the assistant's turns count towards the loss. A long dialogue
is cut into parts of consecutive turns, so that no task holds more than one part at a time. Every speaker gets every
part, and each part begins with the instructions that open the dialogue.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch
from riskloom.operators.ordering import sequence
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

TURNS_PER_PART = 256
#: The speaker whose turns are instructions: shown to everyone and never taken as a perspective.
INSTRUCTOR = "system"
TURN = "<|im_start|>{who}\n{text}<|im_end|>\n"


def render(turns: list[tuple[str | None, str]], speaker: str) -> tuple[str, list[dict[str, int]]]:
    """The dialogue as ``speaker`` sees it, and the spans (in code points) that count towards the loss.

    A span runs from the first character of a turn's text through its end mark.
    """
    pieces, spans, at = [], [], 0
    for who, text in turns:
        role = "assistant" if who == speaker else INSTRUCTOR if who == INSTRUCTOR else f"user name={who}" if who else "user"
        piece = TURN.format(who=role, text=text)
        if who == speaker:
            spans.append({"start": at + len(f"<|im_start|>{role}\n"), "end": at + len(piece) - 1})
        pieces.append(piece)
        at += len(piece)
    return "".join(pieces), spans


def _parts(turns: DataFrame) -> DataFrame:
    """Every part of every conversation: its turns, all speakers of the conversation and its opening instructions."""
    placed = sequence(turns, "number", ["speaker", "text"], ["conversation"], out="position")
    placed = placed.withColumn("part", F.floor(F.col("position") / TURNS_PER_PART).cast("bigint"))
    placed = Scratch(turns.sparkSession, "chat-perspectives").keep(placed, "placed")
    other = ~F.col("speaker").eqNullSafe(INSTRUCTOR)
    whole = placed.groupBy("conversation").agg(
        F.collect_set(F.when(other, F.col("speaker"))).alias("speakers"), F.min(F.when(other, F.col("position"))).alias("opened")
    )
    instructions = placed.filter(~other).join(whole.select("conversation", "opened"), "conversation").filter("position < opened")
    opening = instructions.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("position", "text"))).alias("opening"))
    # The speakers meet the numbers of the parts first, so that the parts of a long dialogue stay in separate tasks.
    seats = placed.select("conversation", "part").distinct().join(whole.drop("opened"), "conversation").join(opening, "conversation", "left")
    seats = seats.withColumn("opening", F.when(F.col("part") > 0, F.col("opening.text")))
    said = placed.groupBy("conversation", "part").agg(F.sort_array(F.collect_list(F.struct("number", "speaker", "text"))).alias("turns"))
    return said.join(seats, ["conversation", "part"]).select("conversation", "part", "turns", "speakers", "opening")


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation, part and speaker of the conversation: the text, its loss spans and number of turns.

    Turns go by their number, ties by speaker and text; a turn that is repeated whole counts once. Parts after the first
    begin with the instructions that open the conversation; these take ``n_repeated`` characters and are not in
    ``n_turns``. Without them, the parts add up to the dialogue. A null text is an empty turn. A null speaker is an
    unnamed user and no perspective. A row without a conversation or turn number has no neighbours, so it forms a part
    of its own (numbered below 0). Marks inside a text are ordinary text: tokenize it without special tokens. Other
    columns are not read.
    """
    spark = turns.sparkSession
    ship_package(spark)
    number, speaker, text = F.col(turn_col).cast("bigint"), F.col(speaker_col), F.coalesce(text_col, F.lit(""))
    alone = F.col(conversation_col).isNull() | number.isNull()
    columns = [F.col(conversation_col).alias("conversation"), number.alias("number"), speaker.alias("speaker"), text.alias("text")]
    lone_part = -1 - F.pmod(F.xxhash64(number, speaker, F.col(text_col)), F.lit(1 << 40))
    lone = turns.filter(alone).select(*columns, lone_part.alias("part")).distinct().select(
        "conversation", "part", F.array(F.struct("number", "speaker", "text")).alias("turns"), F.array("speaker").alias("speakers"),
        F.lit(None).cast("array<string>").alias("opening"),
    )
    parts = _parts(turns.filter(~alone).select(*columns).distinct()).unionByName(lone)

    def rows(batch):
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            said = [(t["speaker"], t["text"]) for t in row["turns"]]
            opening = [(INSTRUCTOR, text) for text in (row["opening"] or [])[: max(row["part"], 0) * TURNS_PER_PART]]
            n_repeated = len(render(opening, "")[0])
            for speaker in sorted({who for who in row["speakers"] if who} - {INSTRUCTOR}):
                yield row["conversation"], row["part"], speaker, len(said), n_repeated, *render(opening + said, speaker)

    def run(batches):
        for batch in batches:
            types = [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(span)]
            rendered = rows(batch)
            while some := list(islice(rendered, 64)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], names=names)

    names = ["conversation", "part", "perspective", "n_turns", "n_repeated", "text", "loss_spans"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = turns.schema[conversation_col].dataType.simpleString()
    rendered = parts.mapInArrow(run, f"conversation {kind}, part long, perspective string, n_turns long, n_repeated long, text string, "
                                     "loss_spans array<struct<start: long, end: long>>")
    return rendered.withColumnRenamed("conversation", conversation_col)


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))

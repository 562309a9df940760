"""Reading one CSV file of any size with many tasks, quoted line breaks included.

Spark's text source cuts a file into blocks at line breaks. Whether a block begins
inside a quoted field follows from the number of quotes before it, so a first pass
counts quotes, and a second one parses every block from its first whole record on.
Records that cross a border are joined from their pieces.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskloom.session import ship_package

QUOTES = "block bigint, odd boolean, breaks_if_inside boolean"
PIECES = "fields array<string>, owner bigint, block bigint, piece bigint, text string, is_header boolean"

csv.field_size_limit(sys.maxsize)


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """The frames' lines, cut where a new block begins."""
    for frame in frames:
        blocks = frame["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield int(blocks[start]), frame.iloc[start:end]


def _quote_parity(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block: whether its number of quotes is odd, and whether a record begins in it if it starts inside a field."""
    found: dict[int, list[bool]] = {}
    for block, lines in _stretches(frames):
        state = found.setdefault(block, [False, False])
        after = (np.cumsum(lines["quotes"].to_numpy()) + state[0]) % 2 == 1
        state[0], state[1] = bool(after[-1]), state[1] or bool(after.any())
    yield pd.DataFrame([(block, *state) for block, state in found.items()], columns=["block", "odd", "breaks_if_inside"])


def open_blocks(parities: list[tuple[int, bool, bool]]) -> dict[int, int]:
    """Blocks that begin inside a record, each with the block in which that record begins."""
    inside, owner, found = False, 0, {}
    for block, odd, breaks_if_inside in sorted(parities):
        if inside:
            found[block] = owner
        if not inside or breaks_if_inside:
            owner = block
        inside ^= odd
    return found


def _parsed(lines: list[str]) -> list[list[str]]:
    return [record for record in csv.reader(line + "\n" for line in lines) if record]


def _pieces(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[field.split(" ")[0] for field in PIECES.split(", ")], dtype=object)


def _split_records(frames: Iterator[pd.DataFrame], owners: dict[int, int], borders: bool) -> Iterator[pd.DataFrame]:
    """The blocks' whole records, or (``borders``) the pieces of those that cross a border.

    At most one batch of lines and one unfinished record are held at a time.
    """
    block, head, rest, piece, first = None, False, [], 0, False

    def unfinished() -> pd.DataFrame:
        return _pieces([(None, block, block, piece, "\n".join(rest), first)])

    for at, lines in _stretches(frames):
        if at != block:
            if borders and rest:
                yield unfinished()
            block, head, rest, piece, first = at, at in owners, [], 0, at == 0
        texts = lines["value"].tolist()
        after = (np.cumsum(lines["quotes"].to_numpy()) + (head or bool(rest))) % 2 == 1
        ends = np.flatnonzero(~after)
        if head:
            # The lines up to the first that ends outside quotes belong to a record of an earlier block.
            stop = int(ends[0]) + 1 if len(ends) else len(texts)
            if borders:
                yield _pieces([(None, owners[block], block, piece, "\n".join(texts[:stop]), False)])
            piece, head = piece + 1, not len(ends)
            texts, ends = texts[stop:], ends[1:] - stop
        whole = int(ends[-1]) + 1 if len(ends) else 0
        if whole:
            if not borders:
                records = _parsed([*rest, *texts[:whole]])[1 if first else 0:]
                yield _pieces([(record, None, None, None, None, None) for record in records])
            rest, first = [], False
        rest = rest + texts[whole:]
    if borders and rest:
        yield unfinished()


def _parse_joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"fields": [record for text in frame["text"] for record in _parsed([text])]}, dtype=object)


def read_large_csv(spark: SparkSession, path: str, schema: str, keep_empty: tuple[str, ...] = ()) -> DataFrame:
    """The records of one CSV file with a header line, as columns of ``schema``, in no fixed order.

    The file is UTF-8 with commas, double quotes (doubled inside fields) and lines that end in ``\\n`` or ``\\r\\n``. Text is
    kept as it is. An empty field is null, but empty text in the columns ``keep_empty``. A task holds a batch of lines,
    whatever the file's size; the driver holds three values for each block.
    """
    ship_package(spark)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_block_start").alias("block"), quotes.alias("quotes"), "value")
    parities = lines.select("block", "quotes").mapInPandas(_quote_parity, QUOTES).collect()
    owners = open_blocks([tuple(row) for row in parities])

    whole = lines.mapInPandas(lambda frames: _split_records(frames, owners, False), PIECES).select("fields")
    if owners:
        pieces = lines.mapInPandas(lambda frames: _split_records(frames, owners, True), PIECES)
        ordered = F.array_sort(F.collect_list(F.struct("block", "piece", "text")))
        joined = pieces.groupBy("owner").agg(F.max("is_header").alias("is_header"), ordered.alias("pieces"))
        joined = joined.where(~F.col("is_header")).select(F.array_join("pieces.text", "\n").alias("text"))
        whole = whole.unionByName(joined.mapInPandas(_parse_joined, "fields array<string>"))

    columns = []
    for position, field in enumerate(StructType.fromDDL(schema), start=1):
        text = F.try_element_at("fields", F.lit(position))
        text = F.coalesce(text, F.lit("")) if field.name in keep_empty else F.nullif(text, F.lit(""))
        columns.append((text if field.dataType == StringType() else text.cast(field.dataType)).alias(field.name))
    return whole.select(*columns)

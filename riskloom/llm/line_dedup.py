"""Removal of repeated runs of lines, found in a suffix array over line ids by prefix doubling.

Every line of the corpus is a position, and the suffix that begins there is known by its first lines. Suffixes
that agree in their first 1, 2, 4, ... lines form an interval of the suffix array with that common prefix. Only
these intervals are needed, not the order of the suffixes inside them, so an interval is named by its first suffix
in the corpus. Each round joins an interval with that of the suffix right behind its prefix, which doubles the
length; suffixes whose prefix is unique leave the table at once.

A run of lines of any length is covered by two overlapping prefixes of the largest power of two that fits, so
two runs are equal when they agree in both intervals. The runs to compare are, for every line, the shortest one
that begins there and the shortest one that ends there with ``min_words`` words: each line of a longer repeated run
lies in a repeated one of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch, as_row, from_row
from riskloom.sources.tables import read_table

#: A repeated run is deleted when it has this many words in all. Shorter lines, such as ``else:`` or a list's ``Yes``,
#: have their own meaning in each text and go only as part of such a run.
MIN_WORDS = 5
#: What parts words; lines of these characters only are blank.
WHITE_SPACE = "\t\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word, or a character of a script that is written without spaces.
WORD = rf"[\p{{IsHan}}\p{{IsHiragana}}\p{{IsKatakana}}]|[^{WHITE_SPACE}\p{{IsHan}}\p{{IsHiragana}}\p{{IsKatakana}}]+"


def _n_words(line: Column) -> Column:
    """How many words a line has. Most letters of scripts without spaces take three bytes; only such lines need the pattern."""
    parts = F.split(F.translate(line, WHITE_SPACE, " " * len(WHITE_SPACE)), " ")
    return F.when(F.octet_length(line) > 2 * F.char_length(line), F.regexp_count(line, F.lit(WORD))).otherwise(F.size(F.array_remove(parts, "")))


def _names(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that occur more than once, with ``first``, the first position that has them."""
    return rows.groupBy(*keys).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys occur more than once, with the keys' first position."""
    return rows.join(_names(rows, keys), keys)


def _pairs(rows: DataFrame, prefixes: DataFrame, ahead) -> DataFrame:
    """The rows with the intervals ``left`` and ``right`` of the prefixes at their position and ``ahead`` lines on."""
    left = prefixes.select("at", F.col("first").alias("left"))
    right = prefixes.select(F.col("at").alias("_next"), F.col("first").alias("right"))
    return rows.join(left, "at").join(right, F.col("at") + ahead == F.col("_next")).drop("_next")


def _shortest_runs(repeated: DataFrame, min_words: int) -> DataFrame:
    """(at, doc, begin, size): the shortest runs of two or more repeated lines that have ``min_words`` words."""
    stretch = F.col("pos") - F.row_number().over(Window.partitionBy("doc").orderBy("pos"))
    in_stretch = Window.partitionBy("doc", "stretch")
    after = F.sum("words").over(in_stretch.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    lines = (
        repeated.withColumn("stretch", stretch).withColumn("after", after).withColumn("before", F.col("after") - F.col("words"))
        .withColumn("start", F.min("pos").over(in_stretch))
    )
    # The last line that begins within the next min_words words completes the run from here.
    reach = in_stretch.orderBy("before").rangeBetween(Window.unboundedPreceding, min_words - 1)
    # The run up to here begins behind the last line that ends min_words words ago.
    passed = in_stretch.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words)
    lines = (
        lines.withColumn("to", F.max("pos").over(reach)).withColumn("reached", F.max("after").over(reach))
        .withColumn("since", F.coalesce(F.max("pos").over(passed) + 1, F.col("start")))
    )
    onward = F.when(F.col("reached") - F.col("before") >= min_words, F.struct(F.col("pos").alias("begin"), F.col("to").alias("end")))
    back = F.when(F.col("after") >= min_words, F.struct(F.col("since").alias("begin"), F.col("pos").alias("end")))
    runs = lines.select("at", "doc", "pos", F.explode(F.array(onward, back)).alias("run")).filter("run.end > run.begin")
    return runs.select(
        (F.col("at") - F.col("pos") + F.col("run.begin")).alias("at"), "doc", F.col("run.begin").alias("begin"),
        (F.col("run.end") - F.col("run.begin") + 1).alias("size"),
    )


def repeated_runs(lines: DataFrame, scratch: Scratch, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, begin, end): the lines of each document that belong to later copies, as runs that do not touch.

    ``lines`` has one row per line: ``at`` numbers all lines so that the next line of a document has the next
    number and two documents never touch; ``doc`` and ``pos`` locate it; ``line`` is its id and ``words`` its length,
    0 for a blank one.
    """
    # The names are written first: a very common line then lies in a plain join, which Spark can split.
    names = scratch.keep(_names(lines, ["line"]), "names")
    repeated = scratch.keep(lines.join(names, "line").select("at", "doc", "pos", "words", "first"), "repeated")
    runs = scratch.keep(_shortest_runs(repeated, min_words), "shortest-runs")
    later = F.col("at") > F.col("first")
    copies = repeated.filter(later & (F.col("words") >= min_words)).select("doc", F.col("pos").alias("begin"), F.col("pos").alias("end"))
    longest = runs.agg(F.max("size")).first()[0] or 0
    prefixes, length = repeated.select("at", "first"), 1
    while length <= longest:
        fitting = runs.filter(F.col("size").between(length, 2 * length - 1))
        known = _named(_pairs(fitting, prefixes, F.col("size") - length), ["size", "left", "right"]).filter(later)
        copies = copies.unionByName(known.select("doc", "begin", (F.col("begin") + F.col("size") - 1).alias("end")))
        if 2 * length <= longest:
            doubled = _named(_pairs(prefixes.select("at"), prefixes, F.lit(length)), ["left", "right"])
            prefixes = scratch.keep(doubled.select("at", "first"), f"prefixes-{2 * length}")
        length *= 2
    in_doc = Window.partitionBy("doc").orderBy("begin", "end")
    covered = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("begin") <= F.col("covered") + 1, 0).otherwise(1)
    merged = copies.withColumn("covered", covered).withColumn("run", F.sum(apart).over(in_doc))
    return merged.groupBy("doc", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("run")


def _line_number(numbered: DataFrame) -> Column:
    """A number for each line from its document's number and its own position, so that all lines keep the input's order.

    A document's number is its partition (from bit 33 on) and its row there; only the bits in use are kept.
    """
    partition, row = F.shiftright("doc", 33), F.col("doc").bitwiseAND(F.lit((1 << 33) - 1))
    used = numbered.agg(F.max(partition), F.max(row), F.max("n_lines")).first()
    partition_bits, row_bits, line_bits = (max(int(n or 0), 1).bit_length() for n in used)
    if partition_bits + row_bits + line_bits > 63:
        raise ValueError("too many lines to number: use fewer partitions")
    return F.shiftleft(partition, row_bits + line_bits) + F.shiftleft(row, line_bits) + F.col("pos")


def remove_repeated_lines(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs``, their text without the later copies of repeated runs, and ``n_removed`` lines.

    A line goes when it lies in a run of lines of ``min_words`` words or more that also begins earlier in the
    order of the input, so the first copy stays. Shorter lines and blank ones go only as part of such a run. Lines are
    compared exactly. Texts that lose all lines become
    empty. Null texts stay null and empty ones empty, with nothing removed. Repeated rows are later copies too.
    An existing column ``n_removed`` is replaced.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    docs = docs.drop("n_removed")
    numbered = scratch.keep(docs.select(as_row(docs), F.monotonically_increasing_id().alias("doc"), F.size(F.split(docs[f"`{text_col}`"], "\n")).alias("n_lines")), "numbered")
    text_lines = F.split(F.col("row")[text_col], "\n")
    # The null behind each document's last line keeps its number free, so that documents never touch.
    split = numbered.select("doc", F.posexplode(F.concat(text_lines, F.array(F.lit(None).cast("string")))).alias("pos", "_line"))
    lines = scratch.keep(
        split.select(
            _line_number(numbered).alias("at"), "doc", "pos",
            F.when(F.col("_line").isNotNull(), F.xxhash64("_line")).alias("line"), _n_words(F.col("_line")).cast("bigint").alias("words"),
        ),
        "lines",
    )
    runs = repeated_runs(lines.filter(F.col("line").isNotNull()), scratch, min_words)
    by_doc = runs.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("runs"), F.sum(F.col("end") - F.col("begin") + 1).alias("removed")
    )
    # The runs grow with the corpus, so they are merged at every size and never broadcast.
    joined = numbered.join(scratch.keep(by_doc, "runs").hint("merge"), "doc", "left").withColumn("lines", text_lines)
    # What stays is the piece before the first run and the piece behind each run, up to the next.
    ends = F.concat(F.array(F.lit(-1)), F.col("runs.end"))
    nexts = F.concat(F.col("runs.begin"), F.array(F.size("lines")))
    pieces = F.zip_with(ends, nexts, lambda end, then: F.slice("lines", end + 2, then - end - 1))
    text = F.when(F.col("runs").isNull(), F.col("row")[text_col]).otherwise(F.array_join(F.flatten(pieces), "\n"))
    n_removed = F.coalesce("removed", F.lit(0)).cast("bigint").alias("n_removed")
    return joined.select(*from_row(docs.columns, **{text_col: text}), n_removed)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that the corpus holds before."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))

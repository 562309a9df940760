"""Quality rules: how far a document's characters and common words lie from its language's.

Each document gets two histograms: character classes, and a language's most common words (all others in one
bin). The mean histogram of a language's documents is its reference, if they are many. The Jensen-Shannon distance (base 2, so 0
to 1) to the reference tells prose from symbol noise, shouting, tables and word lists. Documents too short for
a histogram to mean anything are not judged.

The texts are read once: a pass over Arrow batches counts everything; references and distances come from the
counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch
from riskloom.llm.word_arrays import Texts, mix, slices
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

#: Frequent function words of the supported languages.
COMMON_WORDS = {
    "en": "the of and to a in is it that for was on with as be by at this are or from not an have he his which but",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so dass",
    "fr": "de la le et les des en un du une que est pour qui dans par il au plus ne pas se sur ce sont avec elle",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este",
}
SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "mark", "wide")
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A histogram of fewer characters or words than this is not compared.
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 100
#: Fewer documents make no reference: a few bad ones could be it.
MIN_DOCS_COMPARED = 25
MAX_CHAR_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.28

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _class_of_byte() -> np.ndarray:
    """The character class that each first byte of a character stands for; continuation bytes get one past the last."""
    table = np.full(256, CLASSES.index("mark"), np.uint8)
    for name, chars in {
        "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)), "digit": bytes(range(48, 58)),
        "space": bytes([32, *range(9, 14)]), "stop": b".,", "symbol": SYMBOLS, "wide": bytes(range(192, 256)),
    }.items():
        table[list(chars)] = CLASSES.index(name)
    table[128:192] = len(CLASSES)
    return table


_CLASS = _class_of_byte()
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _word_table() -> np.ndarray:
    """Sorted hashes of the common words."""
    words = [w.encode() for w in sorted({w for line in COMMON_WORDS.values() for w in line.split()})]
    bounds = np.cumsum([0, *map(len, words)])
    return np.sort(Texts(np.frombuffer(b"".join(words), np.uint8), bounds).hashes(bounds[:-1], bounds[1:]))


def _per_text(texts: Texts, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[texts.bounds[1:]] - total[texts.bounds[:-1]]


def _duplicate_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    begins = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]))
    owner = np.repeat(np.arange(texts.count), np.diff(np.searchsorted(breaks, texts.bounds)) + 1)
    with_word = np.searchsorted(texts.begins, ends) > np.searchsorted(texts.begins, begins)
    begins, ends, owner = begins[with_word], ends[with_word], owner[with_word]
    keys = texts.hashes(begins, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    first = np.unique(keys, return_index=True)[1]
    return np.bincount(owner, minlength=texts.count) - np.bincount(owner[first], minlength=texts.count)


def _repeated_words(texts: Texts, words: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows of ``REPEAT_WINDOW`` words that the text holds twice or more."""
    at, keys = texts.window_hashes(words, REPEAT_WINDOW)
    keys = keys ^ mix(texts.text_of_word[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), bool)
    again[1:] |= same
    again[:-1] |= same
    repeated = at[order[again]]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + REPEAT_WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(texts.text_of_word[covered], minlength=texts.count)


def _count_batches(batches):
    """Adds the five counts and the two histograms to every row."""
    common = _word_table()
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in range(7)]
        for _, texts in slices(batch.column(batch.num_columns - 1)):
            words = texts.word_hashes()
            first_bytes = (texts.data & 0xC0) != 0x80
            kind = _CLASS[texts.data]
            classes = np.stack([_per_text(texts, kind == k) for k in range(len(CLASSES))], axis=1)
            bins = np.minimum(np.searchsorted(common, words), len(common) - 1)
            bins = np.where(common[bins] == words, bins, len(common))
            width = len(common) + 1
            usage = np.bincount(texts.text_of_word * width + bins, minlength=texts.count * width).reshape(-1, width)
            for column, values in zip(columns, (
                texts.n_words, _per_text(texts, first_bytes & ~texts.is_space), _per_text(texts, _IS_SYMBOL[texts.data]),
                _duplicate_lines(texts), _repeated_words(texts, words), classes, usage,
            ), strict=True):
                column.append(values)
        if batch.num_rows:
            counts = [pa.array(np.concatenate(c).astype(np.int64)) for c in columns[:5]]
            lists = []
            for column in columns[5:]:
                table = np.concatenate(column).astype(np.int32)
                ends = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
                lists.append(pa.ListArray.from_arrays(ends, table.ravel()))
            rest = [batch.column(k) for k in range(batch.num_columns - 1)]
            names = [*batch.schema.names[:-1], *(part.split()[0] for part in _COUNTS.split(", ")), "_classes", "_usage"]
            yield pa.RecordBatch.from_arrays([*rest, *counts, *lists], names=names)


def _distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to the reference distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _compare(references: dict[str, tuple[np.ndarray, np.ndarray]]):
    """Adds both distances to the reference of the row's language, or to the nearest when that has none."""
    names = sorted(references)

    def run(batches):
        for batch in batches:
            langs = np.array(batch.column("_lang").to_pylist(), object)
            known = np.array([names.index(x) if x in references else -1 for x in langs], int)
            out = []
            for k, column in enumerate(("_classes", "_usage")):
                values = batch.column(column)
                counts = values.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1))
                distances = np.stack([_distance(counts, references[x][k]) for x in names], axis=1) if names and batch.num_rows else np.zeros((batch.num_rows, 1))
                own = distances[np.arange(batch.num_rows), np.maximum(known, 0)]
                out.append(pa.array(np.where(known >= 0, own, distances.min(axis=1, initial=np.inf)).astype(float)))
            kept = [batch.column(n) for n in batch.schema.names if n not in ("_lang", "_classes", "_usage")]
            names_kept = [n for n in batch.schema.names if n not in ("_lang", "_classes", "_usage")]
            yield pa.RecordBatch.from_arrays([*kept, *out], names=[*names_kept, "char_distance", "word_distance"])

    return run


def _references(counted: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean histograms of the documents that are long enough, for languages with many of them: a small row for each bin."""
    found: dict[str, list[np.ndarray]] = {}
    for k, column in enumerate(("_classes", "_usage")):
        total = F.aggregate(column, F.lit(0), lambda a, x: a + x)
        rows = (
            counted.filter(F.col("_lang").isNotNull() & (F.col("n_words") >= MIN_WORDS_COMPARED))
            .select("_lang", total.alias("_total"), F.posexplode(column).alias("_bin", "_count"))
            .groupBy("_lang", "_bin").agg(F.avg(F.col("_count") / F.col("_total")).alias("_share"), F.count(F.lit(1)).alias("_docs"))
            .filter(F.col("_docs") >= MIN_DOCS_COMPARED).collect()
        )
        for row in sorted(rows, key=lambda r: r["_bin"]):
            found.setdefault(row["_lang"], [[], []])[k].append(row["_share"])
    return {lang: (np.array(a), np.array(b)) for lang, (a, b) in found.items()}


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The id, five counts, both distances and the verdict of every document.

    ``base_failed`` holds for texts of under ``MIN_WORDS`` words or with over ``MAX_REPEATED_PERCENT`` percent of
    their words in repeated windows; ``kept`` is false for those and for documents too far from their language.
    A null or empty text has no words and so fails. A null language, or one with few long documents, is compared
    with the nearest reference of another; without any, only the base rules apply. Repeated rows are judged alike, each on its own. Other columns are not returned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    scratch = Scratch(spark, "quality-rules")
    counted = scratch.keep(
        rows.mapInArrow(_count_batches, f"_id {id_type}, _lang string, {_COUNTS}, _classes array<int>, _usage array<int>"),
        "counted",
    )
    compared = counted.mapInArrow(
        _compare(_references(counted)), f"_id {id_type}, {_COUNTS}, char_distance double, word_distance double"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    far = ((F.col("word_chars") >= MIN_CHARS_COMPARED) & (F.col("char_distance") > MAX_CHAR_DISTANCE)) | (
        (F.col("n_words") >= MIN_WORDS_COMPARED) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    counts = [part.split()[0] for part in _COUNTS.split(", ")]
    return compared.select(
        F.col("_id").alias(id_col), *counts, failed.alias("base_failed"), (~failed & ~far).alias("kept"),
        "char_distance", "word_distance",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document of the corpus."""
    return judge_quality(read_table(spark, tables_dir, "documents"))

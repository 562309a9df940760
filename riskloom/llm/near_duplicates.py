"""Near-duplicate documents: a similarity join on sets of word 5-grams with Bayesian pruning of candidates.

Each distinct text gets a MinHash signature. Texts that agree in a band of it are candidates. Their signatures
are compared a few values at a time, and a pair is dropped as soon as the posterior probability that its Jaccard
similarity reaches the threshold (uniform prior, so a beta distribution) falls below a tolerance. The rest is
verified on the full sets.

Candidates are compared inside tasks of bounded size: a large group is cut into blocks, and each pair of blocks
is one task. A pair belongs to the first band in which it agrees, so it is verified and counted once. No pair
is ever a row: a task returns, for each of its texts, the number of its links and one text of the same class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch, as_row, from_row
from riskloom.llm.word_arrays import Texts, slices
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 4 values miss a pair at the threshold with a probability of 3 in a million.
BANDS, BAND_VALUES = 24, 4
VALUES_PER_STEP = 16
TOLERANCE = 1e-6
#: The texts and shingles in one block; a task holds two blocks at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 21
PAIRS_PER_STEP = 1 << 16

_rng = np.random.default_rng(2024)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of five words; a text of fewer words is one shingle, one without words has none."""
    words = texts.word_hashes()
    at, hashes = texts.window_hashes(words, SHINGLE_WORDS)
    owners = [texts.text_of_word[at]]
    found = [hashes]
    for size in range(1, SHINGLE_WORDS):
        at, hashes = texts.window_hashes(words, size)
        whole = texts.n_words[texts.text_of_word[at]] == size
        owners.append(texts.text_of_word[at[whole]])
        found.append(hashes[whole])
    owner, found = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owner, kind="stable")
    return owner[order], found[order]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, n, signature) of every text that has a word."""
    for batch in batches:
        for start, texts in slices(batch.column("_text"), lower=True):
            owner, hashes = shingles(texts)
            rows, begins, counts = np.unique(owner, return_index=True, return_counts=True)
            if not len(rows):
                continue
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            values = np.empty((len(rows), len(_FACTORS)), np.uint32)
            for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS, strict=True)):
                values[:, k] = np.minimum.reduceat(short * factor + offset, begins)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text").slice(start, texts.count).take(pa.array(rows)), pa.array(counts), pa.array([v.tobytes() for v in values])],
                names=["text", "n", "signature"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, shingles): the sorted distinct shingles of every text."""
    for batch in batches:
        for start, texts in slices(batch.column("_text"), lower=True):
            owner, hashes = shingles(texts)
            bounds = np.searchsorted(owner, np.arange(texts.count + 1))
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("text").slice(start, texts.count), pa.array(sets, pa.binary())], names=["text", "shingles"])


def least_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> dict[int, int]:
    """Per number of compared values: the fewest matches with which a pair may still reach the similarity."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(VALUES_PER_STEP, len(_FACTORS) + 1, VALUES_PER_STEP):
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= similarity].sum() >= tolerance * density.sum():
                out[n] = matches
                break
    return out


def _candidates(starts: np.ndarray, side: np.ndarray, band: np.ndarray, signatures: np.ndarray, least: dict[int, int]):
    """Row pairs of the same task that agree first in the task's band and survive the pruning."""
    ends = np.repeat(np.append(starts[1:], len(side)), np.diff(np.append(starts, len(side))))
    partners = ends - np.arange(len(side)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    row = 0
    while row < len(side):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + PAIRS_PER_STEP, "right")) - 1)
        left = np.repeat(np.arange(row, stop), partners[row:stop])
        right = left + 1 + np.arange(len(left)) - (total[left] - total[row])
        # Side 0: the task is one block, all pairs count. Else only those between its two blocks.
        keep = (side[left] == 0) | (side[left] != side[right])
        left, right = left[keep], right[keep]
        matches, seen = np.zeros(len(left), np.int32), np.zeros(len(left), bool)
        for at in range(0, len(_FACTORS), VALUES_PER_STEP):
            same = signatures[left, at : at + VALUES_PER_STEP] == signatures[right, at : at + VALUES_PER_STEP]
            matches += same.sum(axis=1, dtype=np.int32)
            bands = same.reshape(-1, VALUES_PER_STEP // BAND_VALUES, BAND_VALUES).all(axis=2)
            first = at // BAND_VALUES + bands.argmax(axis=1)
            agrees = bands.any(axis=1)
            keep = (matches >= least[at + VALUES_PER_STEP]) & (seen | ~agrees | (first == band[left]))
            seen |= agrees
            left, right, matches, seen = left[keep], right[keep], matches[keep], seen[keep]
        yield left, right
        row = stop


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole tasks, several at a time, from rows sorted by task; and where each begins."""
    waiting: pa.Table | None = None

    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        task = table.column("task").to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(task[1:] != task[:-1]) + 1])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table, starts = cut(pa.concat_tables([waiting, table]) if waiting is not None else table)
        if table.num_rows and starts[-1]:
            yield table.slice(0, starts[-1]), starts[:-1]
        waiting = table.slice(starts[-1]) if table.num_rows else None
    if waiting is not None and waiting.num_rows:
        yield cut(waiting)


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(table.num_rows, -1)
    return table.column("side").to_numpy(), table.column("band").to_numpy(), signatures


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that have a partner left in their task."""
    least = least_matches()
    for table, starts in _tasks(batches):
        needed = np.zeros(table.num_rows, bool)
        for left, right in _candidates(starts, *_columns(table), least):
            needed[left] = needed[right] = True
        yield from table.filter(pa.array(needed)).to_batches()


def _local_classes(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected with."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, links, peer): per task and text, the documents that its verified pairs reach, and a text of its class."""
    least = least_matches()
    for table, starts in _tasks(batches):
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        copies, text = table.column("copies").to_numpy(), table.column("text").to_numpy()
        links = np.zeros(table.num_rows, np.int64)
        pairs = [(np.zeros(0, int), np.zeros(0, int))]
        for left, right in _candidates(starts, *_columns(table), least):
            bounds = np.flatnonzero(np.diff(left, prepend=-1))
            for a, b in zip(bounds, np.append(bounds[1:], len(left)), strict=True):
                one, others = sets[left[a]], right[a:b]
                theirs = np.concatenate([sets[k] for k in others])
                hit = one[np.minimum(np.searchsorted(one, theirs), len(one) - 1)] == theirs
                common = np.add.reduceat(hit, np.cumsum(sizes[others]) - sizes[others])
                alike = others[common >= SIMILARITY * (len(one) + sizes[others] - common) - 1e-9]
                links[left[a]] += copies[alike].sum()
                links[alike] += copies[left[a]]
                pairs.append((np.full(len(alike), left[a]), alike))
        peers = _local_classes(table.num_rows, *map(np.concatenate, zip(*pairs, strict=True)))
        found = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(text[found]), pa.array(links[found]), pa.array(text[peers[found]])], names=["text", "links", "peer"])


def _candidate_tasks(signed: DataFrame) -> DataFrame:
    """(task, side, band, text): every text in each comparison task that it takes part in."""
    values = [F.expr(f"substring(signature, {4 * BAND_VALUES * k + 1}, {4 * BAND_VALUES})") for k in range(BANDS)]
    banded = signed.select("text", "n", F.posexplode(F.array(*map(F.xxhash64, values))).alias("band", "key"))
    groups = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("total")).filter("texts > 1")
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    members = banded.join(groups.select("band", "key", blocks.alias("blocks")), ["band", "key"])
    own = F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.withColumn("own", own).withColumn("other", other)
    task = F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return placed.select(task.alias("task"), side.alias("side"), "band", "text")


def connected_classes(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(text, root): the smallest text that each text is connected with, by spreading and shortcutting labels."""
    both = scratch.keep(edges.unionByName(edges.select(F.col("peer").alias("text"), F.col("text").alias("peer"))).distinct(), "edges")
    labels = scratch.keep(both.groupBy("text").agg(F.least(F.min("peer"), F.col("text")).alias("root")), "labels-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels.select(F.col("text").alias("peer"), F.col("root").alias("seen")), "peer")
        spread = near.groupBy("text").agg(F.min("seen").alias("seen")).join(labels, "text")
        spread = spread.select("text", F.least("seen", "root").alias("next"), F.col("root").alias("before"))
        jump = labels.select(F.col("text").alias("next"), F.col("root").alias("beyond"))
        moved = scratch.keep(
            spread.join(jump, "next").select("text", F.least("next", "beyond").alias("root"), "before"), f"labels-{turn}"
        )
        labels = moved.select("text", "root")
        if moved.filter("root <> before").isEmpty():
            return labels


def _classified(rows: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The keys of all rows (id, text, worded), and per distinct text with words its class and links.

    ``rows`` has the columns id, text (the text's hash) and _text.
    """
    keys = scratch.keep(rows.select("id", "text", F.coalesce(F.rlike("_text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)).alias("worded")), "keys")
    texts = scratch.keep(keys.filter("worded").groupBy("text").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "texts")

    signed = rows.select("text", "_text").mapInArrow(_sign, "text long, n long, signature binary").dropDuplicates(["text"])
    signed = scratch.keep(signed, "signed")
    tasks = scratch.keep(_candidate_tasks(signed), "tasks")
    compared = tasks.join(signed.select("text", "signature"), "text").repartition("task").sortWithinPartitions("task")
    columns = "task long, side int, band int, text long"
    pruned = scratch.keep(compared.select("task", "side", "band", "text", "signature").mapInArrow(_prune, f"{columns}, signature binary"), "pruned")
    scratch.drop("tasks", "signed")

    # One document of each text that still has a partner is read again for its shingles.
    needed = pruned.select("text").distinct().join(texts, "text").select(F.col("text").alias("_key"), "first_id")
    again = rows.join(needed, (F.col("text") == F.col("_key")) & F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = again.select("text", "_text").mapInArrow(_shingle_sets, "text long, shingles binary").dropDuplicates(["text"])
    filled = pruned.join(sets, "text").join(texts.select("text", "copies"), "text").repartition("task").sortWithinPartitions("task")
    filled = filled.select("task", "side", "band", "text", "signature", "shingles", "copies")
    found = scratch.keep(filled.mapInArrow(_verify, "text long, links long, peer long"), "links")

    classes = connected_classes(found.select("text", "peer"), scratch)
    links = found.groupBy("text").agg(F.sum("links").alias("links"))
    known = texts.join(classes, "text", "left").join(links, "text", "left").withColumn("root", F.coalesce("root", "text"))
    return keys, known.withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.col(text_col).alias("_text"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``class_id``, the smallest id of its class, and ``n_links``, the other documents it is linked with.

    Documents are linked when their sets of word 5-grams (case folded) have a Jaccard similarity of 0.8 or more, or
    their texts are the same; a class is everything connected by links. Copies of a text are handled once and
    counted as often as they occur. A document without words (null, empty or white space) is linked with none and
    is a class of its own. Other columns are not returned.
    """
    ship_package(docs.sparkSession)
    keys, known = _classified(_rows(docs, id_col, text_col), Scratch(docs.sparkSession, "near-duplicates"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = known.join(smallest, "root").select("text", "class_id", "n_links")
    result = keys.filter("worded").join(known, "text").select("id", "class_id", "n_links")
    wordless = keys.filter("not worded").select("id", F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return result.unionByName(wordless).withColumnRenamed("id", id_col)


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of one document of each class: the one with the smallest id. Documents without words all stay."""
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    keys, known = _classified(_rows(docs, id_col, text_col), scratch)
    leaders = known.groupBy("root").agg(F.min_by("text", F.struct("first_id", "text")).alias("text")).join(known.select("text", "first_id"), "text")
    same = keys.filter("worded").groupBy(F.col("text").alias("_text"), F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    leaders = leaders.join(same, (F.col("text") == F.col("_text")) & F.col("first_id").eqNullSafe(F.col("_id")))
    leaders = scratch.keep(leaders.select("_text", "first_id", "_rows"), "leaders")
    texts = docs.select(as_row(docs), docs[id_col].alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("key"))
    led = texts.join(leaders, (F.col("key") == F.col("_text")) & F.col("id").eqNullSafe(F.col("first_id")))
    result = led.filter("_rows = 1").select("row")
    if not leaders.filter("_rows > 1").isEmpty():
        result = result.unionByName(led.filter("_rows > 1").dropDuplicates(["key"]).select("row"))
    wordless = texts.filter(~F.coalesce(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))).select("row")
    return result.unionByName(wordless).select(*from_row(docs.columns))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))

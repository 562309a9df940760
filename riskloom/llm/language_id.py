"""Language identification in two steps: the language family, then the language within it.

Texts become hashed character n-grams of their lower-cased letters. Linear support vector machines, one for
each pair of classes, vote first on the family and then on the closely related languages of that family.
They are fitted on a bounded sample of labelled documents; every document is then judged by its whole text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.word_arrays import Texts, slices
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

#: Families of language codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "malay": "id jv ms su",
}
UNDETERMINED = "und"
#: About so many documents of each language are used for fitting, chosen by a hash of their id.
TRAINING_DOCS_PER_LANGUAGE = 600
N_FEATURES = 4096
NGRAMS = (1, 2, 3)

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def family_of(lang: str) -> str:
    return next((family for family, codes in FAMILIES.items() if lang in codes.split()), lang)


def features(texts: Texts) -> np.ndarray:
    """One row for each text: square roots of its n-gram counts, scaled to length 1."""
    letters = _LETTER[texts.data].astype(np.uint32)
    owner = np.repeat(np.arange(texts.count, dtype=np.int64), np.diff(texts.bounds)) * N_FEATURES
    counts = np.zeros(texts.count * N_FEATURES, np.float32)
    code = np.zeros(len(letters), np.uint32)
    for size in range(1, max(NGRAMS) + 1):
        last = len(letters) - size + 1
        if last <= 0:
            break
        code = code[:last] * np.uint32(256) + letters[size - 1 :]
        if size in NGRAMS:
            slot = ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(20)
            whole = owner[:last] == owner[size - 1 :]
            counts += np.bincount((owner[:last] + slot)[whole], minlength=len(counts)).astype(np.float32)
    rows = np.sqrt(counts.reshape(texts.count, N_FEATURES))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), by accelerated gradient descent."""
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (4 + penalty)  # rows have length 1 and a constant, so the gradient changes by 4 at most
    for step in range(steps):
        slack = np.maximum(1 - sign * (x @ ahead), 0)
        new = ahead - rate * (penalty * ahead - 2 * ((share * sign * slack) @ x))
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def fit_pairs(x: np.ndarray, labels: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """One machine for each pair of the labels that occur."""
    return {
        (a, b): fit_svm(x[(labels == a) | (labels == b)], labels[(labels == a) | (labels == b)] == a)
        for a, b in combinations(sorted(set(labels)), 2)
    }


def vote(x: np.ndarray, names: list[str], machines: dict[tuple[str, str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The class with the largest summed confidence over its pairs, and its mean confidence."""
    total = np.zeros((len(x), len(names)))
    for (a, b), weights in machines.items():
        sure = 1 / (1 + np.exp(-4 * np.clip(x @ weights[:-1] + weights[-1], -20, 20)))
        total[:, names.index(a)] += sure
        total[:, names.index(b)] += 1 - sure
    best = total.argmax(axis=1)
    return best, total[np.arange(len(x)), best] / (len(names) - 1) if len(names) > 1 else np.ones(len(x))


class LanguageModel:
    """Machines between families and, within each family, between its languages."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([family_of(lang) for lang in langs], object)
        self.families = sorted(set(families))
        self.between = fit_pairs(x, families)
        self.langs = {f: sorted(set(langs[families == f])) for f in self.families}
        self.within = {f: fit_pairs(x[families == f], langs[families == f]) for f in self.families}

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, score = np.full(len(x), UNDETERMINED, object), np.zeros(len(x))
        if not self.families:
            return found, score
        family, sure = vote(x, self.families, self.between)
        for k, name in enumerate(self.families):
            rows = np.flatnonzero(family == k)
            lang, within = vote(x[rows], self.langs[name], self.within[name])
            found[rows] = np.array(self.langs[name], object)[lang]
            score[rows] = sure[rows] * within
        return found, score


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = TRAINING_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language; rows without a language are ignored."""
    ship_package(labelled.sparkSession)
    labelled = labelled.filter(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, N_FEATURES), np.float32), np.zeros(0, object))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("fit")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = labelled.filter(draw < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("_text"))

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("_text"), lower=True):
                rows = features(texts).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(start, len(rows)), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["lang", "features"],
                )

    rows = sample.mapInArrow(run, "lang string, features binary").collect()
    x = np.stack([np.frombuffer(r["features"], np.float32) for r in rows]) if rows else np.zeros((0, N_FEATURES), np.float32)
    return LanguageModel(x, np.array([r["lang"] for r in rows], object))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Only the text is judged. A null text, or one without a letter, is ``und`` with score 0. Existing columns of
    those two names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    where = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = batch.column(where)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for start, part in slices(texts, lower=True):
                found, score = shared.value.predict(features(part))
                judged = lettered[start : start + len(found)]
                found, score = np.where(judged, found, UNDETERMINED), np.where(judged, score, 0.0)
                kept = [batch.column(k).slice(start, len(found)) for k in range(batch.num_columns)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(found.tolist(), pa.string()), pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the ids is held out of the fit."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")

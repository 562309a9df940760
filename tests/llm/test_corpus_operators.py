"""Line dedup, near duplicates, source mixing, chat perspectives and vector search against plain statements."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import near_duplicates
from riskloom.llm.chat_perspectives import TURNS_PER_PART, render, rotate_perspectives
from riskloom.llm.line_dedup import remove_repeated_lines
from riskloom.llm.near_duplicates import keep_one_of_each_class, near_duplicate_classes
from riskloom.llm.source_mixing import mix_sources, plan_mix, sized_documents
from riskloom.llm.scratch import Scratch
from riskloom.llm.vector_search import top_k_search

DOC = "doc_id long, text string, source string"


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


# Line dedup


def test_later_copies_of_runs_go_and_the_first_stays(spark):
    long = "a line that is long enough to count as a repeated run by itself"
    short = ["x one", "y two", "z three", "q four"]
    rows = [
        (1, f"start\n{long}\nend"), (2, f"other\n{long}\nlast"), (3, "\n".join(short)), (4, "new\n" + "\n".join(short) + "\nold"),
        (5, "x one\nalone"), (6, None), (7, ""), (8, "\n\n"), (9, "ha\n" * 200), (9, "ha\n" * 200), (10, f"{long}\nx one\ny two"),
    ]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, doc string").coalesce(1)
    found = remove_repeated_lines(docs).collect()
    assert [row["doc_id"] for row in sorted(found, key=lambda r: r["doc_id"])] == [row[0] for row in rows]
    assert {row["doc"] for row in found} == {"clash"}
    text = {row["doc_id"]: row["text"] for row in found if row["doc_id"] != 9}
    assert text[1] == rows[0][1] and text[3] == rows[2][1]
    assert text[2] == "other\nlast" and text[4] == "new\nold"
    assert text[5] == "x one\nalone"  # too short to be a run
    assert text[6] is None and text[7] == "" and text[8] == "\n\n"
    assert text[10] == "x one\ny two"  # four words in a row
    assert sorted(len(row["text"]) for row in found if row["doc_id"] == 9)[0] == 0


def test_shared_lines_go_and_short_ones_stay(spark):
    texts = [f"def f{k}():\n    if x:\n        return 1\n    else:\n\nAll rights reserved by the authors.\n版权所有翻印必究\nEnd {k}." for k in range(40)]
    own = [f"def f{k}():\n    if x{k}:\n        return 1\n    y{k}\n    else:" for k in range(9)]
    docs = spark.createDataFrame(list(enumerate([*texts, *own])), "doc_id long, text string").coalesce(1)
    found = [row["text"] for row in remove_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found == [texts[0], *(f"def f{k}():\nEnd {k}." for k in range(1, 40)), *own]


def count_words(line: str) -> int:
    return len(line.split())


def without_repeats(texts: list[str], min_words: int) -> list[str]:
    """The stated rule by brute force: lines in any long enough run that begins earlier as well go."""
    seen: set[tuple[str, ...]] = set()
    out = []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for begin in range(len(lines)):
            runs = [tuple(lines[begin:end]) for end in range(begin + 1, len(lines) + 1)]
            for run in runs:
                if run in seen and sum(map(count_words, run)) >= min_words:
                    gone |= set(range(begin, begin + len(run)))
            seen.update(runs)
        out.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return out


@pytest.mark.parametrize("min_words", [12, 5, 1])
@pytest.mark.parametrize("longest_line", [2, 7])
def test_line_dedup_equals_brute_force(spark, longest_line, min_words):
    rng = random.Random(longest_line)
    pool = ["", *("x " * rng.randrange(longest_line) + str(k) for k in range(12))]
    texts: list[str] = []
    for k in range(60):
        lines = rng.choices(pool, k=rng.randrange(1, 40 if k % 20 else 200))
        if texts:
            source = rng.choice(texts).split("\n")
            begin = rng.randrange(len(source))
            lines[rng.randrange(len(lines)) :] = source[begin : begin + rng.randrange(1, 40)]
        texts.append("\n".join(lines))
    # Partitions of uneven size: Spark reads the larger files of a table first, yet the first copy in this order stays.
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    found = remove_repeated_lines(docs, min_words=min_words).orderBy("doc_id").collect()
    assert [row["text"] for row in found] == without_repeats(texts, min_words)
    kept = [len(row["text"].split("\n")) if row["text"] else 0 for row in found]
    assert all(len(text.split("\n")) - row["n_removed"] in (n, n + 1) for text, row, n in zip(texts, found, kept, strict=True))


def test_line_dedup_of_an_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], DOC)).count() == 0


# Near duplicates


def brute_links(rows):
    """Links by comparing all pairs of word 5-gram sets."""
    sets = []
    for _, text, *_ in rows:
        tokens = (text or "").lower().split()
        sets.append({tuple(tokens[k : k + 5]) for k in range(max(len(tokens) - 4, 1))} if tokens else set())
    links = defaultdict(set)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)
    return links


def near_rows(seed: int, groups: int, most: int) -> list[tuple[int, str, str]]:
    """Made-up texts with near copies: a few words of the original are exchanged."""
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = words(rng, rng.randrange(3, 120))
        for _ in range(rng.randrange(1, most)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
            rows.append((len(rows), " ".join(copy), "s"))
    return rows


@pytest.mark.parametrize("block", [512, 4])
def test_links_and_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)  # small blocks cut groups into several tasks
    rows = near_rows(7, 40, 12)
    rows += [(len(rows) + k, text, "s") for k, text in enumerate([None, "", " \n ", "two words", "Two  words", "two words", rows[0][1], rows[0][1]])]
    found = {r["doc_id"]: r for r in near_duplicate_classes(spark.createDataFrame(rows, DOC)).collect()}
    links = brute_links(rows)
    assert {k: r["n_links"] for k, r in found.items()} == {k: len(links[k]) for k in range(len(rows))}
    smallest = {}
    for start in range(len(rows)):
        if start not in smallest:
            todo = [start]
            while todo:
                k = todo.pop()
                if k not in smallest:
                    smallest[k] = start
                    todo += links[k]
    assert {k: r["class_id"] for k, r in found.items()} == smallest


def test_one_document_of_each_class_stays(spark):
    rows = near_rows(9, 10, 6) + [(900, None, None), (901, "", "s"), (5, "only this text", "s"), (5, "only this text", "s"), (None, "no id here", "s")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], DOC + ", key string")
    kept = keep_one_of_each_class(docs).collect()
    links = brute_links(rows)
    texts = Counter(row["text"] for row in kept)
    assert texts["only this text"] == 1 and texts["no id here"] == 1 and texts[None] == 1 and texts[""] == 1
    position = {(doc_id, text): k for k, (doc_id, text, *_) in enumerate(rows)}
    chosen = [position[row["doc_id"], row["text"]] for row in kept]
    reached = set(chosen)
    for _ in rows:
        reached |= {b for a in reached for b in links[a]}
    assert reached == set(range(len(rows)))
    assert not any(b in links[a] for a in chosen for b in chosen)
    assert keep_one_of_each_class(spark.createDataFrame([], DOC)).count() == 0


# Source mixing


def fair_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by the stated procedure: cap, then share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, full, budget = {}, set(), 1.5 * sum(sizes.values())
    while True:
        rest = budget - sum(2 * sizes[s] for s in full)
        total = sum(weights[s] for s in order if s not in full)
        target = {s: 2 * sizes[s] if s in full else rest * weights[s] / total for s in order}
        above = {s for s in order if s not in full and target[s] > 2 * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    names = [None, "a", "b", "c", "d", "é", "Z"]
    rows = [(k, " ".join(words(rng, rng.randrange(1, 30))), rng.choices(names, [1, 9, 1, 1, 2, 1, 3])[0]) for k in range(1500)]
    rows += [(9000, None, "a"), (9001, "", "b"), (None, "x y", "c"), (1, rows[1][1], rows[1][2])]
    docs = spark.createDataFrame(rows, DOC)
    scratch = Scratch(spark, "test-mix")
    plan = {r["source"]: r for r in plan_mix(scratch.keep(sized_documents(docs), "sized"), scratch).collect()}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    taken = Counter()
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    copies = Counter(tuple(row) for row in mixed.collect())
    for (_, text, source), n in copies.items():
        taken[source] += n * len((text or "").split())
    for source, target in fair_targets(sizes).items():
        assert plan[source]["source_size"] == sizes[source]
        assert plan[source]["target"] == pytest.approx(target)
        assert abs(taken[source] - target) <= 60
    assert max((n for row, n in copies.items() if row[0] != 1), default=0) <= 2
    assert copies == Counter(tuple(row) for row in mix_sources(docs.repartition(5)).collect())


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], DOC)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, None)], DOC)).count() in (0, 1, 2)


# Chat perspectives (made-up chat turns)


def test_every_speaker_becomes_the_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello, é"), (1, 3, None, "?"), (1, 4, "ann", None), (1, 4, "ann", None),
        (2, 0, "system", "Nobody speaks."), (None, 0, "ann", "lost"), (3, None, "bob", "when?"), (3, 0, "bob", "now"),
    ]
    found = rotate_perspectives(spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, part int")).collect()
    first = {row["perspective"]: row for row in found if row["conv_id"] == 1}
    assert set(first) == {"ann", "bob"}
    assert first["bob"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n<|im_start|>assistant\nHello, é<|im_end|>\n"
        "<|im_start|>user\n?<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n"
    )
    counted = {who: [row["text"][s["start"] : s["end"]] for s in row["loss_spans"]] for who, row in first.items()}
    assert counted == {"ann": ["Hi<|im_end|>", "<|im_end|>"], "bob": ["Hello, é<|im_end|>"]}
    assert sorted((row["conv_id"] or 0, row["part"] < 0) for row in found if row["conv_id"] != 1) == [(0, True), (3, False), (3, True)]


def test_long_dialogues_come_in_parts_that_hold_every_turn(spark):
    n = 2 * TURNS_PER_PART + 10
    rows = [(1, k, "ab"[k % 2], f"t{k}") for k in range(n)]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    parts = sorted((row["part"], row["n_turns"]) for row in found if row["perspective"] == "a")
    assert parts == [(0, TURNS_PER_PART), (1, TURNS_PER_PART), (2, 10)]
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_parts_of_a_long_dialogue_add_up_for_every_speaker(spark):
    said = [("system", "Be kind."), ("system", "Be brief."), ("cat", "Bye"), *(("ab"[k % 2], f"t{k}") for k in range(2 * TURNS_PER_PART))]
    rows = [(1, 1000 * k, *turn) for k, turn in enumerate(said)]  # turn numbers with gaps
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("part").collect()
    opening = render(said[:2], "")[0]
    for speaker in ("a", "b", "cat"):
        parts = [row for row in found if row["perspective"] == speaker]
        assert [(row["part"], row["n_turns"]) for row in parts] == [(0, TURNS_PER_PART), (1, TURNS_PER_PART), (2, 3)]
        assert all(row["text"].startswith(opening) for row in parts)
        assert "".join(row["text"][row["n_repeated"] :] for row in parts) == render(said, speaker)[0]
        counted = [row["text"][s["start"] : s["end"]] for row in parts for s in row["loss_spans"]]
        assert counted == [f"{text}<|im_end|>" for who, text in said if who == speaker]


# Vector search


def test_best_matches_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=12).round(2).tolist() for _ in range(400)]
    vectors[10:60] = [vectors[10]] * 50  # ties
    rows = list(enumerate(vectors)) + [
        (500, None), (501, [1.0, None] + [0.0] * 10), (550, [float("nan")] * 12), (None, vectors[3]), (50, vectors[7]), (7, vectors[7]), (600, [float("inf")] * 12),
    ]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, score int")
    found = sorted(map(tuple, top_k_search(docs).collect()))
    valid = [(k, np.floor(256 * np.array(v))) for k, v in rows if k is not None and v is not None and None not in v and np.isfinite(v).all()]
    expected = []
    for a, (query, left) in enumerate(valid):
        if query % 50 == 0:
            best = sorted((-int(left @ right), k) for b, (k, right) in enumerate(valid) if a != b)[:5]
            expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert found == sorted(expected)


def test_copies_of_the_queries_are_not_broadcast(spark):
    docs = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id") / 100, F.lit(1.0)).alias("embedding"))
    plan = top_k_search(docs)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fewer_candidates_than_asked_for(spark):
    schema = "vec_id long, embedding array<double>"
    assert top_k_search(spark.createDataFrame([], schema)).count() == 0
    few = top_k_search(spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], schema)).collect()
    assert sorted(map(tuple, few)) == [(0, 1, 1, 131072), (0, 2, 2, -65536)]

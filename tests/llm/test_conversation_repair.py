"""Conversation repair against trying every way to edit a short conversation. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from riskloom.llm import conversation_repair
from riskloom.llm.conversation_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, position int"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(rows: list[tuple]) -> list[str]:
    """The first fault of each turn."""
    seen, out = set(), []
    for _, role, text in rows:
        shown = re.sub(r"[ \t-\r]+$", "", text)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, letters and result of the cheapest edits, found by trying all of them with up to two insertions in a row."""
    told, best = faults(rows), None
    for edits in product(*[("D", "K", "R", "ID", "IK", "IR", "IID", "IIK", "IIR")] * len(rows), ("", "I", "II")):
        cost, out, legal = 0, [], True
        for at, edit in enumerate(edits):
            out += [("?", "")] * edit.count("I")
            cost += 5 * edit.count("I")
            if at == len(rows):
                break
            if edit[-1] == "D":
                cost += 2
                continue
            legal &= told[at] not in ("blank", "duplicate")
            cost += (edit[-1] == "R") + 5 * (told[at] == "truncated")
            out.append((rows[at][1] if edit[-1] == "K" else "?", rows[at][2]))
        if not legal or (best and (cost, "".join(edits)) >= best[:2]):
            continue
        said = ""
        for k, (role, text) in enumerate(out):
            role = ("assistant" if said[-1:] == "u" else "user") if role == "?" else role
            said += role[:1]
            out[k] = f"{role}:{text}"
        if SOUND.fullmatch(said):
            best = (cost, "".join(edits), "\n".join(out))
    return best


def made_up(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool"], ["Yes.", "No!", "Why?", "So it", "", " \n", "Well. ", "Ah."]
    return {c: [(rng.choice([None, t, t, t, t + 1]), rng.choice(roles), rng.choice(texts)) for t in range(rng.randrange(1, 5))] for c in range(60)}


@pytest.mark.parametrize("held", [20_000, 2])
def test_report_equals_trying_everything(spark, monkeypatch, held):
    monkeypatch.setattr(conversation_repair, "HELD_TURNS", held)  # few held turns: the rest goes to the file
    talks = made_up(held)
    rows = [(c, *row, 7) for c, talk in talks.items() for row in talk]
    df = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*talks, 1000]], "conv_id long")
    found = {row["conv_id"]: row for row in repair_report(df, ids).collect()}
    assert set(found) == {*talks, 1000}
    nothing = hashlib.sha256().hexdigest()
    assert tuple(found.pop(1000))[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    result = {}
    for row in sorted(repaired_turns(df).collect(), key=lambda r: (r["conv_id"], r["position"])):
        result.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    for c, row in found.items():
        talk = sorted(talks[c], key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        cost, audit, repaired = cheapest(talk)
        assert (row["cost"], row["audit"]) == (cost, audit), talk
        assert row["repaired_sha256"] == hashlib.sha256(repaired.encode()).hexdigest()
        assert "\n".join(result.get(c, [])) == repaired
        told, numbers = faults(talk), {r[0] for r in talk} - {None}
        assert [row["blank"], row["duplicate"], row["truncated"]] == [told.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:], strict=False))


def test_nulls_and_an_empty_table(spark):
    rows = [(1, None, None, None, 0), (1, 1, None, "Yes.", 0), (1, 2, "assistant", "No.", 0), (None, 1, "user", "Who?", 0), (None, 2, "", "Me.", 0)]
    found = {row["conv_id"]: row for row in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1]["audit"] == "DRK" and found[1]["blank"] == 1 and found[None]["audit"] == "KR"
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repaired_turns(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation_goes_through_the_file(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "HELD_TURNS", 100)
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.", 0) for t in range(5001)]
    row = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["cost"] == 2 and len(row["audit"]) == 5001 and row["audit"].count("D") == 1

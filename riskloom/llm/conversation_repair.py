"""Repairs the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take turns, and the assistant has the last
word. Blank and repeated turns have to go. A turn may be kept (K, free), given the other speaker's role (R, 1), deleted
(D, 2), and an empty turn may be inserted anywhere (I, 5); a turn that breaks off costs 5 more unless it is deleted.

The turns of a conversation stream through one task in order, so that a conversation may be longer than memory. Only
four states matter: nothing said yet, the system has spoken, the user has, the assistant has. For each turn the task
notes, in one byte for each state, where its cheapest edits come from. These notes and the texts go to a temporary file
once there are many. At the end of the conversation the notes are read backwards and the texts forwards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import ship_package

#: White space; the end marks of a complete turn.
WHITE, END_MARKS = " \t\n\x0b\x0c\r", (".", "!", "?")
INSERT, DELETE, REROLE, BROKEN_OFF = 5, 2, 1, 5
#: Turns that are held in memory before they go to the temporary file.
HELD_TURNS = 20_000
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn by a role's initial leads from each state that allows it.
SPOKEN = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: What can be done about one turn, insertions before it included. More than two insertions lead nowhere new, and one
#: before a deleted turn can as well follow it.
STEPS = ["D", "K", "R", "IK", "IR", "IIK", "IIR"]
#: A state that costs this much more than the cheapest one cannot win any more: at most two insertions and a deletion
#: lead from any state to where any other one could go.
HOPELESS = 2 * INSERT + DELETE + 1
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _turn_of(state: int) -> str:
    """Who speaks next, if not the system."""
    return "assistant" if state == USER else "user"


def _insert(state: int, times: int) -> int:
    for _ in range(times):
        state = SPOKEN[_turn_of(state)[0]][state]
    return state


@lru_cache(maxsize=100_000)
def _advance(costs: tuple, order: tuple, initial: str, must_go: bool, broken_off: bool) -> tuple[int, tuple, tuple, bytes]:
    """One turn: the rise of the least cost, then each state's cost above it, its place in order, and where it came from.

    ``order`` ranks the states by their edits as text. No text is the beginning of another, as all cover the same
    turns and none ends with an insertion, so the ranks and the new steps decide which text is smaller.
    """
    found: dict[int, tuple] = {}
    for state, cost in enumerate(costs):
        if cost is None:
            continue
        for number, step in enumerate(STEPS):
            edit, inserted = step[-1], len(step) - 1
            after = _insert(state, inserted)
            if edit == "D":
                price = DELETE
            elif must_go or (edit == "K" and after not in SPOKEN.get(initial, {})):
                continue
            else:
                after = SPOKEN[initial if edit == "K" else _turn_of(after)[0]][after]
                price = inserted * INSERT + (REROLE if edit == "R" else 0) + (BROKEN_OFF if broken_off else 0)
            way = (cost + price, order[state], step, state * len(STEPS) + number)
            if after not in found or way < found[after]:
                found[after] = way
    least = min(way[0] for way in found.values())
    found = {state: way for state, way in found.items() if way[0] - least < HOPELESS}
    ranked = sorted(found, key=lambda state: found[state][1:3])
    return (
        least,
        tuple(found[state][0] - least if state in found else None for state in range(4)),
        tuple(ranked.index(state) if state in found else None for state in range(4)),
        bytes(found[state][3] if state in found else 255 for state in range(4)),
    )


class Conversation:
    """The turns of one conversation as they stream by: its figures, its notes and its texts."""

    def __init__(self, key: object):
        self.key = key
        self.cost, self.costs, self.order = 0, (0, None, None, None), (0, None, None, None)
        self.notes, self.turns = bytearray(), []
        self.spilled: list[tuple[int, int]] = []  # where the notes and the texts of each part begin in the file
        self.file = None
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, role: str, text: str, blank: bool, repeated: bool, broken_off: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += broken_off and not blank and not repeated
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        rise, self.costs, self.order, notes = _advance(self.costs, self.order, initial, blank or repeated, broken_off)
        self.cost += rise
        self.notes += notes
        self.turns.append((role, text))
        if len(self.turns) >= HELD_TURNS:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()  # has no name and goes with the task
        begin = self.file.tell()
        self.file.write(self.notes)
        self.spilled.append((begin, self.file.tell()))
        pickle.dump(self.turns, self.file)
        self.notes, self.turns = bytearray(), []

    def _end(self) -> tuple[int, int, int]:
        """The whole cost, the last state before any insertions at the end, and their number."""
        ways = [
            (cost + times * INSERT, self.order[state], times, state)
            for state, cost in enumerate(self.costs) if cost is not None
            for times in range(3) if _insert(state, times) in (NOTHING, ASSISTANT)
        ]
        cost, _, times, state = min(ways)
        return self.cost + cost, state, times

    def _steps(self, state: int) -> list[bytes]:
        """The numbers of the steps taken, one part of the conversation after another, found from the last turn back."""
        parts = []
        for begin, end in [*self.spilled, (None, None)][::-1]:
            notes = self.notes
            if begin is not None:
                self.file.seek(begin)
                notes = self.file.read(end - begin)
            steps = bytearray(len(notes) // 4)
            for at in range(len(steps) - 1, -1, -1):
                state, steps[at] = divmod(notes[4 * at + state], len(STEPS))
            parts.append(bytes(steps))
        return parts[::-1]

    def _texts(self) -> Iterator[list[tuple[str, str]]]:
        for _, begin in self.spilled:
            self.file.seek(begin)
            yield pickle.load(self.file)
        yield self.turns

    def repaired(self, report: dict) -> Iterator[tuple[str, str, str]]:
        """The edit, role and text of each turn that stays or comes in; afterwards ``report`` is complete."""
        cost, state, added = self._end()
        digest, audit, said, empty = hashlib.sha256(), [], NOTHING, True
        for steps, turns in zip(self._steps(state), self._texts(), strict=True):
            for number, (role, text) in zip(steps, turns, strict=True):
                step = STEPS[number]
                audit.append(step)
                for edit in step:
                    if edit == "D":
                        continue
                    now = role if edit == "K" else _turn_of(said)
                    said = SPOKEN[now[0]][said]
                    out = "" if edit == "I" else text
                    digest.update(f"{'' if empty else chr(10)}{now}:{out}".encode())
                    empty = False
                    yield edit, now, out
        for _ in range(added):
            now = _turn_of(said)
            said = SPOKEN[now[0]][said]
            digest.update(f"{'' if empty else chr(10)}{now}:".encode())
            empty = False
            yield "I", now, ""
        report |= {
            "gaps": 0 if self.first is None else self.last - self.first + 1 - self.distinct, "blank": self.blank,
            "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal, "cost": cost,
            "audit": "".join(audit) + "I" * added, "repaired_sha256": digest.hexdigest(),
        }


def _in_order(turns: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's turns in one partition and in order, with what is wrong with each."""
    text = F.coalesce(text_col, F.lit(" "))
    end = F.rtrim(text, F.lit(WHITE))
    rows = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*END_MARKS)).alias("broken_off"),
    )
    same = Window.partitionBy("conversation", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1).drop("digest")
    return rows.repartition("conversation").sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text", "repeated")


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """The conversations of a partition, each when its last turn has come; a conversation may span many frames."""
    open_one = None
    for frame in frames:
        turns = [None if turn != turn else int(turn) for turn in frame["turn"].astype(object)] if frame["turn"].hasnans else frame["turn"].tolist()
        columns = [frame[name].tolist() for name in ("role", "text", "blank", "repeated", "broken_off")]
        for key, turn, *rest in zip(frame["conversation"].astype(object), turns, *columns, strict=True):
            if open_one is None or (open_one.key != key and not (open_one.key is None and pd.isna(key))):
                if open_one is not None:
                    yield open_one
                open_one = Conversation(None if pd.isna(key) else key)
            open_one.add(turn, *rest)
    if open_one is not None:
        yield open_one


def repaired_turns(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The repaired conversations, one row for each turn: its position from 0, the edit that made it, role and text.

    Turns go by their number, nulls first, ties by role and text. A null role or text counts as one space, so such a
    text is blank and such a role has to change. Conversations of which nothing is left have no rows. Rows without a
    conversation form one. Other columns are not read.
    """
    ship_package(turns.sparkSession)
    rows = _in_order(turns, conversation_col, turn_col, role_col, text_col)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conversation in _conversations(frames):
            for position, turn in enumerate(conversation.repaired({})):
                out.append((conversation.key, position, *turn))
                if len(out) >= HELD_TURNS:
                    yield pd.DataFrame(out, columns=names)
                    out = []
        yield pd.DataFrame(out, columns=names)

    names = [conversation_col, "position", "edit", "role", "text"]
    kind = turns.schema[conversation_col].dataType.simpleString()
    return rows.mapInPandas(run, f"`{conversation_col}` {kind}, position long, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, conversation_col: str = "conv_id",
                  turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: what was wrong with it, the cost and letters of the edits, and a digest of the result.

    ``gaps`` counts turn numbers that are missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` turns count once, by the first of these faults; ``illegal`` counts neighbours whose roles cannot follow
    one another. ``audit`` is the least text among the cheapest edits. The digest covers the lines ``role:text``.
    ``conversations`` may hold more ids in the column of this name; those without turns get zeros and empty texts.
    Odd rows are treated as in ``repaired_turns``.
    """
    ship_package(turns.sparkSession)
    rows = _in_order(turns, conversation_col, turn_col, role_col, text_col)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conversation in _conversations(frames):
            report = {conversation_col: conversation.key}
            for _ in conversation.repaired(report):
                pass
            out.append(report)
            if len(out) >= 1000:
                yield pd.DataFrame(out)
                out = []
        if out:
            yield pd.DataFrame(out)

    kind = turns.schema[conversation_col].dataType.simpleString()
    found = rows.mapInPandas(run, f"`{conversation_col}` {kind}, {REPORT}")
    if conversations is None:
        return found
    names = [part.split()[0] for part in REPORT.split(", ")]
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conversations.select(F.col(conversation_col).alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(found[conversation_col]), "left")
    return joined.select(F.col("id").alias(conversation_col), *[F.coalesce(name, F.lit(empty.get(name, 0))).alias(name) for name in names])

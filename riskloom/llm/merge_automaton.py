"""BPE encoding with an automaton compiled from the merges, and decoding by the labels of its arcs.

The automaton reads a word as a sequence of vocabulary entries and accepts exactly the sequence that the merges
would make. It starts as one state with an arc for each symbol. Each merge, in order, adds a gadget: where an arc
``left`` led to a state with an arc ``right``, a new arc ``left + right`` leads on from before the first to behind the
second, and a copy of the state between them, without the arc ``right``, takes its place behind ``left``.

So all arcs with one label enter one state, and a state is known by the label that enters it. A word has one accepted
sequence, and so has each of its beginnings. That makes the automaton deterministic over single symbols as well: each
symbol leads to one state, which tells the label that ends there. These transitions go into a table on first use.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import ship_package
from riskloom.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: What a Python worker remembers: strings between white space with their ids, and transitions of the table.
KNOWN_STRINGS, KNOWN_TRANSITIONS = 400_000, 400_000
#: Longer strings are encoded anew each time, so that the memory for known ones has a bound in bytes.
LONGEST_KNOWN = 64
SEPARATORS = re.compile("[\x1c-\x1f]").search
NEVER = 1 << 60
START = -1


class Automaton:
    """The deterministic automaton of a list of merges over a list of symbols.

    Labels are numbered: the symbols first, then the result of each merge.
    """

    def __init__(self, symbols: list[str], merges: list[tuple[str, str]]):
        number = {symbol: k for k, symbol in enumerate(symbols)}
        self.labels = list(symbols)
        self.lengths = [1] * len(symbols)  # how many symbols a label spells
        self.made = [-1] * len(symbols)  # the merge that made a label
        self.parts = [(START, START)] * len(symbols)
        self.gadgets: dict[tuple[int, int], int] = {}  # (left, right) -> merge
        self.width = len(symbols)
        self.next: dict[int, int] = {}  # spelling tree: node * width + symbol -> node
        self.ends = [START]  # the label that a node of the tree spells
        for symbol in range(len(symbols)):
            self._spell([symbol], symbol)
        spelled: list[list[int] | None] = [[k] for k in range(len(symbols))]
        for k, (left, right) in enumerate(merges):
            u, v, label = number[left], number[right], len(self.labels)
            # Without a path left, right at this point, the gadget adds no arc, and nothing can use its label.
            path = spelled[u] and spelled[v] and self._follows(u, v)
            self.gadgets.setdefault((u, v), k)
            number.setdefault(left + right, label)
            self.labels.append(left + right)
            self.lengths.append(self.lengths[u] + self.lengths[v])
            self.made.append(k)
            self.parts.append((u, v))
            spelled.append([*spelled[u], *spelled[v]] if path else None)
            if path:
                self._spell(spelled[label], label)
        self.inner = {step // self.width for step in self.next}  # nodes that longer labels go through
        self._begin()

    def _spell(self, symbols: list[int], label: int) -> None:
        node = 0
        for symbol in symbols:
            step = node * self.width + symbol
            if step not in self.next:
                self.next[step] = len(self.ends)
                self.ends.append(START)
            node = self.next[step]
        self.ends[node] = label

    def _follows(self, before: int, label: int) -> bool:
        """Whether the state that ``before`` enters has an arc ``label``.

        The state is a copy of the one that the label's right part entered when the label was made, and an arc exists
        where the arc of its left part existed when it was made. So the gadgets that count are those that took an arc
        away before either was made.
        """
        until = NEVER
        while before != START:
            arc, limit = label, NEVER
            while arc != START:
                gadget = self.gadgets.get((before, arc), NEVER)
                if gadget < until and gadget <= limit and gadget != NEVER:
                    return False
                limit, arc = self.made[arc], self.parts[arc][0]
            until, before = self.made[before], self.parts[before][1]
        return True

    def _begin(self) -> None:
        """An empty transition table, with the state before the first symbol."""
        self.table: dict[int, int] = {}  # state * width + symbol -> state
        self.numbers: dict[tuple, int] = {}
        self.entered = [START]  # the label that ends a state's symbols
        self.open = [((START, 0),)]  # labels that may still grow: what stands before them, and their node so far

    def _compile(self, state: int, symbol: int) -> int:
        """Adds the transition from a state by a symbol to the table."""
        grown, label = [], START
        for before, node in self.open[state]:
            node = self.next.get(node * self.width + symbol)
            if node is None:
                continue
            found = self.ends[node]
            if found != START and label == START and self._follows(before, found):
                label = found
            if node in self.inner:
                grown.append((before, node))
        what = (label, *grown)
        number = self.numbers.get(what)
        if number is None:
            number = self.numbers[what] = len(self.entered)
            self.entered.append(label)
            self.open.append((*grown, (label, 0)))
        self.table[state * self.width + symbol] = number
        return number

    def encode(self, symbols: list[int]) -> list[int]:
        """The labels on the accepted path through these symbols, last first."""
        if len(self.table) >= KNOWN_TRANSITIONS:
            self._begin()
        state, states, table, width = 0, [], self.table.get, self.width
        for symbol in symbols:
            state = table(state * width + symbol) or self._compile(state, symbol)
            states.append(state)
        path, at, entered, lengths = [], len(symbols), self.entered, self.lengths
        while at:
            label = entered[states[at - 1]]
            path.append(label)
            at -= lengths[label]
        return path


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one above U+0100."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts by a tokenizer file whose words end in a suffix; remembers the words it has seen.

    The file's own normaliser and splitter are followed. Characters that the Unicode tables at hand do not know go
    through the file's own, which may know them.
    """

    def __init__(self, description: str):
        import regex
        from tokenizers import Tokenizer

        told = json.loads(description)
        model = told["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or model.get("dropout") or model.get("unk_token"):
            raise ValueError("a BPE model with a suffix for the end of words is needed, without dropout or unknown token")
        self.own = Tokenizer.from_str(description)
        suffix = model["end_of_word_suffix"]
        characters = byte_symbols()
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self.automaton = Automaton([*characters, *(c + suffix for c in characters)], merges)
        self.ids = [model["vocab"][label] for label in self.automaton.labels]
        self.byte_of = {character: b for b, character in enumerate(characters)}
        self.special = {token["content"]: token["id"] for token in told["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        pattern = told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        self.assigned: set[str] = set()
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> tuple[list[str], bool]:
        """The normalised text in pieces that no word crosses, and whether each of them is one word."""
        if not text.isascii():
            for character in set(text) - self.assigned:
                if unicodedata.category(character) == "Cn":
                    mapped = self.own.pre_tokenizer.pre_tokenize_str(self.own.normalizer.normalize_str(text))
                    return [bytes(map(self.byte_of.__getitem__, word)).decode() for word, _ in mapped], True
                self.assigned.add(character)
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # each letter is lowered on its own
        text = text.lower()
        # Python also splits at the four information separators, which the tokenizer file counts as symbols.
        return (self.words(text), True) if SEPARATORS(text) else (text.split(), False)

    def _encode_words(self, words: list[str]) -> bytes:
        ids = []
        for word in words:
            symbols = list(word.encode())
            symbols[-1] += 256
            ids += map(self.ids.__getitem__, reversed(self.automaton.encode(symbols)))
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers, one after another."""
        out, known = [], self.known
        for part in self.cut(text) if self.special else [text]:
            if part in self.special:
                out.append(struct.pack("<i", self.special[part]))
                continue
            strings, are_words = self._words(part)
            if are_words:
                out.append(self._encode_words(strings))
                continue
            for string in strings:
                ids = known.get(string)
                if ids is None:
                    ids = self._encode_words([string] if string.isalpha() else self.words(string))
                    if len(string) <= LONGEST_KNOWN:
                        if len(known) >= KNOWN_STRINGS:
                            known.clear()
                        known[string] = ids
                out.append(ids)
        return b"".join(out)


def _labels(description: str) -> list[str]:
    """What each id of the tokenizer file stands for."""
    told = json.loads(description)
    names = {**{k: label for label, k in told["model"]["vocab"].items()}, **{t["id"]: t["content"] for t in told["added_tokens"]}}
    return [names.get(k, "") for k in range(max(names) + 1)]


def encode_words(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, the token ids ``ids`` of each whole text, and ``decoded``, the text that they stand for.

    ``decoded`` is the labels of the ids with a space between them, which is how the file's vocabulary writes a text:
    lower case, with marks where words end. The strings of special tokens in a text become those tokens. A null text
    counts as empty and has no ids. Each row is encoded on its own, so repeated rows give repeated results; other
    columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        description = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, labels = WordEncoder(description.value), _labels(description.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                encoded = [np.frombuffer(encoder.encode(text or ""), np.int32) for text in part.column(part.num_columns - 1).to_pylist()]
                ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(encoded))
                decoded = pa.array([" ".join(map(labels.__getitem__, some.tolist())) for some in encoded], pa.string())
                kept = [part.column(k) for k in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, ids, decoded], names=[*part.schema.names[:-1], "ids", "decoded"])

    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, f"{fields}, ids array<int>, decoded string")


def document_word_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document of the corpus: its number of tokens, and digests of the ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_words(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Byte-level BPE encoding and decoding with a SentencePiece model made from a rank file.

A rank file lists byte strings in merge order. Each byte is mapped to one character, so that the byte strings
become pieces of a SentencePiece BPE model whose scores are the negative ranks: the highest score is merged
first, as the lowest rank would be. The model normalises nothing. A split pattern cuts a text into pre-tokens,
each is encoded on its own, and decoding maps the pieces back to bytes.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import ship_package
from riskloom.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens whose ids a Python worker remembers.
MEMORY_ENTRIES = 200_000
#: Byte b is written as the character U+0100 + b: no white space, no letter case, none that SentencePiece reserves.
BYTE_TO_CHAR = {b: 0x100 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64, then the rank), in rank order from 0."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def mapped(data: bytes) -> str:
    """The characters that stand for these bytes."""
    return data.decode("latin-1").translate(BYTE_TO_CHAR)


def _field(number: int, value: bytes | int | float | str) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float, or bytes with their length."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks; the id past the last is "unknown"."""
    pieces = [_field(1, _field(1, mapped(token)) + _field(2, -float(rank))) for rank, token in enumerate(tokens)]
    unknown = _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*pieces, unknown, _field(2, trainer), _field(3, normalizer)])


class Encoder:
    """Encodes texts to ids, remembering the ids of pre-tokens it has seen."""

    def __init__(self, model: bytes, pattern: str):
        import regex
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        # A pre-token that is itself in the vocabulary is that one id, even where merges would not reach it.
        size = self.pieces.get_piece_size() - 1
        names = [self.pieces.id_to_piece(k) for k in range(size)]
        self.whole = {name: k for k, (name, ids) in enumerate(zip(names, self.pieces.encode(names, num_threads=1), strict=True)) if ids != [k]}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers, one after another."""
        split = [self.split(text) for text in texts]
        parts = set().union(*split)
        new = list(parts.difference(self.known))
        if len(self.known) > MEMORY_ENTRIES and new:
            self.known.clear()
            new = list(parts)
        names = [mapped(part.encode()) for part in new]
        # SentencePiece starts a pool of threads for each call unless told to use one; the tasks already fill the cores.
        for part, name, ids in zip(new, names, self.pieces.encode(names, num_threads=1), strict=True):
            self.known[part] = struct.pack(f"<{len(ids)}i", *ids) if name not in self.whole else struct.pack("<i", self.whole[name])
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


def _encoding(spark: SparkSession, rank_file: str, pattern: str):
    """A function that replaces the last column of Arrow batches, a text, with its ``ids``."""
    model = spark.sparkContext.broadcast(sentencepiece_model(read_ranks(rank_file)))

    def run(batches):
        encoder = Encoder(model.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                encoded = encoder.encode([text or "" for text in part.column(part.num_columns - 1).to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), np.int32))
                kept = [part.column(k) for k in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, ids], names=[*part.schema.names[:-1], "ids"])

    return run


def _decoding(spark: SparkSession, rank_file: str, ids_col: str):
    """A function that adds to Arrow batches the bytes ``decoded`` from their ids."""
    tokens = read_ranks(rank_file)
    table = spark.sparkContext.broadcast((b"".join(tokens), np.array([0, *map(len, tokens)])))

    def run(batches):
        data, lengths = np.frombuffer(table.value[0], np.uint8), table.value[1][1:]
        begins = np.cumsum(table.value[1])[:-1]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(part.schema.get_field_index(ids_col))
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                counts = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
                sizes = lengths[ids]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                out = data[np.repeat(begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
                bounds = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([*part.columns, binary], names=[*part.schema.names, "decoded"])

    return run


def _fields(df: DataFrame, names: list[str] | tuple[str, ...]) -> str:
    return ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in names)


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 pattern: str = SPLIT_PATTERN, decode: bool = False) -> DataFrame:
    """The ``keep`` columns and ``ids``, the token ids of each whole text; with ``decode`` also ``decoded``.

    ``decoded`` is what ``decode_ids`` makes of the ids, found in the same pass. Special-token strings in a text are
    ordinary text. A null text counts as empty and has no ids. Each row is encoded on its own, so repeated rows give
    repeated results; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encode = _encoding(spark, rank_file, pattern)
    rows, fields = docs.select(*keep, F.col(text_col).alias("_text")), f"{_fields(docs, keep)}, ids array<int>"
    if not decode:
        return rows.mapInArrow(encode, fields)
    back = _decoding(spark, rank_file, "ids")
    return rows.mapInArrow(lambda batches: back(encode(batches)), f"{fields}, decoded binary")


def decode_ids(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """All columns and ``decoded``, the bytes that the ids stand for.

    The bytes of a whole text are its UTF-8 form; a part of one may end inside a character. Null ids decode to
    no bytes. An id that is not in the vocabulary is an error. An existing column ``decoded`` is replaced.
    """
    ship_package(encoded.sparkSession)
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoding(encoded.sparkSession, rank_file, ids_col), f"{_fields(encoded, encoded.columns)}, decoded binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    return encode_texts(docs, rank_file, decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of the whole corpus; ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE))

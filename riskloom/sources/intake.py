"""Reading the files that sites drop into their intake folders.

The ``uploads`` table holds one row per file with its raw bytes. Path and
format checks are Spark expressions; decoding the bytes (CSV text, a zipped
CSV, or the first sheet of an xlsx workbook) is the one step that needs
Python, so it runs as ``mapInArrow`` on the executors, one whole file per
call, spread over the scan's partitions. Its output is a long table of raw
text cells, so files with different headers never have to share a schema.
"""

from __future__ import annotations

import csv
import io
import math
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.session import ship_package

# One parsed record: a per-file status line (with the header cells of a readable file), or one
# data row with its cells in header order.
PARSED_SCHEMA = (
    "upload_id bigint, site_id bigint, record string, status string, reason string, n_rows bigint, "
    "n_columns int, row_number bigint, cells array<string>"
)

_PARSED_TYPES = pa.schema([
    ("upload_id", pa.int64()), ("site_id", pa.int64()), ("record", pa.string()), ("status", pa.string()), ("reason", pa.string()),
    ("n_rows", pa.int64()), ("n_columns", pa.int32()), ("row_number", pa.int64()), ("cells", pa.list_(pa.string())),
])

_MISSING = frozenset((None, *spec.MISSING_TOKENS))
_ROWS_PER_BATCH = 2_000
#: Bytes of files for each decoding task, on average: a task's files reach Python together.
BYTES_PER_TASK = 8 << 20
_SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Za-z]+)")

csv.field_size_limit(sys.maxsize)


class UnreadableFile(Exception):
    """The bytes cannot be decoded as the declared format."""


def path_format(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name, or '' when it has none."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def declared_status(path: Column, length: Column) -> Column:
    """Status known without decoding: ignored, unsupported or empty; NULL means 'decode it'."""
    parts = F.split(path, "/")
    in_intake = (F.size(parts) == 3) & (F.element_at(parts, 1) == spec.INTAKE_ROOT)
    fmt = path_format(path)
    return (
        F.when(~in_intake, F.lit("ignored"))
        .when(fmt.isin(*spec.UNSUPPORTED_FORMATS), F.lit("unsupported"))
        .when(~fmt.isin(*spec.DATA_FORMATS), F.lit("ignored"))
        .when(length == 0, F.lit("empty"))
    )


# ---------------------------------------------------------------- decoding

def _blank_line(row: list[str]) -> bool:
    """A line with no field separator holding nothing but spaces or tabs; it is not a data row."""
    return not row or (len(row) == 1 and row[0].strip(" \t") == "")


def _csv_rows(data: bytes) -> Iterator[list[str]]:
    try:
        data.decode("utf-8-sig")
    except UnicodeDecodeError as exc:
        raise UnreadableFile("not utf-8") from exc
    try:
        for row in csv.reader(io.TextIOWrapper(io.BytesIO(data), encoding="utf-8-sig", newline="")):
            if not _blank_line(row):
                yield row
    except csv.Error as exc:
        raise UnreadableFile(str(exc)) from exc


def _zip_rows(data: bytes) -> Iterator[list[str]]:
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            members = archive.infolist()
            if len(members) != 1:
                raise UnreadableFile("archive must hold exactly one member")
            inner = archive.read(members[0])
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError, NotImplementedError) as exc:
        raise UnreadableFile(str(exc)) from exc
    yield from _csv_rows(inner)


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    m = _CELL_REF.match(ref)
    if not m:
        return fallback
    idx = 0
    for ch in m.group(1).upper():
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_SHEET_NS}t"))


def _xlsx_cells(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for pos, cell in enumerate(row.iter(f"{_SHEET_NS}c")):
        kind = cell.get("t")
        if kind == "inlineStr":
            value = _text_of(cell)
        else:
            v = cell.find(f"{_SHEET_NS}v")
            value = None if v is None else (v.text or "")
            if kind == "s" and value is not None:
                try:
                    value = shared[int(value)]
                except (ValueError, IndexError) as exc:
                    raise UnreadableFile("bad shared string") from exc
        cells[_column_index(cell.get("r"), pos)] = value
    return [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def _xlsx_rows(data: bytes) -> Iterator[list[str | None]]:
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as book:
            workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
            sheets = workbook.find(f"{_SHEET_NS}sheets")
            first = None if sheets is None else sheets.find(f"{_SHEET_NS}sheet")
            if first is None:
                raise UnreadableFile("workbook has no sheet")
            rel_id = first.get(f"{_REL_NS}id")
            rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
            target = None
            for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
                if rel.get("Id") == rel_id:
                    target = rel.get("Target")
            if target is None:
                raise UnreadableFile("first sheet has no part")
            target = target.lstrip("/")
            sheet_path = target if target.startswith("xl/") else f"xl/{target}"
            shared: list[str] = []
            if "xl/sharedStrings.xml" in book.namelist():
                strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
                shared = [_text_of(si) for si in strings.iter(f"{_SHEET_NS}si")]
            with book.open(sheet_path) as sheet:
                for _, element in ElementTree.iterparse(sheet):
                    if element.tag == f"{_SHEET_NS}row":
                        yield _xlsx_cells(element, shared)
                        element.clear()  # a parsed sheet takes many times its file's size
    except UnreadableFile:
        raise
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, EOFError, OSError, ValueError) as exc:
        raise UnreadableFile(str(exc)) from exc


_DECODERS = {"csv": _csv_rows, "zip": _zip_rows, "xlsx": _xlsx_rows}


def _header_and_rows(fmt: str, data: bytes) -> tuple[list[str], Iterator[list]]:
    rows = _DECODERS[fmt](data)
    header = ["" if h is None else h for h in next(rows, [])]
    if header:
        header[0] = header[0].removeprefix("\ufeff")
    return header, rows


def decode_table(fmt: str, data: bytes) -> tuple[list[str], list[list]]:
    """Header and data rows of one file; raises UnreadableFile."""
    header, rows = _header_and_rows(fmt, data)
    return header, list(rows)


def _records(upload_id: int, site_id: int, **columns: list) -> pa.RecordBatch:
    """Records of one file; columns that are not given are null."""
    n = len(next(iter(columns.values())))
    columns |= {"upload_id": [upload_id] * n, "site_id": [site_id] * n}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns.get(f.name, [None] * n), f.type) for f in _PARSED_TYPES], schema=_PARSED_TYPES
    )


def _parse_file(upload_id: int, site_id: int, fmt: str, data: bytes, emit_rows: bool) -> list[pa.RecordBatch]:
    """The file's records. Rows become Arrow batches as they are read, and count only if the whole file is readable."""
    parts, cells, n_rows = [], [], 0

    def finish_part() -> None:
        numbers = list(range(n_rows - len(cells) + 1, n_rows + 1))
        parts.append(_records(upload_id, site_id, record=["row"] * len(cells), row_number=numbers, cells=cells))
        cells.clear()

    try:
        header, rows = _header_and_rows(fmt, bytes(data))
        width = len(header)
        for row in rows:
            n_rows += 1
            if emit_rows:
                values = [None if value in _MISSING else value for value in row[:width]]
                cells.append(values + [None] * (width - len(values)))
                if len(cells) == _ROWS_PER_BATCH:
                    finish_part()
        if cells:
            finish_part()
    except Exception as exc:
        # any decoding failure only marks this one file
        reason = str(exc) if isinstance(exc, UnreadableFile) else f"{type(exc).__name__}: {exc}"
        return [_records(upload_id, site_id, record=["file"], status=["unreadable"], reason=[reason])]
    return [_records(upload_id, site_id, record=["file"], status=["ok"], n_rows=[n_rows], n_columns=[width], cells=[header]), *parts]


def _parse_partition(batches: Iterator[pa.RecordBatch], emit_rows: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            upload_id, site_id, fmt, content = (column[k].as_py() for column in batch.columns)
            yield from _parse_file(upload_id, site_id, fmt, content, emit_rows)


def parse_uploads(uploads: DataFrame, emit_rows: bool = True, min_partitions: int | None = None) -> DataFrame:
    """Decode every data file of ``uploads`` into file records and data-row records.

    Only files that pass the path and format checks are decoded. Each file is
    decoded whole by one task; files are spread over tasks by the scan, or by
    a repartition on ``upload_id`` when the scan yields fewer partitions than
    ``min_partitions`` (the default parallelism, or more when there is more to
    decode than ``BYTES_PER_TASK`` for each, so that a worker's memory does not
    grow with the table).
    """
    spark = uploads.sparkSession
    ship_package(spark)
    todo = (
        uploads.where(declared_status(F.col("path"), F.col("length")).isNull())
        .select("upload_id", "site_id", path_format(F.col("path")).alias("format"), "content")
    )
    if min_partitions is None:
        size = uploads.agg(F.sum("length")).first()[0] or 0
        min_partitions = max(spark.sparkContext.defaultParallelism, math.ceil(size / BYTES_PER_TASK))
    if todo.rdd.getNumPartitions() < min_partitions:
        todo = todo.repartition(min_partitions, "upload_id")
    return todo.mapInArrow(lambda it: _parse_partition(it, emit_rows), PARSED_SCHEMA)


def declared_reason(path: Column, length: Column) -> Column:
    """Why a file is not decoded, for the statuses known from its path and size."""
    parts = F.split(path, "/")
    in_intake = (F.size(parts) == 3) & (F.element_at(parts, 1) == spec.INTAKE_ROOT)
    fmt = path_format(path)
    return (
        F.when(~in_intake, F.lit("not directly inside an intake folder"))
        .when(fmt.isin(*spec.UNSUPPORTED_FORMATS), F.concat(F.lit("no decoder for ."), fmt))
        .when(~fmt.isin(*spec.DATA_FORMATS), F.lit("not a data format"))
        .when(length == 0, F.lit("no bytes"))
    )


def file_status(uploads: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per upload: path, format, status, reason and, for decoded files, row and column counts."""
    if parsed is None:
        parsed = parse_uploads(uploads, emit_rows=False)
    decoded = parsed.where(F.col("record") == "file").select(
        "upload_id", F.col("status").alias("decoded_status"), F.col("reason").alias("decoded_reason"),
        "n_rows", "n_columns",
    )
    base = uploads.select(
        "upload_id",
        "site_id",
        "path",
        path_format(F.col("path")).alias("format"),
        declared_status(F.col("path"), F.col("length")).alias("declared"),
        declared_reason(F.col("path"), F.col("length")).alias("declared_reason"),
    )
    return (
        base.join(decoded, "upload_id", "left")
        .select(
            "upload_id",
            "site_id",
            "path",
            "format",
            F.coalesce("declared", "decoded_status").alias("status"),
            F.coalesce("declared_reason", "decoded_reason").alias("reason"),
            F.when(F.col("decoded_status") == "ok", F.col("n_rows")).cast("bigint").alias("n_rows"),
            F.when(F.col("decoded_status") == "ok", F.col("n_columns")).cast("int").alias("n_columns"),
        )
    )


def file_headers(parsed: DataFrame) -> DataFrame:
    """(upload_id, site_id, headers) of every readable file, header-only files included."""
    return parsed.where((F.col("record") == "file") & (F.col("status") == "ok")).select(
        "upload_id", "site_id", F.col("cells").alias("headers")
    )


def upload_headers(parsed: DataFrame) -> DataFrame:
    """Header cells of every readable file: (upload_id, site_id, col_number, header)."""
    return file_headers(parsed).select(
        "upload_id", "site_id", F.posexplode("headers").alias("pos", "header")
    ).select("upload_id", "site_id", (F.col("pos") + 1).cast("int").alias("col_number"), "header")


def data_rows(parsed: DataFrame) -> DataFrame:
    """(upload_id, site_id, row_number, values): each data row's cells in header order."""
    return parsed.where(F.col("record") == "row").select(
        "upload_id", "site_id", "row_number", F.col("cells").alias("values")
    )


MAX_BROADCAST_FILES = 200_000


def with_file_table(rows: DataFrame, per_file: DataFrame) -> DataFrame:
    """Join a small per-file table to data rows on upload_id.

    The per-file table has one row per file, so it is broadcast when its row
    count is at most ``MAX_BROADCAST_FILES``; beyond that both sides are
    shuffled on upload_id.
    """
    small = per_file.drop("site_id") if "site_id" in per_file.columns else per_file
    side = F.broadcast(small) if small.count() <= MAX_BROADCAST_FILES else small
    return rows.join(side, "upload_id", "left")


def upload_cells(parsed: DataFrame) -> DataFrame:
    """Raw text cells of every readable file: (upload_id, site_id, row_number, col_number, header, value)."""
    rows = with_file_table(data_rows(parsed), file_headers(parsed))
    return rows.select(
        "upload_id", "site_id", "row_number",
        F.posexplode(F.arrays_zip(F.col("headers").alias("header"), F.col("values").alias("value"))).alias(
            "pos", "cell"
        ),
    ).select(
        "upload_id", "site_id", "row_number", (F.col("pos") + 1).cast("int").alias("col_number"),
        F.col("cell.header").alias("header"), F.col("cell.value").alias("value"),
    )

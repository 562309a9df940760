"""Decoding intake files: CSV dialects, zipped CSV, xlsx workbooks and bad files."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from riskloom.sources import intake


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def make_xlsx(rows: list[list], shared: bool = False, second_sheet: bool = True) -> bytes:
    """A minimal workbook; the first sheet holds ``rows`` (None leaves a cell out)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    strings: list[str] = []
    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            if value is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif shared:
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet1 = f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sheet2 = f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>code</t></is></c></row></sheetData></worksheet>'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    workbook = (f'<workbook {ns} {rel}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
                + ('<sheet name="Codes" sheetId="2" r:id="rId2"/>' if second_sheet else "") + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="worksheet"/></Relationships>')
    members = {"xl/workbook.xml": workbook, "xl/_rels/workbook.xml.rels": rels,
               "xl/worksheets/sheet1.xml": sheet1, "xl/worksheets/sheet2.xml": sheet2}
    if shared:
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        members["xl/sharedStrings.xml"] = f"<sst {ns}>{sst}</sst>"
    return make_zip({k: v.encode() for k, v in members.items()})


def test_csv_with_bom_crlf_quotes_and_line_breaks():
    data = ('\ufeffAge,Notes,BMI\r\n45,"a, b",23\r\n'
            '50,"line one\nline two ""quoted""",NA\r\n\r\n60\r\n').encode("utf-8")
    header, rows = intake.decode_table("csv", data)
    assert header == ["Age", "Notes", "BMI"]
    assert rows == [["45", "a, b", "23"], ["50", 'line one\nline two "quoted"', "NA"], ["60"]]


def test_blank_and_whitespace_only_lines_are_not_rows():
    header, rows = intake.decode_table("csv", b"a,b\n1,2\n   \n3,4\n\n , \n")
    assert header == ["a", "b"] and rows == [["1", "2"], ["3", "4"], [" ", " "]]


def test_header_only_and_bad_utf8():
    assert intake.decode_table("csv", b"Age,BMI\n") == (["Age", "BMI"], [])
    with pytest.raises(intake.UnreadableFile):
        intake.decode_table("csv", b"Age\n\xff\xfe45\n")


def test_zip_needs_exactly_one_member():
    good = make_zip({"a.csv": b"Age\n45\n"})
    assert intake.decode_table("zip", good) == (["Age"], [["45"]])
    with pytest.raises(intake.UnreadableFile):
        intake.decode_table("zip", make_zip({"a.csv": b"Age\n1\n", "readme.txt": b"x"}))
    with pytest.raises(intake.UnreadableFile):
        intake.decode_table("zip", good[: len(good) // 2])


@pytest.mark.parametrize("shared", [False, True])
def test_xlsx_first_sheet_with_gaps(shared):
    data = make_xlsx([["Age", "BMI", "Side"], [25, 33.3, "RIGHT"], [37, None, "L"]], shared=shared)
    header, rows = intake.decode_table("xlsx", data)
    assert header == ["Age", "BMI", "Side"]
    assert rows == [["25", "33.3", "RIGHT"], ["37", None, "L"]]


def test_corrupt_xlsx():
    with pytest.raises(intake.UnreadableFile):
        intake.decode_table("xlsx", b"PK\x03\x04 not really a workbook")


def test_parse_uploads_statuses_and_cells(spark):
    uploads = [
        (1, 10, "intake/S1/a.csv", b"Age,BMI,Extra\n45 years,NA,x\n50\n"),
        (2, 10, "intake/S1/archive/b.csv", b"Age\n1\n"),
        (3, 10, "intake/S1/c.xls", b"\xd0\xcf"),
        (4, 10, "intake/S1/d.txt", b"log"),
        (5, 10, "intake/S1/e.CSV", b""),
        (6, 10, "intake/S1/f.zip", b"PK broken"),
        (7, 10, "intake/S1/g.xlsx", make_xlsx([["Age"], [30]])),
        (8, 10, "other/S1/h.csv", b"Age\n1\n"),
    ]
    df = spark.createDataFrame(
        [(u, s, p, len(c), bytearray(c)) for u, s, p, c in uploads],
        "upload_id bigint, site_id bigint, path string, length bigint, content binary",
    )
    parsed = intake.parse_uploads(df).cache()
    status = {r["upload_id"]: (r["format"], r["status"], r["n_rows"], r["n_columns"])
              for r in intake.file_status(df, parsed).collect()}
    assert status == {
        1: ("csv", "ok", 2, 3),
        2: ("csv", "ignored", None, None),
        3: ("xls", "unsupported", None, None),
        4: ("txt", "ignored", None, None),
        5: ("csv", "empty", None, None),
        6: ("zip", "unreadable", None, None),
        7: ("xlsx", "ok", 1, 1),
        8: ("csv", "ignored", None, None),
    }
    cells = sorted(tuple(r) for r in intake.upload_cells(parsed).select(
        "upload_id", "row_number", "col_number", "header", "value").collect())
    assert cells == [
        (1, 1, 1, "Age", "45 years"), (1, 1, 2, "BMI", None), (1, 1, 3, "Extra", "x"),
        (1, 2, 1, "Age", "50"), (1, 2, 2, "BMI", None), (1, 2, 3, "Extra", None),
        (7, 1, 1, "Age", "30"),
    ]


@pytest.mark.parametrize("kind", ["csv", "xlsx"])
def test_a_long_file_is_decoded_a_few_rows_at_a_time(kind):
    rows = [[f"{k} years", f"value {k}"] for k in range(20_000)]
    data = make_xlsx([["Age", "Extra"], *rows]) if kind == "xlsx" else b"Age,Extra\n" + "\n".join(map(",".join, rows)).encode()
    files = pa.RecordBatch.from_pydict({"upload_id": [1], "site_id": [2], "format": [kind], "content": [data]})
    tracemalloc.start()
    parts = list(intake._parse_partition(iter([files]), True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert parts[0]["n_rows"].to_pylist() == [len(rows)]
    assert [cells for part in parts[1:] for cells in part["cells"].to_pylist()] == rows
    assert [k for part in parts[1:] for k in part["row_number"].to_pylist()] == list(range(1, len(rows) + 1))
    assert peak < 2 * len(data) + 3_000_000  # the rows as Python lists take 6 MB, the sheet as a tree far more


def test_rows_before_a_fault_do_not_count():
    # A made-up file whose last line is damaged on purpose.
    data = b"Age\n" + b"45\n" * 5_000 + b"\xff\n"
    files = pa.RecordBatch.from_pydict({"upload_id": [1], "site_id": [2], "format": ["csv"], "content": [data]})
    found = [row for part in intake._parse_partition(iter([files]), True) for row in part.to_pylist()]
    assert [(row["record"], row["status"], row["reason"]) for row in found] == [("file", "unreadable", "not utf-8")]


def test_more_to_decode_means_more_tasks(spark, monkeypatch):
    files = [(k, 1, f"intake/a/{k}.csv", 8, bytearray(b"a,b\n1,2\n")) for k in range(40)]  # made up
    uploads = spark.createDataFrame(files, "upload_id long, site_id long, path string, length long, content binary").coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    assert intake.parse_uploads(uploads).rdd.getNumPartitions() == cores
    monkeypatch.setattr(intake, "BYTES_PER_TASK", 320 // (2 * cores))
    assert intake.parse_uploads(uploads).rdd.getNumPartitions() >= 2 * cores

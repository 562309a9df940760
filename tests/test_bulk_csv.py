"""One large CSV file gives the same records wherever it is cut."""

from __future__ import annotations

import csv
import io

import pytest

from riskloom.sources.bulk_csv import read_large_csv

SCHEMA = "id bigint, header string, value string"
# Made up to hold every kind of text that a cut can fall into.
ROWS = [
    (1, "a", "plain"),
    (2, "", 'says ""hello"", twice\nand "again"'),
    (3, "NA", "Größe, señal, 東京\r\nnext line\n\n\nlast line"),
    (4, " padded\t", None),
    (5, 'quote"', '"'),
    (6, "lone return", "one\rtwo"),
    (7, "long", "line\n" * 60 + '"end"'),
    (8, "many", '"\n"\n"\n'),
    (9, "", None),
]


@pytest.fixture(scope="module", params=["\n", "\r\n"])
def export(request, tmp_path_factory):
    text = io.StringIO(newline="")
    writer = csv.writer(text, lineterminator=request.param)
    writer.writerow(["id", 'header\nof "two" lines', "value"])
    writer.writerows(ROWS)
    path = tmp_path_factory.mktemp("bulk") / "export.csv"
    path.write_bytes(text.getvalue().encode("utf-8"))
    return str(path)


@pytest.mark.parametrize("cut", [7, 16, 33, 100, 251, 1 << 20])
def test_cuts_do_not_matter(spark, export, cut):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(cut))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        found = sorted(tuple(row) for row in read_large_csv(spark, export, SCHEMA, keep_empty=("header",)).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == ROWS


def test_a_file_with_nothing_but_a_header(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("id,header,value\n")
    assert read_large_csv(spark, str(path), SCHEMA).collect() == []

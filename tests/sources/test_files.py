import random
import re
from datetime import datetime
from zipfile import ZipFile

import numpy as np
import pytest

from tablework.sources.csv_files import normalize_column_names, read_csv, write_csv
from tablework.sources.file_stores import FolderStore
from tablework.sources.matrix_files import read_matrices, write_matrices
from tablework.sources.named_files import (
    ExecutorFolder,
    list_files,
    with_file_bytes,
    write_files,
)
from tablework.sources.text_files import read_numbered_lines
from tablework.sources.workbooks import read_workbooks
from tests.support import collect_tuples


def test_csv_round_trip_preserves_special_characters(spark, frame, tmp_path):
    schema = "n int, text string"
    rows = list(
        enumerate([" padded ", 'a, "quoted" é\\', "", None, "two\nlines", "#hash"])
    )
    write_csv(frame(rows, schema), str(tmp_path / "out"))
    assert (
        collect_tuples(read_csv(spark, str(tmp_path / "out"), schema, multiline=True))
        == rows
    )


def test_column_names_are_normalized(spark):
    df = spark.range(1).selectExpr("1 as `Weight (kg)`", "2 as `days/week`")
    assert normalize_column_names(df).columns == ["Weight_kg", "days_week"]


@pytest.mark.parametrize("split_bytes", [3, 61, 10**6])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    rng = random.Random(3)
    files = {
        "long.txt": "".join(
            rng.choices(
                ["é", "word ", "\n", "\r", "\r\n", "x" * 150], [9, 9, 4, 4, 4, 1], k=300
            )
        ),
        "a b+%20.txt": "one\n\nthree\r\n",
        "break.txt": "\n",
        "empty.txt": "",
        "_notes.txt": "\ufeffthe byte-order mark stays\n" * 9,
        ".hidden": "read too",
    }
    (tmp_path / "_SUCCESS").write_text("a job's marker")
    expected = []
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
        lines = re.findall(r"([^\r\n]*)(?:\r\n|\r|\n)|([^\r\n]+)", content)
        expected += [
            (name, line_no, "".join(line))
            for line_no, line in enumerate(lines, start=1)
        ]
    assert collect_tuples(
        read_numbered_lines(spark, str(tmp_path), split_bytes)
    ) == sorted(expected)


def test_line_can_span_multiple_splits(spark, tmp_path):
    lines = ["a" * (100_000 + 2**16 - 2), "b" * 300_000, "c"]
    (tmp_path / "long.txt").write_bytes("\r\n".join(lines).encode())
    assert [
        row[2]
        for row in collect_tuples(read_numbered_lines(spark, str(tmp_path), 100_000))
    ] == lines
    with pytest.raises(FileNotFoundError, match="no folder"):
        read_numbered_lines(spark, f"{tmp_path}/absent")


def test_named_files_are_written_listed_and_read(spark, frame, tmp_path):
    root = str(tmp_path / "with space")
    chunks = [
        ("a/b/c.bin", 2, b"2"),
        ("a/b/c.bin", 1, b"1"),
        ("_top", 0, b"t"),
        ("a/empty.gz", 0, b""),
    ]
    assert (
        write_files(
            frame(chunks, "file_path string, n int, content binary"), root, ["n"]
        )
        == 3
    )
    files_df = with_file_bytes(list_files(spark, root), root, batch_bytes=1)
    assert collect_tuples(files_df) == [
        ("_top", 1, b"t"),
        ("a/b/c.bin", 2, b"12"),
        ("a/empty.gz", 0, b""),
    ]
    assert list_files(spark, str(tmp_path / "absent")).count() == 0


@pytest.mark.parametrize("path", ["../beside", "a/../../beside", "/absolute"])
def test_write_rejects_path_traversal(tmp_path, path):
    with pytest.raises(ValueError, match="leads out"):
        ExecutorFolder(f"file:{tmp_path}/root").write(path, [b""])


def test_matrix_part_files_concatenate_in_row_major_order(spark, frame, tmp_path):
    values = np.random.default_rng(4).random((7, 7))
    values.tofile(tmp_path / "single")
    schema = "name string, path string, size int"
    cells_df = read_matrices(
        frame([("m", "single", 7)], schema), str(tmp_path), band_cells=10
    )
    expected = [
        ("m", row, column, value) for (row, column), value in np.ndenumerate(values)
    ]
    assert collect_tuples(cells_df) == expected

    manifest_df = frame([("m", "parts", 7)], schema)
    write_matrices(
        cells_df.filter("row_no > 2"), manifest_df, str(tmp_path), band_cells=20
    )
    values[:3] = 0
    parts = sorted((tmp_path / "parts").iterdir())
    assert (
        len(parts) == 3
        and b"".join(part.read_bytes() for part in parts) == values.tobytes()
    )
    assert [
        row[3]
        for row in collect_tuples(
            read_matrices(manifest_df, str(tmp_path), band_cells=30)
        )
    ] == values.ravel().tolist()


def test_read_matrices_rejects_size_mismatch(frame, tmp_path):
    np.zeros(8).tofile(tmp_path / "short")
    with pytest.raises(Exception, match="no matrix of size 3"):
        read_matrices(
            frame([(1, "short", 3)], "id int, path string, size int"), str(tmp_path)
        ).count()


def write_workbook(
    path, rows: str, shared: str = "", properties: str = "", further_rows: str = ""
) -> None:
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sheets = '<sheets xmlns:r="urn:links"><sheet r:id="second"/><sheet r:id="first"/></sheets>'
    relationships = '<Relationship Id="first" Target="other.xml"/><Relationship Id="second" Target="/xl/sales.xml"/>'
    with ZipFile(path, "w") as workbook:
        workbook.writestr(
            "xl/workbook.xml", f"<workbook {xmlns}>{properties}{sheets}</workbook>"
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        workbook.writestr("xl/sharedStrings.xml", f"<sst {xmlns}>{shared}</sst>")
        workbook.writestr(
            "xl/sales.xml",
            f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>",
        )
        workbook.writestr(
            "xl/other.xml",
            f"<worksheet {xmlns}><sheetData>{further_rows}</sheetData></worksheet>",
        )


def test_workbook_cells_are_matched_by_header_and_cast_to_schema(spark, tmp_path):
    header_strings = "<si><t>id</t></si><si><t>at</t></si><si><t>item</t></si>"
    header = '<row/><row><c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA2" t="s"><v>2</v></c></row>'
    write_workbook(
        tmp_path / "a.xlsx",
        header
        + '<row><c r="A3"><v>17850.0</v></c><c r="B3"><v>40513.351388888892</v></c><c r="AA3" t="s"><v>3</v></c></row>'
        + '<row><c r="A4"><v>1.5</v></c><c r="B4" t="e"><v>#N/A</v></c><c r="C4"><v>9</v></c></row>',
        shared=header_strings + "<si><r><t>Tea &amp; </t></r><r><t>cups</t></r></si>",
    )
    write_workbook(
        tmp_path / "b.XLSX",
        header
        + '<row><c><v>2</v></c><c><v>1</v></c><c r="AA9" t="inlineStr"><is><t>é</t></is></c></row>',
        shared=header_strings,
        properties='<workbookPr date1904="1"/>',
        further_rows='<row><c t="s"><v>0</v></c></row><row r="7"><c t="str"><v> 3 </v></c></row>',
    )
    # Two deliberately corrupt workbooks: c.xlsx has a malformed second sheet and d.xlsx is truncated.
    write_workbook(
        tmp_path / "c.xlsx",
        header + "<row><c><v>4</v></c></row>",
        shared=header_strings,
        further_rows="<row>",
    )
    (tmp_path / "d.xlsx").write_bytes((tmp_path / "a.xlsx").read_bytes()[:-30])

    store = FolderStore(spark, str(tmp_path))
    records_df, report_df = read_workbooks(
        store, "id bigint, at timestamp_ntz, item string, x double"
    )
    assert collect_tuples(records_df) == [
        ("a.xlsx", 1, 3, 17850, datetime(2010, 12, 1, 8, 26), "Tea & cups", None),
        ("a.xlsx", 1, 4, None, None, None, None),
        ("b.XLSX", 1, 3, 2, datetime(1904, 1, 2), "é", None),
        ("b.XLSX", 2, 7, 3, None, None, None),
    ]
    assert collect_tuples(report_df) == [
        ("a.xlsx", 1, "read", 2, ["x"]),
        ("a.xlsx", 2, "no_headings", 0, ["id", "at", "item", "x"]),
        ("b.XLSX", 1, "read", 1, ["x"]),
        ("b.XLSX", 2, "read", 1, ["at", "item", "x"]),
        ("c.xlsx", None, "damaged", 0, None),
        ("d.xlsx", None, "damaged", 0, None),
    ]

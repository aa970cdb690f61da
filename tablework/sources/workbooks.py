"""Read Excel workbooks (``.xlsx``) into DataFrames. A sheet has at most about a million rows, so it fits in one task."""

import io
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType, TimestampNTZType

from tablework.functions.text import has_suffix
from tablework.session import materialize_as_table
from tablework.sources.file_stores import FileStore

_ROWS_PER_BATCH = 10_000
_MILLISECONDS_PER_DAY = 86_400_000
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    zlib.error,
)

# Excel stores dates as days since one of two epochs, selected by the workbook's date1904 flag.
_EXCEL_EPOCHS = {False: "1899-12-30", True: "1904-01-01"}

# A parsed record is either a data row or, when status is set, a report for a sheet or file.
_PARSED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_no": pa.int32(),
        "row_no": pa.int32(),
        "day_zero": pa.string(),
        "cells": pa.list_(pa.string()),
        "status": pa.string(),
        "row_count": pa.int64(),
        "missing_headings": pa.list_(pa.string()),
    }
)


class Workbooks(NamedTuple):
    """Data rows from all sheets, plus a status report for each sheet and each corrupt file.

    ``rows`` has ``file_path``, ``sheet_no``, ``row_no`` and the requested columns. ``report`` has ``file_path``,
    ``sheet_no``, ``row_count``, ``missing_headings`` and ``status`` (``read``, ``no_headings`` or ``damaged``).
    """

    rows: DataFrame
    report: DataFrame


def read_workbooks(store: FileStore, schema: str) -> Workbooks:
    """Read all ``.xlsx`` files in the store, loading each sheet whose header has at least one schema column.

    The header is the first non-empty row. Columns are matched by name and surrounding whitespace is stripped from
    cells. Missing columns, empty cells and values that cannot be cast become null. ``timestamp_ntz`` columns accept
    both Excel serial dates and ISO strings. A corrupt workbook produces no rows, even if it is partially readable.
    """
    fields = StructType.fromDDL(schema)
    headers = fields.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                try:
                    yield from list(
                        _parse_workbook(
                            path, ZipFile(io.BytesIO(content.as_py())), headers
                        )
                    )
                except _CORRUPT_FILE_ERRORS:
                    report = {"file_path": path, "status": "damaged", "row_count": 0}
                    yield pa.RecordBatch.from_pylist([report], _PARSED_SCHEMA)

    files_df = store.with_bytes(store.paths().where(has_suffix("file_path", [".xlsx"])))
    parsed_df = materialize_as_table(
        files_df.mapInArrow(parse_batches, from_arrow_schema(_PARSED_SCHEMA)),
        "workbooks",
    )
    typed_cols = [
        _cast_cell(F.col("cells")[index], field).alias(field.name)
        for index, field in enumerate(fields)
    ]
    return Workbooks(
        parsed_df.where("status is null").select(
            "file_path", "sheet_no", "row_no", *typed_cols
        ),
        parsed_df.where("status is not null").select(
            "file_path", "sheet_no", "status", "row_count", "missing_headings"
        ),
    )


def _cast_cell(text: Column, field: StructField) -> Column:
    number = text.try_cast("decimal(38,15)")
    if isinstance(field.dataType, TimestampNTZType):
        days = F.when(number.between(0, 3_000_000), number.cast("double"))
        elapsed_ms = F.round(days * _MILLISECONDS_PER_DAY).cast("long")
        serial_timestamp = F.timestamp_add(
            "MILLISECOND", elapsed_ms, F.col("day_zero").cast("timestamp_ntz")
        )
        return F.coalesce(serial_timestamp, text.try_cast("timestamp_ntz"))
    if isinstance(field.dataType, IntegralType):
        return F.when(number % 1 == 0, number.try_cast(field.dataType))
    return text.try_cast(field.dataType)


def _parse_workbook(
    path: str, workbook: ZipFile, headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    workbook_xml = ElementTree.fromstring(workbook.read("xl/workbook.xml"))
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    part_paths = {
        rel.attrib["Id"]: posixpath.join("xl", rel.attrib["Target"]).lstrip("/")
        for rel in relationships
    }
    epoch = _EXCEL_EPOCHS[
        any(element.get("date1904") in ("1", "true") for element in workbook_xml)
    ]
    has_shared_strings = "xl/sharedStrings.xml" in workbook.namelist()
    shared_strings = (
        [
            _extract_text(item)
            for item in _iter_elements(workbook, "xl/sharedStrings.xml", "si")
        ]
        if has_shared_strings
        else []
    )

    for sheet_no, sheet in enumerate(workbook_xml.iterfind(".//{*}sheet"), start=1):
        (rel_id,) = [value for name, value in sheet.items() if name.endswith("}id")]
        rows = _iter_non_empty_rows(workbook, part_paths[rel_id], shared_strings)
        column_by_header = {
            header: column for column, header in next(rows, (0, {}))[1].items()
        }
        missing_headers = [
            header for header in headers if header not in column_by_header
        ]
        sheet_key, columns, row_count = (
            {"file_path": path, "sheet_no": sheet_no},
            list(map(column_by_header.get, headers)),
            0,
        )
        while any(columns) and (chunk := list(islice(rows, _ROWS_PER_BATCH))):
            records = [
                {
                    **sheet_key,
                    "row_no": row_no,
                    "day_zero": epoch,
                    "cells": list(map(cells.get, columns)),
                }
                for row_no, cells in chunk
            ]
            row_count += len(records)
            yield pa.RecordBatch.from_pylist(records, _PARSED_SCHEMA)
        status = "read" if any(columns) else "no_headings"
        report = {
            "status": status,
            "row_count": row_count,
            "missing_headings": missing_headers,
        }
        yield pa.RecordBatch.from_pylist([sheet_key | report], _PARSED_SCHEMA)


def _iter_non_empty_rows(
    workbook: ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield the row number and cells of each non-empty row. A missing row number defaults to the previous one plus 1."""
    row_no = 0
    for row in _iter_elements(workbook, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        if cells := _cells(row, shared_strings):
            yield row_no, cells


def _iter_elements(
    workbook: ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    tag_suffix = f"}}{tag}"
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _extract_text(rich: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in [*rich.findall("{*}t"), *rich.findall("{*}r/{*}t")]
    )


def _cells(row: ElementTree.Element, shared_strings: list[str]) -> dict[int, str]:
    """Return a row's non-empty cell values by column number. A cell without a reference takes the next column."""
    value_tag = f"{row.tag.removesuffix('row')}v"
    values, column = {}, 0
    for cell in row:
        cell_ref = cell.get("r")
        cell_type = cell.get("t")
        value = cell.findtext(value_tag)
        column = _parse_column_number(cell_ref) if cell_ref else column + 1
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        if value and cell_type != "e" and (value := value.strip()):
            values[column] = value
    return values


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number

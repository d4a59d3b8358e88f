"""Invoice lines from uploaded spreadsheet workbooks (Office Open XML).

A file counts as a workbook by its content (a zip holding
``xl/workbook.xml``), whatever its name ends with.  Only the first sheet
is read: its first row names the columns and every later row becomes one
invoice line, tagged with the file path and the sheet row number (the
header is row 1).  Shared and inline strings are both resolved; absent
cells are null.  Dates may be day serials of the 1900 date system
(days since 1899-12-30, fraction = time of day, rounded to the second)
or text ``YYYY-MM-DD HH:MM:SS``.  Customer numbers become whole-number
text whether stored as numbers or digits.

A workbook cannot be split, so parallelism is per file: the table of
uploads is decoded where it is read.  Rows of a sheet are parsed one at a
time and handed on in batches, so memory does not grow with the sheet.  A
file is parsed to its end before its first line is handed on: one that
fails anywhere yields no lines and one row in the list of unreadable files.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schemas import BUSINESS_COLUMNS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH_1900 = datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("error", T.StringType()),
])
ROWS_PER_BATCH = 10_000
LINE_COLUMNS = [f.name for f in DECODED_SCHEMA.fields if f.name != "error"]


def _text_of(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile, target: str | None) -> list[str]:
    if not target or target not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read(target))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _first_sheet(book: zipfile.ZipFile) -> tuple[str, str | None]:
    """Part names of the first sheet and of the shared-string table."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    shared = None
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        target = rel.get("Target", "")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = part
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared = part
    sheets = workbook.find(f"{_MAIN}sheets")
    first = next(iter(sheets))
    return targets[first.get(f"{_REL}id")], shared


def _cell_value(cell, strings: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return _text_of(node) if node is not None else None
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return v.text == "1"
    return float(v.text)


def _as_text(value):
    if value is None or value == "":
        return None
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return str(value)


def _as_whole(value):
    if value is None or value == "":
        return None
    return int(float(value))


def _as_id_text(value):
    if value is None or (isinstance(value, str) and not value.strip()):
        return None
    return str(int(float(value)))


def _as_time(value):
    if value is None or value == "":
        return None
    if isinstance(value, float):
        seconds = round(value * 86400.0)
        return _EPOCH_1900 + timedelta(seconds=seconds)
    return datetime.strptime(value.strip(), "%Y-%m-%d %H:%M:%S")


def _as_number(value):
    if value is None or value == "":
        return None
    return float(value)


_CONVERT = {
    "InvoiceNo": _as_text, "StockCode": _as_text, "Description": _as_text, "Country": _as_text,
    "Quantity": _as_whole, "InvoiceDate": _as_time, "UnitPrice": _as_number, "CustomerID": _as_id_text,
}


def _column_number(letters: str) -> int:
    number = 0
    for ch in letters:
        number = number * 26 + (ord(ch) - 64)
    return number


def _column_letters(number: int) -> str:
    letters = ""
    while number:
        number, rest = divmod(number - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def _convert_line(path: str, number: int, named: dict) -> list[tuple]:
    """One sheet row as a line and, for each cell that does not read as its type, a row that names the cell."""
    values, problems = [], []
    for column in BUSINESS_COLUMNS:
        try:
            values.append(_CONVERT[column](named.get(column)))
        except (ValueError, OverflowError) as error:
            values.append(None)
            problems.append((path, number, *[None] * len(BUSINESS_COLUMNS), f"{column}: {error}"))
    return [(path, number, *values, None), *problems]


def _sheet_rows(stream) -> Iterator[tuple[int, ElementTree.Element]]:
    """Row number and cells of each sheet row, which is forgotten once the next is asked for."""
    number, parent = 0, None
    for event, element in ElementTree.iterparse(stream, events=("start", "end")):
        if event == "start":
            parent = element if element.tag == f"{_MAIN}sheetData" else parent
        elif element.tag == f"{_MAIN}row":
            # Rows may omit their number; they then follow the previous one.
            number = int(element.get("r")) if element.get("r") else number + 1
            yield number, element
            parent.clear()


def decode_workbook(path: str, content: bytes) -> Iterator[tuple]:
    """The lines of one workbook's first sheet, each followed by its unreadable cells; raises where the file cannot be read."""
    book = zipfile.ZipFile(io.BytesIO(content))
    sheet_part, shared_part = _first_sheet(book)
    strings = _shared_strings(book, shared_part)
    header: dict[str, str] = {}
    with book.open(sheet_part) as stream:
        for number, row in _sheet_rows(stream):
            values = {}
            position = 0
            for cell in row.iter(f"{_MAIN}c"):
                # Cells may omit their reference too.
                match = _CELL_REF.match(cell.get("r", ""))
                position = _column_number(match.group(1)) if match else position + 1
                values[_column_letters(position)] = _cell_value(cell, strings)
            if number == 1:
                header = {col: str(name) for col, name in values.items() if name is not None}
                _require_columns(header)
            else:
                _require_columns(header)
                yield from _convert_line(path, number, {header[col]: val for col, val in values.items() if col in header})
    _require_columns(header)


def _require_columns(header: dict[str, str]) -> None:
    missing = [c for c in BUSINESS_COLUMNS if c not in header.values()]
    if missing:
        raise ValueError(f"first sheet lacks columns {missing}")


def _arrow_schema():
    import pyarrow as pa
    return pa.schema([
        ("path", pa.string()), ("row", pa.int32()), ("InvoiceNo", pa.string()), ("StockCode", pa.string()),
        ("Description", pa.string()), ("Quantity", pa.int64()), ("InvoiceDate", pa.timestamp("us")),
        ("UnitPrice", pa.float64()), ("CustomerID", pa.string()), ("Country", pa.string()),
        ("error", pa.string()),
    ])


def _decode_upload(path: str, content: bytes):
    """One upload as Arrow batches of its lines, or one of a single error row."""
    import pyarrow as pa
    schema = _arrow_schema()
    try:
        for _ in decode_workbook(path, content):
            pass
        rows = decode_workbook(path, content)
    except Exception as exc:
        rows = iter([(path, *[None] * (len(LINE_COLUMNS) - 1), f"{type(exc).__name__}: {exc}")])
    while some := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(list(column), type=field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Decoded lines and decode errors of every uploaded file, decoded where it is read.

    ``error`` is null on lines.  A row with an error and no ``row`` number
    stands for a file that cannot be read; one with a number for a cell,
    which is null in its line.
    """
    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from _decode_upload(path, content.as_py())

    return uploads.select("path", "content").mapInArrow(decode, DECODED_SCHEMA)


def decoded_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNull()).select(*LINE_COLUMNS)


def unreadable_files(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNotNull() & F.col("row").isNull()).select("path", "error")


def unreadable_cells(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNotNull() & F.col("row").isNotNull()).select("path", "row", "error")

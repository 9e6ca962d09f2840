"""Scanning a folder of spreadsheet workbooks (.xlsx) into sheet-row cells.

Spark has no spreadsheet source, so the files are read as binary records
(``binaryFile``) and each executor unpacks its own workbooks with the standard
library: an .xlsx file is a zip of XML parts. Only the named sheet is read;
shared and inline strings, sparse cells and numeric cells are handled, and
rows up to ``skip_rows`` are skipped. Each workbook is one record, so the work
spreads over as many tasks as there are files.

:func:`read_gap_workbooks` also tells which economy and report a workbook
belongs to, from the folders it lies in, and names workbooks that cannot be read.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterator
from io import BytesIO
from xml.etree import ElementTree
from zlib import error as ZlibError

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELLS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("cell_a", T.StringType()),
    T.StructField("cell_b", T.StringType()),
    T.StructField("cell_c", T.StringType()),
])

UNREADABLE = "unreadable"

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _column_number(name: str) -> int:
    """1 for A, 27 for AA."""
    number = 0
    for letter in name:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _column_name(number: int) -> str:
    name = ""
    while number:
        number, letter = divmod(number - 1, 26)
        name = chr(ord("A") + letter) + name
    return name


def _number_text(raw: str) -> str:
    value = float(raw)
    return str(int(value)) if value.is_integer() and abs(value) < 1e15 else repr(value)


def _sheet_path(book: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rel_id = None
    for s in wb.iter(f"{{{NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{NS['r']}}}id")
    if rel_id is None:
        return None
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{{{NS['rel']}}}Relationship"):
        if r.get("Id") == rel_id:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return None


def read_sheet_rows(content: bytes, sheet: str, skip_rows: int,
                    columns: tuple[str, ...] = ("A", "B", "C")) -> list[tuple[int, list]]:
    """Rows after ``skip_rows`` of one sheet: (row number, values of ``columns``)."""
    with zipfile.ZipFile(BytesIO(content)) as book:
        path = _sheet_path(book, sheet)
        if path is None:
            return []
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{{{NS['m']}}}si")]
        root = ElementTree.fromstring(book.read(path))
    out, number = [], 0
    for row in root.iter(f"{{{NS['m']}}}row"):
        number = int(row.get("r") or number + 1)  # rows and cells may leave out where they stand
        if number <= skip_rows:
            continue
        values = dict.fromkeys(columns)
        place = 0
        for c in row.iter(f"{{{NS['m']}}}c"):
            m = _REF.match(c.get("r", ""))
            place = _column_number(m.group(1)) if m else place + 1
            column = _column_name(place)
            if column not in values:
                continue
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                values[column] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[column] = _text(c)
            elif kind in ("str", "b", "d", "e") and v is not None:  # formula text, truth value, date, error
                values[column] = v.text
            elif v is not None and v.text is not None:
                values[column] = _number_text(v.text)
        if any(x not in (None, "") for x in values.values()):
            out.append((number, [values[c] for c in columns]))
    return out


def _workbook_rows(spark: SparkSession, folder: str, sheet: str, skip_rows: int,
                   pattern: str) -> DataFrame:
    """Rows of the sheet with the workbook's ``path``; a broken workbook gives one row with ``unreadable``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    schema = T.StructType([T.StructField("path", T.StringType()), *CELLS[1:],
                           T.StructField(UNREADABLE, T.StringType())])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows = [(path, sheet, number, a, b, c, None)
                            for number, (a, b, c) in read_sheet_rows(bytes(content), sheet, skip_rows)]
                except (zipfile.BadZipFile, ZlibError, ElementTree.ParseError, KeyError,
                        IndexError, ValueError) as broken:
                    rows = [(path, sheet, None, None, None, None, f"{type(broken).__name__}: {broken}")]
                out = pd.DataFrame(rows, columns=schema.fieldNames())
                yield out.astype({"row_number": "Int32"})

    return files.mapInPandas(parse, schema)


def _folder_value(path: str, key: str) -> Column:
    """What the folder ``<key>=<value>`` on the way to a file says; escaped letters are restored."""
    value = F.regexp_extract(path, rf"/{key}=([^/]*)/", 1)
    return F.when(value != "", F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))))


def _workbook_name() -> Column:
    """The folder ``workbook=<name>``, if a workbook lies in one, else its file's name."""
    return F.coalesce(_folder_value("path", "workbook"), F.regexp_extract("path", r"([^/]*)$", 1)).alias("workbook")


def scan_workbooks(spark: SparkSession, folder: str, sheet: str, skip_rows: int = 8,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Cells A-C of every row after ``skip_rows`` of ``sheet``, for each workbook in ``folder``."""
    rows = _workbook_rows(spark, folder, sheet, skip_rows, pattern)
    return rows.where(F.col(UNREADABLE).isNull()).select(
        _workbook_name(), *CELLS.fieldNames()[1:])


def read_gap_workbooks(spark: SparkSession, folder: str, sheet: str, skip_rows: int = 8,
                       pattern: str = "*.xlsx") -> DataFrame:
    """Sheet rows of gap workbooks filed in folders ``economy=<code>/report=<yyyymm>``.

    A further folder ``workbook=<name>`` names the workbook, else its file does.
    Columns as in the table of sheet rows, and ``unreadable``: why a workbook
    could not be read (it then gives this one row). A workbook without the
    sheet gives no rows; one that was delivered twice counts once.
    """
    rows = _workbook_rows(spark, folder, sheet, skip_rows, pattern)
    return rows.select(
        _workbook_name(), _folder_value("path", "economy").alias("economy"),
        _folder_value("path", "report").alias("report"),
        *CELLS.fieldNames()[1:], UNREADABLE).distinct()

"""A typed cell range from a named sheet of every workbook in a folder.

Planning workbooks (``.xlsx``) keep their weekly rows in a fixed block of a
named sheet, for example ``I3:O72``, with a header row on top and clutter
around it.  The folder is listed with Spark's ``binaryFile`` source and each
workbook is decoded on an executor inside ``mapInPandas``: an ``.xlsx`` file
is a zip archive of XML parts, read here with the standard library.  One
workbook is one task's input, and the rows come back as a typed DataFrame.

Only what a plan range needs is decoded: sheet lookup by name, shared and
inline strings, numbers, booleans and date serials.  Formulas are read from
their cached values.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
SPARK_TYPES = {"text": "string", "numeric": "double", "date": "date"}
EXCEL_EPOCH = dt.date(1899, 12, 30)


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number: A -> 1, I -> 9, AA -> 27."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + ord(ch) - 64
    return n


def parse_range(cell_range: str) -> tuple[int, int, int, int | None]:
    """'I3:O72' -> (first column, first row, last column, last row); 'I3:O' is open-ended."""
    m = re.fullmatch(r"([A-Za-z]+)(\d+):([A-Za-z]+)(\d*)", cell_range)
    if not m:
        raise ValueError(f"not a cell range: {cell_range!r}")
    last_row = int(m.group(4)) if m.group(4) else None
    return column_number(m.group(1)), int(m.group(2)), column_number(m.group(3)), last_row


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in book.iter(f"{MAIN}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{REL}id")
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{PKG_REL}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return None


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    """The shared string table, parsed as a stream (each entry freed once read)."""
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as part:
        for _, si in ET.iterparse(part):
            if si.tag == f"{MAIN}si":
                out.append("".join(t.text or "" for t in si.iter(f"{MAIN}t")))
                si.clear()
    return out


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{MAIN}t"))
    v = c.find(f"{MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        i = int(v.text)
        return shared[i] if 0 <= i < len(shared) else None
    return v.text


def _typed(text: str | None, kind: str):
    if text is None or text == "":
        return None
    if kind == "text":
        return text
    try:
        number = float(text)
    except ValueError:
        return None
    if kind == "numeric":
        return number
    return EXCEL_EPOCH + dt.timedelta(days=int(number))


def read_range(content: bytes, sheet: str, cell_range: str, types: Sequence[str]) -> list[tuple]:
    """(row number, typed values…) for each non-empty data row below the header row."""
    c0, r0, c1, r1 = parse_range(cell_range)
    if c1 - c0 + 1 != len(types):
        raise ValueError(f"{cell_range} has {c1 - c0 + 1} columns but {len(types)} types were given")
    rows: dict[int, dict[int, str | None]] = {}
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, sheet)
        if part is None:
            return []
        shared = _shared_strings(zf)
        # The sheet is parsed as a stream: each row's elements are freed once
        # read, so a large sheet never sits in memory as a whole tree.
        with zf.open(part) as xml:
            for _, el in ET.iterparse(xml):
                if el.tag == f"{MAIN}c":
                    m = re.fullmatch(r"([A-Z]+)(\d+)", el.get("r", ""))
                    if m:
                        col, row = column_number(m.group(1)), int(m.group(2))
                        if c0 <= col <= c1 and row > r0 and (r1 is None or row <= r1):
                            rows.setdefault(row, {})[col] = _cell_text(el, shared)
                elif el.tag == f"{MAIN}row":
                    el.clear()
    out = []
    for row in sorted(rows):
        cells = rows[row]
        values = tuple(_typed(cells.get(c0 + i), k) for i, k in enumerate(types))
        if any(v is not None for v in values):
            out.append((row, *values))
    return out


def read_workbook_folder(spark: SparkSession, folder: str, sheet: str, cell_range: str,
                         types: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``cell_range`` on ``sheet`` of every ``.xlsx`` under ``folder``.

    ``types`` holds one of ``text``, ``numeric`` or ``date`` per range
    column; ``names`` defaults to ``c1 … cn``.  The range's first row is the
    header and is skipped.  Output: path, sheet_name, row_no, then the columns.
    """
    names = list(names or [f"c{i + 1}" for i in range(len(types))])
    schema = ", ".join(["path string", "sheet_name string", "row_no int",
                        *[f"`{n}` {SPARK_TYPES[t]}" for n, t in zip(names, types)]])
    columns = ["path", "sheet_name", "row_no", *names]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for r in read_range(bytes(content), sheet, cell_range, types):
                    rows.append((path, sheet, *r))
            yield pd.DataFrame(rows, columns=columns)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(decode, schema)

"""Uploaded ``.xlsx`` workbooks read into one row per cell, decoded on the executors.

Files are read with Spark's ``binaryFile`` source (one row per file) and decoded inside
``mapInPandas`` with ``zipfile`` and ``xml.etree``: the first worksheet of each workbook, shared or
inline strings, cell references turned into row and column numbers. The first sheet row is the
header. Every later row gives one cell row per header column, a missing cell being null, so the
output has the layout of the spreadsheet cell table (file_id, site, sheet_row, col_no, header,
cell). The site is the name of the folder holding the file. A file that cannot be decoded yields
one row with its reason and no cells.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
CELL_SCHEMA = "file_id string, site string, sheet_row bigint, col_no int, header string, cell string, error string"
REF = re.compile(r"^([A-Z]+)(\d+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def decode_first_sheet(data: bytes) -> dict[int, dict[int, str]]:
    """{row number (1-based): {column index (0-based): text}} of the workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = z.namelist()
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        sheets = sorted(n for n in names if n.startswith("xl/worksheets/sheet") and n.endswith(".xml"))
        if not sheets:
            raise ValueError("no worksheet")
        root = ElementTree.fromstring(z.read(sheets[0]))
    rows: dict[int, dict[int, str]] = {}
    for c in root.iter(f"{{{NS['m']}}}c"):
        m = REF.match(c.get("r", ""))
        if not m:
            continue
        kind = c.get("t")
        if kind == "inlineStr":
            value = _text(c)
        else:
            v = c.find("m:v", NS)
            value = None if v is None else (shared[int(v.text)] if kind == "s" else v.text)
        if value is not None:
            rows.setdefault(int(m.group(2)), {})[_col_index(m.group(1))] = value
    return rows


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, data in zip(pdf["path"], pdf["content"]):
            parts = path.rstrip("/").split("/")
            file_id, site = parts[-1], parts[-2] if len(parts) > 1 else None
            try:
                rows = decode_first_sheet(bytes(data))
            except Exception as exc:
                out.append((file_id, site, None, None, None, None, type(exc).__name__))
                continue
            if not rows:
                continue
            first = min(rows)
            header = rows[first]
            for r in sorted(rows):
                if r == first:
                    continue
                for col in sorted(header):
                    out.append((file_id, site, r - first, col, header[col], rows[r].get(col), None))
        yield pd.DataFrame(out, columns=["file_id", "site", "sheet_row", "col_no", "header", "cell", "error"])


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every ``.xlsx`` file under ``folder`` (sub-folders by site); undecodable files
    give one row with ``error`` set."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(_decode, CELL_SCHEMA)


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded cells without the error rows."""
    return read_workbooks(spark, folder).filter(F.col("error").isNull()).drop("error")

"""Company workbooks (``.xlsx``) read into the cell table.

A workbook file is a zip of XML parts (Office Open XML).  The binary file
source lists and reads the files; each file is decoded inside
``mapInPandas`` with ``zipfile`` and ``xml.etree``, so decoding runs in
parallel across tasks and a workbook never passes through the driver.
Every non-empty cell becomes one row ``path, sheet, sheet_no, row_no,
col_no, value``: sheets in workbook order (0-based), rows 1-based, column A
as 0.  Shared, inline and rich-text strings read as their text; formulas
read as their cached value.  A file that is not a readable workbook, or
that unzips to more than a given limit (none by default), yields no cells and one error row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.convert import relative_path

CELLS = "path string, sheet string, sheet_no int, row_no int, col_no int, value string, error string"

# XML namespaces of spreadsheet parts (Office Open XML).
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{MAIN_NS}}}t"))


def decode_workbook(data: bytes, max_unzipped: int | None = None):
    """Yield ``(sheet, sheet_no, row_no, col_no, value)`` for each non-empty cell."""
    import io
    import posixpath
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(data)) as z:
        if max_unzipped is not None and sum(i.file_size for i in z.infolist()) > max_unzipped:
            raise ValueError("too_large")
        names = set(z.namelist())
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{{{MAIN_NS}}}si")]
        for sheet_no, sheet in enumerate(book.iter(f"{{{MAIN_NS}}}sheet")):
            target = targets.get(sheet.get(f"{{{DOC_REL_NS}}}id"), "")
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
            if part not in names:
                continue
            root = ET.fromstring(z.read(part))
            for row in root.iter(f"{{{MAIN_NS}}}row"):
                for c in row.iter(f"{{{MAIN_NS}}}c"):
                    ref = c.get("r", "")
                    kind = c.get("t", "n")
                    v = c.find(f"{{{MAIN_NS}}}v")
                    if kind == "inlineStr":
                        node = c.find(f"{{{MAIN_NS}}}is")
                        value = _text(node) if node is not None else None
                    elif v is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text
                    if value is None or value == "":
                        continue
                    digits = "".join(ch for ch in ref if ch.isdigit())
                    yield sheet.get("name"), sheet_no, int(digits or row.get("r")), _column_index(ref), value


def _decode_partition(batches, max_unzipped: int | None):
    import pandas as pd

    cols = ["path", "sheet", "sheet_no", "row_no", "col_no", "value", "error"]
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                cells = list(decode_workbook(content, max_unzipped))
            except ValueError as e:
                reason = "too_large" if str(e) == "too_large" else "unreadable"
                out.append((path, None, None, None, None, None, reason))
                continue
            except Exception:
                out.append((path, None, None, None, None, None, "unreadable"))
                continue
            out.extend((path, s, n, r, c, v, None) for s, n, r, c, v in cells)
        yield pd.DataFrame(out, columns=cols).astype(
            {"sheet_no": "Int32", "row_no": "Int32", "col_no": "Int32"})


def read_workbooks(spark: SparkSession, root: str, max_unzipped: int | None = None) -> DataFrame:
    """Decoded cells and read errors of every ``.xlsx`` file below ``root``.

    Rows with a null ``error`` are cells; the others report a file that
    could not be read.  ``path`` is relative to ``root``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(root)
             .select(relative_path(F.col("path"), root).alias("path"), "content"))
    return files.mapInPandas(lambda it: _decode_partition(it, max_unzipped), CELLS)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    """The cell table from :func:`read_workbooks`."""
    return decoded.where(F.col("error").isNull()).drop("error")


def workbook_errors(decoded: DataFrame) -> DataFrame:
    """``path, reason`` of the files that could not be read."""
    return decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))

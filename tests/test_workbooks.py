"""Reading made-up .xlsx files into the cell table and on to statement rows."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from marketframe.operators import fundamentals as FU
from marketframe.operators import names as N
from marketframe.sources import workbooks as W

MAIN = W.MAIN_NS
REL = W.DOC_REL_NS
PKG = W.PKG_REL_NS


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(cells: dict, shared: list) -> str:
    rows = {}
    for (r, c), v in cells.items():
        rows.setdefault(r, []).append((c, v))
    out = []
    for r in sorted(rows):
        xs = []
        for c, v in sorted(rows[r]):
            ref = f"{_col(c)}{r}"
            kind, text = v if isinstance(v, tuple) else ("s", v)
            if kind == "s":
                shared.append(text)
                xs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif kind == "inline":
                xs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>')
            elif kind == "formula":
                xs.append(f'<c r="{ref}"><f>0+{escape(text)}</f><v>{escape(text)}</v></c>')
            elif kind == "n":
                xs.append(f'<c r="{ref}"><v>{escape(text)}</v></c>')
        out.append(f'<row r="{r}">{"".join(xs)}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def write_xlsx(path: str, sheets: list[tuple[str, dict]], rich_first: bool = False) -> None:
    """Write a minimal workbook; ``sheets`` maps names to {(row, col): value}."""
    shared: list = []
    parts = {}
    for i, (_, cells) in enumerate(sheets, start=1):
        parts[f"xl/worksheets/sheet{i}.xml"] = _sheet_xml(cells, shared)
    book = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    items = []
    for k, s in enumerate(shared):
        if rich_first and k == 0 and len(s) > 1:
            items.append(f"<si><r><t>{escape(s[:1])}</t></r><r><t>{escape(s[1:])}</t></r></si>")
        else:
            items.append(f"<si><t>{escape(s)}</t></si>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{"".join(items)}</sst>')
        for name, xml in parts.items():
            z.writestr(name, xml)


def company_workbook(raw_name: str, style: str = "s", text_amount: bool = False) -> list:
    data = {(1, 1): raw_name}
    for r in range(17, 94):
        data[(r, 0)] = (style, f"line_{r}") if style != "formula" else ("s", f"line_{r}")
        for c in range(1, 11):
            value = str(100 * r + c)
            data[(r, c)] = ("formula", value) if style == "formula" else ("n", value)
    if text_amount:
        data[(60, 2)] = ("s", "--")
    head = {(1, 0): "Narration", (1, 1): "Mar-21", (2, 0): "Sales", (2, 1): ("n", "12.5")}
    return [("Profit & Loss", head)] + [(f"S{i}", {(1, 0): "x"}) for i in range(1, 5)] + [("Data Sheet", data)]


def test_workbooks_decode_to_statement_rows(spark, scratch_dir):
    folder = f"{scratch_dir}/comp_data"
    os.makedirs(folder)
    write_xlsx(f"{folder}/a.xlsx", company_workbook("HARBOUR MILLS LTD"), rich_first=True)
    write_xlsx(f"{folder}/b.XLSX", company_workbook("A&B CO-OP LTD.", style="inline"))
    write_xlsx(f"{folder}/c.xlsx", company_workbook("7X ROBOTICS (ASIA) LTD", style="formula"))
    write_xlsx(f"{folder}/d.xlsx", company_workbook("ZZZZ", text_amount=True))
    with open(f"{folder}/broken.xlsx", "wb") as f:
        f.write(b"made-up bytes that are not a zip archive")
    decoded = W.read_workbooks(spark, scratch_dir)
    cells = W.workbook_cells(decoded)
    assert {tuple(r) for r in W.workbook_errors(decoded).collect()} == {("comp_data/broken.xlsx", "unreadable")}
    names = {r.path: r.name for r in N.clean_company_names(cells).collect()}
    assert names == {"comp_data/a.xlsx": "Harbour Mills Limited", "comp_data/b.XLSX": "A&B Co-Op Limited.",
                     "comp_data/c.xlsx": "7X Robotics (Asia) Limited", "comp_data/d.xlsx": "Zzzz"}
    kept = spark.createDataFrame([(p, p[-6].upper()) for p in names], "path string, symbol string")
    funds = {(r.symbol, r.row_no): r for r in FU.fundamentals(cells, kept).collect()}
    assert {s for s, _ in funds} == {"A", "B", "C"}
    for s in ("A", "B", "C"):
        assert funds[(s, 17)].mar_12 == 1701 and funds[(s, 93)].mar_21 == 9310
        assert funds[(s, 17)].entity == "line_17"
    first_sheet = cells.where(F.col("sheet_no") == 0).where(F.col("path") == "comp_data/a.xlsx")
    assert {(r.row_no, r.col_no, r.value) for r in first_sheet.collect()} == {
        (1, 0, "Narration"), (1, 1, "Mar-21"), (2, 0, "Sales"), (2, 1, "12.5")}


def test_size_cap_rejects_large_workbooks(spark, scratch_dir):
    write_xlsx(f"{scratch_dir}/big.xlsx", company_workbook("HARBOUR MILLS LTD"))
    decoded = W.read_workbooks(spark, scratch_dir, max_unzipped=1000)
    assert {tuple(r) for r in W.workbook_errors(decoded).collect()} == {("big.xlsx", "too_large")}
    assert W.workbook_cells(decoded).count() == 0

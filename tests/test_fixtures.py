"""Hand-made inputs with odd rows: price files, statements and listing files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketframe.operators import fundamentals as FU
from marketframe.operators import prices as P
from marketframe.operators import prints as TP
from marketframe.sources import price_files as PF
from marketframe.sources import price_table as PT

HEADER = "date,open,high,low,close,volume"


def _write(folder, name, rows, crlf=True):
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER + end + "".join(r + end for r in rows))


def _day(i):
    d = dt.date(2024, 3, 5)
    n = 0
    while n < i:
        d += dt.timedelta(days=1)
        if d.weekday() < 5:
            n += 1
    return d


def _line(i, close, volume="100"):
    return f"{_day(i)} 00:00:00+05:30,{close},{close},{close},{close},{volume}"


def test_odd_price_files(spark, scratch_dir):
    snap = f"{scratch_dir}/land/data_2024-03-15/stock_data"
    _write(snap, "GOOD.csv", [_line(i, c) for i, c in enumerate([10, 11, 12])])
    _write(snap, "EMPTY.csv", [])
    _write(snap, "BADNUM.csv", [_line(0, 10), _line(1, "\"1,234.5\"")])
    _write(snap, "NANCLOSE.csv", [_line(0, 10), _line(1, "nan")])
    _write(snap, "BADDATE.csv", [_line(0, 10), "05-03-2024 00:00:00+05:30,1,1,1,1,1"])
    _write(snap, "GAP.csv", [_line(0, 10), _line(1, ""), _line(2, 12), _line(3, 11)])
    _write(snap, "SHUF.csv", [_line(2, 12), _line(0, 10), _line(1, 11)])
    _write(snap, "A B+1.csv", [_line(0, 5), _line(1, 5)])
    _write(snap, "DUPDATE.csv", [_line(0, 10), _line(1, 11), _line(1, 9)])
    lines = PF.read_price_csvs(spark, f"{scratch_dir}/land")
    parsed = P.parse_lines(lines)
    rejects = {r.symbol: (r.reason, r.bad_lines) for r in P.rejects(parsed).collect()}
    assert rejects == {"BADNUM": ("bad_number", 1), "NANCLOSE": ("bad_number", 1), "BADDATE": ("bad_date", 1)}
    bars = {(r.symbol, r.date): r for r in P.load_bars(parsed).collect()}
    assert {s for s, _ in bars} == {"GOOD", "GAP", "SHUF", "A B+1", "DUPDATE"}
    gap = [bars[("GAP", _day(i))] for i in range(4)]
    assert [(b.close, b.close_change, b.day_trend) for b in gap] == [
        (10.0, 0.0, None), (0.0, 0.0, None), (12.0, 0.0, None), (11.0, -1.0, "down")]
    assert [bars[("SHUF", _day(i))].day_trend for i in range(3)] == [None, "up", "up"]
    assert bars[("A B+1", _day(1))].day_trend == "stable"
    assert bars[("DUPDATE", _day(1))].close == 9.0 and bars[("DUPDATE", _day(1))].day_trend == "down"
    compat = {(r.symbol, r.date): r.day_trend for r in P.load_bars(parsed, compat=True).collect()}
    assert compat[("GAP", _day(0))] == "0" and compat[("GAP", _day(1))] == "stable"


def test_loading_a_snapshot_twice_replaces_it(spark, scratch_dir):
    snap = f"{scratch_dir}/land/data_2024-03-15/stock_data"
    _write(snap, "X.csv", [_line(i, c) for i, c in enumerate([10, 11, 12])])
    lines = PF.read_price_csvs(spark, f"{scratch_dir}/land")
    table = f"{scratch_dir}/prices"
    for _ in range(2):
        bars, _rej = P.load_snapshot(lines, dt.date(2024, 3, 15))
        PT.write_prices(bars, table)
    assert PT.read_prices(spark, table).count() == 3
    assert PT.read_prices(spark, table, dt.date(2024, 3, 15)).count() == 3


def _workbook(path, raw_name="HARBOUR MILLS LTD", sheet="Data Sheet", skip_row=None, blank=None, text=None):
    cells = [(path, "Cover", 0, 1, 0, "Narration")]
    cells += [(path, f"S{i}", i, 1, 0, "x") for i in range(1, 5)]
    cells.append((path, sheet, 5, 1, 1, raw_name))
    for r in range(17, 94):
        if r == skip_row:
            continue
        cells.append((path, sheet, 5, r, 0, f"line_{r}"))
        for c in range(1, 11):
            value = f"{100 * r + c}"
            if (r, c) == blank:
                value = " "
            if text is not None and (r, c) == text[0]:
                value = text[1]
            cells.append((path, sheet, 5, r, c, value))
    return cells


def test_statement_rows(spark):
    cells = (_workbook("good.xlsx") + _workbook("blank.xlsx", blank=(17, 1)) + _workbook("gap.xlsx", skip_row=57)
             + _workbook("textok.xlsx", text=((40, 3), "n/a")) + _workbook("textbad.xlsx", text=((60, 2), "--"))
             + _workbook("nosheet.xlsx", sheet="Other"))
    df = spark.createDataFrame(cells, "path string, sheet string, sheet_no int, row_no int, col_no int, value string")
    kept = spark.createDataFrame([(p, p.split(".")[0].upper()) for p in
                                  ["good.xlsx", "blank.xlsx", "gap.xlsx", "textok.xlsx", "textbad.xlsx",
                                   "nosheet.xlsx"]], "path string, symbol string")
    funds = {(r.symbol, r.row_no): r for r in FU.fundamentals(df, kept).collect()}
    assert {s for s, _ in funds} == {"GOOD", "BLANK", "GAP", "TEXTOK"}
    assert sorted(r for s, r in funds if s == "GOOD") == FU.SELECTED_ROWS and len(FU.SELECTED_ROWS) == 36
    assert funds[("GOOD", 17)].mar_12 == 1701 and funds[("GOOD", 93)].mar_21 == 9310
    assert funds[("GOOD", 93)].section == "other" and funds[("GOOD", 57)].section == "balance_sheet"
    assert funds[("BLANK", 17)].mar_12 == 0
    gap = funds[("GAP", 57)]
    assert gap.entity is None and gap.mar_12 == 0 and gap.mar_21 == 0
    checks = {r.path: r for r in FU.workbook_checks(df).collect()}
    assert checks["textbad.xlsx"].has_text_amount and not checks["nosheet.xlsx"].has_data_sheet


def test_listing_file_by_position(spark, scratch_dir):
    path = f"{scratch_dir}/listing.csv"
    with open(path, "w") as f:
        f.write("7XROB,7X Robotics (Asia) Limited,EQ\nOLDM,Harbour Mills Limited,EQ\nHBM,HARBOUR MILLS LIMITED,EQ\n")
    got = [tuple(r) for r in PF.read_listing_csv(spark, path).orderBy("line_no").collect()]
    assert got == [("7XROB", "7X Robotics (Asia) Limited", 1), ("OLDM", "Harbour Mills Limited", 2),
                   ("HBM", "HARBOUR MILLS LIMITED", 3)]


def test_hourly_resample(spark, sf_small):
    prints = TP.dedupe_prints(spark.read.parquet(f"{sf_small}/trade_prints.parquet"))
    hourly = TP.resample(prints, "hour")
    assert hourly.agg(F.sum("trades")).first()[0] == prints.count()

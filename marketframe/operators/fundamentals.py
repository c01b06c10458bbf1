"""Financial statements cut out of company workbooks.

Workbooks arrive as a cell table (``path, sheet, sheet_no, row_no, col_no,
value``).  The statement block is sheet ``Data Sheet``, rows 17 to 93,
column A the line label and columns B to K ten fiscal years of amounts.

Everything is an aggregate keyed by workbook path: the cells of one
workbook pivot into statement rows with conditional aggregates (no pivot
value scan), and the per-workbook checks (is there a data sheet, is any
selected amount text) are one more aggregate over the same key.  A
workbook is bounded by its sheet size, so no group can grow with the
number of companies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.values import is_blank, to_double

# The statement sheet and its block of rows and columns.
DATA_SHEET = "Data Sheet"
FIRST_ROW, LAST_ROW = 17, 93
LAST_COL = 10
AMOUNT_COLS = list(range(1, LAST_COL + 1))
# Statement rows kept from the block, by section (sheet rows, both ends included).
SECTIONS = [
    ("profit_loss", 17, 31),
    ("balance_sheet", 57, 72),
    ("cash_flow", 82, 85),
    ("other", 93, 93),
]
SELECTED_ROWS = [r for _, lo, hi in SECTIONS for r in range(lo, hi + 1)]
# Names of the ten amount columns, oldest fiscal year first.
YEAR_COLUMNS = [f"mar_{y:02d}" for y in range(12, 22)]
FIRST_FISCAL_YEAR = 2012

NO_NAME, NO_SYMBOL, DUPLICATE_SYMBOL, NO_DATA_SHEET, TEXT_AMOUNT, NO_PRICES = (
    "no_name", "no_symbol", "duplicate_symbol", "no_data_sheet", "text_amount", "no_prices")

# An amount: a plain decimal number, surrounding spaces allowed.
_AMOUNT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$"


def _section(row_no: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, lo, hi in reversed(SECTIONS):
        expr = F.when(row_no.between(lo, hi), F.lit(name)).otherwise(expr)
    return expr


def statement_cells(cells: DataFrame) -> DataFrame:
    """Cells of the statement block of sheets named exactly ``Data Sheet``."""
    return cells.where((F.col("sheet") == DATA_SHEET) & F.col("row_no").between(FIRST_ROW, LAST_ROW)
                       & F.col("col_no").between(0, LAST_COL))


def statement_range(cells: DataFrame) -> DataFrame:
    """One row per workbook and block row with cells: ``c0`` to ``c10`` as text."""
    return (statement_cells(cells).groupBy("path", "row_no")
            .agg(*[F.max(F.when(F.col("col_no") == c, F.col("value"))).alias(f"c{c}") for c in range(LAST_COL + 1)]))


def workbook_checks(cells: DataFrame) -> DataFrame:
    """Per workbook path: has a name cell, has a data sheet, has a text amount."""
    selected = F.col("row_no").isin(SELECTED_ROWS) & F.col("col_no").between(1, LAST_COL)
    text_amount = (F.col("sheet") == DATA_SHEET) & selected & ~is_blank(F.col("value")) & ~F.col("value").rlike(_AMOUNT)
    return cells.groupBy("path").agg(
        F.max((F.col("sheet_no") == 5) & (F.col("row_no") == 1) & (F.col("col_no") == 1)).alias("has_name"),
        F.max(F.col("sheet") == DATA_SHEET).alias("has_data_sheet"),
        F.max(text_amount).alias("has_text_amount"))


def fundamentals(cells: DataFrame, kept: DataFrame) -> DataFrame:
    """36 statement rows per kept, valid workbook; ``kept`` has ``path, symbol``.

    The selected rows are generated per workbook (an explode of a literal
    list), so a row without any cell still appears with a null label and
    zero amounts.
    """
    checks = workbook_checks(cells)
    valid = (kept.join(checks, "path")
             .where(F.col("has_data_sheet") & ~F.col("has_text_amount"))
             .select("path", "symbol"))
    rows = valid.select("path", "symbol", F.explode(F.array(*[F.lit(r) for r in SELECTED_ROWS])).alias("row_no"))
    block = statement_range(cells.where(F.col("row_no").isin(SELECTED_ROWS)))
    amounts = [F.coalesce(to_double(F.col(f"c{c}")), F.lit(0.0)).alias(name)
               for c, name in zip(AMOUNT_COLS, YEAR_COLUMNS)]
    return (rows.join(block, ["path", "row_no"], "left")
            .select("symbol", F.col("row_no").cast("int").alias("row_no"), _section(F.col("row_no")).alias("section"),
                    F.col("c0").alias("entity"), *amounts))


def fundamentals_rejects(cells: DataFrame, resolved: DataFrame, picked: DataFrame) -> DataFrame:
    """Each workbook that yields no statement rows, with the first reason."""
    checks = workbook_checks(cells)
    res = resolved.select("path", F.col("symbol").alias("resolved_symbol"))
    pk = picked.select("path", "kept")
    status = checks.join(res, "path", "left").join(pk, "path", "left")
    reason = (F.when(~F.col("has_name"), F.lit(NO_NAME))
              .when(F.col("resolved_symbol").isNull(), F.lit(NO_SYMBOL))
              .when(~F.coalesce(F.col("kept"), F.lit(False)), F.lit(DUPLICATE_SYMBOL))
              .when(~F.col("has_data_sheet"), F.lit(NO_DATA_SHEET))
              .when(F.col("has_text_amount"), F.lit(TEXT_AMOUNT)))
    return (status.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("path", F.col("resolved_symbol").alias("symbol"), "reason"))


def fundamentals_long(funds: DataFrame, first_year: int = FIRST_FISCAL_YEAR) -> DataFrame:
    """One row per statement line and fiscal year."""
    years = F.array(*[F.struct(F.lit(first_year + i).alias("fiscal_year"), F.col(c).alias("amount"))
                      for i, c in enumerate(YEAR_COLUMNS)])
    return (funds.select("symbol", "row_no", "section", "entity", F.explode(years).alias("y"))
            .select("symbol", "row_no", "section", "entity", "y.fiscal_year", "y.amount"))

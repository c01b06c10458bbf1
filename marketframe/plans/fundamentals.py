"""Jobs building the fundamentals table and the combined snapshot load."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators import fundamentals as FU
from marketframe.operators import names as N
from marketframe.operators import prices as P
from marketframe.operators import screen as S
from marketframe.plans.names import NAME_CTES, workbook_inputs, workbook_symbols
from marketframe.plans.prices import PRICE_LOAD_CTES, price_lines, resolve_snapshot, snapshot_prices, table_path
from marketframe.session import persisted, warehouse_for
from marketframe.sources import price_table as PT
from marketframe.sources.tables import input_digest, read_table
from marketframe.sources.versions import newest, version_of

FUNDAMENTALS_TABLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("entity", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in FU.YEAR_COLUMNS],
])

STORED_FUNDAMENTALS = T.StructType([*FUNDAMENTALS_TABLE.fields, T.StructField("carried", T.BooleanType())])

MODES = {1: "prices", 2: "fundamentals", 3: "both"}


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook cell table of an input folder."""
    return read_table(spark, data_dir, "workbook_cells")


def resolve_workbooks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Resolved workbooks and the kept/other split per ticker."""
    table = workbook_symbols(spark, data_dir)
    picked = table.where(F.col("symbol").isNotNull()).select("symbol", "path", "score", "kept")
    return table.select("path", "name", "symbol", "method", "score"), picked


def kept_workbooks(picked: DataFrame) -> DataFrame:
    """``path, symbol`` of the one workbook kept per ticker."""
    return picked.where(F.col("kept")).select("path", "symbol")


def store_fundamentals(spark: SparkSession, data_dir: str, inputs: str, build: Callable[[], tuple[DataFrame, DataFrame]]) -> str:
    """Folder of the fundamentals ``table`` and its ``rejects`` as built from ``inputs``.

    ``build`` gives both.  The symbols built replace their rows; other symbols'
    rows are carried over from the version before, marked ``carried``.
    """
    home = warehouse_for(spark, data_dir)

    def write(path: str) -> None:
        funds, rejects = build()
        rejects.select("path", "reason").write.parquet(f"{path}/rejects")
        rows, last = funds.withColumn("carried", F.lit(False)), newest(spark, home, "fundamentals")
        if last:
            others = spark.read.schema(STORED_FUNDAMENTALS).parquet(f"{last[1]}/table").join(funds.select("symbol"), "symbol", "left_anti")
            rows = rows.unionByName(others.withColumn("carried", F.lit(True)))
        (rows.select(*STORED_FUNDAMENTALS.fieldNames()).repartition("symbol").sortWithinPartitions("carried", "symbol", "row_no")
         .write.partitionBy("carried").parquet(f"{path}/table"))

    return version_of(spark, home, "fundamentals", inputs, write)


def read_statement_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement block of each workbook's Data Sheet, as text."""
    return FU.statement_range(read_cells(spark, data_dir))


def build_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows of every kept workbook, written to the fundamentals table; rejected workbooks go to its quarantine."""
    def build() -> tuple[DataFrame, DataFrame]:
        resolved, picked = resolve_workbooks(spark, data_dir)
        cells = read_cells(spark, data_dir)
        return FU.fundamentals(cells, kept_workbooks(picked)), FU.fundamentals_rejects(cells, resolved, picked)

    path = store_fundamentals(spark, data_dir, workbook_inputs(spark, data_dir), build)
    return spark.read.schema(STORED_FUNDAMENTALS).parquet(f"{path}/table").where("NOT carried").drop("carried")


def fundamentals_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks that yield no fundamentals, with the first reason."""
    resolved, picked = resolve_workbooks(spark, data_dir)
    return FU.fundamentals_rejects(read_cells(spark, data_dir), resolved, picked)


def fundamentals_long(spark: SparkSession, data_dir: str, first_year: int = FU.FIRST_FISCAL_YEAR) -> DataFrame:
    """The fundamentals table as one row per line and fiscal year."""
    return FU.fundamentals_long(build_fundamentals(spark, data_dir), first_year)


def _snapshot_bars(spark: SparkSession, data_dir: str, snapshot) -> tuple[DataFrame, DataFrame]:
    bars, rejects = P.load_snapshot(price_lines(spark, data_dir), snapshot)
    return bars, rejects


def gate_prices(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Price rows of a snapshot whose ticker has a kept company workbook."""
    snapshot = resolve_snapshot(spark, data_dir, snapshot)
    bars, _ = _snapshot_bars(spark, data_dir, snapshot)
    _, picked = resolve_workbooks(spark, data_dir)
    return bars.join(kept_workbooks(picked).select("symbol"), "symbol", "left_semi")


def gate_fundamentals(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Fundamentals rows whose ticker has price rows in the snapshot."""
    snapshot = resolve_snapshot(spark, data_dir, snapshot)
    bars, _ = _snapshot_bars(spark, data_dir, snapshot)
    _, picked = resolve_workbooks(spark, data_dir)
    funds = FU.fundamentals(read_cells(spark, data_dir), kept_workbooks(picked))
    return funds.join(bars.select("symbol"), "symbol", "left_semi")


def load_snapshot_all(spark: SparkSession, data_dir: str, snapshot=None, mode: int = 3) -> DataFrame:
    """Load prices (mode 1), fundamentals (2) or both gated on each other (3).

    A bad file never stops the rest: it is quarantined and reported in the
    returned rows, ``dataset, path, reason``, which are also stored as the
    snapshot's partition of the load rejects table.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be 1, 2 or 3, got {mode!r}")
    snapshot = resolve_snapshot(spark, data_dir, snapshot)
    cells = read_cells(spark, data_dir)
    prices_path = table_path(spark, data_dir, "prices")
    rejects_path = table_path(spark, data_dir, "load_rejects")
    out = []
    with ExitStack() as stack:
        if mode in (1, 3):
            parsed = stack.enter_context(persisted(P.parse_lines(P.snapshot_lines(price_lines(spark, data_dir),
                                                                                  snapshot))))
            bars = P.load_bars(parsed)
            PT.write_rejects(P.rejects(parsed), table_path(spark, data_dir, "price_rejects"), [snapshot])
            out.append(PT.read_rejects(spark, table_path(spark, data_dir, "price_rejects"), snapshot)
                       .select(F.lit("prices").alias("dataset"), "path", "reason"))
        if mode in (2, 3):
            resolved, picked = resolve_workbooks(spark, data_dir)
            kept = kept_workbooks(picked)
            funds = FU.fundamentals(cells, kept)
            out.append(FU.fundamentals_rejects(cells, resolved, picked)
                       .select(F.lit("fundamentals").alias("dataset"), "path", "reason"))
        if mode == 1:
            PT.write_prices(bars, prices_path, snapshot=snapshot)
        elif mode == 3:
            PT.write_prices(bars.join(kept.select("symbol"), "symbol", "left_semi"), prices_path, snapshot=snapshot)
            all_priced = bars.select("symbol").distinct()
            valid = funds.select("symbol").distinct()
            funds = funds.join(all_priced, "symbol", "left_semi")
            out.append(kept.join(valid, "symbol", "left_semi").join(all_priced, "symbol", "left_anti")
                       .select(F.lit("fundamentals").alias("dataset"), "path", F.lit(FU.NO_PRICES).alias("reason")))
        result = out[0]
        for part in out[1:]:
            result = result.unionByName(part)
        if mode != 1:
            inputs = f"{workbook_inputs(spark, data_dir)},{input_digest(spark, data_dir, 'daily_bar_lines')},{snapshot},mode {mode}"
            store_fundamentals(spark, data_dir, inputs, lambda: (funds, result.where("dataset = 'fundamentals'")))
        PT.replace_partition(result, rejects_path, snapshot_date=snapshot)
    return (spark.read.schema("dataset string, path string, reason string, snapshot_date date").parquet(rejects_path)
            .where(F.col("snapshot_date") == F.lit(snapshot)).drop("snapshot_date"))


def screen_with_fundamentals(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """The latest screen with each ticker's latest sales and net profit."""
    signals = S.screen_reversals(snapshot_prices(spark, data_dir), lag_days)
    funds = build_fundamentals(spark, data_dir)
    latest = funds.where(F.col("row_no").isin(17, 30)).groupBy("symbol").agg(
        F.max(F.when(F.col("row_no") == 17, F.col("mar_21"))).alias("sales_mar_21"),
        F.max(F.when(F.col("row_no") == 30, F.col("mar_21"))).alias("net_profit_mar_21"))
    return signals.join(latest, "symbol", "left").select("symbol", "signal", "sales_mar_21", "net_profit_mar_21")


# Reference SQL (DuckDB) for the fundamentals jobs, built on the brute-force
# name resolution statements.
def fundamentals_ctes() -> str:
    """Statements for the workbook resolution, the statement rows and their rejects."""
    rows = ", ".join(f"({r})" for r in FU.SELECTED_ROWS)
    amounts = ",\n    ".join(
        f"coalesce(CASE WHEN regexp_full_match(trim(c{c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN CAST(trim(c{c}) AS DOUBLE) END, 0) AS {name}" for c, name in zip(FU.AMOUNT_COLS, FU.YEAR_COLUMNS))
    pivot = ", ".join(f"max(value) FILTER (WHERE col_no = {c}) AS c{c}" for c in range(FU.LAST_COL + 1))
    return NAME_CTES + "," + PRICE_LOAD_CTES + f""",
res AS (SELECT path, symbol, 'exact' AS method, 100 AS score FROM exact WHERE symbol IS NOT NULL
        UNION ALL SELECT path, symbol, 'fuzzy', score FROM fuzzy),
picked AS (SELECT path, symbol, row_number() OVER (PARTITION BY symbol ORDER BY score DESC,
             CASE method WHEN 'exact' THEN 0 ELSE 1 END, path) = 1 AS kept FROM res WHERE symbol IS NOT NULL),
block AS (SELECT path, row_no, {pivot} FROM workbook_cells
          WHERE sheet = 'Data Sheet' AND row_no BETWEEN 17 AND 93 AND col_no BETWEEN 0 AND 10 GROUP BY path, row_no),
checks AS (
  SELECT path, bool_or(sheet_no = 5 AND row_no = 1 AND col_no = 1) AS has_name,
    bool_or(sheet = 'Data Sheet') AS has_data_sheet,
    bool_or(sheet = 'Data Sheet' AND row_no IN ({rows.replace('(', '').replace(')', '')}) AND col_no BETWEEN 1 AND 10
            AND trim(value) <> '' AND NOT regexp_full_match(value, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *')) AS bad
  FROM workbook_cells GROUP BY path
),
valid AS (SELECT p.path, p.symbol FROM picked p JOIN checks c USING (path) WHERE p.kept AND c.has_data_sheet AND NOT c.bad),
sel(row_no) AS (VALUES {rows}),
funds AS (
  SELECT v.symbol, CAST(s.row_no AS INTEGER) AS row_no,
    CASE WHEN s.row_no <= 31 THEN 'profit_loss' WHEN s.row_no <= 72 THEN 'balance_sheet'
         WHEN s.row_no <= 85 THEN 'cash_flow' ELSE 'other' END AS section,
    b.c0 AS entity,
    {amounts}
  FROM valid v CROSS JOIN sel s LEFT JOIN block b ON b.path = v.path AND b.row_no = s.row_no
),
frejects AS (
  SELECT c.path, r.symbol, CASE WHEN NOT c.has_name THEN 'no_name' WHEN r.symbol IS NULL THEN 'no_symbol'
    WHEN NOT coalesce(p.kept, false) THEN 'duplicate_symbol' WHEN NOT c.has_data_sheet THEN 'no_data_sheet'
    WHEN c.bad THEN 'text_amount' END AS reason
  FROM checks c LEFT JOIN res r USING (path) LEFT JOIN picked p USING (path)
)
"""


READ_STATEMENT_RANGE_SQL = "WITH " + fundamentals_ctes() + " SELECT * FROM block"
BUILD_FUNDAMENTALS_SQL = "WITH " + fundamentals_ctes() + " SELECT * FROM funds"
FUNDAMENTALS_REJECTS_SQL = "WITH " + fundamentals_ctes() + " SELECT * FROM frejects WHERE reason IS NOT NULL"
FUNDAMENTALS_LONG_SQL = "WITH " + fundamentals_ctes() + """
SELECT symbol, row_no, section, entity, CAST(2000 + CAST(substr(y, 5) AS INTEGER) AS INTEGER) AS fiscal_year, amount
FROM (UNPIVOT funds ON mar_12, mar_13, mar_14, mar_15, mar_16, mar_17, mar_18, mar_19, mar_20, mar_21
      INTO NAME y VALUE amount)"""
GATE_PRICES_SQL = "WITH " + fundamentals_ctes() + """
SELECT * FROM snapshot_bars WHERE symbol IN (SELECT symbol FROM picked WHERE kept)"""
GATE_FUNDAMENTALS_SQL = "WITH " + fundamentals_ctes() + """
SELECT * FROM funds WHERE symbol IN (SELECT symbol FROM snapshot_bars)"""
LOAD_SNAPSHOT_ALL_SQL = "WITH " + fundamentals_ctes() + """
SELECT 'prices' AS dataset, file_path AS path, reason FROM price_files
WHERE reason IS NOT NULL AND snapshot_date = (SELECT s FROM latest_snapshot)
UNION ALL SELECT 'fundamentals', path, reason FROM frejects WHERE reason IS NOT NULL
UNION ALL SELECT 'fundamentals', path, 'no_prices' FROM valid WHERE symbol NOT IN (SELECT symbol FROM snapshot_bars)"""
SCREEN_WITH_FUNDAMENTALS_SQL = "WITH " + fundamentals_ctes() + """,
sranked AS (SELECT symbol, day_trend, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM snapshot_bars),
c AS (SELECT symbol,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('up', 'stable')) AS ru,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('down', 'stable')) AS rd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('down', 'stable')) AS pd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('up', 'stable')) AS pu
  FROM sranked GROUP BY symbol),
sig AS (SELECT symbol, 'buy' AS signal FROM c WHERE ru = 3 AND pd = 2
        UNION ALL SELECT symbol, 'short' FROM c WHERE rd = 3 AND pu = 2)
SELECT s.symbol, s.signal, (SELECT f.mar_21 FROM funds f WHERE f.symbol = s.symbol AND f.row_no = 17) AS sales_mar_21,
  (SELECT f.mar_21 FROM funds f WHERE f.symbol = s.symbol AND f.row_no = 30) AS net_profit_mar_21
FROM sig s"""

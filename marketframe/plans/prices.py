"""Price loading jobs over an input folder of landing tables.

Each job takes a session and the folder holding the landing tables, runs
its Spark work and returns a DataFrame.  Jobs that persist tables write
them below the shared folder of the session (see ``marketframe.session``)
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.values import as_date
from marketframe.operators import prices as P
from marketframe.session import persisted, warehouse_for
from marketframe.sources import price_table as PT
from marketframe.sources.tables import input_digest, read_table
from marketframe.sources.versions import version_of


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the persisted table ``name`` built from ``data_dir``."""
    return f"{warehouse_for(spark, data_dir)}/{name}"


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bar_lines")


def resolve_snapshot(spark: SparkSession, data_dir: str, snapshot=None):
    """``snapshot`` or, when None, the newest one in the landing lines."""
    if snapshot is not None:
        return snapshot
    latest = P.latest_snapshot(price_lines(spark, data_dir))
    if latest is None:
        raise ValueError(f"no price snapshot under {data_dir}")
    return latest


def store_snapshot(spark: SparkSession, data_dir: str, snapshot=None, compat: bool = False) -> tuple[str, dt.date]:
    """Load one snapshot into the price table and quarantine its rejects, unless its lines are loaded already.

    Returns the folder holding ``prices`` and ``rejects``, and the snapshot date.
    """
    snapshot = as_date(resolve_snapshot(spark, data_dir, snapshot))

    def write(path: str) -> None:
        with persisted(P.parse_lines(P.snapshot_lines(price_lines(spark, data_dir), snapshot))) as parsed:
            PT.write_prices(P.load_bars(parsed, compat), f"{path}/prices", snapshot=snapshot)
            PT.write_rejects(P.rejects(parsed), f"{path}/rejects", [snapshot])

    name = f"price_snapshots{'_compat' if compat else ''}/{snapshot}"
    return version_of(spark, warehouse_for(spark, data_dir), name, input_digest(spark, data_dir, "daily_bar_lines"), write), snapshot


def snapshot_prices(spark: SparkSession, data_dir: str, snapshot=None, compat: bool = False) -> DataFrame:
    """Snapshot ``snapshot`` (default latest), read back from the price table."""
    path, snapshot = store_snapshot(spark, data_dir, snapshot, compat)
    return PT.read_prices(spark, f"{path}/prices", snapshot)


def load_price_snapshot(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Load one snapshot of price files into the dated price table."""
    return snapshot_prices(spark, data_dir, snapshot)


def load_price_snapshot_compat(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """The same load with compatibility labels (each symbol's second bar stable, first bar '0')."""
    return snapshot_prices(spark, data_dir, snapshot, compat=True)


def price_load_rejects(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Price files of a snapshot kept out of the table, with the reason."""
    path, snapshot = store_snapshot(spark, data_dir, snapshot)
    return PT.read_rejects(spark, f"{path}/rejects", snapshot).select("path", "symbol", "reason", "bad_lines")


def read_price_snapshot(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """One snapshot of the price table (latest by default), with its declared schema.

    A snapshot not loaded yet is loaded first.  The table is read with a
    partition filter, so only the snapshot's folder is listed and scanned.
    """
    return snapshot_prices(spark, data_dir, snapshot)


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rejects, symbols and bars per snapshot of the price load."""
    parsed = P.parse_lines(price_lines(spark, data_dir))
    return P.load_stats(parsed, P.load_bars(parsed, keep_path=True))


# Reference SQL (DuckDB) for the price jobs, over the landing tables as views.
# The common table expressions below restate the load rules: de-duplicated
# lines, the per-file verdict, the last line per date and the labels.
PRICE_LOAD_CTES = r"""
price_lines AS (
  SELECT DISTINCT file_path, line_no, date, open, high, low, close, volume FROM daily_bar_lines
),
price_parsed AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(file_path, 'data_([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS snapshot_date,
    regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.csv$', '') AS symbol,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS bar_date,
    (   (trim(open) <> '' AND NOT regexp_full_match(trim(open), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
     OR (trim(high) <> '' AND NOT regexp_full_match(trim(high), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
     OR (trim(low) <> '' AND NOT regexp_full_match(trim(low), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
     OR (trim(close) <> '' AND NOT regexp_full_match(trim(close), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
     OR (trim(volume) <> '' AND NOT regexp_full_match(trim(volume), '[+-]?[0-9]+'))) IS TRUE AS bad_number
  FROM price_lines
),
price_files AS (
  SELECT file_path, any_value(snapshot_date) AS snapshot_date, any_value(symbol) AS symbol,
    CASE WHEN bool_or(bar_date IS NULL) THEN 'bad_date' WHEN bool_or(bad_number) THEN 'bad_number' END AS reason,
    count(*) FILTER (WHERE bar_date IS NULL OR bad_number) AS bad_lines
  FROM price_parsed GROUP BY file_path
),
price_raw AS (
  SELECT p.file_path, p.symbol, p.snapshot_date, p.bar_date AS date,
    CASE WHEN trim(open) <> '' THEN CAST(trim(open) AS DOUBLE) END AS open,
    CASE WHEN trim(high) <> '' THEN CAST(trim(high) AS DOUBLE) END AS high,
    CASE WHEN trim(low) <> '' THEN CAST(trim(low) AS DOUBLE) END AS low,
    CASE WHEN trim(close) <> '' THEN CAST(trim(close) AS DOUBLE) END AS close,
    CASE WHEN trim(volume) <> '' THEN CAST(trim(volume) AS BIGINT) END AS volume
  FROM price_parsed p JOIN price_files f USING (file_path)
  WHERE f.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY p.file_path, p.bar_date ORDER BY p.line_no DESC) = 1
),
price_labelled AS (
  SELECT symbol, snapshot_date, date,
    coalesce(open, 0) AS open, coalesce(high, 0) AS high, coalesce(low, 0) AS low,
    coalesce(close, 0) AS close, coalesce(volume, 0) AS volume,
    coalesce(close - lag(close) OVER w, 0) AS close_change,
    CASE WHEN close - lag(close) OVER w > 0 THEN 'up' WHEN close - lag(close) OVER w < 0 THEN 'down'
         WHEN close - lag(close) OVER w = 0 THEN 'stable' END AS day_trend,
    row_number() OVER w AS pos
  FROM price_raw WINDOW w AS (PARTITION BY file_path ORDER BY date)
),
latest_snapshot AS (SELECT max(snapshot_date) AS s FROM price_parsed),
snapshot_bars AS (
  SELECT symbol, snapshot_date, date, open, high, low, close, volume, close_change, day_trend
  FROM price_labelled WHERE snapshot_date = (SELECT s FROM latest_snapshot)
)
"""

LOAD_PRICE_SNAPSHOT_SQL = "WITH " + PRICE_LOAD_CTES + " SELECT * FROM snapshot_bars"

LOAD_PRICE_SNAPSHOT_COMPAT_SQL = "WITH " + PRICE_LOAD_CTES + """
SELECT symbol, snapshot_date, date, open, high, low, close, volume, close_change,
  CASE WHEN pos = 1 THEN '0' WHEN pos = 2 THEN 'stable' ELSE day_trend END AS day_trend
FROM price_labelled WHERE snapshot_date = (SELECT s FROM latest_snapshot)
"""

PRICE_LOAD_REJECTS_SQL = "WITH " + PRICE_LOAD_CTES + """
SELECT file_path AS path, symbol, reason, bad_lines FROM price_files
WHERE reason IS NOT NULL AND snapshot_date = (SELECT s FROM latest_snapshot)
"""

READ_PRICE_SNAPSHOT_SQL = LOAD_PRICE_SNAPSHOT_SQL

LOAD_STATS_SQL = "WITH " + PRICE_LOAD_CTES + """,
dup AS (SELECT file_path, count(*) - 1 AS extra FROM daily_bar_lines GROUP BY file_path, line_no),
file_dup AS (SELECT file_path, sum(extra) AS extra FROM dup GROUP BY file_path),
file_bars AS (SELECT symbol, snapshot_date, count(*) AS n, min(date) AS d0, max(date) AS d1
              FROM price_labelled GROUP BY symbol, snapshot_date)
SELECT f.snapshot_date, count(*) AS files, count(f.reason) AS rejected_files,
  count(b.n) AS loaded_symbols, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS bars,
  CAST(sum(d.extra) AS BIGINT) AS duplicate_lines, min(b.d0) AS first_date, max(b.d1) AS last_date
FROM price_files f JOIN file_dup d USING (file_path)
LEFT JOIN file_bars b ON b.symbol = f.symbol AND b.snapshot_date = f.snapshot_date AND f.reason IS NULL
WHERE f.snapshot_date IS NOT NULL
GROUP BY f.snapshot_date
"""

"""Declared schemas of the landing tables and a reader for them.

Each landing table is one Parquet data set named after the table inside an
input folder.  Reading with a declared schema avoids inference jobs and
keeps tickers such as ``007`` as text; column pruning and filters reach the
Parquet scan because nothing here materialises the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Daily price files, one row per line after the header.
DAILY_BAR_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

# Intraday trade prints in arrival order.
TRADE_PRINTS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange_time", T.TimestampNTZType()),
    T.StructField("recv_time", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("venue", T.StringType()),
])

# The exchange's equity listing, one row per line.
LISTING_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("listed_on", T.StringType()),
])

# Non-empty cells of company workbooks.
WORKBOOK_CELLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Symbol lists the collectors fetch.
WATCHLIST_LINES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
])

# Collector logs of gathered and failed downloads.
FETCH_LOG_LINES = T.StructType([
    T.StructField("log_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

# Files dropped into the corporate-actions landing folder.
LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

# The exchange's industry classification, one row per line.
INDUSTRY_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("industry", T.StringType()),
])

# Exchange notices with the share terms of splits and bonuses.
ACTION_TERMS = T.StructType([
    T.StructField("notice_no", T.LongType()),
    T.StructField("action_id", T.LongType()),
    T.StructField("held", T.LongType()),
    T.StructField("becomes", T.LongType()),
])

SCHEMAS = {
    "daily_bar_lines": DAILY_BAR_LINES,
    "trade_prints": TRADE_PRINTS,
    "listing_lines": LISTING_LINES,
    "workbook_cells": WORKBOOK_CELLS,
    "watchlist_lines": WATCHLIST_LINES,
    "fetch_log_lines": FETCH_LOG_LINES,
    "landed_files": LANDED_FILES,
    "industry_lines": INDUSTRY_LINES,
    "action_terms": ACTION_TERMS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan landing table ``name`` below ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_digest(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A digest of the files that hold the landing tables ``names``: it changes when any of them does.

    Only the files are listed; none is read.
    """
    parts = []
    for name in names:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load(f"{data_dir.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime"))
        n, total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        parts.append(f"{name}:{n}:{total}")
    return ",".join(parts)

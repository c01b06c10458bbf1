"""Loading fetched daily price files into price bars.

Input is the line table of price files: ``file_path, line_no`` and the six
text fields of a line.  A snapshot is the landing folder ``data_<date>/``
of one fetch; a file's stem is its ticker.

Rules:

* Lines repeated with the same ``file_path, line_no`` count once.
* A file is rejected whole when any line's date does not start with a valid
  ``yyyy-MM-dd`` (``bad_date``) or any non-blank price is not a plain
  decimal number, or volume not a plain integer (``bad_number``).
* A date repeated within a file takes its last line.
* Blank fields are missing; they stay null until labelling is done.

Repeated lines collapse in a map-side combined aggregate; the distinct
lines are then hash-partitioned by symbol once, and the file verdict (a
window, not a join back), the per-date pick, the labelling window and the
merge of snapshots all reuse that partitioning.  A symbol's
rows are bounded by its trading days times the snapshots, so no group
grows with the size of the market.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.paths import file_stem, snapshot_of
from marketframe.functions.values import (
    is_bad_decimal, is_bad_integer, leading_date, to_double, to_long,
)
from marketframe.operators.trend import fill_missing, label_trends

PRICE_FIELDS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "snapshot_date", "date", "open", "high", "low", "close", "volume",
               "close_change", "day_trend"]
BAD_DATE, BAD_NUMBER = "bad_date", "bad_number"


def snapshots(lines: DataFrame) -> list[dt.date]:
    """The snapshot dates present in a line table, oldest first (a small result)."""
    rows = (lines.select(snapshot_of(F.col("file_path")).alias("s")).where(F.col("s").isNotNull())
            .distinct().orderBy("s").collect())
    return [r.s for r in rows]


def latest_snapshot(lines: DataFrame) -> dt.date | None:
    """The newest snapshot date in a line table."""
    row = lines.select(F.max(snapshot_of(F.col("file_path"))).alias("s")).first()
    return row.s if row else None


def snapshot_lines(lines: DataFrame, snapshot) -> DataFrame:
    """Lines of one snapshot, wherever its folder lies in the path."""
    return lines.where(snapshot_of(F.col("file_path")) == F.lit(snapshot).cast("date"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed, de-duplicated lines with each file's verdict.

    Copies of a line are exact, so grouping on the whole line collapses
    them into one row that counts them in ``copies`` (a hash aggregate).  Adds ``snapshot_date``,
    ``symbol``, typed ``bar_date``, the per-line flags ``bad_date`` and
    ``bad_number``, and ``reject_reason``, the file's verdict (null for a
    loadable file).

    Copies collapse first, in an aggregate that combines on the map side,
    so a file landed many times never sends all its copies to one task.
    The distinct lines are then hash-partitioned by ``symbol`` once; every
    later window and aggregate, per file or per symbol across snapshots, is
    keyed by symbol first and runs on that partitioning.
    """
    per_file = Window.partitionBy("symbol", "file_path")
    bad_num = (is_bad_decimal(F.col("open")) | is_bad_decimal(F.col("high"))
               | is_bad_decimal(F.col("low")) | is_bad_decimal(F.col("close"))
               | is_bad_integer(F.col("volume")))
    fields = ["date", "open", "high", "low", "close", "volume"]
    deduped = lines.groupBy("file_path", "line_no", *fields).agg(F.count(F.lit(1)).alias("copies"))
    parsed = (deduped.withColumn("symbol", file_stem(F.col("file_path"), ".csv"))
              .repartition("symbol")
              .withColumn("bar_date", leading_date(F.col("date")))
              .withColumns({
                  "snapshot_date": snapshot_of(F.col("file_path")),
                  "bad_date": F.col("bar_date").isNull(),
                  "bad_number": bad_num,
              }))
    return parsed.withColumn(
        "reject_reason",
        F.when(F.max("bad_date").over(per_file), F.lit(BAD_DATE))
         .when(F.max("bad_number").over(per_file), F.lit(BAD_NUMBER)))


def rejects(parsed: DataFrame) -> DataFrame:
    """One row per rejected file: path, symbol, reason and bad line count."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .groupBy("symbol", "file_path").agg(
                F.first("reject_reason").alias("reason"),
                F.count_if(F.col("bad_date") | F.col("bad_number")).alias("bad_lines"),
                F.first("snapshot_date").alias("snapshot_date"))
            .withColumnRenamed("file_path", "path"))


def raw_bars(parsed: DataFrame) -> DataFrame:
    """Bars of loadable files, prices still null where missing.

    A date repeated within a file keeps the line with the larger number:
    per-column ``max_by`` on the line number (line numbers are unique in a
    file after de-duplication), a hash aggregate on the symbol partitioning.
    """
    typed = (parsed.where(F.col("reject_reason").isNull())
             .select("file_path", "symbol", "snapshot_date", "bar_date", "line_no",
                     *[to_double(F.col(c)).alias(c) for c in PRICE_FIELDS],
                     to_long(F.col("volume")).alias("volume")))
    return (typed.groupBy("symbol", "file_path", "bar_date")
            .agg(F.min("snapshot_date").alias("snapshot_date"),
                 *[F.max_by(c, "line_no").alias(c) for c in [*PRICE_FIELDS, "volume"]])
            .select("file_path", "symbol", "snapshot_date", F.col("bar_date").alias("date"),
                    *PRICE_FIELDS, "volume"))


def load_bars(parsed: DataFrame, compat: bool = False, keep_path: bool = False) -> DataFrame:
    """Labelled, zero-filled price bars in the price table's columns."""
    labelled = label_trends(raw_bars(parsed), series=("symbol", "file_path"), compat=compat)
    cols = BAR_COLUMNS + (["file_path"] if keep_path else [])
    return fill_missing(labelled).select(*cols)


def load_snapshot(lines: DataFrame, snapshot, compat: bool = False) -> tuple[DataFrame, DataFrame]:
    """Price bars and rejected files of one snapshot."""
    parsed = parse_lines(snapshot_lines(lines, snapshot))
    return load_bars(parsed, compat), rejects(parsed)


def load_stats(parsed: DataFrame, bars: DataFrame) -> DataFrame:
    """Files, rejects, loaded symbols, bars and repeated lines per snapshot.

    Both inputs are aggregated per file first (they share the file
    partitioning), so only one small row per file reaches the final
    per-snapshot aggregate.
    """
    files = parsed.groupBy("symbol", "file_path").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.max(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.sum(F.col("copies") - 1).alias("duplicate_lines"))
    file_bars = bars.groupBy("symbol", "file_path").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return (files.join(file_bars, ["symbol", "file_path"], "left")
            .where(F.col("snapshot_date").isNotNull())
            .groupBy("snapshot_date").agg(
                F.count(F.lit(1)).alias("files"),
                F.count_if(F.col("rejected")).alias("rejected_files"),
                F.count_if(F.col("bars") > 0).alias("loaded_symbols"),
                F.coalesce(F.sum("bars"), F.lit(0)).alias("bars"),
                F.sum("duplicate_lines").alias("duplicate_lines"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date")))

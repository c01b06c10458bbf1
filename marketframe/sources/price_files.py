"""Daily price files on storage: reading a folder of them, writing them out.

The fetcher's format is one ``<ticker>.csv`` per symbol with the header
``date,open,high,low,close,volume`` and dates written as
``yyyy-MM-dd 00:00:00+05:30``.  Reading a folder of such files yields the
same line table the loader takes (``file_path, line_no`` and six text
fields), so files on storage and the landing table load the same way.

Writing uses Spark's partitioned writer: each symbol's bars are shuffled to
one task and written under ``symbol=<ticker>/`` as a single header CSV
sorted by date.  The reader accepts both that layout and ``<ticker>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.session import many_folders
from marketframe.sources.convert import relative_path

# Columns of a daily price file, as text.
PRICE_FILE = T.StructType([T.StructField(c, T.StringType())
                           for c in ("date", "open", "high", "low", "close", "volume")])
# Wall-clock suffix the fetcher writes after each bar date (exchange time, UTC+05:30).
DATE_SUFFIX = " 00:00:00+05:30"
# Prices are written without an exponent, which the loader does not take for a number.
PLAIN_DECIMAL = "0.0" + "#" * 60


def read_price_csvs(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """The line table of every ``.csv`` file below ``root``.

    ``file_path`` is the file's path relative to ``root`` (prefixed with
    ``prefix``), with a ``symbol=<ticker>/part-*.csv`` file named
    ``<ticker>.csv`` instead.  ``line_no`` follows the order of lines in
    the file, the header being line 1.
    """
    with many_folders(spark):
        files = (spark.read.schema(PRICE_FILE).option("header", True).option("recursiveFileLookup", True)
                 .option("pathGlobFilter", "*.csv").csv(root))
    raw = (files.select("*", F.col("_metadata.file_path").alias("_fp"), F.col("_metadata.file_block_start").alias("_blk"),
                        F.monotonically_increasing_id().alias("_seq")))
    rel = relative_path(F.col("_fp"), root)
    part = F.regexp_extract(rel, r"^(.*)symbol=([^/]*)/[^/]*$", 2)
    folder = F.regexp_extract(rel, r"^(.*)symbol=([^/]*)/[^/]*$", 1)
    named = F.when(part != "", F.concat(folder, F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))),
                                        F.lit(".csv"))).otherwise(rel)
    order = Window.partitionBy("file_path").orderBy("_blk", "_seq")
    return (raw.withColumn("file_path", F.concat(F.lit(prefix), named))
            .withColumn("line_no", (F.row_number().over(order) + 1).cast("int"))
            .select("file_path", "line_no", "date", "open", "high", "low", "close", "volume"))


def write_price_csvs(bars: DataFrame, dst: str) -> None:
    """Write each symbol's bars as one header CSV in the fetcher's format."""
    out = bars.select(
        "symbol",
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(DATE_SUFFIX)).alias("date"),
        *[F.expr(f"format_number({c}, '{PLAIN_DECIMAL}')").alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("string").alias("volume"))
    (out.repartition("symbol").sortWithinPartitions("symbol", "date")
     .write.mode("overwrite").partitionBy("symbol").option("header", True).csv(dst))


def snapshot_folder(root: str, snapshot) -> str:
    """Where a snapshot's price files live below a landing root."""
    return f"{root.rstrip('/')}/data_{snapshot}/stock_data"


def read_listing_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A listing or symbol list file read by column position.

    Column 0 is the ticker and column 1 (if any) the name; later columns
    are ignored.  ``line_no`` numbers the records of each file in file
    order, so the last line of a repeated name can win.
    """
    raw = (spark.read.option("header", header).option("inferSchema", False).csv(path)
           .select("*", F.col("_metadata.file_path").alias("_fp"),
                   F.col("_metadata.file_block_start").alias("_blk"),
                   F.monotonically_increasing_id().alias("_seq")))
    cols = [c for c in raw.columns if not c.startswith("_") or c in ("_c0", "_c1")]
    symbol = F.col(f"`{cols[0]}`")
    name = F.col(f"`{cols[1]}`") if len(cols) > 1 else F.lit(None).cast("string")
    order = Window.partitionBy("_fp").orderBy("_blk", "_seq")
    return raw.select(symbol.alias("symbol"), name.alias("name"),
                      F.row_number().over(order).cast("bigint").alias("line_no"))

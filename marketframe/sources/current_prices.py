"""The current price history as a bucketed, versioned Parquet table.

The table holds the unfilled bars of the current history (labels are
derived on read, so missing closes stay known).  It is split into buckets
by a hash of the ticker, each stored as versions
``bucket=<b>/version=<v>``.  An upsert reads the newest version of only the
buckets its tickers fall in, merges (the newest snapshot wins per symbol
and date), and writes new versions of those buckets; untouched buckets are
neither read nor rewritten.  Readers take the newest version of every
bucket.  The merge is associative and idempotent, so replaying an upsert,
or upserting files in any order or grouping, gives the same table.

A ledger holds each merged file's number of lines and a digest of them.  A
batch run rebuilds only the symbols whose files are new, gone or differ from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.paths import file_stem
from marketframe.operators import history as H
from marketframe.operators import prices as P
from marketframe.session import cut, persisted
from marketframe.sources.versions import read_if_present

CURRENT_RAW = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source_snapshot", T.DateType()),
])
STORED = T.StructType(list(CURRENT_RAW.fields) + [T.StructField("bucket", T.IntegerType()),
                                                  T.StructField("version", T.StringType())])
LEDGER = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("lines", T.LongType()),
                       T.StructField("digest", T.LongType()), T.StructField("version", T.StringType())])
DEFAULT_BUCKETS = 16


def bucket_of(symbol, buckets: int):
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def version_name(number: int) -> str:
    return f"{number:012d}"


def current_raw(spark: SparkSession, path: str, before: str | None = None,
                buckets_wanted: list[int] | None = None) -> DataFrame | None:
    """The newest version of each bucket (older than ``before``; only ``buckets_wanted``).

    Bucket and version are partition columns, so both filters prune
    folders instead of reading rows.
    """
    table = read_if_present(spark, path, STORED)
    if table is None:
        return None
    if buckets_wanted is not None:
        table = table.where(F.col("bucket").isin(buckets_wanted))
    if before is not None:
        table = table.where(F.col("version") < F.lit(before))
    # One row per bucket: bounded by the bucket count.
    newest = table.select("bucket", "version").distinct().groupBy("bucket").agg(F.max("version").alias("version"))
    return table.join(F.broadcast(newest), ["bucket", "version"], "left_semi").where("symbol IS NOT NULL").select(*CURRENT_RAW.fieldNames())


def upsert_lines(spark: SparkSession, lines: DataFrame, path: str, rejects_path: str, version: str,
                 buckets: int = DEFAULT_BUCKETS, rebuilt: DataFrame | None = None) -> None:
    """Upsert price file lines into the touched buckets as version ``version``.

    Rejected files change nothing and are written to ``rejects_path``.  The
    bars of symbols in ``rebuilt`` are replaced whole instead, so ``lines``
    must then hold all their files.
    """
    with persisted(P.parse_lines(lines).drop("date", "copies")) as parsed:
        P.rejects(parsed).write.mode("overwrite").parquet(f"{rejects_path}/version={version}")
        bars = H.merge_snapshots(P.raw_bars(parsed)).withColumn("bucket", bucket_of(F.col("symbol"), buckets))
        with persisted(bars) as new:
            symbols = new.select("symbol") if rebuilt is None else rebuilt.select("symbol").unionByName(new.select("symbol"))
            touched = sorted(r.bucket for r in symbols.select(bucket_of(F.col("symbol"), buckets).alias("bucket")).distinct().collect())
            previous, new = current_raw(spark, path, before=version, buckets_wanted=touched), new.drop("bucket")
            if previous is None:
                merged = new
            elif rebuilt is None:
                merged = H.upsert_raw(previous.unionByName(new))
            else:
                merged = previous.join(rebuilt, "symbol", "left_anti").unionByName(new)
            # A row without a symbol gives a bucket its new version even if no bar is left in it.
            marks = spark.createDataFrame([(b,) for b in touched], "bucket int")
            (merged.withColumn("bucket", bucket_of(F.col("symbol"), buckets)).unionByName(marks, allowMissingColumns=True)
             .withColumn("version", F.lit(version))
             .repartitionByRange("bucket", "symbol").sortWithinPartitions("bucket", "symbol", "date")
             .write.partitionBy("bucket", "version").option("partitionOverwriteMode", "dynamic")
             .mode("overwrite").parquet(path))


def changed_files(lines: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """``file_path, lines, digest`` of files that are new, differ from the ledger, or are gone (null counts)."""
    digest = F.sum(F.shiftright(F.xxhash64(*lines.columns), 24))  # does not depend on the order of lines
    files = lines.groupBy("file_path").agg(F.count("*").alias("lines"), digest.alias("digest"))
    if ledger is None:
        return files
    known = ledger.groupBy("file_path").agg(F.max_by(F.struct("lines", "digest"), "version").alias("known"))
    same = F.col("lines").eqNullSafe(F.col("known.lines")) & F.col("digest").eqNullSafe(F.col("known.digest"))
    return files.join(known, "file_path", "full").where(~same).select("file_path", "lines", "digest")


def merge_new_files(spark: SparkSession, lines: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> int:
    """Bring the table up to the price files in ``lines``; return how many were new, changed or gone.

    The symbols of those files are rebuilt from all their files, so a file
    corrected in place is merged like any other.  A stop between the table and
    the ledger only means that the next run does the same work again.
    """
    table, ledger_path = f"{root}/table", f"{root}/ledger"
    changed = cut(changed_files(lines, read_if_present(spark, ledger_path, LEDGER)))
    count = changed.count()
    if count == 0:
        return 0
    stored = read_if_present(spark, table, STORED)
    if stored is None:
        version, rebuilt = version_name(0), None
    else:
        version = version_name(int(stored.agg(F.max("version")).first()[0]) + 1)
        symbol = file_stem(F.col("file_path"), ".csv").alias("symbol")
        rebuilt = cut(changed.select(symbol).distinct())
        lines = lines.select("*", symbol).join(rebuilt, "symbol", "left_semi").drop("symbol")
    upsert_lines(spark, lines, table, f"{root}/rejects", version, buckets, rebuilt)
    changed.withColumn("version", F.lit(version)).write.mode("append").parquet(ledger_path)
    return count


def current_bars(spark: SparkSession, path: str) -> DataFrame:
    """The current bars with missing values still null; none if nothing was merged yet."""
    raw = current_raw(spark, path)
    return spark.createDataFrame([], CURRENT_RAW) if raw is None else raw


def current_history(spark: SparkSession, path: str) -> DataFrame:
    """The labelled current history from the newest version of every bucket."""
    return H.publish_history(current_bars(spark, path))

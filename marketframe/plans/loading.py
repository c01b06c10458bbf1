"""Price file export and the restartable load of every snapshot."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.paths import snapshot_of
from marketframe.operators import prices as P
from marketframe.plans.prices import PRICE_LOAD_CTES, price_lines, resolve_snapshot, snapshot_prices, table_path
from marketframe.sources import price_files as PF
from marketframe.sources import price_table as PT

LEDGER = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("batch", T.StringType()),
])


def export_price_csvs(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Write each symbol's bars of a snapshot as a header CSV, then read them back.

    Returns one row per written symbol from the files themselves: bars,
    first and last date.
    """
    snapshot = resolve_snapshot(spark, data_dir, snapshot)
    root = table_path(spark, data_dir, "exported")
    PF.write_price_csvs(snapshot_prices(spark, data_dir, snapshot), PF.snapshot_folder(root, snapshot))
    back = PF.read_price_csvs(spark, PF.snapshot_folder(root, snapshot), prefix=f"data_{snapshot}/stock_data/")
    parsed = P.parse_lines(back)
    return (P.load_bars(parsed).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def _ledger_files(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER).parquet(ledger_path).select("file_path")
    except AnalysisException:
        return None


def resume_load(spark: SparkSession, lines: DataFrame, root: str) -> int:
    """Load every not yet committed price file, one snapshot batch at a time.

    Each batch is the snapshot's files missing from the ledger; its id is
    derived from that set (a count and an order-free hash sum, computed by
    Spark), so a restart after a stop recomputes the same batch.  Its bars
    and rejects are written into partitions named by the batch (replacing
    any partial output of the stopped attempt), and only then is the batch
    committed by writing its ledger partition.  Readers see committed
    batches only, so a stop at any point neither loses nor doubles bars,
    and rejected files are recorded once.  Returns the number of batches
    committed in this call.
    """
    ledger_path, prices_path, rejects_path = f"{root}/ledger", f"{root}/prices", f"{root}/rejects"
    files = lines.select("file_path", snapshot_of(F.col("file_path")).alias("snapshot_date")).distinct()
    done = _ledger_files(spark, ledger_path)
    pending = files if done is None else files.join(done, "file_path", "left_anti")
    pending = pending.where(F.col("snapshot_date").isNotNull())
    batches = (pending.groupBy("snapshot_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("file_path").cast("decimal(38,0)")).alias("h"))
               .orderBy("snapshot_date").collect())
    committed = 0
    for b in batches:
        snapshot = b.snapshot_date
        batch = f"{snapshot}-{b.n}-{int(b.h) % (1 << 64):016x}"
        batch_files = pending.where(F.col("snapshot_date") == F.lit(snapshot)).select("file_path")
        parsed = P.parse_lines(P.snapshot_lines(lines, snapshot).join(batch_files, "file_path", "left_semi"))
        (P.load_bars(parsed).withColumn("batch", F.lit(batch))
         .repartition("symbol").sortWithinPartitions("symbol", "date")
         .write.partitionBy("snapshot_date", "batch").option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").parquet(prices_path))
        rejects = P.rejects(parsed).withColumn("batch", F.lit(batch))
        (rejects.write.partitionBy("snapshot_date", "batch").option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").parquet(rejects_path))
        statuses = (parsed.groupBy("file_path").agg(F.first("reject_reason").alias("reason"))
                    .select("file_path", F.when(F.col("reason").isNull(), F.lit("loaded"))
                            .otherwise(F.lit("rejected")).alias("status"),
                            F.lit(snapshot).cast("date").alias("snapshot_date"), F.lit(batch).alias("batch")))
        (statuses.write.partitionBy("batch").option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").parquet(ledger_path))
        committed += 1
    return committed


def committed_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price table as committed by :func:`resume_load`."""
    batches = spark.read.schema(LEDGER).parquet(f"{root}/ledger").select("batch").distinct()
    table = spark.read.schema(T.StructType(PT.PRICE_TABLE.fields + [T.StructField("batch", T.StringType())])) \
        .parquet(f"{root}/prices")
    return table.join(F.broadcast(batches), "batch", "left_semi").select(*PT.BAR_COLUMNS)


def resume_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots' price files so that a stopped run resumes without loss or doubles."""
    root = table_path(spark, data_dir, "resumable_load")
    resume_load(spark, price_lines(spark, data_dir), root)
    return committed_prices(spark, root)


# Reference SQL (DuckDB): every snapshot's load, and the per-symbol summary of
# the latest snapshot's export.
RESUME_PRICE_LOAD_SQL = "WITH " + PRICE_LOAD_CTES + """
SELECT symbol, snapshot_date, date, open, high, low, close, volume, close_change, day_trend FROM price_labelled"""
EXPORT_PRICE_CSVS_SQL = "WITH " + PRICE_LOAD_CTES + """
SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date FROM snapshot_bars GROUP BY symbol"""

"""Structured Streaming jobs over the trade print feed.

The feed arrives in receive order.  Exchange times are wall-clock values
(``TIMESTAMP_NTZ``); event-time operators need instants, so wall-clock time
is read as if it were UTC for watermarking and mapped back for output,
which no session time zone can shift.

* :func:`dedupe_stream` passes each trade id on once, the first time it
  arrives.  Copies may come at any delay, so its state holds every id seen
  (use the RocksDB state store for large feeds).
* :func:`minute_bar_stream` counts prints received at most ``max_delay``
  after they happened (a per-row filter, independent of batching), drops
  copies within the watermark, and emits each minute's bar once, when the
  watermark passes its end; a heartbeat row closes the session's last
  minutes.  With the feed in receive order the watermark
  never overtakes a counted print, so the bars equal the batch bars of the
  counted prints.
* :func:`daily_turnover_stream` keeps per-symbol daily totals up to date,
  late prints included; its state is one row per symbol and day plus the
  ids seen, and a batch writes only the symbols and days it touches.

Sinks are exactly-once: the file sink keeps its own commit log, and the
``foreachBatch`` writers below write one folder per batch id, so a retried
batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions.times import event_order, instant_to_wall, wall_to_instant
from marketframe.operators.prints import trade_value
from marketframe.session import state_per_core

DAILY_TOTALS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("volume", T.LongType()),
    T.StructField("turnover", T.DoubleType()),
    T.StructField("trades", T.LongType()),
])


def dedupe_stream(prints: DataFrame) -> DataFrame:
    """Each trade id once, the first time it arrives."""
    return prints.dropDuplicates(["trade_id"])


def minute_bar_stream(prints: DataFrame, max_delay_minutes: int = 10) -> DataFrame:
    """One-minute OHLCV bars of prints received within ``max_delay_minutes``.

    Rows without a trade id are heartbeats: they only move event time on
    (a feed sends one at session close so the last minutes are emitted)
    and never count in a bar.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("exchange_time"), F.col("recv_time"))
    heartbeat = F.col("trade_id").isNull()
    counted = (prints.where(heartbeat | (delay <= max_delay_minutes * 60 * 1_000_000))
               .withColumn("event_time", wall_to_instant(F.col("exchange_time")))
               .withWatermark("event_time", f"{max_delay_minutes} minutes")
               .dropDuplicatesWithinWatermark(["trade_id"])
               .where(~heartbeat))
    order = event_order(F.col("exchange_time"), F.col("trade_id"))
    bars = counted.groupBy(F.window("event_time", "1 minute"), "symbol").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trades"))
    return bars.select("symbol", instant_to_wall(F.col("window.start")).alias("minute"),
                       "open", "high", "low", "close", "volume", "trades")


def daily_turnover_stream(prints: DataFrame) -> DataFrame:
    """Running volume, turnover and trade count per symbol and day."""
    return (dedupe_stream(prints)
            .groupBy("symbol", F.to_date("exchange_time").alias("date"))
            .agg(F.sum("qty").alias("volume"),
                 F.sum(trade_value(F.col("price"), F.col("qty"))).cast("double").alias("turnover"),
                 F.count(F.lit(1)).alias("trades")))


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with an exactly-once commit log."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    with state_per_core(stream.sparkSession):
        return writer.start()


def start_totals_sink(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep the totals of an aggregation up to date, writing only those that a batch changes.

    The aggregation runs in update mode; each batch writes its changed rows to
    ``<path>/batch=<id>``, so a retried batch replaces its own folder, and the
    newest row of a key is its total (:func:`read_totals`).
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    with state_per_core(stream.sparkSession):
        return (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(write).start())


def read_totals(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] = ("symbol", "date")) -> DataFrame:
    """The current totals written by :func:`start_totals_sink`."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).parquet(path)
    totals = [name for name in schema.names if name not in keys]
    return rows.groupBy(*keys).agg(*[F.max_by(name, "batch").alias(name) for name in totals]).select(*schema.names)

"""Streams that stop after every slice of their feed and start again on the same checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F
from marketframe.plans import prints
from marketframe.sources.tables import TRADE_PRINTS, read_table
from marketframe.streaming import prints as SPR


def run_in_pieces(spark, table, slices, feed: str, start) -> None:
    """Land one slice at a time; a new query takes up each where the last one stopped."""
    for i, rows in enumerate(slices):
        table.where(rows).write.parquet(f"{feed}/slice={i}")
        query = start(spark.readStream.schema(table.schema).option("recursiveFileLookup", True).parquet(feed))
        query.processAllAvailable()
        query.stop()


def by_day(prints):
    day = F.to_date("recv_time")
    return [day == r[0] for r in prints.select(day).distinct().orderBy(day).collect()]


def test_daily_totals_change_in_place(spark, sf_small, scratch_dir):
    feed = read_table(spark, sf_small, "trade_prints")
    slices = by_day(feed)[:4]
    slices.append(~(slices[0] | slices[1] | slices[2] | slices[3]))
    run_in_pieces(spark, feed, slices, f"{scratch_dir}/feed",
                  lambda s: SPR.start_totals_sink(SPR.daily_turnover_stream(s), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    totals = SPR.read_totals(spark, f"{scratch_dir}/out", SPR.DAILY_TOTALS)
    want = {(r.symbol, r.date): (r.volume, round(r.turnover, 4)) for r in prints.intraday_vwap(spark, sf_small).collect()}
    assert {(r.symbol, r.date): (r.volume, round(r.turnover, 4)) for r in totals.collect()} == want
    written = spark.read.parquet(f"{scratch_dir}/out").count()
    assert len(want) <= written < 2 * len(want)  # a later day rewrites only what its late prints touch


def test_each_print_passes_once(spark, sf_small, scratch_dir):
    feed = read_table(spark, sf_small, "trade_prints")
    slices = by_day(feed)[:3]
    run_in_pieces(spark, feed, slices, f"{scratch_dir}/feed",
                  lambda s: SPR.start_file_sink(SPR.dedupe_stream(s), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    passed = spark.read.schema(TRADE_PRINTS).parquet(f"{scratch_dir}/out")
    assert passed.exceptAll(feed.where(slices[0] | slices[1] | slices[2]).distinct()).count() == 0
    assert passed.count() == feed.where(slices[0] | slices[1] | slices[2]).select("trade_id").distinct().count()


def test_state_is_kept_in_few_partitions(spark, sf_small, scratch_dir):
    """Each batch visits every partition of the state, so their number follows the cores, not the session's shuffles."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        stream = spark.readStream.schema(TRADE_PRINTS).parquet(f"{sf_small}/trade_prints.parque[t]")
        query = SPR.start_file_sink(SPR.minute_bar_stream(stream), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        query.processAllAvailable()
        kept = [state["numShufflePartitions"] for state in query.lastProgress["stateOperators"]]
        query.stop()
        assert kept == [2 * spark.sparkContext.defaultParallelism] * 2
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

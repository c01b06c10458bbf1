"""Price file export round trip and the restartable load."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketframe.operators import prices as P
from marketframe.plans import history as HP
from marketframe.plans import loading as L
from marketframe.plans import prices as PP
from marketframe.sources import price_files as PF
from oracle import assert_same_rows, normalised


def _rows(df, cols):
    return normalised(tuple(r) for r in df.select(*cols).collect())


def test_export_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    written = L.export_price_csvs(spark, data_dir)
    original = PP.load_price_snapshot(spark, data_dir)
    want = (original.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
                                           F.max("date").alias("last_date")))
    assert _rows(written, written.columns) == _rows(want, written.columns)
    snapshot = PP.resolve_snapshot(spark, data_dir)
    root = PP.table_path(spark, data_dir, "exported")
    back = PF.read_price_csvs(spark, PF.snapshot_folder(root, snapshot), prefix=f"data_{snapshot}/stock_data/")
    cols = ["symbol", "date", "open", "high", "low", "close", "volume"]
    assert _rows(P.load_bars(P.parse_lines(back)), cols) == _rows(original, cols)


def test_reader_takes_plain_ticker_files(spark, scratch_dir):
    folder = f"{scratch_dir}/data_2024-03-08/stock_data"
    import os
    os.makedirs(folder)
    # Made-up bars; the file name holds a space and a plus sign.
    with open(f"{folder}/A B+1.csv", "w") as f:
        f.write("date,open,high,low,close,volume\r\n2024-03-05 00:00:00+05:30,1,2,1,2,10\r\n"
                "2024-03-04 00:00:00+05:30,1,2,1,1,5\r\n")
    lines = PF.read_price_csvs(spark, scratch_dir)
    got = [(r.file_path, r.line_no, r.close) for r in lines.orderBy("line_no").collect()]
    assert got == [("data_2024-03-08/stock_data/A B+1.csv", 2, "2"), ("data_2024-03-08/stock_data/A B+1.csv", 3, "1")]
    bars = P.load_bars(P.parse_lines(lines)).orderBy("date").collect()
    assert [(b.symbol, str(b.date), b.day_trend) for b in bars] == [
        ("A B+1", "2024-03-04", None), ("A B+1", "2024-03-05", "up")]


def test_resume_after_stops_equals_full_load(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    lines = PP.price_lines(spark, data_dir)
    root = f"{scratch_dir}/load"
    assert L.resume_load(spark, P.snapshot_lines(lines, min(P.snapshots(lines))), root) == 1
    # A stopped attempt at the next batch: bars written, never committed.
    pending_snapshot = sorted(P.snapshots(lines))[1]
    partial = P.load_bars(P.parse_lines(P.snapshot_lines(lines, pending_snapshot))).withColumn("batch", F.lit("x"))
    partial.write.partitionBy("snapshot_date", "batch").mode("append").parquet(f"{root}/prices")
    committed = L.resume_load(spark, lines, root)
    assert committed == len(P.snapshots(lines)) - 1
    assert L.resume_load(spark, lines, root) == 0
    full = P.load_bars(P.parse_lines(lines))
    cols = ["symbol", "snapshot_date", "date", "open", "high", "low", "close", "volume", "close_change", "day_trend"]
    assert _rows(L.committed_prices(spark, root), cols) == _rows(full, cols)
    ledger = spark.read.parquet(f"{root}/ledger")
    assert ledger.count() == ledger.select("file_path").distinct().count()


def test_jobs_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(L.resume_price_load(spark, data_dir), data_dir, L.RESUME_PRICE_LOAD_SQL)
    assert_same_rows(L.export_price_csvs(spark, data_dir), data_dir, L.EXPORT_PRICE_CSVS_SQL)


def test_reruns_follow_corrected_files(spark, scratch_dir):
    # Made-up price lines: first with a bad number, then corrected under the same path.
    columns = "file_path string, line_no int, date string, open string, high string, low string, close string, volume string"

    def land(close):
        rows = [("/land/data_2024-03-22/stock_data/AB.csv", n + 2, f"2024-03-{n + 11} 00:00:00+05:30", "1", "1", "1", c, "5")
                for n, c in enumerate(close)]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("overwrite").parquet(f"{scratch_dir}/daily_bar_lines.parquet")

    land(["9", "8", "7", "8", "1,2"])
    assert [r.symbol for r in PP.price_load_rejects(spark, scratch_dir).collect()] == ["AB"]
    assert PP.load_price_snapshot(spark, scratch_dir).count() == 0
    land(["9", "8", "7", "8", "9", "10"])
    assert PP.price_load_rejects(spark, scratch_dir).count() == 0
    assert PP.load_price_snapshot(spark, scratch_dir).count() == 6
    assert [r.signal for r in HP.append_signals(spark, scratch_dir).collect()] == ["buy"]
    land(["9", "8", "7", "6", "5", "4"])
    assert HP.append_signals(spark, scratch_dir).count() == 0


def test_large_and_tiny_prices_survive_the_round_trip(spark, scratch_dir):
    # Made up for the test: doubles that print with an exponent.
    prices = [12345678.5, 0.0005, 1.0e-9, 98765432101.25]
    bars = spark.createDataFrame([("A", *prices, 7)], "symbol string, open double, high double, low double, close double, volume long")
    folder = f"{scratch_dir}/data_2024-03-08/stock_data"
    PF.write_price_csvs(bars.withColumn("date", F.lit("2024-03-07").cast("date")), folder)
    back = P.load_bars(P.parse_lines(PF.read_price_csvs(spark, folder, prefix="data_2024-03-08/stock_data/"))).first()
    assert [back.open, back.high, back.low, back.close, back.volume] == [*prices, 7]

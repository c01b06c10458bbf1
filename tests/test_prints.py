"""Trade print jobs, checked against reference SQL or the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketframe.operators import prints as operators
from marketframe.operators.prints import interval_bars
from marketframe.plans import prints as TP
from oracle import assert_same_rows, duckdb_rows

CASES = [
    (TP.resample_minute_bars, TP.RESAMPLE_MINUTE_BARS_SQL),
    (TP.resample_daily_bars, TP.RESAMPLE_DAILY_BARS_SQL),
    (TP.resample_interval_bars, TP.RESAMPLE_INTERVAL_BARS_SQL),
    (TP.intraday_vwap, TP.INTRADAY_VWAP_SQL),
    (TP.duplicate_print_report, TP.DUPLICATE_PRINT_REPORT_SQL),
    (TP.late_print_report, TP.LATE_PRINT_REPORT_SQL),
    (TP.top_turnover_symbols, TP.TOP_TURNOVER_SYMBOLS_SQL),
    (TP.session_volume_profile, TP.SESSION_VOLUME_PROFILE_SQL),
    (TP.approx_heavy_hitters, TP.APPROX_HEAVY_HITTERS_SQL),
    (TP.intraday_vs_daily_check, TP.INTRADAY_VS_DAILY_CHECK_SQL),
    (TP.screen_from_prints, TP.SCREEN_FROM_PRINTS_SQL),
    (TP.rolling_intraday_vwap, TP.ROLLING_INTRADAY_VWAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_active_symbols_within_error(spark, sf_medium):
    got = {r.minute: r.active_symbols for r in TP.approx_active_symbols(spark, sf_medium).collect()}
    _, exact = duckdb_rows(sf_medium, "SELECT date_trunc('minute', exchange_time), count(DISTINCT symbol) "
                                      "FROM trade_prints GROUP BY 1")
    exact = dict(exact)
    assert set(got) == set(exact)
    errors = [abs(got[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_trade_size_quantiles_rank_error(spark, sf_medium):
    got = TP.approx_trade_size_quantiles(spark, sf_medium)
    sizes = (TP.unique_prints(spark, sf_medium)
             .groupBy("symbol", F.to_date("exchange_time").alias("date"))
             .agg(F.sort_array(F.collect_list("qty")).alias("sizes")))
    for r in got.join(sizes, ["symbol", "date"]).collect():
        n = len(r.sizes)
        assert r.prints == n
        slack = max(1, 0.01 * n)
        for value, q in ((r.median_qty, 0.5), (r.p99_qty, 0.99)):
            ranks = [i + 1 for i, v in enumerate(r.sizes) if v == value]
            assert ranks, "quantile must be an actual trade size"
            assert min(abs(k - q * n) for k in ranks) <= slack + 1


def test_wall_clock_results_ignore_session_time_zone(spark, sf_small):
    def snapshot():
        bars = sorted(tuple(r) for r in TP.resample_minute_bars(spark, sf_small).collect())
        profile = sorted(tuple(r) for r in TP.session_volume_profile(spark, sf_small).collect())
        return bars, profile

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_intervals_start_anew_at_midnight(spark):
    # Made up for the test: 7 minutes do not divide a day.
    rows = [(1, "A", "2024-03-10 23:59:59.9", 1.0, 1), (2, "A", "2024-03-11 00:06:59", 2.0, 1), (3, "A", "2024-03-11 00:07:00", 3.0, 1)]
    prints = (spark.createDataFrame(rows, "trade_id long, symbol string, t string, price double, qty long")
              .withColumn("exchange_time", F.to_timestamp_ntz("t")))
    bars = interval_bars(prints, [7]).orderBy("bar_start").collect()
    assert [(str(r.bar_start), r.open, r.trades) for r in bars] == [
        ("2024-03-10 23:55:00", 1.0, 1), ("2024-03-11 00:00:00", 2.0, 1), ("2024-03-11 00:07:00", 3.0, 1)]
    for wrong in ([], [0], [1441], [2.5]):
        with pytest.raises(ValueError):
            interval_bars(prints, wrong)


def test_no_task_holds_more_prints_when_the_feed_grows(spark, sf_medium, monkeypatch):
    monkeypatch.setattr(operators, "PRINTS_PER_TASK", 1000)
    held = [r["count"] for r in TP.unique_prints(spark, sf_medium).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) > 20_000 and max(held) < 1300

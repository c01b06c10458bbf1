"""Price load and reversal screen, checked against reference SQL."""

from __future__ import annotations

import pytest

from marketframe.plans import prices, screen
from oracle import assert_same_rows

CASES = [
    (prices.load_price_snapshot, prices.LOAD_PRICE_SNAPSHOT_SQL),
    (prices.load_price_snapshot_compat, prices.LOAD_PRICE_SNAPSHOT_COMPAT_SQL),
    (prices.price_load_rejects, prices.PRICE_LOAD_REJECTS_SQL),
    (prices.read_price_snapshot, prices.READ_PRICE_SNAPSHOT_SQL),
    (prices.load_stats, prices.LOAD_STATS_SQL),
    (screen.screen_reversals, screen.SCREEN_REVERSALS_SQL),
    (screen.buy_signals, screen.BUY_SIGNALS_SQL),
    (screen.short_signals, screen.SHORT_SIGNALS_SQL),
    (screen.trend_runs, screen.TREND_RUNS_SQL),
    (screen.latest_bars, screen.LATEST_BARS_SQL),
    (screen.screen_preview, screen.SCREEN_PREVIEW_SQL),
    (screen.screen_multi_lag, screen.SCREEN_MULTI_LAG_SQL),
    (screen.candle_reversals, screen.CANDLE_REVERSALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_lag_below_one_is_rejected(spark, sf_small):
    with pytest.raises(ValueError):
        screen.screen_reversals(spark, sf_small, lag_days=0)


def _bars(spark, rows):
    import datetime as dt
    from marketframe.operators.trend import label_trends
    start = dt.date(2024, 3, 4)
    data = [(sym, start + dt.timedelta(days=i), float(o), float(c)) for sym, candles in rows.items() for i, (o, c) in enumerate(candles)]
    df = spark.createDataFrame(data, "symbol string, date date, open double, close double")
    return label_trends(df)


def test_candle_patterns_on_made_up_candles(spark):
    from marketframe.operators import screen as S
    rows = {
        "SOLD": [(13, 12), (12, 11), (11, 10), (9.5, 10.5), (10, 11.5), (11, 12.5)],
        "CROW": [(7, 8), (8, 9), (9, 10), (10.5, 9.5), (10, 9), (9.2, 8.1)],
        "GAPUP": [(13, 12), (12, 11), (11, 10), (9.5, 10.5), (11, 11.5), (11.2, 12.5)],
        "SHORT": [(10, 11), (11, 12)],
    }
    got = sorted(tuple(r) for r in S.candle_reversals(_bars(spark, rows), 2).select("symbol", "pattern").collect())
    assert got == [("CROW", "three_black_crows"), ("SOLD", "three_white_soldiers")]


def test_screen_on_made_up_closes(spark):
    from marketframe.operators import screen as S
    closes = {"BUYCO": [10, 9, 8, 9, 10, 11], "SHORTCO": [10, 11, 12, 11, 10, 9], "FLAT": [5] * 6,
              "A&B-1": [10, 9, 9, 9, 10, 10], "SEED": [10, 11, 10, 11, 12, 13], "007": [10, 9, 10, 11, 12],
              "BROKEN": [10, 9, 8, 9, 8, 11], "ONE": [10]}
    rows = {k: [(v, v) for v in vs] for k, vs in closes.items()}
    got = sorted(tuple(r) for r in S.screen_reversals(_bars(spark, rows), 2).collect())
    assert got == [("A&B-1", "buy"), ("BUYCO", "buy"), ("FLAT", "buy"), ("FLAT", "short"), ("SHORTCO", "short")]
    negated = {k: [(-v, -v) for v in vs] for k, vs in closes.items()}
    swapped = sorted((s, {"buy": "short", "short": "buy"}[g]) for s, g in
                     (tuple(r) for r in S.screen_reversals(_bars(spark, negated), 2).collect()))
    assert swapped == got


def test_price_table_ignores_session_time_zone(spark, data_root):
    data_dir = f"{data_root}/odd"
    before = sorted(tuple(r) for r in prices.read_price_snapshot(spark, data_dir).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = sorted(tuple(r) for r in prices.read_price_snapshot(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert all(isinstance(r[0], str) for r in before)

"""The merged price history and its reports, checked against reference SQL."""

from __future__ import annotations

import pytest

from marketframe.plans import history as H
from oracle import assert_same_rows

CASES = [
    (H.merge_price_snapshots, H.MERGE_PRICE_SNAPSHOTS_SQL),
    (H.market_breadth, H.MARKET_BREADTH_SQL),
    (H.trend_streaks, H.TREND_STREAKS_SQL),
    (H.trend_transition_matrix, H.TREND_TRANSITION_MATRIX_SQL),
    (H.missing_bar_report, H.MISSING_BAR_REPORT_SQL),
    (H.ohlc_sanity_report, H.OHLC_SANITY_REPORT_SQL),
    (H.volume_spikes, H.VOLUME_SPIKES_SQL),
    (H.select_history, H.SELECT_HISTORY_SQL),
    (H.stale_symbols, H.STALE_SYMBOLS_SQL),
    (H.screen_backtest, H.SCREEN_BACKTEST_SQL),
    (H.signal_hit_rate, H.SIGNAL_HIT_RATE_SQL),
    (H.snapshot_corrections, H.SNAPSHOT_CORRECTIONS_SQL),
    (H.append_signals, H.APPEND_SIGNALS_SQL),
    (H.signal_changes, H.SIGNAL_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)

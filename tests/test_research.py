"""The research panel and its studies against plain Python over lists; the peer comparison against SQL."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketframe.operators import research as R
from marketframe.operators import screen as S
from marketframe.operators import valuation as V
from marketframe.plans import market as M
from marketframe.plans import research as P
from marketframe.sources.tables import read_table
from oracle import assert_same_rows

close_to = lambda value: None if value is None else pytest.approx(value, rel=1e-9, abs=1e-12)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def studied(request, spark, data_root):
    """A folder's adjusted bars and panel, kept while the tests of the folder run."""
    data_dir = os.path.join(data_root, request.param)
    adjusted, panel = M.corporate_action_adjusted_prices(spark, data_dir).cache(), P.research_panel(spark, data_dir).cache()
    yield data_dir, adjusted, panel
    adjusted.unpersist()
    panel.unpersist()


def by_symbol(rows) -> dict[str, list]:
    series = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.date):
        series[r.symbol].append(r)
    return series


def test_panel_equals_plain_lists(spark, studied):
    data_dir, adjusted, panel = studied
    industry = {r.symbol: r.industry for r in V.industries(read_table(spark, data_dir, "industry_lines")).collect()}
    signals = {(r.symbol, r.date, r.signal) for r in S.backtest(adjusted).collect()}
    rows = panel.collect()
    got, returns, checked = by_symbol(rows), defaultdict(list), 0
    for r in rows:
        if r.return_1 is not None:
            returns[r.date, r.industry].append(r.return_1)
    for symbol, bars in by_symbol(adjusted.where("close > 0").collect()).items():
        assert [r.date for r in got[symbol]] == [b.date for b in bars]
        closes = [b.close for b in bars]
        since = lambda i, n: closes[i] / closes[i - n] - 1 if i >= n else None
        for i, (r, b) in enumerate(zip(got[symbol], bars)):
            volume = statistics.mean(x.volume for x in bars[i - 20:i]) if i >= 20 else 0
            want = (b.close, since(i, 1), since(i, 5), since(i, 20), statistics.stdev(since(j, 1) for j in range(i - 19, i + 1)) if i >= 20 else None,
                    b.volume / volume if volume else None, closes[i + 5] / closes[i] - 1 if i + 5 < len(bars) else None)
            assert (r.close, r.return_1, r.return_5, r.return_20, r.volatility_20, r.volume_ratio, r.next_return_5) == tuple(map(close_to, want))
            assert r.industry == industry.get(symbol, "unclassified")
            assert (r.buy, r.short) == tuple((symbol, r.date, s) in signals for s in ("buy", "short"))
            same = returns[r.date, r.industry]
            assert r.industry_return == close_to(statistics.mean(same) if same else None)
            checked += 1
    assert checked == len(rows) > 0


@pytest.mark.parametrize("hold", [1, 5])
def test_strategy_equals_positions_followed_one_by_one(studied, hold):
    panel = studied[2]
    earned = {r.date: [] for r in panel.select("date").distinct().collect()}
    for bars in by_symbol(panel.collect()).values():
        for i, r in enumerate(bars):
            if r.buy != r.short:
                for later in bars[i + 1:i + 1 + hold]:
                    earned[later.date].append(later.return_1 if r.buy else -later.return_1)
    got = {r.date: r for r in R.strategy_performance(panel, hold).collect()}
    value = peak = 1.0
    assert got.keys() == earned.keys() and any(earned.values())
    for date in sorted(earned):
        mean = statistics.mean(earned[date]) if earned[date] else 0.0
        value *= 1 + mean
        peak = max(peak, value)
        r = got[date]
        assert (r.positions, r.daily_return, r.value, r.drawdown) == (len(earned[date]), *map(close_to, (mean, value, value / peak - 1)))


def test_swapped_signals_negate_every_return(studied):
    panel = studied[2]
    once = {r.date: r.daily_return for r in R.strategy_performance(panel).collect()}
    swapped = R.strategy_performance(panel.withColumnsRenamed({"buy": "sell", "short": "buy"}).withColumnRenamed("sell", "short"))
    assert all(r.daily_return == close_to(-once[r.date]) for r in swapped.collect())
    with pytest.raises(ValueError):
        R.strategy_performance(panel, 0)


def test_event_study_equals_a_search_through_each_series(spark, studied):
    data_dir, _, panel = studied
    actions, rows = M.corporate_actions(spark, data_dir), panel.collect()
    series, market, excess = by_symbol(rows), defaultdict(list), defaultdict(list)
    for r in rows:
        if r.return_1 is not None:
            market[r.date].append(r.return_1)
    for a in actions.collect():
        bars = series.get(a.symbol, [])
        first = next((i for i, r in enumerate(bars) if a.ex_date and r.date >= a.ex_date), 0)
        if a.action is not None and first > 0:
            for i in range(max(first - 5, 0), min(first + 6, len(bars))):
                if bars[i].return_1 is not None:
                    excess[a.action, i - first].append(bars[i].return_1 - statistics.mean(market[bars[i].date]))
    got = {(r.action, r.day): r for r in R.event_study(panel, actions).collect()}
    assert got.keys() == excess.keys() and got
    total = defaultdict(float)
    for action, day in sorted(excess):
        mean = statistics.mean(excess[action, day])
        total[action] += mean
        r = got[action, day]
        assert (r.events, r.mean_excess, r.cumulative) == (len(excess[action, day]), close_to(mean), close_to(total[action]))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_peers_equal_their_reference(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_same_rows(P.peer_comparison(spark, data_dir), data_dir, P.PEER_COMPARISON_SQL) > 0


def test_a_factor_on_all_amounts_changes_no_ratio(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    funds, industry = P.build_fundamentals(spark, data_dir), V.industries(read_table(spark, data_dir, "industry_lines"))
    years = [c for c in funds.columns if c.startswith("mar_")]
    ratios = ["sales_growth", "net_margin", "return_on_equity", "debt_to_equity"]
    once = {r.symbol: r for r in V.peer_comparison(funds, industry).collect()}
    for r in V.peer_comparison(funds.withColumns({y: F.col(y) * 4 for y in years}), industry).collect():
        assert [r[c] for c in ratios] == [close_to(once[r.symbol][c]) for c in ratios]

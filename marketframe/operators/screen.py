"""The reversal screen.

Bars of each symbol are ranked by date, newest first.  With ``lag_days`` N:

* ``buy``   — ranks 1-3 all ``up`` or ``stable``, ranks 4..N+3 all ``down`` or ``stable``;
* ``short`` — ranks 1-3 all ``down`` or ``stable``, ranks 4..N+3 all ``up`` or ``stable``.

Both bands must be complete, a null label matches neither direction and
``stable`` counts both ways, so a flat symbol is on both lists.

Plan: one window ranks bars per symbol with a ``rank <= N + 3`` limit, which
Spark turns into a partial top-k before the shuffle, so at most N+3 rows per
symbol and map task cross the network.  A single aggregate then counts the
four runs with ``count_if``; it reuses the window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.trend import DOWN, STABLE, UP

RECENT_DAYS = 3
BUY, SHORT = "buy", "short"
RUNS = ("recent_up", "recent_down", "prior_down", "prior_up")


def check_lag(lag_days: int) -> int:
    """``lag_days`` as an int, rejecting values below 1."""
    if int(lag_days) != lag_days or lag_days < 1:
        raise ValueError(f"lag_days must be an integer of at least 1, got {lag_days!r}")
    return int(lag_days)


def recency_rank(bars: DataFrame, max_rank: int | None = None, key: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``rank``: 1 for each symbol's newest bar; keep ranks up to ``max_rank``."""
    w = Window.partitionBy(*key).orderBy(F.desc("date"))
    ranked = bars.withColumn("rank", F.row_number().over(w))
    if max_rank is not None:
        ranked = ranked.where(F.col("rank") <= max_rank)
    return ranked


def latest_bars(bars: DataFrame, k: int = 3, offset: int = 0) -> DataFrame:
    """Each symbol's newest ``k`` bars after skipping ``offset`` newer ones."""
    ranked = recency_rank(bars.select("symbol", "date", "close", "day_trend"), max_rank=offset + k)
    return (ranked.where(F.col("rank") > offset)
            .select("symbol", "date", "rank", "close", "day_trend"))


def _run_counts(bars: DataFrame, lag_days: int, key: Sequence[str] = ("symbol",)) -> DataFrame:
    n = check_lag(lag_days)
    ranked = recency_rank(bars.select(*key, "date", "day_trend"), max_rank=RECENT_DAYS + n, key=key)
    rank, t = F.col("rank"), F.col("day_trend")
    recent = rank <= RECENT_DAYS
    prior = rank > RECENT_DAYS
    rising = t.isin(UP, STABLE)
    falling = t.isin(DOWN, STABLE)
    return ranked.groupBy(*key).agg(
        F.count_if(recent & rising).alias("recent_up"),
        F.count_if(recent & falling).alias("recent_down"),
        F.count_if(prior & falling).alias("prior_down"),
        F.count_if(prior & rising).alias("prior_up"),
    )


def _signal_flags(counts: DataFrame, lag_days: int) -> tuple[Column, Column]:
    n = check_lag(lag_days)
    buy = (F.col("recent_up") == RECENT_DAYS) & (F.col("prior_down") == n)
    short = (F.col("recent_down") == RECENT_DAYS) & (F.col("prior_up") == n)
    return buy, short


def trend_runs(bars: DataFrame, lag_days: int) -> DataFrame:
    """The four complete runs per symbol: ``symbol, run, count_of_days``."""
    n = check_lag(lag_days)
    counts = _run_counts(bars, n)
    full = {"recent_up": RECENT_DAYS, "recent_down": RECENT_DAYS, "prior_down": n, "prior_up": n}
    runs = F.array_compact(F.array(*[
        F.when(F.col(r) == size, F.struct(F.lit(r).alias("run"), F.lit(size).cast("bigint").alias("count_of_days")))
        for r, size in full.items()]))
    return (counts.select("symbol", F.explode(runs).alias("r"))
            .select("symbol", "r.run", "r.count_of_days"))


def screen_reversals(bars: DataFrame, lag_days: int, key: Sequence[str] = ("symbol",)) -> DataFrame:
    """One row per symbol and signal (``buy`` or ``short``)."""
    counts = _run_counts(bars, lag_days, key=key)
    buy, short = _signal_flags(counts, lag_days)
    signals = F.array_compact(F.array(F.when(buy, F.lit(BUY)), F.when(short, F.lit(SHORT))))
    return counts.select(*key, F.explode(signals).alias("signal"))


def signal_list(bars: DataFrame, lag_days: int, signal: str) -> DataFrame:
    """The symbols of one signal list alone."""
    counts = _run_counts(bars, lag_days)
    buy, short = _signal_flags(counts, lag_days)
    return counts.where(buy if signal == BUY else short).select("symbol")


def preview(signals: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` signals ordered by signal then symbol, numbered from 1.

    A top-n: Spark keeps ``n`` rows per task and merges them in one task,
    so the driver never sees more than ``n`` rows.
    """
    top = signals.orderBy("signal", "symbol").limit(n)
    w = Window.orderBy("signal", "symbol")
    return top.select(F.row_number().over(w).alias("position"), "symbol", "signal")


def screen_multi_lag(bars: DataFrame, lags: Sequence[int] = range(1, 7)) -> DataFrame:
    """The screen for several ``lag_days`` in one pass over the bars.

    The bars are ranked once up to the largest band; each lag's four run
    counts come from the same aggregate.
    """
    lags = [check_lag(n) for n in lags]
    top = RECENT_DAYS + max(lags)
    ranked = recency_rank(bars.select("symbol", "date", "day_trend"), max_rank=top)
    rank, t = F.col("rank"), F.col("day_trend")
    recent = rank <= RECENT_DAYS
    rising = t.isin(UP, STABLE)
    falling = t.isin(DOWN, STABLE)
    aggs = [F.count_if(recent & rising).alias("recent_up"), F.count_if(recent & falling).alias("recent_down")]
    for n in lags:
        band = (rank > RECENT_DAYS) & (rank <= RECENT_DAYS + n)
        aggs += [F.count_if(band & falling).alias(f"prior_down_{n}"), F.count_if(band & rising).alias(f"prior_up_{n}")]
    counts = ranked.groupBy("symbol").agg(*aggs)
    hits = []
    for n in lags:
        buy = (F.col("recent_up") == RECENT_DAYS) & (F.col(f"prior_down_{n}") == n)
        short = (F.col("recent_down") == RECENT_DAYS) & (F.col(f"prior_up_{n}") == n)
        hits += [F.when(buy, F.struct(F.lit(n).alias("lag_days"), F.lit(BUY).alias("signal"))),
                 F.when(short, F.struct(F.lit(n).alias("lag_days"), F.lit(SHORT).alias("signal")))]
    return (counts.select("symbol", F.explode(F.array_compact(F.array(*hits))).alias("h"))
            .select("h.lag_days", "symbol", "h.signal"))


def with_signals(history: DataFrame, lag_days: int = 2) -> DataFrame:
    """``history`` with ``buy`` and ``short``: whether the screen finds that signal on the bar.

    For bar d the rule sees the symbol's bars up to d, d ranked 1: the
    recent band is d and the two bars before it, the prior band the N bars
    before those.  Both are sliding row frames of one window ordered by
    date, so the replay is a single sort per symbol, not one screen per
    date.
    """
    n = check_lag(lag_days)
    w = Window.partitionBy("symbol").orderBy("date")
    recent = w.rowsBetween(-(RECENT_DAYS - 1), 0)
    prior = w.rowsBetween(-(RECENT_DAYS - 1 + n), -RECENT_DAYS)
    t = F.col("day_trend")
    rising = F.when(t.isin(UP, STABLE), 1).otherwise(0)
    falling = F.when(t.isin(DOWN, STABLE), 1).otherwise(0)
    counted = history.select(
        "*",
        F.sum(rising).over(recent).alias("recent_up"),
        F.sum(falling).over(recent).alias("recent_down"),
        F.coalesce(F.sum(falling).over(prior), F.lit(0)).alias("prior_down"),
        F.coalesce(F.sum(rising).over(prior), F.lit(0)).alias("prior_up"),
    )
    buy, short = _signal_flags(counted, n)
    return counted.select(*history.columns, buy.alias(BUY), short.alias(SHORT))


def backtest(history: DataFrame, lag_days: int = 2, horizon: int = 5) -> DataFrame:
    """The screen replayed on every bar date of every symbol.

    ``fwd_return_5`` is the close ``horizon`` bars later over the close at the
    signal's bar, minus 1.
    """
    fwd = F.lead("close", horizon).over(Window.partitionBy("symbol").orderBy("date"))
    signals = F.array_compact(F.array(F.when(F.col(BUY), F.lit(BUY)), F.when(F.col(SHORT), F.lit(SHORT))))
    return (with_signals(history.select("symbol", "date", "close", "day_trend"), lag_days)
            .withColumn("fwd_return_5", F.when(F.col("close") != 0, fwd / F.col("close") - 1))
            .select("symbol", "date", F.explode(signals).alias("signal"), "fwd_return_5"))


def hit_rate(backtested: DataFrame) -> DataFrame:
    """Per signal: how often the forward return moved the signalled way."""
    r = F.col("fwd_return_5")
    hit = F.when(F.col("signal") == BUY, r > 0).otherwise(r < 0)
    return (backtested.groupBy("signal").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(r).alias("scored"),
        F.count_if(r.isNotNull() & hit).alias("hits"),
        F.avg(r).alias("mean_return"))
        .select("signal", "signals", "scored", "hits",
                F.when(F.col("scored") > 0, F.col("hits") / F.col("scored")).alias("hit_rate"),
                "mean_return"))


def signal_changes(signals: DataFrame, previous: DataFrame) -> DataFrame:
    """Signals that appeared or disappeared between consecutive snapshots.

    ``signals`` holds ``snapshot_date, symbol, signal`` for every snapshot;
    ``previous`` maps each snapshot date to the one before it (a list of
    snapshots, one row each).  Each snapshot's signals are also counted
    under the next snapshot, and one aggregate per key tells new from
    dropped; no join of signal sets against each other is needed.
    """
    nxt = previous.select(F.col("prev_snapshot").alias("snapshot_date"), F.col("snapshot_date").alias("next"))
    cur = (signals.join(F.broadcast(previous.where(F.col("prev_snapshot").isNotNull()).select("snapshot_date")),
                        "snapshot_date")
           .select("snapshot_date", "symbol", "signal", F.lit(1).alias("now"), F.lit(0).alias("before")))
    before = (signals.join(F.broadcast(nxt), "snapshot_date")
              .select(F.col("next").alias("snapshot_date"), "symbol", "signal",
                      F.lit(0).alias("now"), F.lit(1).alias("before")))
    both = cur.unionByName(before).groupBy("snapshot_date", "symbol", "signal").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    status = F.when((F.col("now") == 1) & (F.col("before") == 0), F.lit("new")).when(
        (F.col("now") == 0) & (F.col("before") == 1), F.lit("dropped"))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("snapshot_date", "symbol", "signal", "status"))


SOLDIERS, CROWS = "three_white_soldiers", "three_black_crows"


def candle_reversals(bars: DataFrame, lag_days: int = 2) -> DataFrame:
    """Three white soldiers and three black crows on candle bodies.

    The close-only screen stands in for these patterns; this is the candle
    form.  Soldiers: the newest three bars are rising candles (close above
    open), each closing above the one before and opening within its body,
    after ``lag_days`` prior bars all ``down`` or ``stable``.  Crows mirror
    it.  Ranked and limited like the screen, then one aggregate per symbol
    pivots the three candles into columns.
    """
    n = check_lag(lag_days)
    ranked = recency_rank(bars.select("symbol", "date", "open", "close", "day_trend"), max_rank=RECENT_DAYS + n)
    rank, t = F.col("rank"), F.col("day_trend")
    prior = rank > RECENT_DAYS
    aggs = [F.max(F.when(rank == 1, F.col("date"))).alias("date"),
            F.count_if(prior & t.isin(DOWN, STABLE)).alias("prior_down"),
            F.count_if(prior & t.isin(UP, STABLE)).alias("prior_up"),
            F.count_if(rank <= RECENT_DAYS).alias("recent")]
    for k in range(1, RECENT_DAYS + 1):
        aggs += [F.max(F.when(rank == k, F.col("open"))).alias(f"o{k}"),
                 F.max(F.when(rank == k, F.col("close"))).alias(f"c{k}")]
    candles = ranked.groupBy("symbol").agg(*aggs)
    o = {k: F.col(f"o{k}") for k in (1, 2, 3)}
    c = {k: F.col(f"c{k}") for k in (1, 2, 3)}
    full = F.col("recent") == RECENT_DAYS
    soldiers = (full & (F.col("prior_down") == n)
                & (c[3] > o[3]) & (c[2] > o[2]) & (c[1] > o[1])
                & (c[2] > c[3]) & (c[1] > c[2])
                & o[2].between(o[3], c[3]) & o[1].between(o[2], c[2]))
    crows = (full & (F.col("prior_up") == n)
             & (c[3] < o[3]) & (c[2] < o[2]) & (c[1] < o[1])
             & (c[2] < c[3]) & (c[1] < c[2])
             & o[2].between(c[3], o[3]) & o[1].between(c[2], o[2]))
    pattern = F.array_compact(F.array(F.when(soldiers, F.lit(SOLDIERS)), F.when(crows, F.lit(CROWS))))
    return candles.select("symbol", "date", F.explode(pattern).alias("pattern"))

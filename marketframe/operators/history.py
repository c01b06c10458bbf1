"""The current price history and the reports built on it.

The current history holds one bar per symbol and date: the one from the
newest snapshot whose file for that symbol loaded and holds that date.
Labels are recomputed over the merged series, with missing closes counted
as missing, so the merge starts from the unfilled bars of every snapshot.

Merging is an aggregate keyed by ``(symbol, date)`` that keeps the bar of
the greatest snapshot (``max_by``).  It is associative, so merging
snapshots one at a time in any grouping, or merging one twice, gives the
same table as merging all at once; that is what makes an upsert of a
snapshot idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.values import as_date
from marketframe.operators.prices import PRICE_FIELDS
from marketframe.operators.trend import fill_missing, label_trends

HISTORY_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "close_change", "day_trend",
                   "source_snapshot"]
RAW_COLUMNS = ["symbol", "date", *PRICE_FIELDS, "volume", "source_snapshot"]


def upsert_raw(raw: DataFrame) -> DataFrame:
    """Keep, per symbol and date, the unfilled bar of the newest snapshot.

    ``raw`` holds ``symbol, date``, the unfilled prices and volume and
    ``source_snapshot``; it may already contain an earlier merge.
    """
    # A snapshot holds at most one bar per symbol and date, so the snapshot
    # orders a group uniquely and per-column max_by picks one row's values
    # (nulls included).  Primitive buffers keep this a hash aggregate.
    cols = [*PRICE_FIELDS, "volume"]
    return (raw.groupBy("symbol", "date")
            .agg(*[F.max_by(c, "source_snapshot").alias(c) for c in cols],
                 F.max("source_snapshot").alias("source_snapshot")))


def merge_snapshots(raw_bars: DataFrame) -> DataFrame:
    """Unfilled merged bars from the unfilled bars of loaded files."""
    return upsert_raw(raw_bars.select("symbol", "date", *PRICE_FIELDS, "volume",
                                      F.col("snapshot_date").alias("source_snapshot")))


def publish_history(merged_raw: DataFrame) -> DataFrame:
    """Label the merged series and store missing values as 0."""
    return fill_missing(label_trends(merged_raw, series=("symbol",))).select(*HISTORY_COLUMNS)


def snapshot_corrections(bars: DataFrame) -> DataFrame:
    """Bars a later snapshot changed, or added inside an earlier one's range.

    ``bars`` are the loaded bars of every snapshot.  For each symbol and
    snapshot S, P is the symbol's previous loaded snapshot: one row per file
    with its last date, and a lag over the symbol's files.
    """
    files = (bars.groupBy("symbol", "snapshot_date").agg(F.max("date").alias("last_date"))
             .withColumn("prev_snapshot",
                         F.lag("snapshot_date").over(Window.partitionBy("symbol").orderBy("snapshot_date")))
             .withColumn("prev_last",
                         F.lag("last_date").over(Window.partitionBy("symbol").orderBy("snapshot_date"))))
    cur = bars.join(files.where(F.col("prev_snapshot").isNotNull()), ["symbol", "snapshot_date"])
    old = bars.select("symbol", "date", F.col("snapshot_date").alias("prev_snapshot"),
                      *[F.col(c).alias(f"old_{c}") for c in [*PRICE_FIELDS, "volume"]],
                      F.lit(True).alias("held"))
    pair = cur.join(old, ["symbol", "date", "prev_snapshot"], "left")
    differs = F.lit(False)
    for c in [*PRICE_FIELDS, "volume"]:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    kind = (F.when(F.col("held").isNotNull() & differs, F.lit("changed"))
            .when(F.col("held").isNull() & (F.col("date") <= F.col("prev_last")), F.lit("late")))
    return (pair.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("symbol", "date", "snapshot_date", "kind",
                    F.col("old_close"), F.col("close").alias("new_close"),
                    F.col("old_volume"), F.col("volume").alias("new_volume")))


def calendar(bars: DataFrame) -> DataFrame:
    """The market calendar: dates with at least one bar.

    Bounded by the number of days in the covered range, whatever the
    number of symbols, which is what lets callers broadcast it.
    """
    return bars.select("date").distinct()


def missing_bars(history: DataFrame) -> DataFrame:
    """Calendar dates strictly inside a symbol's range on which it has no bar.

    Each symbol's range is expanded to its calendar days, kept where the
    market traded (a join with the broadcast calendar) and dropped where
    the symbol has a bar (an anti-join on symbol and date).
    """
    spans = history.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = (spans.where(F.datediff("last", "first") > 1)
            .select("symbol", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("date")))
    traded = days.join(F.broadcast(calendar(history)), "date")
    return traded.join(history.select("symbol", "date"), ["symbol", "date"], "left_anti").select("symbol", "date")


def ohlc_violations(history: DataFrame) -> DataFrame:
    """One row per bar and broken price rule."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    rules = F.array_compact(F.array(
        F.when(h < lo, F.lit("high_below_low")),
        F.when((o < lo) | (o > h) | (c < lo) | (c > h), F.lit("outside_range")),
        F.when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("nonpositive_price")),
        F.when(v == 0, F.lit("zero_volume")),
    ))
    return history.select("symbol", "date", F.explode(rules).alias("rule"))


def stale_symbols(bars: DataFrame) -> DataFrame:
    """Symbols whose newest bar is older than the market's newest date.

    ``bars_behind`` counts the calendar dates after the symbol's last one.
    The calendar is numbered from the newest date with one small ordered
    window: it is bounded by the days in the range, not by symbols.
    """
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    numbered = calendar(bars).withColumn("behind", F.row_number().over(Window.orderBy(F.desc("date"))) - 1)
    return (last.join(F.broadcast(numbered), last.last_date == numbered.date)
            .where(F.col("behind") > 0)
            .select("symbol", "last_date", F.col("behind").cast("bigint").alias("bars_behind")))


def volume_spikes(history: DataFrame, lookback: int = 20, factor: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the mean of the previous ``lookback`` bars."""
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(-lookback, -1)
    return (history.select("symbol", "date", "volume",
                           F.avg("volume").over(w).alias("avg_prev_20"),
                           F.count(F.lit(1)).over(w).alias("_n"))
            .where((F.col("_n") == lookback) & (F.col("avg_prev_20") > 0)
                   & (F.col("volume") > factor * F.col("avg_prev_20")))
            .select("symbol", "date", "volume", "avg_prev_20", (F.col("volume") / F.col("avg_prev_20")).alias("ratio")))


def select_history(history: DataFrame, symbols: DataFrame, start, end) -> DataFrame:
    """Bars of the requested symbols within ``[start, end]``, without labels.

    A semi-join: a symbol requested twice gives its bars once.  Catalyst
    (with adaptive execution) broadcasts the request list only when its
    measured size is small.
    """
    start, end = as_date(start), as_date(end)
    return (history.where(F.col("date").between(F.lit(start), F.lit(end)))
            .join(symbols.select("symbol"), "symbol", "left_semi")
            .select("symbol", "date", *PRICE_FIELDS, "volume"))


def next_fetch_plan(history: DataFrame, requested: DataFrame) -> DataFrame:
    """``symbol, reason, fetch_from, fetch_to`` for requested symbols that lack bars.

    Market days are numbered, so a gap is a jump between the numbers of
    neighbouring bars and no calendar is laid out for each symbol.  The numbered
    days are broadcast; there is one for each trading day, however many symbols.
    """
    days = calendar(history).select("date", F.row_number().over(Window.orderBy("date")).alias("day"))
    newest = days.agg(F.max("day").alias("newest"), F.max("date").alias("fetch_to"))
    series = Window.partitionBy("symbol").orderBy("day")
    bars = (history.select("symbol", "date").join(F.broadcast(days), "date")
            .select("symbol", "day", F.lag("day").over(series).alias("before")))
    held = bars.groupBy("symbol").agg(F.max("day").alias("last"), F.min(F.when(F.col("day") > F.col("before") + 1, F.col("before") + 1)).alias("gap"))
    wanted = requested.select("symbol").distinct().join(held, "symbol", "left").join(F.broadcast(newest))
    reason = (F.when(F.col("last").isNull(), "new").when(F.col("gap").isNotNull(), "gap").when(F.col("last") < F.col("newest"), "behind"))
    start = F.when(F.col("last").isNull(), 1).otherwise(F.coalesce("gap", F.col("last") + 1))
    return (wanted.select("symbol", reason.alias("reason"), start.alias("day"), "fetch_to").where("reason IS NOT NULL")
            .join(F.broadcast(days), "day").select("symbol", "reason", F.col("date").alias("fetch_from"), "fetch_to"))

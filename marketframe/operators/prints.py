"""Intraday trade prints: de-duplication, OHLCV bars and print statistics.

The feed re-sends some prints as exact copies, so most jobs first keep one
row per ``trade_id``.  That is one exchange keyed by trade id, which spreads
evenly however skewed the symbols are.  Bars and totals are then grouped by
``(symbol, period)``; every aggregate used (``min_by``, ``max_by``, ``min``,
``max``, ``sum``, ``count``) combines partially on the map side, so a hot
symbol such as an index fund reaches the second exchange as one partial row
per task and period, never as its raw prints.  Open and close order prints
by one exact decimal key, so both phases are generated hash aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.times import event_order, interval_start, truncate_wall

DAY_MINUTES = 24 * 60
# Counts that the sketch of frequent symbols holds per day.
TRACKED_SYMBOLS = 10000
# Prints that one task holds while it removes copies, and the fewest that are worth a task of their own.
PRINTS_PER_TASK, LEAST_PER_TASK = 500_000, 20_000


def dedupe_prints(prints: DataFrame) -> DataFrame:
    """One row per ``trade_id``.

    Re-sent prints are exact copies of the whole row, so removing equal
    rows is enough; as a grouping on the row itself it runs as a hash
    aggregate inside generated code, and only the columns later steps read
    are shuffled.  Prints are counted and dealt over tasks first, so that
    what a task holds does not grow with the feed or the size of its files.
    """
    rows, cores = prints.count(), prints.sparkSession.sparkContext.defaultParallelism
    tasks = max(2, -(-rows // PRINTS_PER_TASK), min(cores, rows // LEAST_PER_TASK))
    return prints.repartition(tasks, "trade_id").distinct()


def _ohlcv(period: Column, name: str, prints: DataFrame, *keys: str) -> DataFrame:
    order = event_order(F.col("exchange_time"), F.col("trade_id"))
    return (prints.groupBy(*keys, "symbol", period.alias(name)).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trades")))


def resample(prints: DataFrame, unit: str) -> DataFrame:
    """OHLCV bars per ``second``, ``minute``, ``hour`` or ``day`` of exchange time."""
    return _ohlcv(truncate_wall(F.col("exchange_time"), unit), "period", prints)


def interval_bars(prints: DataFrame, intervals: Sequence[int] = (5, 15)) -> DataFrame:
    """OHLCV bars of de-duplicated prints for each interval of whole minutes, from midnight exchange time.

    A print counts once per interval.  The copies are combined within the
    task that makes them, so all intervals share one scan and one exchange.
    """
    if not intervals or any(m != int(m) or not 1 <= m <= DAY_MINUTES for m in intervals):
        raise ValueError(f"intervals must be whole minutes from 1 to {DAY_MINUTES}, got {intervals!r}")
    each = F.explode(F.array(*[F.lit(int(m)) for m in sorted(set(intervals))]))
    start = interval_start(F.col("exchange_time"), F.col("interval_minutes"))
    return _ohlcv(start, "bar_start", prints.withColumn("interval_minutes", each), "interval_minutes")


def minute_bars(prints: DataFrame) -> DataFrame:
    """One-minute OHLCV bars of de-duplicated prints, in exchange time."""
    return _ohlcv(truncate_wall(F.col("exchange_time"), "minute"), "minute", prints)


def daily_bars(prints: DataFrame) -> DataFrame:
    """Daily OHLCV bars of de-duplicated prints."""
    return _ohlcv(F.to_date("exchange_time"), "date", prints)


def trade_value(price: Column, qty: Column) -> Column:
    """Price times quantity as an exact decimal.

    Prices sit on a 0.05 tick, so six decimal places hold them exactly and
    sums do not depend on the order Spark adds partial sums in.
    """
    return price.cast("decimal(20,6)") * qty


def daily_turnover(prints: DataFrame) -> DataFrame:
    """Volume, turnover and VWAP per symbol and trading date."""
    return (prints.groupBy("symbol", F.to_date("exchange_time").alias("date"))
            .agg(F.sum(trade_value(F.col("price"), F.col("qty"))).cast("double").alias("turnover"),
                 F.sum("qty").alias("volume"))
            .select("symbol", "date", (F.col("turnover") / F.col("volume")).alias("vwap"), "volume", "turnover"))


def duplicate_prints(prints: DataFrame) -> DataFrame:
    """Trade ids delivered more than once, with their number of copies."""
    return (prints.groupBy("trade_id", "symbol").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_prints(prints: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Prints received more than ``threshold_seconds`` after they happened.

    The delay filter runs before de-duplication, so only late rows cross
    the exchange.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("exchange_time"), F.col("recv_time")) / 1e6
    return (prints.select("trade_id", "symbol", "exchange_time", "recv_time", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > threshold_seconds)
            .distinct())


def top_turnover(turnover: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the largest turnover per date; ties by symbol.

    The rank limit becomes a partial top-n before the exchange by date.
    """
    w = Window.partitionBy("date").orderBy(F.desc("turnover"), F.asc("symbol"))
    return (turnover.select("date", "symbol", "turnover", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= n)
            .select("date", "rank", "symbol", "turnover"))


def session_profile(prints: DataFrame) -> DataFrame:
    """Prints, volume and volume share per minute of the session day.

    The share divides by a total over at most 1,440 minute rows.
    """
    minute_of_day = F.format_string("%02d:%02d", F.hour("exchange_time"), F.minute("exchange_time"))
    per_minute = prints.groupBy(minute_of_day.alias("minute_of_day")).agg(
        F.count(F.lit(1)).alias("prints"), F.sum("qty").alias("volume"))
    return per_minute.withColumn("volume_share", F.col("volume") / F.sum("volume").over(Window.partitionBy()))


def active_symbols(prints: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct symbols per minute from HyperLogLog sketches.

    A sketch per minute and task is merged on the reduce side; with
    ``lg_config_k`` 14 the relative standard error is below one percent and
    the sketch stays a few kilobytes however many prints a minute has.
    """
    return (prints.groupBy(truncate_wall(F.col("exchange_time"), "minute").alias("minute"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("symbol", lg_config_k)).alias("active_symbols")))


def trade_size_quantiles(prints: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile trade size per symbol and date.

    ``percentile_approx`` keeps a quantile summary per group that merges
    partially on the map side; its rank error is 1/``accuracy`` of the
    group's count and it returns sizes of actual prints.
    """
    q = F.percentile_approx("qty", [0.5, 0.99], accuracy)
    return (prints.groupBy("symbol", F.to_date("exchange_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("prints"), q.alias("q"))
            .select("symbol", "date", "prints", F.col("q")[0].alias("median_qty"), F.col("q")[1].alias("p99_qty")))


def heavy_hitters(prints: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols with at least ``share`` of a date's rows (copies counted).

    A frequent-items sketch per date holds at most ``TRACKED_SYMBOLS``
    counts, however many symbols trade, and merges on the map side.  It
    never estimates below the true count, so no heavy symbol is missed.
    """
    top = F.expr(f"approx_top_k(symbol, {math.ceil(1 / share)}, {TRACKED_SYMBOLS})")
    days = prints.groupBy(F.to_date("exchange_time").alias("date")).agg(top.alias("_top"), F.count(F.lit(1)).alias("_n"))
    return (days.select("date", "_n", F.inline("_top").alias("symbol", "est_prints"))
            .where(F.col("est_prints") >= share * F.col("_n")).select("date", "symbol", "est_prints"))


def intraday_vs_daily(print_bars: DataFrame, history: DataFrame) -> DataFrame:
    """Daily bars from prints next to the fetched bars, for symbol-dates in both."""
    p = print_bars.select("symbol", "date", F.col("close").alias("print_close"), F.col("volume").alias("print_volume"))
    f = history.select("symbol", "date", F.col("close").alias("file_close"), F.col("volume").alias("file_volume"))
    return (p.join(f, ["symbol", "date"])
            .select("symbol", "date", "print_close", "file_close",
                    (F.col("print_close") - F.col("file_close")).alias("close_diff"), "print_volume", "file_volume"))


def running_vwap(prints: DataFrame, chunk: str = "minute") -> DataFrame:
    """Each print's running VWAP of its symbol's day, in (exchange_time, trade_id) order.

    A running total over a whole symbol-day would put the busiest symbol's
    day in one task.  The day is cut into ``chunk`` periods instead: a
    window orders prints only within a period, each period's totals are a
    map-side combined aggregate, and a window over the (few hundred) period
    totals of a day carries everything before the period.  ``prints`` must
    hold each trade once.
    """
    period = truncate_wall(F.col("exchange_time"), chunk)
    keyed = prints.select("trade_id", "symbol", "exchange_time", "price", "qty",
                          F.to_date("exchange_time").alias("date"), period.alias("_period"),
                          trade_value(F.col("price"), F.col("qty")).alias("_value"))
    inside = (Window.partitionBy("symbol", "date", "_period").orderBy("exchange_time", "trade_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    local = keyed.withColumns({"_v": F.sum("_value").over(inside), "_q": F.sum("qty").over(inside)})
    before = Window.partitionBy("symbol", "date").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    totals = (keyed.groupBy("symbol", "date", "_period").agg(F.sum("_value").alias("_pv"), F.sum("qty").alias("_pq"))
              .select("symbol", "date", "_period",
                      F.coalesce(F.sum("_pv").over(before), F.lit(0)).alias("_cv"),
                      F.coalesce(F.sum("_pq").over(before), F.lit(0)).alias("_cq")))
    joined = local.join(totals, ["symbol", "date", "_period"])
    volume = F.col("_cq") + F.col("_q")
    turnover = (F.col("_cv") + F.col("_v")).cast("double")
    return joined.select("trade_id", "symbol", "exchange_time", "price", "qty",
                         volume.alias("cum_volume"), turnover.alias("cum_turnover"),
                         (turnover / volume).alias("running_vwap"))

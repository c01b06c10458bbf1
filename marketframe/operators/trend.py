"""Day-trend labels and the statistics built on them.

A bar's ``close_change`` is its close minus the previous bar's close in
date order within its series; ``day_trend`` is ``up``, ``down`` or
``stable`` by the sign of that change.  The first bar of a series, and any
bar where either close is missing, get change 0 and no label.

Every function here is a window or aggregate keyed by the series, so a
caller that has already clustered bars by that key pays no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UP, DOWN, STABLE = "up", "down", "stable"
# Label the compatibility mode gives each series' first bar.
FIRST_BAR_COMPAT = "0"


def trend_of(change: Column) -> Column:
    """The label for a close change; null when the change is unknown."""
    return (F.when(change > 0, F.lit(UP))
            .when(change < 0, F.lit(DOWN))
            .when(change == 0, F.lit(STABLE)))


def label_trends(bars: DataFrame, series: Sequence[str] = ("symbol",), order: str = "date",
                 compat: bool = False) -> DataFrame:
    """Add ``close_change`` and ``day_trend`` per series in ``order`` order.

    ``compat`` gives compatibility labels for tables that expect them: each
    series' second bar is labelled ``stable`` whatever its change and the
    first bar ``'0'``; the change itself keeps its true value.
    """
    w = Window.partitionBy(*series).orderBy(order)
    change = F.col("close") - F.lag("close").over(w)
    trend = trend_of(change)
    if compat:
        pos = F.row_number().over(w)
        trend = (F.when(pos == 1, F.lit(FIRST_BAR_COMPAT))
                 .when(pos == 2, F.lit(STABLE))
                 .otherwise(trend))
    return bars.withColumns({
        "close_change": F.coalesce(change, F.lit(0.0)),
        "day_trend": trend,
    })


def fill_missing(bars: DataFrame) -> DataFrame:
    """Store missing prices and volume as 0, as the price table does."""
    return bars.na.fill(0.0, ["open", "high", "low", "close"]).na.fill(0, ["volume"])


def _breadth() -> list[Column]:
    t = F.col("day_trend")
    return [
        F.count_if(t == UP).alias("advances"),
        F.count_if(t == DOWN).alias("declines"),
        F.count_if(t == STABLE).alias("unchanged"),
        F.count_if(t.isNull()).alias("unlabelled"),
        F.count(F.lit(1)).alias("symbols"),
    ]


def market_breadth(history: DataFrame) -> DataFrame:
    """Advancing, declining, unchanged and unlabelled bars per date."""
    return history.groupBy("date").agg(*_breadth())


def sector_breadth(history: DataFrame, totals: bool = False) -> DataFrame:
    """``market_breadth`` by ``industry``; ``totals`` adds each date's market row, with a null industry.

    Both come from one aggregate, so a check of industries against the market
    reads the bars once.
    """
    sets = [["date", "industry"], *([["date"]] if totals else [])]
    return history.groupingSets(sets, "date", "industry").agg(*_breadth())


def trend_streaks(history: DataFrame) -> DataFrame:
    """Longest run of consecutive ``up`` and of ``down`` bars per symbol.

    Runs are found with the gaps-and-islands identity: within a run of one
    label, the bar's position minus its position among bars of that label
    is constant.  Two windows and two aggregations, all keyed by symbol.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    wl = Window.partitionBy("symbol", "day_trend").orderBy("date")
    islands = (history.select("symbol", "date", "day_trend")
               .withColumn("island", F.row_number().over(w) - F.row_number().over(wl)))
    runs = islands.groupBy("symbol", "day_trend", "island").agg(F.count(F.lit(1)).alias("n"))
    return runs.groupBy("symbol").agg(
        F.coalesce(F.max(F.when(F.col("day_trend") == UP, F.col("n"))), F.lit(0)).alias("longest_up"),
        F.coalesce(F.max(F.when(F.col("day_trend") == DOWN, F.col("n"))), F.lit(0)).alias("longest_down"),
    )


def trend_transitions(history: DataFrame) -> DataFrame:
    """How often each label follows each other label on a symbol's next bar."""
    w = Window.partitionBy("symbol").orderBy("date")
    pairs = (history.select("symbol", "date", "day_trend")
             .withColumn("to_trend", F.lead("day_trend").over(w))
             .where(F.col("day_trend").isNotNull() & F.col("to_trend").isNotNull())
             .groupBy(F.col("day_trend").alias("from_trend"), "to_trend")
             .agg(F.count(F.lit(1)).alias("pairs")))
    per_from = Window.partitionBy("from_trend")
    return pairs.withColumn("share", F.col("pairs") / F.sum("pairs").over(per_from))

"""Studies of the market on one panel: a row per symbol and date with prices, returns, signals and industry.

All series are windows over one symbol ordered by date, so one shuffle by
symbol serves them together.  What is ordered across symbols holds one row for
each trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.screen import with_signals
from marketframe.operators.valuation import with_industry

PANEL_COLUMNS = ["symbol", "date", "close", "return_1", "return_5", "return_20", "volatility_20", "volume_ratio",
                 "industry", "industry_return", "buy", "short", "next_return_5"]
MONTH = 20
EVENT_DAYS = 5


def research_panel(adjusted: DataFrame, industry: DataFrame, lag_days: int = 2) -> DataFrame:
    """Adjusted bars with a price, with past and next returns, volatility, volume ratio, industry and signals.

    The screen sees every bar; all other columns count only bars with a close
    above 0.  They are null where a symbol has too few bars.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    latest, before = series.rowsBetween(1 - MONTH, 0), series.rowsBetween(-MONTH, -1)
    since = lambda bars: F.col("close") / F.lag("close", bars).over(series) - 1
    full = lambda column, frame, value: F.when(F.count(column).over(frame) == MONTH, value.over(frame))
    panel = (with_signals(adjusted, lag_days).where("close > 0")
             .withColumns({"return_1": since(1), "return_5": since(5), "return_20": since(20),
                           "next_return_5": F.lead("close", 5).over(series) / F.col("close") - 1,
                           "volume_before": full("volume", before, F.avg("volume"))})
             .withColumns({"volatility_20": full("return_1", latest, F.stddev_samp("return_1")),
                           "volume_ratio": F.when(F.col("volume_before") != 0, F.col("volume") / F.col("volume_before"))}))
    return (with_industry(panel, industry)
            .withColumn("industry_return", F.avg("return_1").over(Window.partitionBy("date", "industry"))).select(PANEL_COLUMNS))


def strategy_performance(panel: DataFrame, hold: int = 5) -> DataFrame:
    """Value and drawdown by date of a portfolio that holds every signal's symbol for its next ``hold`` bars.

    Short positions earn the opposite of the return.  A bar with both signals
    opens none.  Costs are ignored.
    """
    if hold < 1:
        raise ValueError(f"hold must be at least 1, not {hold}")
    held = Window.partitionBy("symbol").orderBy("date").rowsBetween(-hold, -1)
    open_ = lambda signal, other: F.coalesce(F.count_if(F.col(signal) & ~F.col(other)).over(held), F.lit(0))
    earning = panel.select("date", "return_1", open_("buy", "short").alias("long"), open_("short", "buy").alias("short"))
    days = (earning.groupBy("date")
            .agg(F.sum(F.col("long") + F.col("short")).alias("positions"), F.sum((F.col("long") - F.col("short")) * F.col("return_1")).alias("earned"))
            .withColumn("daily_return", F.when(F.col("positions") > 0, F.col("earned") / F.col("positions")).otherwise(0.0)))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row for each trading day
    return (days.withColumn("value", F.product(1 + F.col("daily_return")).over(so_far))
            .select("date", "positions", "daily_return", "value",
                    (F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(so_far)) - 1).alias("drawdown")))


def event_study(panel: DataFrame, actions: DataFrame) -> DataFrame:
    """Mean return in excess of the market on the ``EVENT_DAYS`` bars before and after each kind of corporate action.

    Day 0 is the symbol's first bar on or after the action's date.  Actions
    and bars are numbered in one ordering of the symbol's rows, so an action
    meets its bars by their numbers and no join by date range is needed.
    """
    market = panel.groupBy("date").agg(F.avg("return_1").alias("market"))
    bars = panel.join(market, "date").select("symbol", "date", (F.col("return_1") - F.col("market")).alias("excess"))
    dated = actions.where("symbol IS NOT NULL AND action IS NOT NULL AND ex_date IS NOT NULL").select("symbol", F.col("ex_date").alias("date"), "action")
    symbol = Window.partitionBy("symbol")
    earlier = symbol.orderBy("date", F.col("action").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    bar = F.when(F.col("action").isNull(), 1)
    numbered = (bars.unionByName(dated, allowMissingColumns=True)
                .select("*", F.count(bar).over(earlier).alias("place"), F.count(bar).over(symbol).alias("bars")))
    events = (numbered.where("action IS NOT NULL AND place BETWEEN 1 AND bars - 1")
              .select("symbol", "action", "place", F.explode(F.sequence(F.lit(-EVENT_DAYS), F.lit(EVENT_DAYS))).alias("day"))
              .select("symbol", "action", "day", (F.col("place") + 1 + F.col("day")).alias("place")))
    means = (events.join(numbered.where("action IS NULL AND excess IS NOT NULL").select("symbol", "place", "excess"), ["symbol", "place"])
             .groupBy("action", "day").agg(F.count("*").alias("events"), F.avg("excess").alias("mean_excess")))
    return means.withColumn("cumulative", F.sum("mean_excess").over(Window.partitionBy("action").orderBy("day")))

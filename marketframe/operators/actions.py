"""Share prices adjusted for splits and bonuses.

A one-to-five split cuts the price to a fifth overnight without anybody losing
money.  To keep the screen from reading it as a crash, every earlier price is
multiplied by ``held / becomes`` of the actions between it and the newest bar.

A symbol has few such actions, so they travel as one array with its bars: no
join by date range is needed, and one shuffle by symbol serves the whole plan.
Labels compare neighbouring closes as decimals, each multiplied by the other's
side of the fraction, so no rounding makes or hides an unchanged day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.prices import PRICE_FIELDS
from marketframe.operators.trend import trend_of

ADJUSTED_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "factor", "close_change", "day_trend"]
# A price has up to six decimals and the terms of one day up to 18 digits; their product then fits a decimal.
_PRICE, _TERMS = "decimal(19,6)", "decimal(18,0)"


def share_terms(actions: DataFrame, terms: DataFrame) -> DataFrame:
    """``symbol, ex_date, held, becomes`` of the splits and bonuses that are carried out.

    The last notice on an action (``notice_no, action_id, held, becomes``)
    settles its terms.  Actions without a date or valid terms have no effect.
    """
    settled = terms.groupBy(F.col("action_id").alias("id")).agg(F.max_by(F.struct("held", "becomes"), "notice_no").alias("terms"))
    return (actions.where(F.col("action").isin("split", "bonus") & F.col("ex_date").isNotNull()).join(settled, "id")
            .where("terms.held >= 1 AND terms.becomes >= 1").select("symbol", "ex_date", "terms.held", "terms.becomes"))


def _product(actions: Column, side: str) -> Column:
    return F.aggregate(actions, F.lit(1.0), lambda product, action: product * action[side])


def adjust_bars(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Bars in terms of the shares of each symbol's newest bar, labelled anew.

    ``raw`` has unfilled bars, ``terms`` the columns of ``share_terms``.  Actions
    after a symbol's newest bar are not in force yet.
    """
    actions = terms.groupBy("symbol").agg(F.collect_list(F.struct("ex_date", "held", "becomes")).alias("actions"))
    symbol = Window.partitionBy("symbol")
    series = symbol.orderBy("date")
    bars = (raw.join(actions, "symbol", "left")
            .withColumns({"last": F.max("date").over(symbol), "before": F.lag("date").over(series), "close_before": F.lag("close").over(series)}))
    between = lambda start, end: F.filter(F.coalesce("actions", F.array()), lambda a: (a["ex_date"] > start) & (a["ex_date"] <= end))
    bars = bars.withColumns({"later": between(F.col("date"), F.col("last")), "today": between(F.col("before"), F.col("date"))})
    bars = bars.withColumns({f"{name}_{side}": _product(F.col(name), side) for name in ("later", "today") for side in ("held", "becomes")})
    held, becomes = F.col("later_held"), F.col("later_becomes")
    decimal = lambda price, side: F.col(price).try_cast(_PRICE) * F.col(side).try_cast(_TERMS)
    step = F.coalesce((decimal("close", "today_becomes") - decimal("close_before", "today_held")).cast("double"),
                      F.col("close") * F.col("today_becomes") - F.col("close_before") * F.col("today_held"))
    change = step * held / (becomes * F.col("today_becomes"))
    return bars.select(
        "symbol", "date", *[F.coalesce(F.col(c) * held / becomes, F.lit(0.0)).alias(c) for c in PRICE_FIELDS],
        F.coalesce(F.col("volume") * becomes / held, F.lit(0.0)).alias("volume"), (held / becomes).alias("factor"),
        F.coalesce(change, F.lit(0.0)).alias("close_change"), trend_of(step).alias("day_trend"))

"""Screen jobs: reversal signals over the stored price table.

Each job loads the requested snapshot (latest by default) into the price
table, reads it back pruned to that snapshot and screens it, so signals
always come from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import screen as S
from marketframe.plans.prices import PRICE_LOAD_CTES, snapshot_prices

DEFAULT_LAG = 2


def screen_reversals(spark: SparkSession, data_dir: str, lag_days: int = DEFAULT_LAG,
                     snapshot=None) -> DataFrame:
    """Buy and short signals for one snapshot of the whole market."""
    S.check_lag(lag_days)
    return S.screen_reversals(snapshot_prices(spark, data_dir, snapshot), lag_days)


def trend_runs(spark: SparkSession, data_dir: str, lag_days: int = DEFAULT_LAG, snapshot=None) -> DataFrame:
    """The four complete runs per symbol that feed the screen."""
    S.check_lag(lag_days)
    return S.trend_runs(snapshot_prices(spark, data_dir, snapshot), lag_days)


def latest_bars(spark: SparkSession, data_dir: str, k: int = 3, offset: int = 0, snapshot=None) -> DataFrame:
    """Each symbol's newest ``k`` bars after ``offset`` newer ones."""
    return S.latest_bars(snapshot_prices(spark, data_dir, snapshot), k, offset)


def buy_signals(spark: SparkSession, data_dir: str, lag_days: int = DEFAULT_LAG, snapshot=None) -> DataFrame:
    """The buy list alone."""
    S.check_lag(lag_days)
    return S.signal_list(snapshot_prices(spark, data_dir, snapshot), lag_days, S.BUY)


def short_signals(spark: SparkSession, data_dir: str, lag_days: int = DEFAULT_LAG, snapshot=None) -> DataFrame:
    """The short list alone."""
    S.check_lag(lag_days)
    return S.signal_list(snapshot_prices(spark, data_dir, snapshot), lag_days, S.SHORT)


def screen_preview(spark: SparkSession, data_dir: str, lag_days: int = DEFAULT_LAG, snapshot=None) -> DataFrame:
    """The first twenty signals in signal, symbol order."""
    return S.preview(screen_reversals(spark, data_dir, lag_days, snapshot))


def screen_multi_lag(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """The screen for every lag from one to six days in one pass."""
    return S.screen_multi_lag(snapshot_prices(spark, data_dir, snapshot), range(1, 7))


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen at the default lag, ordered for reading."""
    return screen_reversals(spark, data_dir).orderBy("signal", F.col("symbol"))


# Reference SQL (DuckDB): the screen at lag 2 as four run sets combined, on
# the latest snapshot built by the price load statements.
_SCREEN_RUNS_CTES = """,
ranked AS (
  SELECT symbol, day_trend, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM snapshot_bars
),
recent_up AS (SELECT symbol FROM ranked WHERE rk <= 3 AND day_trend IN ('up', 'stable') GROUP BY symbol HAVING count(*) = 3),
recent_down AS (SELECT symbol FROM ranked WHERE rk <= 3 AND day_trend IN ('down', 'stable') GROUP BY symbol HAVING count(*) = 3),
prior_down AS (SELECT symbol FROM ranked WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('down', 'stable') GROUP BY symbol HAVING count(*) = 2),
prior_up AS (SELECT symbol FROM ranked WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('up', 'stable') GROUP BY symbol HAVING count(*) = 2),
signals AS (
  SELECT symbol, 'buy' AS signal FROM (SELECT symbol FROM recent_up INTERSECT SELECT symbol FROM prior_down)
  UNION ALL
  SELECT symbol, 'short' AS signal FROM (SELECT symbol FROM recent_down INTERSECT SELECT symbol FROM prior_up)
)
"""


def _with_prices(tail: str) -> str:
    return "WITH " + PRICE_LOAD_CTES + _SCREEN_RUNS_CTES + tail


SCREEN_REVERSALS_SQL = _with_prices("SELECT symbol, signal FROM signals")
BUY_SIGNALS_SQL = _with_prices("SELECT symbol FROM signals WHERE signal = 'buy'")
SHORT_SIGNALS_SQL = _with_prices("SELECT symbol FROM signals WHERE signal = 'short'")
TREND_RUNS_SQL = _with_prices("""
SELECT symbol, 'recent_up' AS run, CAST(3 AS BIGINT) AS count_of_days FROM recent_up
UNION ALL SELECT symbol, 'recent_down', 3 FROM recent_down
UNION ALL SELECT symbol, 'prior_down', 2 FROM prior_down
UNION ALL SELECT symbol, 'prior_up', 2 FROM prior_up""")
LATEST_BARS_SQL = _with_prices("""
SELECT symbol, date, CAST(rk AS INTEGER) AS rank, close, day_trend FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM snapshot_bars) WHERE rk <= 3""")
SCREEN_PREVIEW_SQL = _with_prices("""
SELECT CAST(row_number() OVER (ORDER BY signal, symbol) AS INTEGER) AS position, symbol, signal
FROM signals ORDER BY signal, symbol LIMIT 20""")

# The screen for lags 1 to 6, one branch per lag.
SCREEN_MULTI_LAG_SQL = "WITH " + PRICE_LOAD_CTES + """,
ranked AS (
  SELECT symbol, day_trend, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM snapshot_bars
),
lags AS (SELECT CAST(n AS INTEGER) AS lag_days FROM range(1, 7) t(n)),
counts AS (
  SELECT l.lag_days, r.symbol,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('up', 'stable')) AS ru,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('down', 'stable')) AS rd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 3 + l.lag_days AND day_trend IN ('down', 'stable')) AS pd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 3 + l.lag_days AND day_trend IN ('up', 'stable')) AS pu
  FROM ranked r, lags l GROUP BY ALL
)
SELECT lag_days, symbol, 'buy' AS signal FROM counts WHERE ru = 3 AND pd = lag_days
UNION ALL SELECT lag_days, symbol, 'short' FROM counts WHERE rd = 3 AND pu = lag_days"""


def candle_reversals(spark: SparkSession, data_dir: str, lag_days: int = DEFAULT_LAG, snapshot=None) -> DataFrame:
    """Three white soldiers and three black crows on the newest candles of a snapshot."""
    return S.candle_reversals(snapshot_prices(spark, data_dir, snapshot), lag_days)


# Reference SQL (DuckDB): the candle patterns on the newest three bars at lag 2.
CANDLE_REVERSALS_SQL = "WITH " + PRICE_LOAD_CTES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM snapshot_bars),
c AS (SELECT symbol, max(date) FILTER (WHERE rk = 1) AS date,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('down', 'stable')) AS pd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('up', 'stable')) AS pu,
    count(*) FILTER (WHERE rk <= 3) AS n,
    max(open) FILTER (WHERE rk = 1) AS o1, max(close) FILTER (WHERE rk = 1) AS c1,
    max(open) FILTER (WHERE rk = 2) AS o2, max(close) FILTER (WHERE rk = 2) AS c2,
    max(open) FILTER (WHERE rk = 3) AS o3, max(close) FILTER (WHERE rk = 3) AS c3
  FROM r GROUP BY symbol)
SELECT symbol, date, 'three_white_soldiers' AS pattern FROM c
WHERE n = 3 AND pd = 2 AND c3 > o3 AND c2 > o2 AND c1 > o1 AND c2 > c3 AND c1 > c2
  AND o2 BETWEEN o3 AND c3 AND o1 BETWEEN o2 AND c2
UNION ALL
SELECT symbol, date, 'three_black_crows' FROM c
WHERE n = 3 AND pu = 2 AND c3 < o3 AND c2 < o2 AND c1 < o1 AND c2 < c3 AND c1 < c2
  AND o2 BETWEEN c3 AND o3 AND o1 BETWEEN c2 AND o2"""

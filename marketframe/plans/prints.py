"""Jobs over intraday trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import prints as TP
from marketframe.operators import screen as S
from marketframe.operators.trend import label_trends
from marketframe.plans.history import HISTORY_CTES, current_history
from marketframe.plans.prices import PRICE_LOAD_CTES
from marketframe.sources.tables import read_table


def trade_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_prints")


def unique_prints(spark: SparkSession, data_dir: str, columns=("trade_id", "symbol", "exchange_time", "price",
                                                                "qty")) -> DataFrame:
    """Prints once per trade id, with the columns the print statistics read."""
    return TP.dedupe_prints(trade_prints(spark, data_dir).select(*columns))


def resample_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from trade prints."""
    return TP.minute_bars(unique_prints(spark, data_dir))


def resample_interval_bars(spark: SparkSession, data_dir: str, intervals=(5, 15)) -> DataFrame:
    """OHLCV bars per symbol at intervals of whole minutes, 5 and 15 by default."""
    return TP.interval_bars(unique_prints(spark, data_dir), intervals)


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol from trade prints."""
    return TP.daily_bars(unique_prints(spark, data_dir))


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP, volume and turnover per symbol and trading date."""
    return TP.daily_turnover(unique_prints(spark, data_dir))


def duplicate_print_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids the feed delivered more than once."""
    return TP.duplicate_prints(trade_prints(spark, data_dir))


def late_print_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prints received more than a minute after they happened."""
    return TP.late_prints(trade_prints(spark, data_dir))


def top_turnover_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most traded symbols by turnover per trading date."""
    return TP.top_turnover(intraday_vwap(spark, data_dir))


def session_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market volume per minute of the session day."""
    return TP.session_profile(unique_prints(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols trading in each minute."""
    return TP.active_symbols(trade_prints(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile trade size per symbol and date."""
    return TP.trade_size_quantiles(unique_prints(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols taking at least one percent of a day's prints."""
    return TP.heavy_hitters(trade_prints(spark, data_dir))


def intraday_vs_daily_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars from prints reconciled with the fetched daily bars."""
    return TP.intraday_vs_daily(resample_daily_bars(spark, data_dir), current_history(spark, data_dir))


def rolling_intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running VWAP through each symbol's trading day, print by print."""
    return TP.running_vwap(unique_prints(spark, data_dir))


def screen_from_prints(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """The reversal screen on daily bars built from trade prints."""
    S.check_lag(lag_days)
    bars = label_trends(resample_daily_bars(spark, data_dir), series=("symbol",))
    return S.screen_reversals(bars, lag_days)


# Reference SQL (DuckDB) for the print jobs.
UNIQUE_PRINTS_CTE = """
uprints AS (SELECT DISTINCT * FROM trade_prints)
"""

RESAMPLE_MINUTE_BARS_SQL = "WITH " + UNIQUE_PRINTS_CTE + """
SELECT symbol, date_trunc('minute', exchange_time) AS minute,
  arg_min(price, (exchange_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (exchange_time, trade_id)) AS close, CAST(sum(qty) AS BIGINT) AS volume, count(*) AS trades
FROM uprints GROUP BY ALL"""

RESAMPLE_DAILY_BARS_SQL = "WITH " + UNIQUE_PRINTS_CTE + """
SELECT symbol, CAST(exchange_time AS DATE) AS date,
  arg_min(price, (exchange_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (exchange_time, trade_id)) AS close, CAST(sum(qty) AS BIGINT) AS volume, count(*) AS trades
FROM uprints GROUP BY ALL"""

INTRADAY_VWAP_SQL = "WITH " + UNIQUE_PRINTS_CTE + """
SELECT symbol, CAST(exchange_time AS DATE) AS date, sum(price * qty) / sum(qty) AS vwap,
  CAST(sum(qty) AS BIGINT) AS volume, sum(price * qty) AS turnover
FROM uprints GROUP BY ALL"""

DUPLICATE_PRINT_REPORT_SQL = """
SELECT trade_id, any_value(symbol) AS symbol, count(*) AS copies FROM trade_prints GROUP BY trade_id HAVING count(*) > 1"""

LATE_PRINT_REPORT_SQL = "WITH " + UNIQUE_PRINTS_CTE + """
SELECT trade_id, symbol, exchange_time, recv_time, epoch_us(recv_time - exchange_time) / 1e6 AS delay_seconds
FROM uprints WHERE recv_time - exchange_time > INTERVAL 60 SECOND"""

TOP_TURNOVER_SYMBOLS_SQL = "WITH " + UNIQUE_PRINTS_CTE + """,
t AS (SELECT symbol, CAST(exchange_time AS DATE) AS date, sum(price * qty) AS turnover FROM uprints GROUP BY ALL)
SELECT date, CAST(rk AS INTEGER) AS rank, symbol, turnover FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY turnover DESC, symbol) AS rk FROM t) WHERE rk <= 10"""

SESSION_VOLUME_PROFILE_SQL = "WITH " + UNIQUE_PRINTS_CTE + """
SELECT strftime(exchange_time, '%H:%M') AS minute_of_day, count(*) AS prints, CAST(sum(qty) AS BIGINT) AS volume,
  sum(qty) / (SELECT sum(qty) FROM uprints) AS volume_share
FROM uprints GROUP BY ALL"""

APPROX_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT CAST(exchange_time AS DATE) AS date, symbol, count(*) AS n FROM trade_prints GROUP BY ALL)
SELECT date, symbol, n AS est_prints FROM (SELECT *, sum(n) OVER (PARTITION BY date) AS total FROM c)
WHERE n >= 0.01 * total"""

INTRADAY_VS_DAILY_CHECK_SQL = "WITH " + PRICE_LOAD_CTES + HISTORY_CTES + "," + UNIQUE_PRINTS_CTE + """,
pb AS (SELECT symbol, CAST(exchange_time AS DATE) AS date, arg_max(price, (exchange_time, trade_id)) AS close,
         CAST(sum(qty) AS BIGINT) AS volume FROM uprints GROUP BY ALL)
SELECT p.symbol, p.date, p.close AS print_close, h.close AS file_close, p.close - h.close AS close_diff,
  p.volume AS print_volume, h.volume AS file_volume
FROM pb p JOIN history h USING (symbol, date)"""

SCREEN_FROM_PRINTS_SQL = "WITH " + UNIQUE_PRINTS_CTE + """,
pb AS (SELECT symbol, CAST(exchange_time AS DATE) AS date, arg_max(price, (exchange_time, trade_id)) AS close
       FROM uprints GROUP BY ALL),
lab AS (SELECT symbol, date, CASE WHEN close - lag(close) OVER w > 0 THEN 'up' WHEN close - lag(close) OVER w < 0 THEN 'down'
          WHEN close - lag(close) OVER w = 0 THEN 'stable' END AS day_trend
        FROM pb WINDOW w AS (PARTITION BY symbol ORDER BY date)),
ranked AS (SELECT symbol, day_trend, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM lab),
c AS (SELECT symbol,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('up', 'stable')) AS ru,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('down', 'stable')) AS rd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('down', 'stable')) AS pd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('up', 'stable')) AS pu
  FROM ranked GROUP BY symbol)
SELECT symbol, 'buy' AS signal FROM c WHERE ru = 3 AND pd = 2
UNION ALL SELECT symbol, 'short' FROM c WHERE rd = 3 AND pu = 2"""

ROLLING_INTRADAY_VWAP_SQL = "WITH " + UNIQUE_PRINTS_CTE + """,
c AS (SELECT *, sum(qty) OVER w AS cum_volume, sum(CAST(price AS DECIMAL(20, 6)) * qty) OVER w AS v FROM uprints
      WINDOW w AS (PARTITION BY symbol, CAST(exchange_time AS DATE) ORDER BY exchange_time, trade_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT trade_id, symbol, exchange_time, price, qty, CAST(cum_volume AS BIGINT) AS cum_volume,
  CAST(v AS DOUBLE) AS cum_turnover, CAST(v AS DOUBLE) / cum_volume AS running_vwap
FROM c"""
RESAMPLE_INTERVAL_BARS_SQL = """
WITH p AS (SELECT DISTINCT trade_id, symbol, exchange_time AS t, price, qty FROM trade_prints)
SELECT CAST(m AS INTEGER) AS interval_minutes, symbol,
  CAST(date_trunc('day', t) + to_minutes(CAST((hour(t) * 60 + minute(t)) // m * m AS BIGINT)) AS TIMESTAMP) AS bar_start,
  first(price ORDER BY t, trade_id) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY t, trade_id) AS close, CAST(sum(qty) AS BIGINT) AS volume, count(*) AS trades
FROM p, (VALUES (5), (15)) intervals(m) GROUP BY ALL"""

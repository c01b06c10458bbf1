"""Jobs that join the price history with corporate actions, industries, statements and fetch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import actions as A
from marketframe.operators import history as H
from marketframe.operators import screen as S
from marketframe.operators import trend as TR
from marketframe.operators import valuation as V
from marketframe.plans.fundamentals import build_fundamentals, fundamentals_ctes
from marketframe.plans.history import HISTORY_CTES, current_history, store_history
from marketframe.plans.prices import PRICE_LOAD_CTES
from marketframe.session import many_folders, warehouse_for
from marketframe.sources import convert as C
from marketframe.sources import current_prices as CP
from marketframe.sources.tables import input_digest, read_table
from marketframe.sources.versions import version_of


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed corporate actions of all landed files, converted when a file has changed."""
    def write(path: str) -> None:
        converted = C.convert_contents(read_table(spark, data_dir, "landed_files"), f"{path}/files")
        C.unified_actions(converted).write.parquet(f"{path}/actions")

    path = version_of(spark, warehouse_for(spark, data_dir), "corporate_actions", input_digest(spark, data_dir, "landed_files"), write)
    return spark.read.parquet(f"{path}/actions")


def corporate_action_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current price history adjusted for splits and bonuses, labelled on the adjusted closes."""
    terms = A.share_terms(corporate_actions(spark, data_dir), read_table(spark, data_dir, "action_terms"))
    return A.adjust_bars(CP.current_bars(spark, store_history(spark, data_dir)), terms)


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advancing and declining symbols per industry and date."""
    industry = V.industries(read_table(spark, data_dir, "industry_lines"))
    return (TR.sector_breadth(V.with_industry(current_history(spark, data_dir), industry))
            .select("date", "industry", "advances", "declines", "unchanged", "unlabelled", "symbols"))


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value, price to earnings and price to book of each company."""
    return V.valuation_ratios(current_history(spark, data_dir), build_fundamentals(spark, data_dir))


def trade_candidates(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """Reversal signals on split-adjusted prices, with each company's industry and valuation."""
    S.check_lag(lag_days)
    industry = V.industries(read_table(spark, data_dir, "industry_lines"))
    return V.trade_candidates(corporate_action_adjusted_prices(spark, data_dir), industry, valuation_ratios(spark, data_dir), lag_days)


def next_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dates to fetch next for each requested ticker."""
    return H.next_fetch_plan(current_history(spark, data_dir), read_table(spark, data_dir, "watchlist_lines"))


def store_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current price history from a table with a partition for each ticker.

    A changed history is written to a new folder, so tickers that are gone
    leave nothing behind and bars are never doubled.
    """
    history = current_history(spark, data_dir)

    def write(path: str) -> None:
        history.repartition("symbol").sortWithinPartitions("symbol", "date").write.partitionBy("symbol").parquet(path)

    path = version_of(spark, warehouse_for(spark, data_dir), "prices_by_ticker", input_digest(spark, data_dir, "daily_bar_lines"), write)
    with many_folders(spark):
        return spark.read.schema(history.schema).parquet(path)


def price_table_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars, first and last date and last close of every ticker in the table laid out by ticker."""
    return store_by_ticker(spark, data_dir).groupBy("symbol").agg(
        F.count("*").alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"))


# Reference SQL (DuckDB) on the merged history.
_HISTORY = "WITH " + PRICE_LOAD_CTES + HISTORY_CTES

SECTOR_BREADTH_SQL = _HISTORY + """,
ind AS (SELECT symbol, lower(trim(industry)) AS industry FROM industry_lines QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY line_no DESC) = 1)
SELECT date, coalesce(nullif(industry, ''), 'unclassified') AS industry,
  count(*) FILTER (WHERE day_trend = 'up') AS advances, count(*) FILTER (WHERE day_trend = 'down') AS declines,
  count(*) FILTER (WHERE day_trend = 'stable') AS unchanged, count(*) FILTER (WHERE day_trend IS NULL) AS unlabelled, count(*) AS symbols
FROM history LEFT JOIN ind USING (symbol) GROUP BY ALL"""

NEXT_FETCH_PLAN_SQL = _HISTORY + """,
cal AS (SELECT DISTINCT date FROM history),
span AS (SELECT symbol, min(date) AS d0, max(date) AS d1 FROM history GROUP BY symbol),
gaps AS (SELECT s.symbol, min(c.date) AS gap FROM span s JOIN cal c ON c.date > s.d0 AND c.date < s.d1
         WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.symbol = s.symbol AND h.date = c.date) GROUP BY s.symbol),
wanted AS (SELECT DISTINCT symbol FROM watchlist_lines)
SELECT symbol, CASE WHEN d1 IS NULL THEN 'new' WHEN gap IS NOT NULL THEN 'gap' ELSE 'behind' END AS reason,
  CASE WHEN d1 IS NULL THEN (SELECT min(date) FROM cal) ELSE coalesce(gap, (SELECT min(date) FROM cal WHERE date > d1)) END AS fetch_from,
  (SELECT max(date) FROM cal) AS fetch_to
FROM wanted LEFT JOIN span USING (symbol) LEFT JOIN gaps USING (symbol)
WHERE d1 IS NULL OR gap IS NOT NULL OR d1 < (SELECT max(date) FROM cal)"""

PRICE_TABLE_BY_TICKER_SQL = _HISTORY + """
SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date, arg_max(close, date) AS last_close FROM history GROUP BY symbol"""

VALUATION_RATIOS_SQL = "WITH " + fundamentals_ctes() + HISTORY_CTES + """,
latest AS (SELECT symbol, max(date) AS price_date, arg_max(close, date) AS close FROM history WHERE close > 0 GROUP BY symbol),
lines AS (SELECT symbol, max(mar_21) FILTER (WHERE row_no = 30) AS profit, max(mar_21) FILTER (WHERE row_no = 57) AS capital,
            max(mar_21) FILTER (WHERE row_no = 58) AS reserves, max(mar_21) FILTER (WHERE row_no = 93) AS shares FROM funds GROUP BY symbol),
valued AS (SELECT *, CASE WHEN shares > 0 THEN close * shares END AS cap FROM latest JOIN lines USING (symbol))
SELECT symbol, price_date, close, cap AS market_cap, CASE WHEN profit > 0 THEN cap / profit END AS pe,
  CASE WHEN capital + reserves > 0 THEN cap / (capital + reserves) END AS pb FROM valued"""

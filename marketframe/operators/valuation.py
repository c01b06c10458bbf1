"""Industries and valuations of companies, and the list of trades they inform."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.screen import screen_reversals

UNCLASSIFIED = "unclassified"
# Statement rows by sheet row: what they hold, in crore rupees, and the number of shares in crore.
STATEMENT_ROWS = {"net_profit": 30, "share_capital": 57, "reserves": 58, "shares": 93}
SALES_ROW, BORROWINGS_ROW = 17, 59


def industries(lines: DataFrame) -> DataFrame:
    """``symbol, industry`` from the classification's last line on each symbol, without outer spaces and in lower case."""
    last = lines.groupBy("symbol").agg(F.max_by("industry", "line_no").alias("industry"))
    name = F.lower(F.trim("industry"))
    return last.select("symbol", F.when(name != "", name).otherwise(UNCLASSIFIED).alias("industry"))


def with_industry(rows: DataFrame, industry: DataFrame) -> DataFrame:
    """``rows`` with their symbol's ``industry``."""
    return rows.join(industry, "symbol", "left").na.fill(UNCLASSIFIED, ["industry"])


def latest_close(history: DataFrame) -> DataFrame:
    """``symbol, price_date, close`` of each symbol's newest bar with a close above 0."""
    return (history.where("close > 0").groupBy("symbol").agg(F.max("date").alias("price_date"), F.max_by("close", "date").alias("close")))


def valuation_ratios(history: DataFrame, fundamentals: DataFrame, year: str = "mar_21") -> DataFrame:
    """Market value, price to earnings and price to book of every company with a statement and a price.

    A ratio is null where its divisor is 0 or less, and all are without shares.
    """
    amounts = [F.max(F.when(F.col("row_no") == row, F.col(year))).alias(name) for name, row in STATEMENT_ROWS.items()]
    statement = (fundamentals.where(F.col("row_no").isin(list(STATEMENT_ROWS.values()))).groupBy("symbol").agg(*amounts)
                 .na.fill(0.0, list(STATEMENT_ROWS)))
    valued = latest_close(history).join(statement, "symbol").withColumn("market_cap", F.when(F.col("shares") > 0, F.col("close") * F.col("shares")))
    per = lambda divisor: F.when(divisor > 0, F.col("market_cap") / divisor)
    return valued.select("symbol", "price_date", "close", "market_cap", per(F.col("net_profit")).alias("pe"),
                         per(F.col("share_capital") + F.col("reserves")).alias("pb"))


def peer_comparison(fundamentals: DataFrame, industry: DataFrame) -> DataFrame:
    """Yearly sales growth from 2012 to 2021, margin, return on equity and debt of each company, ranked within its industry.

    A ratio is null where its divisor is 0 or less, and then has no rank.
    Equal ratios share a rank; the least debt ranks first.
    """
    amount = lambda row, year="mar_21": F.coalesce(F.max(F.when(F.col("row_no") == row, F.col(year))), F.lit(0.0))
    company = fundamentals.groupBy("symbol").agg(
        amount(SALES_ROW, "mar_12").alias("old_sales"), amount(SALES_ROW).alias("sales"), amount(STATEMENT_ROWS["net_profit"]).alias("profit"),
        (amount(STATEMENT_ROWS["share_capital"]) + amount(STATEMENT_ROWS["reserves"])).alias("equity"), amount(BORROWINGS_ROW).alias("debt"))
    per = lambda value, divisor: F.when(F.col(divisor) > 0, F.col(value) / F.col(divisor))
    growth = F.when((F.col("old_sales") > 0) & (F.col("sales") > 0), F.pow(F.col("sales") / F.col("old_sales"), F.lit(1 / 9)) - 1)
    rated = with_industry(company, industry).withColumns({
        "sales_growth": growth, "net_margin": per("profit", "sales"), "return_on_equity": per("profit", "equity"), "debt_to_equity": per("debt", "equity")})
    peers = Window.partitionBy("industry")
    rank = lambda ratio, order: F.when(F.col(ratio).isNotNull(), F.rank().over(peers.orderBy(order(ratio)))).cast("bigint")
    return rated.select(
        "symbol", "industry", F.count("*").over(peers).alias("peers"),
        "sales_growth", rank("sales_growth", F.desc_nulls_last).alias("growth_rank"),
        "net_margin", rank("net_margin", F.desc_nulls_last).alias("margin_rank"),
        "return_on_equity", rank("return_on_equity", F.desc_nulls_last).alias("equity_rank"),
        "debt_to_equity", rank("debt_to_equity", F.asc_nulls_last).alias("debt_rank"))


def trade_candidates(adjusted: DataFrame, industry: DataFrame, valuations: DataFrame, lag_days: int) -> DataFrame:
    """Reversal signals on adjusted prices, with the newest bar, the industry and the valuation of each symbol."""
    newest = adjusted.groupBy("symbol").agg(F.max("date").alias("last_date"), F.max_by("close", "date").alias("close"))
    signals = screen_reversals(adjusted, lag_days).join(newest, "symbol")
    return (with_industry(signals, industry).join(valuations.select("symbol", "pe", "pb"), "symbol", "left")
            .select("symbol", "signal", "last_date", "close", "industry", "pe", "pb"))

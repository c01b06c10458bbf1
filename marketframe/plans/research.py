"""Jobs that study the market on a panel of prices, signals and industries, and companies beside their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import research as R
from marketframe.operators import valuation as V
from marketframe.plans.fundamentals import build_fundamentals, fundamentals_ctes
from marketframe.plans.market import corporate_action_adjusted_prices, corporate_actions
from marketframe.sources.tables import read_table


def research_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted prices, returns, signals and industry of every symbol and date."""
    return R.research_panel(corporate_action_adjusted_prices(spark, data_dir), V.industries(read_table(spark, data_dir, "industry_lines")))


def strategy_performance(spark: SparkSession, data_dir: str, hold: int = 5) -> DataFrame:
    """What trading every signal would have earned day by day."""
    return R.strategy_performance(research_panel(spark, data_dir), hold)


def corporate_action_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices move against the market around each kind of corporate action."""
    return R.event_study(research_panel(spark, data_dir), corporate_actions(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, profitability and debt of each company, ranked within its industry."""
    return V.peer_comparison(build_fundamentals(spark, data_dir), V.industries(read_table(spark, data_dir, "industry_lines")))


# Reference SQL (DuckDB) on the statements.
PEER_COMPARISON_SQL = "WITH " + fundamentals_ctes() + """,
ind AS (SELECT symbol, lower(trim(industry)) AS industry FROM industry_lines QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY line_no DESC) = 1),
lines AS (SELECT symbol, coalesce(max(mar_12) FILTER (WHERE row_no = 17), 0) AS old_sales, coalesce(max(mar_21) FILTER (WHERE row_no = 17), 0) AS sales,
            coalesce(max(mar_21) FILTER (WHERE row_no = 30), 0) AS profit, coalesce(max(mar_21) FILTER (WHERE row_no = 59), 0) AS debt,
            coalesce(max(mar_21) FILTER (WHERE row_no = 57), 0) + coalesce(max(mar_21) FILTER (WHERE row_no = 58), 0) AS equity FROM funds GROUP BY symbol),
r AS (SELECT symbol, coalesce(nullif(industry, ''), 'unclassified') AS industry,
        CASE WHEN old_sales > 0 AND sales > 0 THEN pow(sales / old_sales, 1.0 / 9) - 1 END AS g, CASE WHEN sales > 0 THEN profit / sales END AS m,
        CASE WHEN equity > 0 THEN profit / equity END AS e, CASE WHEN equity > 0 THEN debt / equity END AS d FROM lines LEFT JOIN ind USING (symbol))
SELECT symbol, industry, (SELECT count(*) FROM r p WHERE p.industry = r.industry) AS peers,
  g AS sales_growth, CASE WHEN g IS NOT NULL THEN 1 + (SELECT count(*) FROM r p WHERE p.industry = r.industry AND p.g > r.g) END AS growth_rank,
  m AS net_margin, CASE WHEN m IS NOT NULL THEN 1 + (SELECT count(*) FROM r p WHERE p.industry = r.industry AND p.m > r.m) END AS margin_rank,
  e AS return_on_equity, CASE WHEN e IS NOT NULL THEN 1 + (SELECT count(*) FROM r p WHERE p.industry = r.industry AND p.e > r.e) END AS equity_rank,
  d AS debt_to_equity, CASE WHEN d IS NOT NULL THEN 1 + (SELECT count(*) FROM r p WHERE p.industry = r.industry AND p.d < r.d) END AS debt_rank
FROM r"""

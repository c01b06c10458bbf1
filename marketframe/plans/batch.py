"""The daily run as one job, and the next-trend model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import model as M
from marketframe.operators import screen as S
from marketframe.plans.coverage import fetch_coverage_report
from marketframe.plans.fundamentals import fundamentals_ctes, load_snapshot_all
from marketframe.plans.history import SIGNAL_HISTORY, current_history, signal_history_path, write_signal_history
from marketframe.plans.prices import resolve_snapshot, table_path
from marketframe.sources import price_table as PT


def daily_batch(spark: SparkSession, data_dir: str, snapshot=None, mode: int = 3, lag_days: int = 2) -> DataFrame:
    """Check fetch coverage, load the snapshot, screen it and store the signals.

    Every step writes by replacing its own partition (the coverage report,
    the snapshot's prices, fundamentals and rejects, the run date's
    signals), so rerunning a date gives the same tables without duplicates.
    Returns the signals of this run.
    """
    S.check_lag(lag_days)
    snapshot = resolve_snapshot(spark, data_dir, snapshot)
    fetch_coverage_report(spark, data_dir).write.mode("overwrite").parquet(table_path(spark, data_dir, "fetch_coverage"))
    load_snapshot_all(spark, data_dir, snapshot, mode)
    prices = PT.read_prices(spark, table_path(spark, data_dir, "prices"), snapshot)
    signals = (S.screen_reversals(prices, lag_days)
               .withColumn("run_date", F.lit(snapshot).cast("date")))
    path = signal_history_path(spark, data_dir)
    write_signal_history(signals, path, [snapshot], lag_days)
    return (spark.read.schema(SIGNAL_HISTORY).parquet(path)
            .where((F.col("run_date") == F.lit(snapshot)) & (F.col("lag_days") == lag_days))
            .select("run_date", "lag_days", "symbol", "signal"))


def next_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted next-day trend, with class probabilities, for each symbol's newest bar."""
    return M.next_trend(current_history(spark, data_dir))


def _daily_batch_sql() -> str:
    return "WITH " + fundamentals_ctes() + """,
gated AS (SELECT * FROM snapshot_bars WHERE symbol IN (SELECT symbol FROM picked WHERE kept)),
gr AS (SELECT symbol, day_trend, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM gated),
gc AS (SELECT symbol,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('up', 'stable')) AS ru,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('down', 'stable')) AS rd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('down', 'stable')) AS pd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('up', 'stable')) AS pu
  FROM gr GROUP BY symbol)
SELECT (SELECT s FROM latest_snapshot) AS run_date, CAST(2 AS INTEGER) AS lag_days, symbol, 'buy' AS signal
FROM gc WHERE ru = 3 AND pd = 2
UNION ALL
SELECT (SELECT s FROM latest_snapshot), CAST(2 AS INTEGER), symbol, 'short' FROM gc WHERE rd = 3 AND pu = 2"""


# Reference SQL (DuckDB): the screen of the gated prices the combined load writes.
DAILY_BATCH_SQL = _daily_batch_sql()

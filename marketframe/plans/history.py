"""Jobs over the current price history and across snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators import history as H
from marketframe.operators import prices as P
from marketframe.operators import screen as S
from marketframe.operators import trend as TR
from marketframe.plans.prices import PRICE_LOAD_CTES, price_lines, snapshot_prices, table_path
from marketframe.session import persisted, warehouse_for
from marketframe.sources import current_prices as CP
from marketframe.sources import price_table as PT
from marketframe.sources.tables import input_digest, read_table
from marketframe.sources.versions import newest, record, version_of

SIGNAL_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("signal", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("lag_days", T.IntegerType()),
])


def store_history(spark: SparkSession, data_dir: str) -> str:
    """Bring the current table up to the landed price files; return its folder.

    Nothing is read if the landing table's files are the ones merged last.
    """
    home, root = warehouse_for(spark, data_dir), table_path(spark, data_dir, "current_prices")
    inputs, last = input_digest(spark, data_dir, "daily_bar_lines"), newest(spark, home, "current_prices")
    if last is None or last[0] != inputs:
        CP.merge_new_files(spark, price_lines(spark, data_dir), root)
        record(spark, home, "current_prices", inputs, root)
    return f"{root}/table"


def current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled current history, read back from the stored table."""
    return CP.current_history(spark, store_history(spark, data_dir))


def merge_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per symbol and date, later snapshots correcting earlier ones."""
    return current_history(spark, data_dir)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advancing, declining and unchanged symbols per trading date."""
    return TR.market_breadth(current_history(spark, data_dir))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's longest rising and falling runs."""
    return TR.trend_streaks(current_history(spark, data_dir))


def trend_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each label follows each other label."""
    return TR.trend_transitions(current_history(spark, data_dir))


def snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars a later snapshot changed or added inside an earlier one's range."""
    return H.snapshot_corrections(P.load_bars(P.parse_lines(price_lines(spark, data_dir))))


def missing_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading dates inside a symbol's range on which it has no bar."""
    return H.missing_bars(current_history(spark, data_dir))


def ohlc_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars breaking price consistency rules, one row per rule."""
    return H.ohlc_violations(current_history(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str, snapshot=None) -> DataFrame:
    """Symbols of a snapshot whose newest bar is behind the market's."""
    return H.stale_symbols(snapshot_prices(spark, data_dir, snapshot))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with volume over three times the previous 20 bars' mean."""
    return H.volume_spikes(current_history(spark, data_dir))


def screen_backtest(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """The screen replayed on every past date, with the return five bars later."""
    return S.backtest(current_history(spark, data_dir), lag_days)


def signal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often past signals moved the signalled way."""
    return S.hit_rate(S.backtest(current_history(spark, data_dir), 2))


def select_history(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-03-31") -> DataFrame:
    """Bars of the watch-listed symbols within a date range."""
    symbols = read_table(spark, data_dir, "watchlist_lines").select("symbol")
    return H.select_history(current_history(spark, data_dir), symbols, start, end)


def _all_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price table with every snapshot, loaded in one job unless its lines are loaded already."""
    def write(path: str) -> None:
        PT.write_partitioned(P.load_bars(P.parse_lines(price_lines(spark, data_dir))).where("snapshot_date IS NOT NULL"),
                             path, "snapshot_date", cluster_by=("snapshot_date", "symbol"), sort_by=("snapshot_date", "symbol", "date"))

    path = version_of(spark, warehouse_for(spark, data_dir), "all_snapshots", input_digest(spark, data_dir, "daily_bar_lines"), write)
    return spark.read.schema(PT.PRICE_TABLE).parquet(path)


def _snapshot_list(spark: SparkSession, data_dir: str) -> list[dt.date]:
    return P.snapshots(price_lines(spark, data_dir))


def append_signals(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """Screen every snapshot and keep the results in a history by run date.

    All snapshots are screened in one job (the screen keyed by snapshot and
    symbol).  The history is partitioned by run date and lag; running a run
    date again replaces its partition, also when no signal is left.
    """
    S.check_lag(lag_days)
    snaps = _snapshot_list(spark, data_dir)
    table = _all_snapshot_table(spark, data_dir).where(F.col("snapshot_date").isin([str(s) for s in snaps]))
    signals = S.screen_reversals(table, lag_days, key=("snapshot_date", "symbol")).withColumnRenamed("snapshot_date", "run_date")
    path = signal_history_path(spark, data_dir)
    write_signal_history(signals, path, snaps, lag_days)
    return (spark.read.schema(SIGNAL_HISTORY).parquet(path)
            .select("run_date", "lag_days", "symbol", "signal"))


def signal_history_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the signal history, which outlives versions of the library."""
    return f"{warehouse_for(spark, data_dir, lasting=True)}/signal_history"


def write_signal_history(signals: DataFrame, path: str, run_dates: list, lag_days: int) -> None:
    """Make ``signals`` (``run_date, symbol, signal``) the history of the given run dates and lag."""
    with persisted(signals.select("run_date", "symbol", "signal")) as rows:
        for date in run_dates:
            PT.replace_partition(rows.where(F.col("run_date") == F.lit(date).cast("date")), path, run_date=date, lag_days=lag_days)


def signal_changes(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """Signals that appeared or disappeared from one snapshot's screen to the next."""
    snaps = _snapshot_list(spark, data_dir)
    table = _all_snapshot_table(spark, data_dir)
    signals = S.screen_reversals(table, lag_days, key=("snapshot_date", "symbol"))
    pairs = [(s, p) for p, s in zip([None, *snaps[:-1]], snaps)]
    previous = spark.createDataFrame(pairs, "snapshot_date date, prev_snapshot date")
    return S.signal_changes(signals, previous)


# Reference SQL (DuckDB) for the history jobs.  The merged history keeps,
# per symbol and date, the bar of the newest loaded snapshot, then labels
# the merged series.
HISTORY_CTES = r""",
merged_raw AS (
  SELECT symbol, date, arg_max(struct_pack(open, high, low, close, volume, snapshot_date), snapshot_date) AS b
  FROM price_raw GROUP BY symbol, date
),
history AS (
  SELECT symbol, date, coalesce(b.open, 0) AS open, coalesce(b.high, 0) AS high, coalesce(b.low, 0) AS low,
    coalesce(b.close, 0) AS close, coalesce(b.volume, 0) AS volume,
    coalesce(b.close - lag(b.close) OVER w, 0) AS close_change,
    CASE WHEN b.close - lag(b.close) OVER w > 0 THEN 'up' WHEN b.close - lag(b.close) OVER w < 0 THEN 'down'
         WHEN b.close - lag(b.close) OVER w = 0 THEN 'stable' END AS day_trend,
    b.snapshot_date AS source_snapshot
  FROM merged_raw WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
"""


def _with_history(tail: str) -> str:
    return "WITH " + PRICE_LOAD_CTES + HISTORY_CTES + tail


MERGE_PRICE_SNAPSHOTS_SQL = _with_history("SELECT * FROM history")

MARKET_BREADTH_SQL = _with_history("""
SELECT date, count(*) FILTER (WHERE day_trend = 'up') AS advances,
  count(*) FILTER (WHERE day_trend = 'down') AS declines,
  count(*) FILTER (WHERE day_trend = 'stable') AS unchanged,
  count(*) FILTER (WHERE day_trend IS NULL) AS unlabelled, count(*) AS symbols
FROM history GROUP BY date""")

TREND_STREAKS_SQL = _with_history(""",
g AS (SELECT symbol, date, day_trend,
        sum(CASE WHEN day_trend IS NOT DISTINCT FROM prev THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY date) AS grp
      FROM (SELECT *, lag(day_trend) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM history)),
runs AS (SELECT symbol, day_trend, grp, count(*) AS n FROM g GROUP BY ALL)
SELECT symbol, CAST(coalesce(max(n) FILTER (WHERE day_trend = 'up'), 0) AS BIGINT) AS longest_up,
  CAST(coalesce(max(n) FILTER (WHERE day_trend = 'down'), 0) AS BIGINT) AS longest_down
FROM runs GROUP BY symbol""")

TREND_TRANSITION_MATRIX_SQL = _with_history(""",
p AS (SELECT day_trend AS from_trend, lead(day_trend) OVER (PARTITION BY symbol ORDER BY date) AS to_trend FROM history),
c AS (SELECT from_trend, to_trend, count(*) AS pairs FROM p WHERE from_trend IS NOT NULL AND to_trend IS NOT NULL GROUP BY ALL)
SELECT from_trend, to_trend, pairs, pairs / sum(pairs) OVER (PARTITION BY from_trend) AS share FROM c""")

MISSING_BAR_REPORT_SQL = _with_history(""",
cal AS (SELECT DISTINCT date FROM history),
span AS (SELECT symbol, min(date) AS d0, max(date) AS d1 FROM history GROUP BY symbol)
SELECT s.symbol, c.date FROM span s JOIN cal c ON c.date > s.d0 AND c.date < s.d1
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.symbol = s.symbol AND h.date = c.date)""")

OHLC_SANITY_REPORT_SQL = _with_history("""
SELECT symbol, date, 'high_below_low' AS rule FROM history WHERE high < low
UNION ALL SELECT symbol, date, 'outside_range' FROM history WHERE open < low OR open > high OR close < low OR close > high
UNION ALL SELECT symbol, date, 'nonpositive_price' FROM history WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT symbol, date, 'zero_volume' FROM history WHERE volume = 0""")

VOLUME_SPIKES_SQL = _with_history(""",
v AS (SELECT symbol, date, volume,
        avg(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS a,
        count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS n
      FROM history)
SELECT symbol, date, volume, a AS avg_prev_20, volume / a AS ratio FROM v WHERE n = 20 AND a > 0 AND volume > 3 * a""")

SELECT_HISTORY_SQL = _with_history("""
SELECT symbol, date, open, high, low, close, volume FROM history
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND symbol IN (SELECT symbol FROM watchlist_lines)""")

STALE_SYMBOLS_SQL = "WITH " + PRICE_LOAD_CTES + """,
cal AS (SELECT DISTINCT date FROM snapshot_bars),
last AS (SELECT symbol, max(date) AS last_date FROM snapshot_bars GROUP BY symbol)
SELECT symbol, last_date, (SELECT count(*) FROM cal WHERE cal.date > last.last_date) AS bars_behind
FROM last WHERE last_date < (SELECT max(date) FROM cal)"""

BACKTEST_CTES = """,
ordered AS (SELECT symbol, date, close, day_trend, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i,
              lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) AS c5 FROM history),
runs AS (
  SELECT a.symbol, a.date, a.close, a.c5,
    count(*) FILTER (WHERE b.i > a.i - 3 AND b.day_trend IN ('up', 'stable')) AS ru,
    count(*) FILTER (WHERE b.i > a.i - 3 AND b.day_trend IN ('down', 'stable')) AS rd,
    count(*) FILTER (WHERE b.i <= a.i - 3 AND b.day_trend IN ('down', 'stable')) AS pd,
    count(*) FILTER (WHERE b.i <= a.i - 3 AND b.day_trend IN ('up', 'stable')) AS pu
  FROM ordered a JOIN ordered b ON a.symbol = b.symbol AND b.i BETWEEN a.i - 4 AND a.i
  GROUP BY a.symbol, a.date, a.close, a.c5
),
backtest AS (
  SELECT symbol, date, 'buy' AS signal, CASE WHEN close <> 0 THEN c5 / close - 1 END AS fwd_return_5
  FROM runs WHERE ru = 3 AND pd = 2
  UNION ALL
  SELECT symbol, date, 'short', CASE WHEN close <> 0 THEN c5 / close - 1 END FROM runs WHERE rd = 3 AND pu = 2
)
"""

SCREEN_BACKTEST_SQL = _with_history(BACKTEST_CTES + "SELECT * FROM backtest")

SIGNAL_HIT_RATE_SQL = _with_history(BACKTEST_CTES + """
SELECT signal, count(*) AS signals, count(fwd_return_5) AS scored,
  count(*) FILTER (WHERE (signal = 'buy' AND fwd_return_5 > 0) OR (signal = 'short' AND fwd_return_5 < 0)) AS hits,
  CASE WHEN count(fwd_return_5) > 0 THEN
    (count(*) FILTER (WHERE (signal = 'buy' AND fwd_return_5 > 0) OR (signal = 'short' AND fwd_return_5 < 0)))
    / count(fwd_return_5) END AS hit_rate,
  avg(fwd_return_5) AS mean_return
FROM backtest GROUP BY signal""")

SNAPSHOT_CORRECTIONS_SQL = "WITH " + PRICE_LOAD_CTES + """,
files AS (SELECT symbol, snapshot_date, max(date) AS last_date FROM price_labelled GROUP BY ALL),
fp AS (SELECT *, lag(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS p,
         lag(last_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS plast FROM files)
SELECT c.symbol, c.date, c.snapshot_date, CASE WHEN o.symbol IS NOT NULL THEN 'changed' ELSE 'late' END AS kind,
  o.close AS old_close, c.close AS new_close, o.volume AS old_volume, c.volume AS new_volume
FROM price_labelled c JOIN fp ON c.symbol = fp.symbol AND c.snapshot_date = fp.snapshot_date AND fp.p IS NOT NULL
LEFT JOIN price_labelled o ON o.symbol = c.symbol AND o.date = c.date AND o.snapshot_date = fp.p
WHERE (o.symbol IS NOT NULL AND (o.open <> c.open OR o.high <> c.high OR o.low <> c.low OR o.close <> c.close
                                 OR o.volume <> c.volume))
   OR (o.symbol IS NULL AND c.date <= fp.plast)"""

# The screen at lag 2 for every snapshot at once.
ALL_SNAPSHOT_SIGNALS_CTES = """,
ranked_all AS (
  SELECT snapshot_date, symbol, day_trend,
    row_number() OVER (PARTITION BY snapshot_date, symbol ORDER BY date DESC) AS rk FROM price_labelled
),
counts_all AS (
  SELECT snapshot_date, symbol,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('up', 'stable')) AS ru,
    count(*) FILTER (WHERE rk <= 3 AND day_trend IN ('down', 'stable')) AS rd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('down', 'stable')) AS pd,
    count(*) FILTER (WHERE rk BETWEEN 4 AND 5 AND day_trend IN ('up', 'stable')) AS pu
  FROM ranked_all GROUP BY ALL
),
all_signals AS (
  SELECT snapshot_date, symbol, 'buy' AS signal FROM counts_all WHERE ru = 3 AND pd = 2
  UNION ALL SELECT snapshot_date, symbol, 'short' FROM counts_all WHERE rd = 3 AND pu = 2
)
"""

APPEND_SIGNALS_SQL = "WITH " + PRICE_LOAD_CTES + ALL_SNAPSHOT_SIGNALS_CTES + """
SELECT snapshot_date AS run_date, CAST(2 AS INTEGER) AS lag_days, symbol, signal FROM all_signals"""

SIGNAL_CHANGES_SQL = "WITH " + PRICE_LOAD_CTES + ALL_SNAPSHOT_SIGNALS_CTES + """,
snaps AS (SELECT DISTINCT snapshot_date FROM price_parsed WHERE snapshot_date IS NOT NULL),
prev AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p FROM snaps)
SELECT v.snapshot_date, s.symbol, s.signal, 'new' AS status
FROM prev v JOIN all_signals s ON s.snapshot_date = v.snapshot_date
WHERE v.p IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM all_signals o WHERE o.snapshot_date = v.p AND o.symbol = s.symbol AND o.signal = s.signal)
UNION ALL
SELECT v.snapshot_date, s.symbol, s.signal, 'dropped'
FROM prev v JOIN all_signals s ON s.snapshot_date = v.p
WHERE NOT EXISTS (
  SELECT 1 FROM all_signals o WHERE o.snapshot_date = v.snapshot_date AND o.symbol = s.symbol AND o.signal = s.signal)"""

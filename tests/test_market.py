"""Jobs on prices joined with actions, industries, statements and fetch lists."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketframe.operators import actions as A
from marketframe.operators import history as H
from marketframe.operators import trend as TR
from marketframe.operators import valuation as V
from marketframe.plans import history as HP
from marketframe.plans import market as M
from marketframe.sources import current_prices as CP
from marketframe.sources.tables import read_table
from oracle import assert_same_rows

RAW = "symbol string, date date, open double, high double, low double, close double, volume bigint, source_snapshot date"
TERMS = "symbol string, ex_date date, held bigint, becomes bigint"
DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(M.sector_breadth, M.SECTOR_BREADTH_SQL), (M.next_fetch_plan, M.NEXT_FETCH_PLAN_SQL),
                                     (M.price_table_by_ticker, M.PRICE_TABLE_BY_TICKER_SQL), (M.valuation_ratios, M.VALUATION_RATIOS_SQL)],
                         ids=["sectors", "fetch plan", "by ticker", "valuation"])
def test_jobs_equal_their_reference(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


def bars(spark, closes: dict[str, list], start=DAY):
    rows = [(s, start + dt.timedelta(days=i), c, c, c, c, 100, start) for s, series in closes.items() for i, c in enumerate(series)]
    return spark.createDataFrame(rows, RAW)


def test_a_split_makes_and_hides_no_unchanged_day(spark):
    # 1 share becomes 3 on the fourth day: 100.05 is exactly three times 33.35, and 0.3 three times 0.1.
    raw = bars(spark, {"A": [99.0, 100.05, 100.05, 33.35, 33.35], "B": [0.3, 0.3, 0.3, 0.1, 0.15], "C": [3.0, None, 3.0, 1.0, 1.0]})
    later = DAY + dt.timedelta(days=9)
    terms = spark.createDataFrame([(s, DAY + dt.timedelta(days=3), 1, 3) for s in "ABC"] + [("A", later, 1, 2)], TERMS)
    got = defaultdict(list)
    for r in A.adjust_bars(raw, terms).orderBy("date").collect():
        got[r.symbol].append((r.day_trend, round(r.close, 9), r.volume, round(r.factor, 9)))
    third = round(1 / 3, 9)
    assert got["A"] == [(None, 33, 300, third), ("up", 33.35, 300, third), ("stable", 33.35, 300, third), ("stable", 33.35, 100, 1), ("stable", 33.35, 100, 1)]
    assert [t for t, *_ in got["B"]] == [None, "stable", "stable", "stable", "up"]
    assert [t for t, *_ in got["C"]] == [None, None, None, "stable", "stable"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adjusted_prices_equal_exact_fractions(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    terms = {}
    for r in sorted(read_table(spark, data_dir, "action_terms").collect(), key=lambda r: r.notice_no):
        terms[r.action_id] = (r.held, r.becomes)
    actions = defaultdict(list)
    for r in M.corporate_actions(spark, data_dir).collect():
        held, becomes = terms.get(r.id, (None, None))
        if r.action in ("split", "bonus") and r.ex_date and (held or 0) >= 1 and (becomes or 0) >= 1:
            actions[r.symbol].append((r.ex_date, Fraction(held, becomes)))
    series = defaultdict(list)
    for r in CP.current_bars(spark, HP.store_history(spark, data_dir)).collect():
        series[r.symbol].append(r)
    want, adjusted = {}, 0
    for symbol, rows in series.items():
        rows.sort(key=lambda r: r.date)
        before = None
        for r in rows:
            factor = Fraction(1)
            for ex_date, ratio in actions[symbol]:
                factor *= ratio if r.date < ex_date <= rows[-1].date else 1
            adjusted += factor != 1
            close = None if r.close is None else Fraction(repr(r.close)) * factor
            change = None if close is None or before is None else close - before
            trend = None if change is None else "up" if change > 0 else "down" if change < 0 else "stable"
            want[symbol, r.date] = (float(factor), float(close or 0), float(change or 0), float((r.volume or 0) / factor), trend)
            before = close
    got = {(r.symbol, r.date): (r.factor, r.close, r.close_change, r.volume, r.day_trend)
           for r in M.corporate_action_adjusted_prices(spark, data_dir).collect()}
    assert adjusted and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][4] == values[4] and got[key][:4] == pytest.approx(values[:4], rel=1e-12, abs=1e-9)


def test_trade_candidates_keep_every_signal(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = M.trade_candidates(spark, data_dir)
    signals = {(r.symbol, r.signal) for r in M.S.screen_reversals(M.corporate_action_adjusted_prices(spark, data_dir), 2).collect()}
    rows = found.collect()
    assert signals and {(r.symbol, r.signal) for r in rows} == signals and len(rows) == len(signals)
    industry = {r.symbol: r.industry for r in V.industries(read_table(spark, data_dir, "industry_lines")).collect()}
    ratios = {r.symbol: (r.pe, r.pb) for r in M.valuation_ratios(spark, data_dir).collect()}
    assert all(r.industry == industry.get(r.symbol, "unclassified") and (r.pe, r.pb) == ratios.get(r.symbol, (None, None)) for r in rows)
    with pytest.raises(ValueError):
        M.trade_candidates(spark, data_dir, 0)


def test_industries_add_up_to_the_market(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    history = HP.current_history(spark, data_dir)
    both = TR.sector_breadth(V.with_industry(history, V.industries(read_table(spark, data_dir, "industry_lines"))), totals=True)
    counts = ["advances", "declines", "unchanged", "unlabelled", "symbols"]
    summed = both.where("industry IS NOT NULL").groupBy("date").agg(*[F.sum(c).alias(c) for c in counts])
    totals = both.where("industry IS NULL").select("date", *counts)
    assert totals.exceptAll(summed).count() == 0 and totals.exceptAll(TR.market_breadth(history)).count() == 0


def test_fetching_what_was_planned_empties_the_plan(spark):
    days = [DAY + dt.timedelta(days=i) for i in (0, 1, 2, 4, 7, 8)]
    held = {"X": days, "gap": [days[0], days[2], days[5]], "late": days[2:], "behind": days[:4]}
    history = spark.createDataFrame([(s, d) for s, of in held.items() for d in of], "symbol string, date date")
    asked = spark.createDataFrame([("X",), ("gap",), ("gap",), ("late",), ("behind",), ("never",)], "symbol string")
    plan = {r.symbol: (r.reason, r.fetch_from, r.fetch_to) for r in H.next_fetch_plan(history, asked).collect()}
    assert plan == {"gap": ("gap", days[1], days[5]), "behind": ("behind", days[4], days[5]), "never": ("new", days[0], days[5])}
    fetched = spark.createDataFrame([(s, d) for s, (_, start, end) in plan.items() for d in days if start <= d <= end], history.schema)
    assert H.next_fetch_plan(history.union(fetched).distinct(), asked).count() == 0


def test_doubled_closes_double_all_ratios(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    history, funds = HP.current_history(spark, data_dir), M.build_fundamentals(spark, data_dir)
    once = {r.symbol: r for r in V.valuation_ratios(history, funds).collect()}
    for r in V.valuation_ratios(history.withColumn("close", 2 * F.col("close")), funds).collect():
        for name in ("market_cap", "pe", "pb"):
            assert r[name] == (None if once[r.symbol][name] is None else pytest.approx(2 * once[r.symbol][name]))


# Made-up price files whose tickers are hard on folder names.
LINES = "file_path string, line_no int, date string, open string, high string, low string, close string, volume string"


def land(spark, data_dir: str, closes: dict[str, list[str]]) -> None:
    rows = [(f"data_2024-02-01/stock_data/{s}.csv", i + 2, f"{DAY + dt.timedelta(days=i)} 00:00:00+05:30", c, c, c, c, "5")
            for s, of in closes.items() for i, c in enumerate(of)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("overwrite").parquet(f"{data_dir}/daily_bar_lines.parquet")


def test_stored_tables_follow_corrections_and_leave_held_results_alone(spark, scratch_dir):
    land(spark, scratch_dir, {"007": ["10", "11"], "7": ["1"], "B&B-x": ["2", "2"], "abc": ["3"], "ABC": ["4", "5"], "É": ["6"]})
    first, snapshot = M.price_table_by_ticker(spark, scratch_dir), HP.stale_symbols(spark, scratch_dir)
    want = {"007": (2, 11.0), "7": (1, 1.0), "B&B-x": (2, 2.0), "abc": (1, 3.0), "ABC": (2, 5.0), "É": (1, 6.0)}
    assert {r.symbol: (r.bars, r.last_close) for r in first.collect()} == want
    land(spark, scratch_dir, {"007": ["10", "20", "30"], "7": ["1"], "abc": ["3"], "ABC": ["4", "5"], "É": ["6"]})
    second = M.price_table_by_ticker(spark, scratch_dir)
    assert {r.symbol: (r.bars, r.last_close) for r in second.collect()} == {k: v for k, v in want.items() if k != "B&B-x"} | {"007": (3, 30.0)}
    assert [r.close for r in HP.merge_price_snapshots(spark, scratch_dir).where("symbol = '007'").orderBy("date").collect()] == [10, 20, 30]
    assert {r.symbol: (r.bars, r.last_close) for r in first.collect()} == want and snapshot.count() == 3

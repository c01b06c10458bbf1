"""Properties of the screen: a brute-force rule, order independence, the plan."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.operators import screen as S
from marketframe.operators.trend import label_trends


def brute_force(series: dict[str, list[float]], n: int) -> set[tuple[str, str]]:
    out = set()
    for sym, closes in series.items():
        labels = [None] + ["up" if b > a else "down" if b < a else "stable" for a, b in zip(closes, closes[1:])]
        newest = labels[::-1]
        if len(newest) < n + 3:
            continue
        recent, prior = newest[:3], newest[3:3 + n]
        if all(x in ("up", "stable") for x in recent) and all(x in ("down", "stable") for x in prior):
            out.add((sym, "buy"))
        if all(x in ("down", "stable") for x in recent) and all(x in ("up", "stable") for x in prior):
            out.add((sym, "short"))
    return out


def _frame(spark, series, seed):
    start = dt.date(2024, 1, 1)
    rows = [(sym, start + dt.timedelta(days=2 * i), float(c)) for sym, cs in series.items() for i, c in enumerate(cs)]
    random.Random(seed).shuffle(rows)
    return label_trends(spark.createDataFrame(rows, "symbol string, date date, close double"))


series_strategy = st.dictionaries(
    st.sampled_from(["A", "B&C", "007", "D-1", "E"]),
    st.lists(st.integers(min_value=1, max_value=4), min_size=1, max_size=9), min_size=1, max_size=5)


@settings(max_examples=25, deadline=None)
@given(series=series_strategy, n=st.integers(min_value=1, max_value=4), seed=st.integers(0, 1000))
def test_screen_equals_brute_force_in_any_row_order(spark, series, n, seed):
    got = {tuple(r) for r in S.screen_reversals(_frame(spark, series, seed), n).collect()}
    assert got == brute_force(series, n)


def test_screen_plan_has_one_exchange_and_a_partial_top_k(spark, scratch_dir):
    series = {f"S{i}": [10, 9, 8, 9, 10, 11] for i in range(20)}
    _frame(spark, series, 1).write.parquet(f"{scratch_dir}/bars")
    bars = spark.read.parquet(f"{scratch_dir}/bars")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = S.screen_reversals(bars, 2)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Python" not in plan

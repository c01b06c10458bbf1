"""Plan shapes the jobs rely on at scale: exchanges, partial aggregation, no Python."""

from __future__ import annotations

import re

import pytest

from marketframe.operators import history as H
from marketframe.operators import prices as P
from marketframe.operators import prints as TP
from marketframe.sources.tables import read_table


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", plan)


def test_price_load_partitions_by_symbol_once(spark, sf_small, static_plans):
    parsed = P.parse_lines(read_table(spark, sf_small, "daily_bar_lines"))
    for df in (P.load_bars(parsed), H.publish_history(H.merge_snapshots(P.raw_bars(parsed)))):
        plan = _plan(df)
        ex = _exchanges(plan)
        assert len(ex) == 2, ex
        assert sum(e.startswith("hashpartitioning(symbol") for e in ex) == 1
        # Copies collapse in a two-phase hash aggregate (map side, then reduce side).
        assert plan.count("HashAggregate(keys=[file_path") >= 2 and "Python" not in plan


def test_print_bars_combine_before_the_symbol_shuffle(spark, sf_small, static_plans):
    prints = read_table(spark, sf_small, "trade_prints").select("trade_id", "symbol", "exchange_time", "price", "qty")
    plan = _plan(TP.daily_bars(TP.dedupe_prints(prints)))
    ex = _exchanges(plan)
    assert len(ex) == 2, ex
    assert any(e.startswith("hashpartitioning(trade_id") for e in ex)
    assert "partial_sum" in plan and "partial_min_by" in plan and "Python" not in plan
    assert "SortAggregate" not in plan


def test_heavy_hitters_count_on_the_map_side(spark, sf_small, static_plans):
    plan = _plan(TP.heavy_hitters(read_table(spark, sf_small, "trade_prints")))
    assert "partial_count" in plan and "Python" not in plan
    assert len(_exchanges(plan)) == 1


def test_event_order_sorts_like_time_then_id(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from marketframe.functions.times import event_order
    t0 = dt.datetime(2024, 3, 4, 9, 15)
    rows = [(t0, 5), (t0, -9223372036854775808), (t0, 9223372036854775807), (t0 + dt.timedelta(microseconds=1), -3),
            (dt.datetime(1960, 1, 1), 0), (dt.datetime(2200, 1, 1), 1)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, id bigint")
    got = [(r.t, r.id) for r in df.orderBy(event_order(F.col("t"), F.col("id"))).collect()]
    assert got == sorted(rows)

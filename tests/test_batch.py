"""The daily run and the next-trend model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketframe.operators import model as M
from marketframe.plans import batch as B
from marketframe.plans import history as H
from oracle import assert_same_rows


def test_daily_batch_matches_reference_and_reruns_cleanly(spark, data_root):
    data_dir = f"{data_root}/odd"
    first = B.daily_batch(spark, data_dir)
    n = assert_same_rows(first, data_dir, B.DAILY_BATCH_SQL)
    again = B.daily_batch(spark, data_dir)
    assert again.count() == n


def test_model_scores_every_symbol_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = B.next_trend_model(spark, data_dir)
    history = H.merge_price_snapshots(spark, data_dir)
    assert got.count() == history.select("symbol").distinct().count() == got.select("symbol").distinct().count()
    bad = got.where(F.abs(F.col("p_up") + F.col("p_down") + F.col("p_stable") - 1) > 1e-6).count()
    assert bad == 0
    assert got.where(~F.col("predicted_trend").isin("up", "down", "stable")).count() == 0


def test_model_held_out_accuracy(spark, data_root):
    history = H.merge_price_snapshots(spark, f"{data_root}/sf0.1")
    acc, base = M.holdout_accuracy(history, dt.date(2024, 2, 1))
    # The model must at least match always guessing the commonest label.
    assert acc >= base - 0.02 and acc > 0.4

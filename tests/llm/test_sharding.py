"""Shards hold every record once, in equal counts and random order."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm import sharding


def test_fisher_yates_reaches_every_order_equally():
    times = Counter(tuple(sharding.fisher_yates(3, seed).tolist()) for seed in range(3000))
    assert len(times) == 6 and min(times.values()) > 400


def test_shards_are_even_and_gapless(spark):
    records = spark.range(2500).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    rows = sharding.write_shards(records, 7).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert sorted(r.doc_id for r in rows) == list(range(2500))
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} <= {357, 358}
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))]
    assert abs(np.corrcoef(order, range(2500))[0, 1]) < 0.1


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    kept = sharding.write_shards(odd_documents.withColumn("slot", F.lit("old")), 3)
    assert sorted(map(str, (r[:4] for r in kept.select(odd_documents.columns).collect()))) == sorted(map(str, (r[:4] for r in odd_documents.collect())))
    assert sharding.write_shards(no_documents, 3).count() == 0

"""Targets, permutations and the mix itself."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import mixing
from marketframe.llm.queries import cycle_weights, mix_sources


def test_shares_stop_at_three_times_the_size():
    assert mixing.share_targets([10, 90], [1, 1]) == [30, 70]
    assert mixing.share_targets([1, 2, 97], [5, 5, 1]) == [3, 6, 91]
    assert mixing.share_targets([0, 5], [9, 1]) == [0, 5]
    assert mixing.share_targets([], []) == []


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutations_are_one_to_one(size):
    out = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))
    assert sorted(out.tolist()) == list(range(size))


def test_draws_meet_every_quota():
    shards = [mixing.draw_shard([40000, 3, 9000], shard, seed=1) for shard in range(3)]
    drawn, before = (np.array(counts) for counts in zip(*shards))
    assert drawn.sum(axis=0).tolist() == [40000, 3, 9000]
    assert drawn.sum(axis=1)[:-1].tolist() == [mixing.SHARD_BLOCKS] * 2
    assert before.tolist() == (np.cumsum(drawn, axis=0) - drawn).tolist()


def test_every_slot_takes_its_own_block(spark):
    sources = spark.createDataFrame([(0, "a", 2560000, 5120000.0, 20000, 1), (1, "b", 0, 0.0, 0, 1), (2, None, 1280000, 640000.0, 10000, 1)],
                                    "source_no int, source string, source_size long, target double, blocks long, groups long")
    slots = mixing.fill_slots(spark, sources).collect()
    assert len({(r.shard, r.slot) for r in slots}) == len({(r.source_no, r.turn, r.block) for r in slots}) == len(slots) == 45000
    assert {(r.source_no, r.turn) for r in slots} == {(0, 0), (0, 1), (2, 0)}


def test_sources_come_near_their_targets(spark, sf_medium):
    rows = mix_sources(spark, sf_medium)
    by_source = rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 0.03 * r.target + mixing.BLOCK_WORDS for r in by_source)
    assert rows.where("taken > 3 * size").count() == 0
    assert sorted(rows.collect()) == sorted(mix_sources(spark, sf_medium).collect())


def test_mixed_text_is_what_was_planned(odd_documents, no_documents):
    placed, sources = mixing.place_documents(odd_documents, cycle_weights)
    planned = mixing.mix_plan(placed, sources).agg(F.sum("words")).first()[0]
    mixed = mixing.mix_documents(odd_documents, cycle_weights)
    assert mixed.columns == odd_documents.columns
    assert sum(len(r.text.split(" ")) - r.text.endswith(" ") for r in mixed.where("doc_id = 8").collect()) <= 3 * 40000
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] == planned
    assert mixing.mix_documents(no_documents, cycle_weights).count() == 0

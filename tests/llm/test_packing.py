"""Packed sequences hold every token once, in the sources' proportions, and nearly without padding."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketframe.llm import packing
from marketframe.llm.queries import tokenizer_spec


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole(docs, spec):
    """Ids of every document as the tokenizer gives them for the whole text."""
    tokenizer = Tokenizer.from_str(spec)
    return Counter((r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])) for r in docs.collect())


def check(docs, pieces, spec, length):
    texts, places = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        texts[p.doc_id, p.doc_tokens].append((p.start, tuple(ids.tolist())))
        places[p.sequence_id].append((p.offset, p.length))
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [0, *np.cumsum([n for _, n in found])[:-1].tolist()]
    sizes = [sum(n for _, n in found) for found in places.values()]
    assert all(s == length or s < length and s & (s - 1) == 0 for s in sizes)
    want = defaultdict(list)
    for (doc_id, ids), times in whole(docs, spec).items():
        want[doc_id, len(ids)] += [ids] * times
    assert set(want) == set(texts)
    for key, copies in want.items():  # every place of every copy is covered once
        starts = Counter((s + k, t) for s, ids in texts[key] for k, t in enumerate(ids))
        assert starts == Counter(place for ids in copies for place in enumerate(ids))
    return sizes


def test_sample_documents_in_several_parts(spark, sample_documents, spec):
    packed = packing.pack(sample_documents, spec, 1, part_tokens=50_000)
    pieces = packed.collect()
    sizes = check(sample_documents, pieces, spec, packing.SEQUENCE_TOKENS)
    assert sizes.count(packing.SEQUENCE_TOKENS) > 0.9 * len(sizes) - 20
    source = {r.doc_id: r.source for r in sample_documents.collect()}
    share, mix = Counter(), defaultdict(Counter)
    for p in pieces:
        share[source[p.doc_id]] += p.length
        mix[p.sequence_id][source[p.doc_id]] += p.length
    tokens = sum(share.values())
    full = [m for m in mix.values() if sum(m.values()) == packing.SEQUENCE_TOKENS]
    far = [abs(m[s] - packing.SEQUENCE_TOKENS * n / tokens) for m in full for s, n in share.items()]
    assert max(far) < 3 * packing.LEAST_PIECE and np.mean(far) < packing.LEAST_PIECE


def test_odd_documents_and_no_documents(spark, odd_documents, no_documents, spec):
    docs = odd_documents.selectExpr("*", "1 AS part", "2 AS start", "3 AS ids").unionByName(spark.createDataFrame(
        [(20, "a\x1cb\x1f c　d\u0085e don't <|endoftext|>x ́y İ", "en", "a")], odd_documents.schema), allowMissingColumns=True)
    for part_tokens in (1000, packing.PART_TOKENS):
        pieces = packing.pack(docs, spec, 1, 256, part_tokens)
        check(docs, pieces.collect(), spec, 256)
    assert packing.pack(no_documents, spec, 1).count() == 0


def test_sequences_join_their_pieces_in_order(spark, odd_documents, spec):
    pieces = packing.pack(odd_documents, spec, 1, 256)
    got = {r.sequence_id: r.ids for r in packing.sequences(pieces).collect()}
    want = defaultdict(bytes)
    for p in sorted(pieces.collect(), key=lambda p: p.offset):
        want[p.sequence_id] += p.ids
    assert got == {k: bytearray(v) for k, v in want.items()}


def test_parts_share_queues_without_loss(spark):
    rows = [(i, "ab"[i % 7 == 0], b"\0" * 4 * n, n, i % 3, None) for i, n in enumerate([1, 50, 7, 3, 900, 2, 2, 41] * 4)]
    counted, done = Counter(), []
    for i, queue, ids, n, block, _ in rows:
        done.append((i, queue, ids, n, block, counted[queue, block]))
        counted[queue, block] += n
    encoded = spark.createDataFrame(done, "doc_id long, queue string, ids binary, n long, block long, before long")
    parts = packing.deal_parts(encoded, 97).withColumn("n", F.octet_length("ids") / 4)
    for queue, size in encoded.groupBy("queue").agg(F.sum("n")).collect():
        at = 0
        for r in parts.where(F.col("queue") == queue).orderBy("at").collect():
            assert r.at == at
            at += r.n
        assert at == size

"""Word and tree scores against plain Python; held-out texts gain from training."""

import functools
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm import context_tree
from marketframe.llm.queries import score_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


def kt(counts):
    """Probability that the Krichevsky-Trofimov estimator gives a sequence with these counts of zeros and ones."""
    p, seen = 1.0, [0, 0]
    for bit in (0, 1):
        for _ in range(counts[bit]):
            p *= (seen[bit] + 0.5) / (sum(seen) + 1)
            seen[bit] += 1
    return p


def plain_score(text, training):
    """Context-tree weighting written as its recursion, over Python lists of (context, decision, bit)."""
    def decisions(t):
        data = bytes(context_tree.DEPTH) + t + b"\0"
        for i in range(context_tree.DEPTH, len(data)):
            for level in range(8):
                yield data[i - context_tree.DEPTH:i][::-1], (level, data[i] >> 8 - level), data[i] >> 7 - level & 1

    counts = {}
    for t in training:
        for context, node, bit in decisions(t):
            for depth in range(context_tree.DEPTH + 1):
                counts.setdefault((context[:depth], node), [0, 0])[bit] += 1

    @functools.cache
    def coded(context, node):
        own = kt(counts[context, node])
        if len(context) == context_tree.DEPTH:
            return own
        longer = math.prod(coded(c, n) for c, n in counts if n == node and len(c) == len(context) + 1 and c[:-1] == context)
        return own / 2 + longer / 2

    def one(context, node, depth=0):
        zeros, ones = counts[context[:depth], node]
        own = (ones + 0.5) / (zeros + ones + 1)
        if depth == context_tree.DEPTH or (context[:depth + 1], node) not in counts:
            return own
        stay = kt((zeros, ones)) / 2 / coded(context[:depth], node)
        return stay * own + (1 - stay) * one(context, node, depth + 1)

    total = 0.0
    for context, node, bit in decisions(text):
        p = one(context, node) if (b"", node) in counts else 0.5
        total += math.log10(p if bit else 1 - p)
    return total


def test_scores_equal_the_recursion(spark, monkeypatch):
    texts = ["abababac", "babab", "abc abd", "xyz", "", "ab ab é", "abababac", "zzab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    training = [t.encode() for t in texts[:5]]
    expected = [plain_score(t.encode(), training) for t in texts]
    for frequent in (context_tree.FREQUENT_RUNS, 5):
        monkeypatch.setattr(context_tree, "FREQUENT_RUNS", frequent)
        monkeypatch.setattr(context_tree, "BRANCH_RUNS", frequent)
        scores = {r.doc_id: r.score for r in context_tree.score(docs, F.col("doc_id") < 5).collect()}
        assert all(math.isclose(scores[i], e, rel_tol=1e-5) for i, e in enumerate(expected)), (scores, expected)


def test_word_scores_equal_plain_python(spark, sf_small, sample_documents):
    texts = {r.doc_id: tokens(r.text) for r in sample_documents.collect()}
    count = Counter(t for i, ts in texts.items() if zlib.crc32(str(i).encode()) % 10 for t in ts)
    n, distinct = sum(count.values()), len(count)
    rows = score_documents(spark, sf_small).collect()
    for r in rows:
        mine = texts[r.doc_id]
        expected = sum(math.log10((count[t] + 0.1) / (n + 0.1 * (distinct + 1))) for t in mine)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(count[t] > 0 for t in mine), n)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9)


def test_held_out_texts_cost_less_than_by_byte_frequency(spark, sf_small, sample_documents):
    held_out = {r.doc_id: r.score for r in score_documents(spark, sf_small).collect() if r.held_out}
    texts = {r.doc_id: (r.text or "").translate(LOWER).encode() + b"\0" for r in sample_documents.collect()}
    seen = np.bincount(np.frombuffer(b"".join(t for i, t in texts.items() if i not in held_out), np.uint8), minlength=256) + 0.5
    logs = np.log10(seen / seen.sum())
    plain = sum(logs[np.frombuffer(texts[i], np.uint8)].sum() for i in held_out)
    assert sum(held_out.values()) > 0.75 * plain


def test_rare_words_are_joined(monkeypatch, sample_documents):
    whole = context_tree.score(sample_documents, F.lit(True)).select("doc_id", "n_known", "base_score").collect()
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", 10)
    few = context_tree.score(sample_documents, F.lit(True)).select("doc_id", "n_known", "base_score").collect()
    few = {r.doc_id: r for r in few}
    assert all(r.n_known == few[r.doc_id].n_known and math.isclose(r.base_score, few[r.doc_id].base_score, rel_tol=1e-9) for r in whole)


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    scored = context_tree.score(odd_documents, F.col("doc_id") < 5)
    assert scored.count() == odd_documents.count()
    assert scored.where(F.col("score").isNull() | F.isnan("score") | (F.col("score") >= 0)).count() == 0
    assert context_tree.score(odd_documents, F.lit(False)).where("n_known > 0").count() == 0
    assert context_tree.score(no_documents, F.lit(True)).count() == 0

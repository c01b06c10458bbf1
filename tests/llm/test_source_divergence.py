"""Divergences against plain Python over whole documents."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketframe.llm import source_divergence as divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def compare_sources(docs, least, top=10):
    documents, counts = defaultdict(Counter), defaultdict(dict)
    for text, lang, source in docs:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        documents[lang or ""].update(set(found))
        counts[lang or ""].setdefault(source or "", Counter()).update(found)
    rows = set()
    for lang, groups in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        share = {}
        for source, n in [*groups.items(), (None, sum(groups.values(), Counter()))]:
            total = sum(n[t] for t in kept)
            share[source] = {t: 1 + 10**9 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}
        for source, n in groups.items():
            apart = lambda other, t: (share[source][t] - share[other][t]) ** 2 // (share[source][t] + share[other][t])
            pairs = [(sum(apart(other, t) for t in kept), other) for other in groups if other != source]
            terms = [(apart(None, t), t) for t in kept if n[t] and share[source][t] > share[None][t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ordered = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                rows |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return rows


@pytest.mark.parametrize("stripes", [divergence.STRIPES, 50])
def test_sample_documents(spark, sample_documents, stripes, monkeypatch):
    monkeypatch.setattr(divergence, "STRIPES", stripes)
    docs = [(r.text, r.lang, r.source) for r in sample_documents.collect()]
    assert {tuple(r) for r in divergence.divergences(sample_documents).collect()} == compare_sources(docs, 10)


def test_odd_documents(spark, odd_documents):
    docs = [(r.text, r.lang, r.source) for r in odd_documents.collect()]
    clashing = odd_documents.selectExpr("*", "1 AS term", "2 AS item", "3 AS n")
    for least in (1, 2, 100):
        got = [tuple(r) for r in divergence.divergences(clashing, least).collect()]
        assert set(got) == compare_sources(docs, least) and len(got) == len(set(got))


def test_an_empty_table_has_no_rows(no_documents):
    assert divergence.divergences(no_documents).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([1, 10**12 + 7, 9 * 10**15 - 1]), np.array([9 * 10**15])
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * int(c) // int(total[0]) for c in counts]

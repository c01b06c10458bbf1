"""Signatures estimate weighted similarity; groups equal a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm import near_dups


def grouped(docs):
    """Groups by comparing every document with every other."""
    sets = {}
    for row in docs:
        words = (row.text or "").split()
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {row.text or ""}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if b < a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: root(i) for i in ids}


def test_signatures_estimate_weighted_similarity():
    random = np.random.default_rng(3)
    keys, weights = random.integers(0, 2**63, 300).astype(np.uint64), random.uniform(0.1, 4, 300)
    other = weights * random.uniform(0.5, 1.5, 300)
    signatures = near_dups.dart_signatures(np.tile(keys, 2), np.concatenate((weights, other)), np.repeat([0, 1], 300), 3, 2000)
    true = np.minimum(weights, other).sum() / np.maximum(weights, other).sum()
    assert abs((signatures[0] == signatures[1]).mean() - true) < 0.05
    assert len(set(signatures[2].tolist())) == 1  # the third set is empty


def test_groups_equal_a_full_comparison(sample_documents):
    found = near_dups.near_duplicate_classes(sample_documents).collect()
    assert {r.doc_id: r.class_id for r in found} == grouped(sample_documents.select("doc_id", "text").collect())


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    found = near_dups.near_duplicate_classes(odd_documents).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == odd_documents.count()
    assert classes[1] == classes[2] == classes[3] == 1 and classes[4] == classes[5] == 4 and classes[None] is None
    kept = near_dups.drop_near_duplicates(odd_documents.selectExpr("*", "1 AS key"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({c or 0 for c in classes.values()})
    assert near_dups.drop_near_duplicates(no_documents).count() == 0


def test_texts_edited_from_one_original_share_its_group(spark):
    # Made up for the test: each text changes 4 of 200 words, so it is near the original but not near the others.
    random = np.random.default_rng(5)
    original = [f"w{i}" for i in range(200)]
    texts = [original]
    for copy in range(300):
        edited = list(original)
        for place in random.choice(np.arange(5, 195, 6), 4, replace=False):
            edited[place] = f"edit{copy}"
        texts.append(edited)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in near_dups.near_duplicate_classes(docs).collect()} == {0}


def test_every_link_in_a_bucket_is_found(spark, monkeypatch):
    # Made up for the test: each text leaves out 15 of 100 passages; only 40 pairs leave out nearly the same ones.
    random = np.random.default_rng(7)
    passages = [" ".join(f"w{i}x{k}" for k in range(8)) for i in range(100)]
    left_out = [random.permutation(100)[:15] for _ in range(210)]
    left_out += [np.concatenate((some[:12], np.setdiff1d(np.arange(100), some)[:3])) for some in left_out[:40]]
    texts = [" ".join(passages[i] for i in np.setdiff1d(np.arange(100), some)) for some in left_out]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: i - 210 if i >= 210 else i for i in range(250)}
    monkeypatch.setattr(near_dups, "band_keys", lambda text: F.array(F.lit(1).cast("long")))  # one bucket holds all
    for block in (near_dups.BLOCK, 30000):
        monkeypatch.setattr(near_dups, "BLOCK", block)
        assert {r.doc_id: r.class_id for r in near_dups.near_duplicate_classes(docs).collect()} == expected

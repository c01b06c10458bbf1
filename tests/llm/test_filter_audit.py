"""The fold over filter orders against running every order over every document."""

import re
from collections import Counter
from itertools import permutations

from marketframe.llm.filter_audit import COUNTS, audit_orders, count_masks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text, earlier):
    words = WORD.findall(text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "E": earlier}


def run_all_orders(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    rows, shapley = Counter(), Counter()
    for i, text, source in docs:
        fails = failed(text or "", any(j is not None and i is not None and j < i and (t or "") == (text or "") for j, t, _ in docs))
        for order in map("".join, permutations("ABCDE")):
            present = True
            for step, f in enumerate(order, 1):
                key = (source or "", order, step)
                rows[key, "kept"] += present and not fails[f]
                rows[key, "removed"] += present and fails[f]
                rows[key, "redundant"] += not present and fails[f]
                rows[key, "unique_fails"] += fails[f] and sum(fails.values()) == 1
                rows[key, "good_lost"] += present and fails[f] and i in good
                rows[key, "toxic_lost"] += present and fails[f] and i in toxic
                shapley[source or "", f] += present and fails[f]
                present = present and not fails[f]
    parts = {source or "" for _, _, source in docs}
    return {(p, o, s): (*[rows[(p, o, s), c] for c in COUNTS], shapley[p, o[s - 1]])
            for p in parts for o in map("".join, permutations("ABCDE")) for s in range(1, 6)}


def check(spark, docs, labels):
    cells = count_masks(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): (*[r[c] for c in COUNTS], r.shapley) for r in audit_orders(cells).collect()}
    assert got == run_all_orders([(r.doc_id, r.text, r.source) for r in docs.collect()], labels)


def test_odd_documents_in_every_order(spark, odd_documents):
    check(spark, odd_documents.selectExpr("*", "1 AS part", "2 AS mask", "'x' AS n"), [(1, 1, 0), (2, 1, None), (2, 0, 1), (3, None, 1), (7, 1, 1)])


def test_sample_documents_in_every_order(spark, sample_documents, sf_small):
    labels = [tuple(r) for r in spark.read.parquet(f"{sf_small}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    check(spark, sample_documents, labels)


def test_an_empty_table_has_no_parts(spark, no_documents):
    assert audit_orders(count_masks(no_documents, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0

"""Word statistics against plain Python; the language model's probabilities; what is kept."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words, seen, again, covered = WORD.findall(text), set(), 0, set()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 5))
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(covered)


def test_statistics_equal_plain_python(odd_documents, sample_documents):
    for docs in (odd_documents, sample_documents):
        for row in docs.select("text", rules.word_statistics(F.col("text")).alias("s")).collect():
            assert tuple(row.s) == counted(row.text)


def test_model_probabilities_add_up_to_one():
    text = np.frombuffer(b"abracadabra abracadabra abra cadabra" * 3, dtype=np.uint8).astype(np.int64)
    grams, n = np.unique(text[:-2] << 16 | text[1:-1] << 8 | text[2:], return_counts=True)
    model = rules.KneserNey(grams, n)
    for context in (b"ab", b"ra", b"zz", b"bz"):
        start = context[0] << 16 | context[1] << 8
        assert abs(np.exp(model.log_probability(start + np.arange(256))).sum() - 1) < 1e-6


def test_noise_is_rejected_and_prose_is_kept(spark, sample_documents):
    noise = "".join(chr(0x4E00 + k * 7 % 5000) + (" " if k % 4 == 0 else "") for k in range(800))  # made up for the test
    docs = sample_documents.select("doc_id", "text", "lang").unionByName(spark.createDataFrame([(-1, noise, "en")], "doc_id long, text string, lang string"))
    measured = rules.measure(docs, rules.fit(docs))
    kept = {r.doc_id: (r.kept, r.base_failed) for r in rules.judge(measured, rules.bands(measured)).collect()}
    assert kept[-1] == (False, False)
    passed = [k for k, failed in kept.values() if not failed]
    assert sum(passed) > 0.95 * len(passed)


def test_limits_part_labelled_junk_from_good_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    measured = rules.measure(docs, rules.fit(docs)).drop("text").cache()
    judged = rules.judge(measured, rules.bands(measured)).where("NOT base_failed")
    labelled = judged.join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    kept = {r.quality: r.share for r in labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.35 and kept[1] > 0.95


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    for docs in (odd_documents.withColumn("words", F.lit(1)), no_documents):
        measured = rules.measure(docs, rules.fit(docs))
        assert rules.judge(measured, rules.bands(measured)).count() == docs.count()

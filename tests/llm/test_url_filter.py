"""Rules by longest match; the model's accuracy on addresses it has not seen."""

import pytest
from pyspark.sql import functions as F

from marketframe.llm.queries import URL_RULES
from marketframe.llm.url_filter import judge_urls

CASES = {
    "http://A.Example.COM/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/x?y=/fr/": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, None),
    "http://a.net/es/#x": ("a.net", "/es/", "net/es/", "block"),
    "no address": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
}


def test_rules(spark):
    urls = spark.createDataFrame([(u, "kept") for u in CASES] * 2, "url string, match string")
    rows = judge_urls(urls, URL_RULES).collect()
    assert len(rows) == 2 * len(CASES) and {r.match for r in rows} == {"kept"}
    for row in rows:
        host, path, rule, verdict = CASES[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_nothing_to_learn_allows_the_rest(spark):
    assert {r.verdict for r in judge_urls(spark.createDataFrame([("http://a.org/",)], "url string"), URL_RULES).collect()} == {"allow"}
    assert judge_urls(spark.createDataFrame([], "url string"), URL_RULES).count() == 0


def test_model_is_right_on_unseen_addresses(spark):
    # Made up for the test: blocked shops carry digits and hyphens in their hosts.
    good = F.concat(F.lit("https://news"), F.char(F.col("id") % 26 + 97), F.lit(".test/story/"), "id")
    bad = F.concat(F.lit("http://best-"), F.col("id") * 7919, F.lit("-pills.test/buy?a=1&b="), "id")
    rows = spark.range(1200).select("id", F.when(F.col("id") % 3 == 0, bad).otherwise(good).alias("url"))
    known = rows.where("id < 900").withColumn("url", F.replace("url", F.lit(".test/"), F.lit(".known/")))
    good_rules = [r._replace(host="known", path=path, verdict=v) for r, path, v in zip(URL_RULES, ("/story/", "/buy"), ("allow", "block"))]
    judged = judge_urls(known.unionByName(rows.where("id >= 900")), good_rules).where("id >= 900").collect()
    assert sum((r.verdict == "block") == (r.id % 3 == 0) for r in judged) > 0.95 * len(judged)

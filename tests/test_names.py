"""Name cleaning and matching, checked against brute-force reference SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketframe.functions.names import clean_name, score, normalise, sort_words
from marketframe.operators import names as N
from marketframe.plans import names as NM
from marketframe.sources.tables import read_table
from oracle import assert_same_rows

CASES = [
    (NM.clean_company_names, NM.CLEAN_COMPANY_NAMES_SQL),
    (NM.dedupe_listing, NM.DEDUPE_LISTING_SQL),
    (NM.duplicate_listing_names, NM.DUPLICATE_LISTING_NAMES_SQL),
    (NM.match_exact, NM.MATCH_EXACT_SQL),
    (NM.match_fuzzy, NM.MATCH_FUZZY_SQL),
    (NM.fuzzy_candidates_top3, NM.FUZZY_CANDIDATES_TOP3_SQL),
    (NM.fuzzy_match_review_queue, NM.FUZZY_MATCH_REVIEW_QUEUE_SQL),
    (NM.resolve_workbook_symbols, NM.RESOLVE_WORKBOOK_SYMBOLS_SQL),
    (NM.pick_workbook_source, NM.PICK_WORKBOOK_SOURCE_SQL),
    (NM.listing_name_clusters, NM.LISTING_NAME_CLUSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_cleaning_examples(spark):
    rows = [("7X ROBOTICS (ASIA) LTD",), ("A&B CO-OP LTD.",), ("HARBOUR MILLS LTD",), ("ZZZZ",), ("  SEÑOR  FOODS LTD ",)]
    got = [r.n for r in spark.createDataFrame(rows, "raw string").select(clean_name(F.col("raw")).alias("n")).collect()]
    assert got == ["7X Robotics (Asia) Limited", "A&B Co-Op Limited.", "Harbour Mills Limited", "Zzzz",
                   "  Señor  Foods Limited "]


def test_scores_of_hand_made_names(spark):
    pairs = [("A&B Co-Op Limited.", "a&b co-op limited", 100), ("Harbor Mills Limited", "harbour mills limited", 95),
             ("Mills Harbour Limited", "harbour mills limited", 100), ("Zzzz", "harbour mills limited", 0)]
    df = spark.createDataFrame(pairs, "a string, b string, want int")
    na, nb = normalise(F.col("a")), normalise(F.col("b"))
    got = df.select(score(na, sort_words(na), nb, sort_words(nb)).alias("s"), "want").collect()
    assert [r.s for r in got] == [r.want for r in got]


def test_hand_made_listing_resolution(spark):
    listing = spark.createDataFrame(
        [(1, "7XROB", "7X Robotics (Asia) Limited"), (2, "ABCOOP", "A&B Co-Op Limited"),
         (3, "OLDM", "Harbour Mills Limited"), (4, "HBM", "HARBOUR MILLS LIMITED")],
        "line_no bigint, symbol string, name string")
    raw = ["7X ROBOTICS (ASIA) LTD", "HARBOUR MILLS LTD", "A&B CO-OP LTD.", "HARBOR MILLS LTD",
           "MILLS HARBOUR LTD", "ZZZZ"]
    cells = spark.createDataFrame([(f"w{i}.xlsx", "Data Sheet", 5, 1, 1, r) for i, r in enumerate(raw)],
                                  "path string, sheet string, sheet_no int, row_no int, col_no int, value string")
    names = N.clean_company_names(cells)
    got = {r.path: (r.symbol, r.method, r.score)
           for r in N.resolve_symbols(names, N.dedupe_listing(listing)).collect()}
    assert got == {"w0.xlsx": ("7XROB", "exact", 100), "w1.xlsx": ("HBM", "exact", 100),
                   "w2.xlsx": ("ABCOOP", "fuzzy", 100), "w3.xlsx": ("HBM", "fuzzy", 95),
                   "w4.xlsx": ("HBM", "fuzzy", 100), "w5.xlsx": ("7XROB", "fuzzy", 0)}
    strict = {r.path: r.symbol for r in N.match_fuzzy(names, N.dedupe_listing(listing), min_score=60).collect()}
    assert strict["w5.xlsx"] is None


def test_blocked_match_error_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = {r.path: r.score for r in NM.match_fuzzy(spark, data_dir).collect()}
    blocked = NM.fuzzy_match_blocked(spark, data_dir).collect()
    assert {r.path for r in blocked} == set(exact)
    assert all(r.symbol is not None for r in blocked)
    assert all(r.score <= exact[r.path] for r in blocked)
    assert sum(r.score == exact[r.path] for r in blocked) >= 0.99 * len(blocked)


def test_source_picking_breaks_ties_deterministically(spark):
    resolved = spark.createDataFrame(
        [("b.xlsx", "X", "HBM", "fuzzy", 95), ("a.xlsx", "X", "HBM", "fuzzy", 95), ("c.xlsx", "X", "HBM", "exact", 95),
         ("d.xlsx", "Y", "ABC", "fuzzy", 80), ("e.xlsx", "Y", "ABC", "fuzzy", 90), ("f.xlsx", "Z", None, "fuzzy", 10)],
        "path string, name string, symbol string, method string, score int")
    got = {(r.symbol, r.path): r.kept for r in N.pick_source(resolved).collect()}
    assert got == {("HBM", "a.xlsx"): False, ("HBM", "b.xlsx"): False, ("HBM", "c.xlsx"): True,
                   ("ABC", "d.xlsx"): False, ("ABC", "e.xlsx"): True}


def test_few_listed_names_still_fill_every_rank(spark):
    # Made-up names: only one shares a trigram with the query.
    listing = spark.createDataFrame([("acme steel limited", "ACME", 1), ("zq", "ZQ", 2), ("wxy", "WXY", 3), ("jjjj kkkk", "JK", 4)],
                                    "name_key string, symbol string, first_line long")
    queries = spark.createDataFrame([("q", "acme steal limited")], "qid string, text string")
    ranked = N.fuzzy_rank(queries, N.listing_keys(listing), 3).orderBy("rank").collect()
    assert [r.rank for r in ranked] == [1, 2, 3] and ranked[0].symbol == "ACME"


@pytest.mark.parametrize("k", [1, 3])
def test_ranking_equals_comparing_every_pair(spark, k):
    # Made-up names of few syllables, so that many are close and many score alike.
    chance = random.Random(k)
    name = lambda: " ".join("".join(chance.choices(["ka", "lo", "mi", "t", "en"], k=chance.randint(1, 4))) for _ in range(chance.randint(0, 4))) + chance.choice(["", " limited"])
    listed = {name(): i for i in range(400)}
    keys = N.listing_keys(spark.createDataFrame([(n, f"S{i}", i) for n, i in listed.items()], "name_key string, symbol string, first_line long"))
    queries = spark.createDataFrame([(i, name()) for i in range(150)], "qid int, text string")
    nq, nk = normalise(F.col("text")), F.col("norm")
    every = queries.crossJoin(keys).withColumn("score", score(nq, sort_words(nq), nk, F.col("sorted")))
    rank = F.row_number().over(Window.partitionBy("qid").orderBy(F.desc("score"), "first_line"))
    want = {tuple(r) for r in every.withColumn("rank", rank).where(F.col("rank") <= k).select("qid", "rank", "name_key", "score").collect()}
    assert {tuple(r) for r in N.fuzzy_rank(queries, keys, k).select("qid", "rank", "name_key", "score").collect()} == want


def test_well_matched_names_meet_few_listed_names(spark, data_root):
    """The listing grows tenfold; what its good matches are compared with does not."""
    met = {}
    for folder in ("sf0.01", "sf0.1"):
        lookup = N.dedupe_listing(read_table(spark, f"{data_root}/{folder}", "listing_lines"))
        keys = N.listing_keys(lookup).where("length(norm) > 12")
        index = N._gram_index(keys)
        misspelt = keys.select(F.col("name_key").alias("qid"), F.concat(F.lit("x"), F.substring("norm", 2, 1000)).alias("text"))  # one letter off
        forms = N._forms(misspelt, "text")
        grams = N._rarest_first(forms.select("qid", "norm", "sorted"), ["qid"], index)
        needed = forms.select("qid", N._grams_needed(F.length("norm"), F.lit(95)).alias("needed"))
        pairs = (grams.join(needed, "qid").where("rank <= needed").join(index, ["form", "gram"]).select("qid", "name_key", "needed").distinct()
                 .join(forms.select("qid", F.col("norm").alias("q_norm"), F.col("sorted").alias("q_sorted")), "qid")
                 .join(keys.select("name_key", F.col("norm").alias("k_norm"), F.col("sorted").alias("k_sorted")), "name_key"))
        met[folder] = pairs.where(N._may_reach(F.col("needed"))).count() / keys.count()
    assert met["sf0.1"] < met["sf0.01"] + 0.5, met


def test_comparing_every_name_is_spread_over_tasks(spark, monkeypatch):
    """A comparison in full makes every pair once, and no task makes more than a few groups of them."""
    monkeypatch.setattr(N, "GROUP", 50)
    names = spark.range(300).select(F.col("id").alias("name_id"), F.lit("made up").alias("k_norm"), F.lit("made up").alias("k_sorted"), F.lit(7).alias("k_len"))
    texts = spark.range(200).select(F.col("id").alias("text_id"), F.lit("made up").alias("q_norm"), F.lit("made up").alias("q_sorted"),
                                    F.lit(7).alias("q_len"), F.lit(90).alias("beat"))
    pairs = N._compare_all(texts, names, (200, 300))
    made = [r["count"] for r in pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(made) == 200 * 300 == pairs.select("text_id", "name_id").distinct().count()
    assert max(made) < 200 * 300 / 3


def test_review_queue_with_small_groups_of_names(spark, sf_medium, monkeypatch):
    """Doubtful matches do not depend on how the names are dealt over tasks."""
    monkeypatch.setattr(N, "GROUP", 7)
    monkeypatch.setattr(N, "LOOKED_UP", 20)
    assert_same_rows(NM.fuzzy_match_review_queue(spark, sf_medium), sf_medium, NM.FUZZY_MATCH_REVIEW_QUEUE_SQL)


def test_resolution_with_small_groups_of_names(spark, sf_medium, monkeypatch):
    """The tickers that statements are stored under do not depend on how the names are dealt over tasks."""
    monkeypatch.setattr(N, "GROUP", 7)
    monkeypatch.setattr(N, "LOOKED_UP", 20)
    lookup = N.dedupe_listing(read_table(spark, sf_medium, "listing_lines"))
    names = N.clean_company_names(read_table(spark, sf_medium, "workbook_cells"))
    assert_same_rows(N.resolve_symbols(names, lookup), sf_medium, NM.RESOLVE_WORKBOOK_SYMBOLS_SQL)

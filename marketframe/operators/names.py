"""Resolving company workbooks to listed tickers.

Exact matching is an equi-join on the case-free key.  Fuzzy matching ranks
listed names by the score of ``marketframe.functions.names`` and must find
the true best name over the whole listing without scoring every pair:

1. **Rarest trigrams first.**  One edit changes at most three of a text's
   trigrams (of the normalised text, or of its sorted-word form).  So a listed
   name within edit distance ``d`` holds at least one of any ``3d + 1`` trigrams
   of a workbook name, and the rarest ones lead to the fewest listed names.
2. **A score to beat.**  Some names found by the ``PROBES`` rarest trigrams are
   scored.  The best of them limits the edit distance that a better name can
   have, and so the number of trigrams that must be looked up.  Of the names they
   lead to, only those that share enough trigrams are compared letter by letter.
3. **Remainder.**  Where those trigrams lead to too many names, or a name has too
   few trigrams, it is compared with every listed name.  The edit distance
   stops as soon as the score to beat is out of reach, and only names that
   reach it are ranked.

Equal texts are matched once.  The number of tasks follows the number of pairs, so that
what a task holds does not grow with the listing.  The approximate variant ranks
only names that share a trigram, if there are any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.names import clean_name, name_key, normalise, ratio, sort_words, trigrams
from marketframe.operators.graph import connected_components
from marketframe.session import cut

# Sheet position, row and column of the company name in a workbook (B1 of the sixth sheet).
NAME_SHEET_NO, NAME_ROW, NAME_COL = 5, 1, 1
# Trigrams of each form that lead to the first candidates, and about how many names are taken of each.
PROBES, PROBED_NAMES = 3, 200
# Most entries of the trigram index that are looked up for one workbook name.
LOOKED_UP = 1000
# Pairs of names that one task makes, and names on each side of a comparison in full.
PAIRS_PER_TASK, GROUP = 1_000_000, 1000


def workbook_names(cells: DataFrame) -> DataFrame:
    """``path, raw_name`` from B1 of each workbook's sixth sheet."""
    return (cells.where((F.col("sheet_no") == NAME_SHEET_NO) & (F.col("row_no") == NAME_ROW)
                        & (F.col("col_no") == NAME_COL))
            .groupBy("path").agg(F.first("value").alias("raw_name")))


def clean_company_names(cells: DataFrame) -> DataFrame:
    """Workbook names cleaned into the listing's style, with a match key."""
    names = workbook_names(cells).withColumn("name", clean_name(F.col("raw_name")))
    return names.select("path", "raw_name", "name", name_key(F.col("name")).alias("name_key"))


def dedupe_listing(listing: DataFrame) -> DataFrame:
    """One ticker per lower-cased listed name; the last line wins."""
    return (listing.where(F.col("name").isNotNull())
            .groupBy(name_key(F.col("name")).alias("name_key"))
            .agg(F.max_by("symbol", "line_no").alias("symbol"),
                 F.min("line_no").alias("first_line"),
                 F.count(F.lit(1)).alias("lines")))


def duplicate_listing_names(listing: DataFrame) -> DataFrame:
    """Names listed under several tickers, and the ticker the lookup keeps."""
    keyed = listing.where(F.col("name").isNotNull()).withColumn("name_key", name_key(F.col("name")))
    per_symbol = keyed.groupBy("name_key", "symbol").agg(F.max("line_no").alias("last_line"))
    w = Window.partitionBy("name_key")
    return (per_symbol
            .withColumn("_symbols", F.count(F.lit(1)).over(w))
            .withColumn("_last", F.max("last_line").over(w))
            .where(F.col("_symbols") >= 2)
            .select("name_key", "symbol", "last_line", (F.col("last_line") == F.col("_last")).alias("winner")))


def match_exact(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each workbook's ticker by exact key equality, null when none."""
    return (names.join(lookup.select("name_key", "symbol"), "name_key", "left")
            .select("path", "name", "symbol"))


def _forms(df: DataFrame, text: str) -> DataFrame:
    norm = normalise(F.col(text))
    return df.withColumn("norm", norm).withColumn("sorted", sort_words(F.col("norm")))


def _grams(df: DataFrame, ids: list[str]) -> DataFrame:
    plain = df.select(*ids, F.lit("p").alias("form"), F.posexplode(trigrams(F.col("norm"))).alias("pos", "gram"))
    srt = df.select(*ids, F.lit("s").alias("form"), F.posexplode(trigrams(F.col("sorted"))).alias("pos", "gram"))
    return plain.unionByName(srt)


def _score_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("score", F.greatest(ratio(F.col("q_norm"), F.col("k_norm")),
                                                ratio(F.col("q_sorted"), F.col("k_sorted"))))


def listing_keys(lookup: DataFrame) -> DataFrame:
    """Listed names with their normalised forms, the candidates of fuzzy matching."""
    return _forms(lookup.select("name_key", "symbol", "first_line"), "name_key")


def _gram_index(keys: DataFrame, name: str = "name_key") -> DataFrame:
    """``form, gram`` and the column ``name``: the trigrams that each listed name holds."""
    return _grams(keys.select(name, "norm", "sorted"), [name]).select("form", "gram", name).distinct()


def _rarest_first(forms: DataFrame, ids: list[str], index: DataFrame) -> DataFrame:
    """The trigrams of ``forms`` numbered by ``rank``, those that fewest listed names hold (``held``) first.

    ``absent`` counts those that none holds.  There are at most 2 forms times
    37^3 trigrams over ``[a-z0-9 ]``, so their frequencies are safe to broadcast
    whatever the size of the listing.
    """
    held = index.groupBy("form", "gram").agg(F.count("*").alias("held"))
    text = Window.partitionBy(*ids, "form")
    grams = _grams(forms, ids).join(F.broadcast(held), ["form", "gram"], "left").na.fill(0, ["held"])
    return grams.select(*ids, "form", "gram", "held", F.row_number().over(text.orderBy("held", "gram", "pos")).alias("rank"),
                        F.count_if(F.col("held") == 0).over(text).alias("absent"))


def _grams_needed(length: Column, score: Column) -> Column:
    """How many trigrams of a text include one that every name of at least ``score`` holds."""
    longest = F.floor(100 * length / score)
    return 3 * F.floor(longest * (100 - score) / 100) + 1


def _may_reach(needed: Column) -> Column:
    """Whether a pair's lengths and shared trigrams allow the edit distance that ``needed`` stands for.

    Costs less than the edit distance, which is then taken of hardly any pair
    but the near ones.
    """
    changed = needed - 1
    near = lambda form: (F.size(F.array_intersect(trigrams(F.col(f"q_{form}")), trigrams(F.col(f"k_{form}"))))
                         >= F.size(F.array_distinct(trigrams(F.col(f"q_{form}")))) - changed)
    return (3 * F.abs(F.length("q_norm") - F.length("k_norm")) <= changed) & (near("norm") | near("sorted"))


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with a number for each row, which stands for the row in pairs."""
    return cut(df.withColumn(name, F.monotonically_increasing_id()))


def _tasks(pairs: int) -> int:
    """Into how many tasks so many pairs go; their number is known before they are made, the size of their tables says little."""
    return max(1, -(-pairs // PAIRS_PER_TASK))


def _compare_all(texts: DataFrame, names: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """Pairs of ``texts`` and ``names`` that score at least the text's ``beat``.

    Both sides are cut into groups of at most about ``GROUP`` rows, and every group of texts
    meets every group of names in a place of its own.  A pair that cannot reach the
    score is dropped where it is made.
    """
    across, down = (max(1, -(-size // GROUP)) for size in sizes)
    group = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = texts.withColumn("across", group("text_id", across)).withColumn("down", every(down))
    right = names.withColumn("down", group("name_id", down)).withColumn("across", every(across))
    place = ["across", "down"]
    pairs = left.repartition(across * down, *place).join(right.repartition(across * down, *place).hint("shuffle_hash"), place)
    edits = F.floor(F.greatest("q_len", "k_len") * (100 - F.col("beat")) / 100).cast("int")
    within = lambda form: F.call_function("levenshtein", F.col(f"q_{form}"), F.col(f"k_{form}"), edits) >= 0
    return _score_pairs(pairs.where((F.abs(F.col("q_len") - F.col("k_len")) <= edits) & (within("norm") | within("sorted"))))


def fuzzy_rank(queries: DataFrame, keys: DataFrame, k: int = 1, exact: bool = True) -> DataFrame:
    """The ``k`` best listed names per query by score, ties by first line.

    ``queries`` has ``qid`` and ``text``; ``keys`` comes from
    :func:`listing_keys`.  Returns ``qid, rank, name_key, symbol,
    first_line, score``.  With ``exact`` the result equals ranking every pair.
    """
    q = cut(_forms(queries, "text").select("qid", "norm", "sorted"))
    texts = _numbered(q.select("norm", "sorted").distinct(), "text_id")
    keys = _numbered(keys.select("name_key", "symbol", "first_line", "norm", "sorted"), "name_id")
    kk = keys.select("name_id", "first_line", F.col("norm").alias("k_norm"), F.col("sorted").alias("k_sorted"), F.length("norm").alias("k_len"))
    qq = texts.select("text_id", F.col("norm").alias("q_norm"), F.col("sorted").alias("q_sorted"), F.length("norm").alias("q_len"))
    index = cut(_gram_index(keys, "name_id"))
    grams = cut(_rarest_first(texts, ["text_id"], index))
    order = Window.partitionBy("text_id").orderBy(F.desc("score"), F.asc("first_line"))
    n_texts, n_names = texts.count(), keys.count()

    def best(scored: DataFrame) -> DataFrame:
        return (scored.select("text_id", "name_id", "first_line", "score")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    def sharing(some: DataFrame, held: DataFrame, most: int) -> DataFrame:
        """Texts with the listed names that ``held`` gives for their trigrams in ``some``, at most about ``most`` for each text."""
        n, gram = _tasks(n_texts * most), ["form", "gram"]
        pairs = some.select("text_id", *gram).repartition(n, *gram).join(held.select("name_id", *gram).repartition(n, *gram), gram)
        return pairs.select("text_id", "name_id").repartition(n, "text_id").distinct().join(qq, "text_id").join(kk, "name_id")

    # Any k names give a score to beat, so of a frequent trigram some names are enough.
    often = index.groupBy("form", "gram").agg(F.count("*").alias("held"))
    some = index.join(F.broadcast(often), ["form", "gram"]).where(F.pmod(F.xxhash64("name_id"), F.col("held")) < PROBED_NAMES)
    first = best(_score_pairs(sharing(grams.where(F.col("rank") <= F.col("absent") + PROBES), some, 2 * PROBES * PROBED_NAMES)))
    # With fewer candidates than ranks there is no score to beat.
    beat = first.where(F.col("rank") == k).select("text_id", F.col("score").alias("beat"))
    status = cut(qq.join(beat, "text_id", "left").withColumn("needed", F.when(F.col("beat") > 0, _grams_needed(F.col("q_len"), F.col("beat")))))
    # Looking names up pays off only while the trigrams needed lead to few of them.
    looked_up = (grams.join(status.where(F.col("needed") <= F.col("q_len") - 2).select("text_id", "needed"), "text_id").where("rank <= needed")
                 .groupBy("text_id", "needed").agg(F.sum("held").alias("names")).where(F.col("names") <= LOOKED_UP))
    needed = cut(looked_up.select("text_id", "needed"))
    found = best(_score_pairs(sharing(grams.join(needed, "text_id").where("rank <= needed"), index, LOOKED_UP)
                              .join(needed, "text_id").where(_may_reach(F.col("needed")))))
    rest = cut(status.join(needed, "text_id", "left_anti").drop("needed").na.fill(0, ["beat"]))
    compared = _compare_all(rest, kk, (rest.count(), n_names))
    if not exact:
        shared = lambda form: F.arrays_overlap(trigrams(F.col(f"q_{form}")), trigrams(F.col(f"k_{form}")))
        compared = compared.where((F.col("beat") == 0) | shared("norm") | shared("sorted"))
    ranked = found.unionByName(best(compared))
    return (q.join(texts.select("norm", "text_id"), "norm").join(ranked.drop("first_line"), "text_id").join(keys.drop("norm", "sorted"), "name_id")
            .select("qid", "rank", "name_key", "symbol", "first_line", "score"))


def unmatched_queries(names: DataFrame, exact: DataFrame) -> DataFrame:
    """Workbook names without an exact match, as fuzzy-match queries."""
    return (exact.where(F.col("symbol").isNull())
            .select(F.col("path").alias("qid"), F.col("name").alias("text")))


def match_fuzzy(names: DataFrame, lookup: DataFrame, min_score: int = 0, exact: bool = True) -> DataFrame:
    """Best listed name for each workbook name without an exact match."""
    matched = match_exact(names, lookup)
    queries = unmatched_queries(names, matched)
    best = fuzzy_rank(queries, listing_keys(lookup), 1, exact).where(F.col("rank") == 1)
    return (queries.join(best, "qid", "left")
            .select(F.col("qid").alias("path"), F.col("text").alias("name"),
                    F.when(F.col("score") >= min_score, F.col("symbol")).alias("symbol"),
                    F.col("score").cast("int").alias("score")))


def fuzzy_candidates(names: DataFrame, lookup: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best listed names for each workbook name without an exact match."""
    queries = unmatched_queries(names, match_exact(names, lookup))
    return (fuzzy_rank(queries, listing_keys(lookup), k)
            .select(F.col("qid").alias("path"), F.col("rank").cast("int").alias("rank"),
                    F.col("name_key").alias("candidate"), "symbol", F.col("score").cast("int").alias("score")))


def review_queue(candidates: DataFrame, low_score: int = 90, close_margin: int = 3) -> DataFrame:
    """Doubtful matches: a low best score or a runner-up within a small margin."""
    per_path = candidates.groupBy("path").agg(
        F.max(F.when(F.col("rank") == 1, F.col("symbol"))).alias("best_symbol"),
        F.max(F.when(F.col("rank") == 1, F.col("score"))).alias("best_score"),
        F.max(F.when(F.col("rank") == 2, F.col("symbol"))).alias("runner_up_symbol"),
        F.max(F.when(F.col("rank") == 2, F.col("score"))).alias("runner_up_score"))
    margin = F.col("best_score") - F.col("runner_up_score")
    return (per_path.withColumn("margin", margin)
            .where((F.col("best_score") < low_score) | (F.col("margin") <= close_margin))
            .select("path", "best_symbol", "best_score", "runner_up_symbol", "runner_up_score",
                    F.col("margin").cast("int").alias("margin")))


def resolve_symbols(names: DataFrame, lookup: DataFrame, min_score: int = 0) -> DataFrame:
    """Every workbook's ticker: exact where possible, else fuzzy, with method and score."""
    matched = match_exact(names, lookup)
    exact_rows = (matched.where(F.col("symbol").isNotNull())
                  .select("path", "name", "symbol", F.lit("exact").alias("method"), F.lit(100).alias("score")))
    fuzzy_rows = (match_fuzzy(names, lookup, min_score)
                  .select("path", "name", "symbol", F.lit("fuzzy").alias("method"), "score"))
    return exact_rows.unionByName(fuzzy_rows)


def pick_source(resolved: DataFrame) -> DataFrame:
    """One kept workbook per ticker: highest score, exact before fuzzy, smallest path.

    The winner per ticker is an aggregate (``min_by``), which combines on
    the map side, so a ticker that many workbooks resolve to never gathers
    its rows in one task; the join back is on the ticker and path.
    """
    rows = resolved.where(F.col("symbol").isNotNull())
    order = F.struct(-F.col("score"), F.when(F.col("method") == "exact", 0).otherwise(1), F.col("path"))
    winners = rows.groupBy("symbol").agg(F.min_by("path", order).alias("kept_path"))
    return (rows.join(winners, "symbol")
            .select("symbol", "path", "score", (F.col("path") == F.col("kept_path")).alias("kept")))


def name_clusters(lookup: DataFrame, min_score: int = 95) -> DataFrame:
    """Groups of listed names linked, transitively, by near-identical text.

    Two keys link when their normalised texts start with the same word and
    score at least ``min_score``.  That score says how many of a key's rarest
    trigrams include one that every linked key holds (see the module notes); keys
    too short for it are compared with those of their first word by length.
    A cluster is named by its smallest key and holds chains of any length.
    """
    if not 0 < min_score <= 100:
        raise ValueError(f"min_score must be in (0, 100], got {min_score!r}")
    keys = cut(_forms(lookup.select("name_key"), "name_key").withColumn("first_word", F.split(F.col("norm"), " ").getItem(0)))
    la = F.length("norm")
    keyed = keys.withColumn("needed", _grams_needed(la, F.lit(min_score)))
    index = cut(_gram_index(keys))
    rare = _rarest_first(keys, ["name_key"], index).join(keyed.select("name_key", "first_word", "needed"), "name_key").where("rank <= needed")
    b = index.join(keys.select("name_key", "first_word"), "name_key").withColumnRenamed("name_key", "b")
    cand = (rare.withColumnRenamed("name_key", "a").join(b, ["form", "gram", "first_word"]).where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    # Edit distance is at least the length gap.
    wide = (keyed.where(F.col("needed") > la - 2)
            .select(F.col("name_key").alias("a"), "first_word",
                    F.explode(F.sequence(F.ceil(la * min_score / 100).cast("int"),
                                         F.floor(la * 100 / min_score).cast("int"))).alias("k_len")))
    extra = (wide.join(keys.select(F.col("name_key").alias("b"), "first_word",
                                   F.length("norm").alias("k_len")), ["first_word", "k_len"])
             .where(F.col("a") != F.col("b"))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    forms = keys.select("name_key", "norm", "sorted", "first_word")
    pairs = (cand.unionByName(extra).distinct()
             .join(forms.select(F.col("name_key").alias("a"), F.col("norm").alias("q_norm"),
                                F.col("sorted").alias("q_sorted"), F.col("first_word").alias("fa")), "a")
             .join(forms.select(F.col("name_key").alias("b"), F.col("norm").alias("k_norm"),
                                F.col("sorted").alias("k_sorted"), F.col("first_word").alias("fb")), "b")
             .where(F.col("fa") == F.col("fb")))
    links = _score_pairs(pairs).where(F.col("score") >= min_score).select("a", "b")
    groups = connected_components(links).withColumnRenamed("node", "name_key")
    size = Window.partitionBy("cluster")
    return (keys.select("name_key").join(groups, "name_key", "left")
            .select("name_key", F.coalesce("component", "name_key").alias("cluster"))
            .withColumn("cluster_size", F.count(F.lit(1)).over(size)))

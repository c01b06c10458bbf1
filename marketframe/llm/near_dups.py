"""Near-duplicate documents: DartMinHash signatures, banded join, exact check.

A document is the set of its five-word shingles (shorter texts: one shingle of
all words).  Two documents are near duplicates when the shingles they share
make up at least ``SIMILARITY`` of all their shingles, and groups are closed
under that link.

Signatures come from throwing hashed darts: every element owns a strip as
wide as its weight, a seeded hash throws darts into the strip in order of
rank, each dart names one signature coordinate, and a coordinate keeps its
earliest dart.  Work per document is about ``k log k`` darts however many
elements it has.  Documents that agree on a whole band of coordinates become
candidates.  Within a bucket each member is paired with two others: the one
that meets most texts over all bands, which is the original where many texts
were each edited from one, and one drawn by hash, another in every band.  These
pairs, at most twice as many as members, join most texts to their group.  Then
every bucket that still holds texts of different groups is compared whole, in
blocks of bounded size.  Every pair is checked on the full shingle sets.

Equal texts are collapsed before anything else, so copies cost one row.  Null
and empty texts hold no words: they count as equal texts.  Null ``doc_id``
values are allowed; a group whose members all lack one has a null class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text_arrays import Texts, mix, slices, windows
from marketframe.operators.graph import connected_components
from marketframe.session import cut

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
BLOCK = 1 << 18  # shingles of the texts that are compared as one block, with TEXT_WEIGHT added for each text
TEXT_WEIGHT = 256
COLUMNS = 4096

_UNIT = 2.0 ** -64
_UNHIT = np.uint64((1 << 64) - 1)
# Chance of at most 0, 1, 2 ... darts in a cell of area one (Poisson).
_DARTS = np.exp(-1) * np.cumsum(1 / np.cumprod([1.0, *range(1, 20)]))


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of every text, repeats included, and the text each belongs to."""
    begin, end = texts.words()
    owner = texts.owner(begin)
    hashes = texts.hashes(begin, end)
    keys, first = windows(hashes, owner, SHINGLE_WORDS)
    of = owner[first]
    counts = np.bincount(owner, minlength=texts.n)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        starts = np.cumsum(counts) - counts
        whole = [mix(np.array([sum(int(h) * (k + 3) for k, h in enumerate(hashes[starts[i]:starts[i] + counts[i]]))
                               & (1 << 64) - 1], dtype=np.uint64))[0] for i in short]
        keys, of = np.concatenate((keys, np.array(whole, dtype=np.uint64))), np.concatenate((of, short))
    return keys, of


def dart_signatures(keys: np.ndarray, weights: np.ndarray, of: np.ndarray, n: int, k: int) -> np.ndarray:
    """``n`` by ``k`` signatures of weighted sets; two sets agree on a coordinate as often as their weights overlap.

    ``keys`` are element hashes, ``of`` the set of each.  An element's strip
    is cut into cells of weight one and rank one.  A cell's darts follow from
    its own hash, so every set that holds the element sees the same darts; a
    dart above the element's weight misses.  A set of total weight ``w`` reads
    about ``k (ln k + 2) / w`` ranks, and further ones while a coordinate is
    unhit.  Repeated elements of weight one change nothing.  An empty set has
    no signature (all coordinates unhit).
    """
    best = np.full(n * k, _UNHIT)
    total = np.bincount(of, weights, minlength=n)
    layers = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(keys)), layers)
    layer = np.arange(len(element)) - np.repeat(np.cumsum(layers) - layers, layers)
    strips = mix(keys[element] + layer.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low = np.zeros(n, dtype=np.int64)
    high = np.where(total > 0, np.ceil(k * (np.log(k) + 2) / np.maximum(total, 1)), 0).astype(np.int64)
    while len(strips) and (high > low).any():
        ranks = (high - low)[of[element]]
        at = np.repeat(np.arange(len(strips)), ranks)
        rank = low[of[element[at]]] + np.arange(len(at)) - np.repeat(np.cumsum(ranks) - ranks, ranks)
        cells = mix(strips[at] ^ (rank.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        count = np.searchsorted(_DARTS, cells * _UNIT)
        thrown = np.repeat(np.arange(len(cells)), count)
        number = np.arange(len(thrown)) - np.repeat(np.cumsum(count) - count, count)
        darts = mix(cells[thrown] + number.astype(np.uint64) + np.uint64(1))
        owner = element[at[thrown]]
        hit = layer[at[thrown]] + mix(darts) * _UNIT < weights[owner]
        # A dart's rank leads its value, so the smallest value is the earliest dart.
        value = (rank[thrown].astype(np.uint64) << np.uint64(44)) | (darts >> np.uint64(20))
        slot = of[owner] * k + (darts % np.uint64(k)).astype(np.int64)
        np.minimum.at(best, slot[hit], value[hit])
        unhit = (best.reshape(n, k) == _UNHIT).any(axis=1) & (total > 0)
        low, high = high, np.where(unhit, 2 * high, high)
    return best.reshape(n, k)


def band_keys(text: Column) -> Column:
    """``array<long>`` with one bucket key per band of the text's signature; empty for a text without words."""

    @F.arrow_udf("array<long>")
    def keys(column: pa.Array) -> pa.Array:
        rows: list[np.ndarray] = []
        for a, b in slices(column):
            texts = Texts(column[a:b])
            elements, of = shingles(texts)
            signatures = dart_signatures(elements, np.ones(len(elements)), of, texts.n, BANDS * ROWS)
            folded = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (texts.n, 1))
            for row in range(ROWS):
                folded = mix(folded) + signatures[:, row::ROWS]
            filled = np.bincount(of, minlength=texts.n) > 0
            rows.extend(r if f else r[:0] for r, f in zip(mix(folded).astype(np.int64), filled))
        return pa.array(rows, pa.list_(pa.int64()))

    return keys(text)


def shingle_sets(text: Column) -> Column:
    """``array<int>`` of the distinct shingles of each text, cut to 32 bits."""

    @F.arrow_udf("array<int>")
    def sets(column: pa.Array) -> pa.Array:
        rows: list[np.ndarray] = []
        for a, b in slices(column):
            texts = Texts(column[a:b])
            elements, of = shingles(texts)
            pairs = np.unique(of.astype(np.uint64) << np.uint64(32) | elements >> np.uint64(32))
            bounds = np.searchsorted(pairs, np.arange(texts.n + 1, dtype=np.uint64) << np.uint64(32))
            low = pairs.astype(np.uint32).view(np.int32)
            rows.extend(low[i:j] for i, j in zip(bounds[:-1], bounds[1:]))
        return pa.array(rows, pa.list_(pa.int32()))

    return sets(text)


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def shared_buckets(banded: DataFrame) -> DataFrame:
    """``bucket, key, n`` of the buckets that hold several texts."""
    placed = banded.select("key", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return cut(placed.join(sizes, "bucket"))


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """``a, b``: each text with the most central and one other member of every bucket it lies in."""
    met = shared.groupBy("key").agg(F.sum("n").alias("met"))
    # XOR with a hash of the bucket gives every bucket its own order of keys, and can be undone.
    order = F.xxhash64("bucket")
    drawn = (shared.join(met, "key").groupBy("bucket")
             .agg(F.min(F.col("key").bitwiseXOR(order)).alias("least"), F.max(F.struct("met", "key")).alias("central"))
             .select("bucket", F.explode(F.array(F.col("least").bitwiseXOR(order), "central.key")).alias("b")))
    return (shared.join(drawn, "bucket").where(F.col("key") != F.col("b"))
            .select(F.least("key", "b").alias("a"), F.greatest("key", "b").alias("b")).distinct())


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets reach the similarity."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(common >= SIMILARITY * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _compare_block(members: pa.Table) -> pa.Table:
    """``a, b``: the groups that two similar texts of the table join."""
    group, lists = members.column("group").to_numpy(), members.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    code, owner = (np.cumsum(times > 1) - 1)[code[times[code] > 1]], owner[times[code] > 1]
    order = np.argsort(code)
    code, owner = code[order], owner[order]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    for first in range(0, int(code.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(code, (first, first + COLUMNS))
        holds = np.zeros((len(sizes), min(COLUMNS, int(code[-1]) + 1 - first)), dtype=np.float32)
        holds[owner[a:b], code[a:b] - first] = 1
        common += holds @ holds.T
    similar = common >= SIMILARITY * (sizes[:, None] + sizes - common.astype(np.float64))
    x, y = np.nonzero(similar & (group[:, None] < group))
    a, b = np.unique(np.stack((group[x], group[y])), axis=1)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_between_groups(shared: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b``: groups (``node, component``) that two similar texts in one bucket join.

    A bucket's texts are split into blocks, and each two blocks are compared
    in one task.  A group larger than a block has blocks of its own, which
    are not compared with each other.
    """
    texts = cut(sets.join(groups.withColumnRenamed("node", "key"), "key", "left")
                .select("key", F.coalesce("component", "key").alias("group"), (F.size("shingles") + TEXT_WEIGHT).alias("weight")))
    members = shared.select("bucket", "key").join(texts, "key")
    weights = cut(members.groupBy("bucket", "group").agg(F.sum("weight").alias("weight")))
    large = F.col("weight") > BLOCK
    mixed = (weights.groupBy("bucket").agg(F.sum(F.when(~large, F.col("weight"))).alias("rest"), F.count("*").alias("groups"))
             .where("groups > 1"))
    split = lambda column, weight: F.pmod(F.col(column), F.ceil(F.col(weight) / BLOCK))
    placed = cut(members.drop("weight").join(weights.join(mixed, "bucket"), ["bucket", "group"])
                 .select("bucket", "key", "group", F.when(large, F.col("group")).alias("only"),
                         F.when(large, F.xxhash64("group", split("key", "weight"))).otherwise(split("group", "rest")).alias("block")))
    blocks = placed.select("bucket", "block", "only").distinct()
    others = blocks.select("bucket", F.col("block").alias("y"), F.col("only").alias("other"))
    differ = F.col("only").isNull() | ~F.col("only").eqNullSafe(F.col("other"))
    meetings = (blocks.withColumnRenamed("block", "x").join(others, "bucket").where((F.col("x") <= F.col("y")) & differ)
                .select("bucket", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block")))
    return (placed.join(meetings, ["bucket", "block"]).join(sets, "key").select("bucket", "x", "y", "group", "shingles")
            .groupBy("bucket", "x", "y").applyInArrow(_compare_block, "a long, b long").distinct())


def linked_texts(docs: DataFrame) -> DataFrame:
    """``key, component`` of every text that is similar to another, different text."""
    banded = cut(docs.select(_text_key().alias("key"), band_keys(F.col("text")).alias("bands"))
                 .groupBy("key").agg(F.first("bands").alias("bands")))
    shared = shared_buckets(banded)
    pairs = cut(candidate_pairs(shared))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = cut(docs.select(_text_key().alias("key"), "text").join(wanted, "key", "left_semi")
               .groupBy("key").agg(F.first("text").alias("text"))
               .select("key", shingle_sets(F.col("text")).alias("shingles")))
    links = cut(_similar(pairs, sets))
    more = links_between_groups(shared, sets, connected_components(links))
    return connected_components(links.unionByName(more)).withColumnRenamed("node", "key")


def _grouped_texts(docs: DataFrame) -> DataFrame:
    """``key, least, group`` of every different text: its smallest ``doc_id`` and its group."""
    smallest = docs.groupBy(_text_key().alias("key")).agg(F.min("doc_id").alias("least"))
    return cut(smallest.join(linked_texts(docs), "key", "left")
               .select("key", "least", F.coalesce("component", "key").alias("group")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id``, one row per document: the class is the smallest ``doc_id`` of its group."""
    grouped = _grouped_texts(docs)
    classes = grouped.groupBy("group").agg(F.min("least").alias("class_id"))
    by_text = cut(grouped.join(classes, "group").select("key", "class_id"))
    return docs.select("doc_id", _text_key().alias("key")).join(by_text, "key").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``, nulls last.

    Copies of a text meet in an aggregate that combines within tasks, so a
    text that a third of all rows repeat is moved once per task.
    """
    first = lambda column: F.struct(F.col(column).isNull(), F.col(column))
    chosen = _grouped_texts(docs).groupBy("group").agg(F.min_by("key", F.struct(first("least"), "key")).alias("_key"))
    texts = docs.groupBy(_text_key().alias("_key")).agg(F.min_by(F.struct(*docs.columns), first("doc_id")).alias("_row"))
    return texts.join(chosen, "_key", "left_semi").select("_row.*")

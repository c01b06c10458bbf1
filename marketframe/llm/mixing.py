"""Mixing sources to target weights.

The words of each source are packed, document after document, into blocks of
``BLOCK_WORDS`` words.  Output shards of ``SHARD_BLOCKS`` slots draw how many
slots each source fills from a multinomial distribution over what the sources
still owe, so every shard is a random mix and all shards together meet the
targets.  A source's slots are numbered through and mapped to its blocks by a
pseudorandom permutation, a new one for each pass over the source, and slots
and blocks meet in a join on the block's index.  No source is ever gathered:
the order of its words follows from sums over hashed groups of documents.

Sources share the size of the whole corpus by weight.  A target stops at
``MAX_REPEATS`` times the source's size and the others share what is left, so
no block, and no document, is used more often than that.

Null texts and texts without words hold nothing to take.  Documents without a
source form a source of their own.  Repeated rows are separate documents with
separate places.  The same input and seed give the same mix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.text_arrays import Texts
from marketframe.llm.text_arrays import mix as scramble
from marketframe.session import cut

BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 14
MAX_REPEATS = 3
GROUP_DOCUMENTS = 2000
SPACES = r"\x20\x09-\x0D"
_WORD = f"[^{SPACES}]+"


def share_targets(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Split ``sum(sizes)`` by weight; no share exceeds ``most`` times its size and the others take the excess."""
    targets, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0], float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def _draw(left: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """A multinomial draw of ``size`` slots from what is left of each source."""
    drawn = np.zeros(len(left), dtype=np.int64)
    while (missing := size - int(drawn.sum())) > 0:
        rest = left - drawn
        drawn += np.minimum(random.multinomial(missing, rest / rest.sum()), rest)
    return drawn


def draw_shard(slots: list[int], shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots that each source fills in an output shard, and in all shards before it.

    The range of shards is halved until one is left.  Every half draws its
    slots with a seed of its own, so any task finds the same counts for a
    shard without drawing the others.
    """
    left, before = np.array(slots, dtype=np.int64), np.zeros(len(slots), dtype=np.int64)
    first, end = 0, -(-int(left.sum()) // SHARD_BLOCKS)
    while end - first > 1:
        middle = (first + end) // 2
        drawn = _draw(left, (middle - first) * SHARD_BLOCKS, np.random.default_rng([seed, first, end]))
        if shard < middle:
            left, end = drawn, middle
        else:
            left, before, first = left - drawn, before + drawn, middle
    return left, before


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of ``range(size)`` sends ``index`` (a four-round Feistel cipher).

    The cipher permutes the next power of four; values that fall outside the
    range are sent on until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        h, m, k = half[open_], mask[open_], key[open_].astype(np.uint64)
        left, right = out[open_] >> h, out[open_] & m
        for turn in range(4):
            left, right = right, left ^ (scramble(right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) & m)
        out[open_] = left << h | right
        open_ = open_[out[open_] >= size[open_].astype(np.uint64)]
    return out.astype(np.int64)


def record_key() -> Column:
    """A hash of a document's id and text.  Rows that share it are repeats, so their order is of no account."""
    return F.xxhash64("doc_id", "text")


def place_documents(docs: DataFrame, weigh, most: float = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Documents with their source's number and the place of their first word in it; and the sources.

    ``weigh`` maps the list of sources (ascending, null last) to their weights.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"))
    sized = cut(sized.select("doc_id", "source", "size", record_key().alias("record")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))  # one row a source
    sizes = [r["size"] for r in totals]
    targets = share_targets(sizes, weigh([r.source for r in totals]), most)
    rows = [(i, r.source, r["size"], t, -(-r["size"] // BLOCK_WORDS), 1 + r.docs // GROUP_DOCUMENTS)
            for i, (r, t) in enumerate(zip(totals, targets))]
    sources = docs.sparkSession.createDataFrame(
        rows, "source_no int, source string, source_size long, target double, blocks long, groups long")
    numbered = (sized.join(F.broadcast(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
                .drop("_source").withColumn("group", F.pmod("record", "groups")))
    before = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
              .select("source_no", "group", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("group_start")))
    within = Window.partitionBy("source_no", "group").orderBy("record", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (numbered.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, ["source_no", "group"]).withColumn("start", F.col("group_start") + F.col("offset")))
    start = F.when(F.col("size") > 0, F.col("start"))  # so that a place names one document
    return cut(placed.select("doc_id", "record", "source_no", "source", "size", "source_size", "target", start.alias("start"))), sources


def fill_slots(spark, sources: DataFrame, seed: int = 0) -> DataFrame:
    """``shard, slot, source_no, block, turn``: the block every slot of the mix takes, and in which pass over its source."""
    rows = sources.collect()  # one row a source
    words = [r.source_size / r.blocks if r.blocks else 1 for r in rows]
    slots = [min(MAX_REPEATS * r.blocks, round(r.target / w)) for r, w in zip(rows, words)]
    blocks = np.array([max(1, r.blocks) for r in rows], dtype=np.int64)
    last: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # the shard a task is filling

    @F.arrow_udf("source_no int, turn long, block long")
    def fill(ids: pa.Array) -> pa.Array:
        shard, slot = np.divmod(ids.to_numpy(), SHARD_BLOCKS)
        source, place = np.zeros(len(slot), dtype=np.int64), np.zeros(len(slot), dtype=np.int64)
        for s in np.unique(shard).tolist():
            if s not in last:
                last.clear()
                last[s] = draw_shard(slots, s, seed)
            (drawn, before), here = last[s], shard == s
            ends = np.cumsum(drawn)
            source[here] = of = np.searchsorted(ends, slot[here], side="right")
            place[here] = before[of] + slot[here] - (ends - drawn)[of]
        turn, index = np.divmod(place, blocks[source])
        block = permuted(index, blocks[source], scramble((turn * 1_000_003 + source * 31 + seed).astype(np.uint64)))
        return pa.StructArray.from_arrays([pa.array(source.astype(np.int32)), pa.array(turn), pa.array(block)], names=["source_no", "turn", "block"])

    return (spark.range(int(sum(slots))).select(F.floor(F.col("id") / SHARD_BLOCKS).alias("shard"), (F.col("id") % SHARD_BLOCKS).alias("slot"),
                                                fill("id").alias("filled")).select("shard", "slot", "filled.*"))


def cut_blocks(placed: DataFrame) -> DataFrame:
    """One row per document and block it reaches into: ``first`` word (from 0) and ``words`` taken from it."""
    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)))
    begin = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"))
    return pieces.withColumn("first", begin - F.col("start")).withColumn("words", end - begin)


def mix_plan(placed: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """Every piece of a document that the mix takes, with its ``shard`` and ``slot``; repeats are rows."""
    slots = fill_slots(placed.sparkSession, sources, seed)
    return cut_blocks(placed).join(slots, ["source_no", "block"])


def _excerpt(text: Column, pieces: Column) -> Column:
    """The words of ``text`` that ``pieces`` (first word, number of words) name, with their white space."""

    @F.arrow_udf("string")
    def joined(column: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for raw, spans in zip(column.cast(pa.binary()), wanted.to_pylist()):
            texts = Texts(pa.array([raw.as_py()]).cast(pa.string()))
            begin, _ = texts.words()
            edges = np.concatenate(([0], begin[1:], [len(texts.data)]))  # a word owns the space after it
            body = texts.data.tobytes()
            out.append(b"".join(body[edges[s["first"]]:edges[s["first"] + s["words"]]] for s in spans).decode())
        return pa.array(out, pa.string())

    return joined(text, pieces)


def mix_documents(docs: DataFrame, weigh, most: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix in the columns of ``docs``: per pass over its source, the part of each document that the mix takes.

    A document whose blocks are all taken in a pass comes out whole.  Its
    ``n_chars``, where there is such a column, follows the text taken.
    """
    placed, sources = place_documents(docs, weigh, most)
    parts = (mix_plan(placed, sources, seed).groupBy("record", "source_no", "start", "turn")
             .agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_pieces"))
             .select(F.col("record").alias("_record"), "_pieces"))
    texts = docs.groupBy(record_key().alias("_record")).agg(F.first(F.struct(*docs.columns)).alias("_doc"))
    taken = (texts.join(parts, "_record").select("_doc.*", _excerpt(F.col("_doc.text"), F.col("_pieces")).alias("_taken")))
    lengths = {"n_chars": F.char_length("_taken").cast("long")} if "n_chars" in docs.columns else {}
    return taken.withColumns({"text": F.col("_taken")} | lengths).select(*docs.columns)

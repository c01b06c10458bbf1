"""Packing documents into sequences of equal length that all hold the same mix of sources.

Every source is a queue of documents.  A deficit round-robin serves the queues:
each round grants a source its share of one sequence, which it spends on
documents, cut where the grant ends.  A grant too small for a useful piece is
carried to the next round.  The stream of pieces, cut at every sequence's end,
fills all sequences whole, and each holds the sources in the proportions of the
corpus, to within ``LEAST_PIECE`` tokens a source.

The work is split into parts of about ``PART_TOKENS`` tokens.  A part takes from
each queue the tokens between two places that follow from its number, so what
rounding denies a source in one part it gets in the next.  Places in a queue are
sums over what encoding tasks have counted; no queue is ever gathered.  The last
tokens of a part form sequences whose lengths are powers of two, which fill
batches of their own without padding.

Null texts hold nothing but the closing id.  Documents without a source queue
with those whose source is empty.  Repeated rows are separate documents.
Columns other than those named are not carried along.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.bpe import byte_letters
from marketframe.session import stored

SEQUENCE_TOKENS = 2048
PART_TOKENS = 1 << 22
LEAST_PIECE = 256
CACHED_WORDS = 1 << 20
# Letters that stay as they are but for A to Z: ASCII and the small ones of Latin-1.  Then symbols, but no apostrophe.
_PLAIN_WORD = re.compile(rb"((?:[A-Za-z]|\xC3[\x9F-\xB6\xB8-\xBF])+)([!-&(-/:-@[-`{-~]*)")
_LETTER_OF_BYTE = {byte: letter for letter, byte in byte_letters().items()}


class WordIds(dict):
    """Ids of words under a tokenizer that lower-cases letters, parts them from symbols and drops white space.

    Such a tokenizer treats every word on its own, so a text's ids are looked up
    word by word.  New words of plain letters need no normalising or splitting
    and go straight to its merges.  Ids are packed as little-endian unsigned
    32-bit integers.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain:
            letters, symbols = plain.groups()
            ids = [t.id for t in self.merge(letters.lower().decode("latin-1").translate(_LETTER_OF_BYTE))]
            if symbols:
                ids += [t.id for t in self.merge(symbols.decode())]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = self[word] = array("I", ids).tobytes()
        return found

    def encode(self, text: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))  # at ASCII white space; others part words as well


@lru_cache(maxsize=2)
def _encoder(spec: str) -> WordIds:
    return WordIds(spec)


def encode_queues(docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    """``doc_id, queue, ids, n, block, before``: encoded documents and their place among their source's in the same task."""
    closing = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, counted = _encoder(spec), TaskContext.get().partitionId(), {}
        for batch in batches:
            ids = [encoder.encode(text) + closing for text in batch.column("text").to_pylist()]
            before = []
            for queue, packed in zip(batch.column("queue").to_pylist(), ids):
                before.append(counted.get(queue, 0))
                counted[queue] = before[-1] + len(packed) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("queue"), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.repeat(pa.scalar(block, pa.int64()), len(ids)), pa.array(before, pa.int64())],
                names=["doc_id", "queue", "ids", "n", "block", "before"])

    plain = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(encode, f"doc_id {kind}, queue string, ids binary, n long, block long, before long")


def deal_parts(encoded: DataFrame, part_tokens: int = PART_TOKENS) -> DataFrame:
    """``part, queue, at, doc_id, doc_tokens, start, ids``: the stretch of each document that each part takes.

    Part p of P takes the tokens from ``floor(size * p / P)`` to ``floor(size *
    (p + 1) / P)`` of every queue; ``at`` is a stretch's place in its queue.
    """
    # A row for each source and encoding task.
    blocks = encoded.groupBy("queue", "block").agg(F.sum("n").alias("tokens"))
    queue = Window.partitionBy("queue")
    blocks = stored(blocks.select("queue", "block", F.sum("tokens").over(queue).alias("size"),
                                  (F.sum("tokens").over(queue.orderBy("block")) - F.col("tokens")).alias("block_at")))
    total = encoded.agg(F.sum("n")).first()[0] or 0
    parts = -(-total // part_tokens) or 1
    # Products may leave 64 bits on the largest corpora.
    part_of = lambda place: F.expr(f"(CAST({place} AS DECIMAL(19,0)) * {parts} - 1) DIV size")
    border = lambda part: F.expr(f"CAST(size AS DECIMAL(19,0)) * ({part}) DIV {parts}")
    placed = (encoded.join(blocks, ["queue", "block"]).withColumn("place", F.col("block_at") + F.col("before"))
              .withColumn("part", F.explode(F.sequence(part_of("place + 1"), part_of("place + n"))))
              .withColumn("at", F.greatest("place", border("part")))
              .withColumn("length", F.least(F.col("place") + F.col("n"), border("part + 1")) - F.col("at"))
              .withColumn("start", F.col("at") - F.col("place")))
    ids = F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return placed.select("part", "queue", "at", "doc_id", F.col("n").alias("doc_tokens"), "start", ids.alias("ids"))


def round_robin(queues: list[list[tuple[int, int]]], grant: int, least: int = LEAST_PIECE) -> Iterator[tuple[int, int, int]]:
    """Serve queues of ``(item, tokens)`` in shares of their sizes; yield ``item, start, length`` in the order of service.

    A round grants ``grant`` tokens in all.  Credits are counted in fractions of
    the whole, so nothing is lost to rounding.
    """
    sizes = [sum(n for _, n in q) for q in queues]
    whole, credit, done = sum(sizes), [0] * len(queues), [0] * len(queues)
    waiting = [deque(q) for q in queues]
    open_ = [i for i, q in enumerate(waiting) if q]
    while open_:
        for i in open_:
            credit[i] += grant * sizes[i]
            while waiting[i]:
                item, n = waiting[i][0]
                length = min(credit[i] // whole, n - done[i])
                if length < min(least, n - done[i]):
                    break
                yield item, done[i], length
                credit[i] -= length * whole
                done[i] += length
                if done[i] == n:
                    waiting[i].popleft()
                    done[i] = 0
        open_ = [i for i in open_ if waiting[i]]


def sequence_bounds(tokens: int, length: int) -> np.ndarray:
    """Where sequences begin in a stream of ``tokens``, and its end: whole ones, then powers of two."""
    whole, rest = divmod(tokens, length)
    tail = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return np.cumsum([0, *[length] * whole, *tail])


def fill_sequences(part: pa.Table, length: int) -> pa.Table:
    """Lay the stretches of one part (as of ``deal_parts``) out in sequences."""
    part = part.sort_by([("queue", "ascending"), ("at", "ascending")]).combine_chunks()
    packed = part.column("ids").to_pylist()
    queues: dict[str, list[tuple[int, int]]] = {}
    for i, queue in enumerate(part.column("queue").to_pylist()):
        queues.setdefault(queue, []).append((i, len(packed[i]) // 4))
    item, start, size = np.array(list(round_robin(list(queues.values()), length)), dtype=np.int64).T
    begin, bounds = np.cumsum(size) - size, sequence_bounds(int(size.sum()), length)
    cuts = np.union1d(begin, bounds)
    first, span = cuts[:-1], np.diff(cuts)
    served, sequence = np.searchsorted(begin, first, side="right") - 1, np.searchsorted(bounds, first, side="right") - 1
    row, inner = item[served], start[served] + first - begin[served]
    ids = [packed[i][4 * a:4 * (a + n)] for i, a, n in zip(row.tolist(), inner.tolist(), span.tolist())]
    of = part.select(["doc_id", "doc_tokens", "start"]).take(pa.array(row))
    number = (part.column("part")[0].as_py() << 32) + sequence
    return pa.table([of.column("doc_id"), pa.array(of.column("start").to_numpy() + inner), pa.array(span), pa.array(ids, pa.binary()),
                     of.column("doc_tokens"), pa.array(number), pa.array(first - bounds[sequence])],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, spec: str, end_id: int, length: int = SEQUENCE_TOKENS, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Pieces of the documents (``doc_id, source, text``) and their places in sequences of ``length`` tokens.

    Each piece has ``doc_id``; ``start``, its place in the document; ``length``;
    ``ids``, packed as little-endian unsigned 32-bit integers; ``doc_tokens``, the
    document's length with the closing ``end_id``; ``sequence_id`` and ``offset``.
    ``length`` is a power of two, ``spec`` the JSON text of a tokenizer that drops white space.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = deal_parts(stored(encode_queues(docs, spec, end_id)), part_tokens)
    return parts.groupBy("part").applyInArrow(
        lambda part: fill_sequences(part, length),
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the whole sequences, ready to be written as training data."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda whole, piece: F.concat(whole, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))

"""Nearest neighbours by learned binary codes.

Vectors become binary codes: a rotation learned from a sample turns them so
that the signs of the coordinates lose as little as possible.  Codes are cut
into substrings of one byte.  Two codes within a Hamming radius must agree, up to
that radius divided by the number of substrings, in at least one of them (the
pigeonhole principle).  The codes of a block are tested against that and the
radius in one scan: where neighbours lie far apart, looking substrings up in an
index would visit nearly every row.  Codes within the radius are compared by
their vectors in double precision.

The radius is set on the sample, so that it holds ``SAMPLE_RECALL`` of true
neighbours as near as those sought.  The sample of ``SAMPLE`` vectors only
fits rotation and radius; all vectors are indexed and searched.  A query far
from the others, which finds too few within the radius, is compared with all.

Vectors that are null, zero, of another length than most or that hold null or
non-finite numbers take no part.  Equal scores go to the smaller id.  Repeated
ids are separate vectors, but a query never finds its own id.
"""

from __future__ import annotations

from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.session import cut

SAMPLE = 8192
SAMPLE_QUERIES = 512
SAMPLE_RECALL = 0.98
ROW_BLOCK = 8192
QUERY_BLOCK = 2048
ROTATION_ROUNDS = 30
_TILE = 256
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


class Codes:
    """A learned rotation to binary codes, and the radius to search."""

    def __init__(self, sample: np.ndarray, neighbours: float) -> None:
        """``neighbours``: the share of all vectors that a search returns."""
        size, dims = sample.shape
        self.dims = dims
        self.center = sample.mean(axis=0)
        centered = sample - self.center
        # Codes take whole bytes; short vectors are lifted by a random projection first.
        bits = max(64, -(-dims // 8) * 8)
        random = np.random.default_rng(0)
        lift = np.linalg.qr(random.normal(size=(bits, bits)))[0][:dims]
        projected = centered @ lift
        rotation = np.eye(bits)
        for _ in range(ROTATION_ROUNDS):
            u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (u @ v).T
        self.projection = lift @ rotation
        codes = self.encode(sample)
        queries = np.arange(min(size, SAMPLE_QUERIES))
        near = sample[queries] @ sample.T
        near[queries, queries] = -np.inf
        sought = min(size - 1, max(1, int(np.ceil(neighbours * size))))
        top = np.argpartition(-near, sought - 1, axis=1)[:, :sought] if sought > 0 else np.zeros((len(queries), 0), int)
        distances = np.bitwise_count(codes[queries][:, None] ^ codes[top]).sum(axis=2)
        held = SAMPLE_RECALL if sought < size - 1 else 1.0  # few vectors: every one is a neighbour
        self.radius = int(np.ceil(np.quantile(distances, held))) if distances.size else bits

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.center) @ self.projection >= 0, axis=1)

    def within(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Which rows (across) lie within the radius of which queries (down)."""
        each = self.radius // queries.shape[1]
        found = np.zeros((len(queries), len(rows)), dtype=bool)
        distance = np.zeros(found.shape, dtype=np.uint16)
        for part in range(queries.shape[1]):
            apart = _NEAR[queries[:, part]][:, rows[:, part]]
            found |= apart <= each
            distance += apart
        return found & (distance <= self.radius)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` (doubles) of the vectors that can be compared."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _nearest(codes: Codes, queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one block for every query of one block."""
    rows = rows.sort_by("id")  # so that of equal scores the first is the one to keep
    q, x = _matrix(queries.column("query_vector")), _matrix(rows.column("vector"))
    q_id, x_id = queries.column("query_id").to_numpy(), rows.column("id").to_numpy()
    q_codes, x_codes = codes.encode(q), codes.encode(x)
    parts = []
    for first in range(0, len(q), _TILE):
        mine = slice(first, first + _TILE)
        a, b = np.nonzero(codes.within(q_codes[mine], x_codes) & (q_id[mine, None] != x_id[None, :]))
        scores = np.full((len(q_id[mine]), len(x)), -np.inf)
        for at in range(0, len(a), 1 << 16):
            i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            scores[i, j] = np.einsum("pd,pd->p", q[mine][i], x[j])
        kth = -np.partition(-scores, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1][:, None]
        better, equal = scores > kth, scores == kth
        keep = better | equal & (np.cumsum(equal, axis=1) <= k - better.sum(axis=1, keepdims=True))
        i, j = np.nonzero(keep & np.isfinite(scores))
        parts.append((queries.column("query").to_numpy()[mine][i], q_id[mine][i], x_id[j], scores[i, j]))
    return pa.table([np.concatenate(c) for c in zip(*parts)], names=["query", "query_id", "id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows of largest inner product for each query.

    Both frames have the columns ``id, vector`` of ``usable``.  Blocks of
    queries meet blocks of rows, so no task holds more than one of each.
    """
    n, n_queries = vectors.count(), queries.count()
    if not n or not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    sample = _matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().column("vector"))
    codes = Codes(sample, k / max(1, n - 1))
    asked = cut(queries.select(F.monotonically_increasing_id().alias("query"), F.col("id").alias("query_id"), F.col("vector").alias("query_vector")))
    found = cut(_search_blocks(vectors, asked, k, codes, n, n_queries))
    counts = found.groupBy("query").count()
    short = asked.join(counts, "query", "left").where(F.coalesce("count", F.lit(0)) < min(k, n - 1)).drop("count")
    n_short = short.count()
    if n_short:
        everywhere = copy(codes)
        everywhere.radius = codes.projection.shape[1]
        found = found.join(short, "query", "left_anti").unionByName(_search_blocks(vectors, short, k, everywhere, n, n_short))
    return found.select("query_id", "rank", "id", "score")


def _search_blocks(vectors: DataFrame, asked: DataFrame, k: int, codes: Codes, n: int, n_queries: int) -> DataFrame:
    """``query, query_id, rank, id, score`` of the best ``k`` rows within the radius of ``codes``."""
    row_blocks, query_blocks = -(-n // ROW_BLOCK), -(-n_queries // QUERY_BLOCK)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = (asked.withColumn("query_block", F.pmod(F.xxhash64("query"), F.lit(query_blocks))).withColumn("row_block", every(row_blocks)))
    held = (vectors.withColumn("row_block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(row_blocks)))
            .withColumn("query_block", every(query_blocks)))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]).empty_table()
        return _nearest(codes, left, right, k)

    found = (asked.groupBy("query_block", "row_block").cogroup(held.groupBy("query_block", "row_block"))
             .applyInArrow(meet, "query long, query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "query_id", "rank", "id", "score")

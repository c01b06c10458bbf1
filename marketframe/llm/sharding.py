"""A global shuffle of records into shards of equal count.

Two passes, as for data that no single memory holds.  The first scatters the
records over buckets of about ``BUCKET_BYTES`` by a seeded hash of their
position in the input, so no key, source or text, however common, can crowd a
bucket.  The second shuffles each bucket on its own with a Fisher-Yates
shuffle and writes it to the shared folder.  Buckets laid end to end are then
a random order of all records, which is dealt over the shards in turn: counts
differ by one at most and slots have no gaps.

Null texts and null ids are shuffled like any other; an empty table gives no
shards.  Which shard a record gets follows from the seed and the input files.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from marketframe.session import shared_root

BUCKET_BYTES = 16 << 20
MIN_BUCKETS = 64


def fisher_yates(n: int, seed: int) -> np.ndarray:
    """A random order of ``range(n)``: each place, from the last, swaps with one drawn from those up to it."""
    order = list(range(n))
    drawn = (np.random.default_rng(seed).random(n) * np.arange(1, n + 1)).astype(np.int64).tolist()
    for i in range(n - 1, 0, -1):
        j = drawn[i]
        order[i], order[j] = order[j], order[i]
    return np.array(order, dtype=np.int64)


def shuffled_buckets(records: DataFrame, text_bytes: int, seed: int = 0) -> DataFrame:
    """``records`` in random order within random buckets: ``_bucket`` and ``_place`` (from 0) are added."""
    buckets = max(MIN_BUCKETS, -(-text_bytes // BUCKET_BYTES))
    scattered = records.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)))

    def shuffle(bucket: pa.Table) -> pa.Table:
        order = fisher_yates(bucket.num_rows, seed + 1 + bucket.column("_bucket")[0].as_py())
        return bucket.take(pa.array(order)).append_column("_place", pa.array(np.arange(bucket.num_rows)))

    schema = StructType([*scattered.schema.fields, StructField("_place", LongType())])
    return scattered.groupBy("_bucket").applyInArrow(shuffle, schema)


def write_shards(records: DataFrame, shards: int, text: str = "text", seed: int = 0) -> DataFrame:
    """``records`` dealt over ``shards`` shards in random order: ``shard`` and ``slot`` (from 0) are added.

    The shuffled buckets are a Parquet table of their own below the shared
    folder, so nothing is shuffled again if an executor is lost later.
    """
    spark = records.sparkSession
    text_bytes = records.agg(F.sum(F.octet_length(text))).first()[0] or 0
    path = f"{shared_root(spark)}/marketframe/shuffled-{uuid.uuid4().hex}"
    shuffled_buckets(records, text_bytes, seed).write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row a bucket.
    starts = (written.groupBy("_bucket").agg(F.count("*").alias("_n"))
              .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    position = F.col("_start") + F.col("_place")
    return (written.join(F.broadcast(starts), "_bucket")
            .withColumn("shard", F.pmod(position, F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(position / shards)).drop("_bucket", "_place", "_start"))

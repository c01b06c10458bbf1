"""Where jobs keep the tables they write.

Jobs that persist tables (the price table, fundamentals, the signal history,
load ledgers, stream checkpoints) write below one root folder.  On a cluster
that root must be shared storage, so it is taken from the session: the
``spark.checkpoint.dir`` setting the cluster names, else the SQL warehouse
folder.  A folder per input data set keeps the tables of different inputs
apart, so a rerun over the same input replaces its own tables and nothing
else.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marketframe import __version__


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for persisted state."""
    for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if not value:
            value = spark.sparkContext.getConf().get(key, None)
        if value:
            return value.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder")


def warehouse_for(spark: SparkSession, data_dir: str, lasting: bool = False) -> str:
    """Folder holding the tables built from the input folder ``data_dir``.

    The library version is part of the path, so a version with a new table
    layout never reads or merges into tables an older one wrote.  ``lasting``
    names the folder of records that every version adds to.
    """
    # A local path may be relative; a URI names the same folder from everywhere.
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/marketframe/{'lasting' if lasting else __version__}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write below the shared root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/marketframe/_checkpoints")


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` cached while several actions read it, then release it.

    Cached blocks lost with an executor are recomputed from the plan, so
    this only saves work; it never holds the only copy of anything.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def many_folders(spark: SparkSession):
    """List folders in a few tasks for each core meanwhile, where Spark would start a task for each folder."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def state_per_core(spark: SparkSession):
    """Let streams started meanwhile keep their state in two partitions for each core, at most as many as the session shuffles into.

    Every batch reads and writes each partition of the state, however few rows it
    has.  A stream keeps the number it first started with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small derived tables that several later steps read, so their
    plans stay short and a lost executor re-reads the files instead of
    recomputing the whole history of the table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the shared root and read it back.

    Like ``cut``, but compressed and by columns, for large tables of which
    later steps read a part.  The size on storage tells Spark whether the
    table is small enough to broadcast.
    """
    path = f"{shared_root(df.sparkSession)}/marketframe/_tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

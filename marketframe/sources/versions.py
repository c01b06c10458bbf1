"""Stored tables that follow their input.

A table is written to a new folder for every state of its input and never
changed afterwards, so a result that still reads an older state stays whole
while later jobs run.  A ledger names the folders with a digest of the input
each was built from: a job whose input has not changed reads what is there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("inputs", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def version_of(spark: SparkSession, root: str, name: str, inputs: str, write: Callable[[str], None]) -> str:
    """Folder of table ``name`` as built from ``inputs``; ``write`` fills a new one if there is none.

    The ledger is written last, so a run that stops halfway leaves no version.
    """
    known = newest(spark, root, name, inputs)
    if known:
        return known[1]
    path = f"{root}/{name}/{uuid.uuid4().hex}"
    write(path)
    record(spark, root, name, inputs, path)
    return path


def newest(spark: SparkSession, root: str, name: str, inputs: str | None = None) -> tuple[str, str] | None:
    """The digest and folder of the version of ``name`` written last, of those built from ``inputs`` if given."""
    ledger = read_if_present(spark, f"{root}/versions", LEDGER)
    if ledger is None:
        return None
    rows = ledger.where((F.col("name") == name) & (F.lit(inputs is None) | (F.col("inputs") == inputs)))
    last = rows.agg(F.max_by(F.struct("inputs", "path"), "written_at")).first()[0]
    return tuple(last) if last else None


def record(spark: SparkSession, root: str, name: str, inputs: str, path: str) -> None:
    """Enter a version in the ledger."""
    row = spark.createDataFrame([(name, inputs, path, dt.datetime.now())], LEDGER)
    row.coalesce(1).write.mode("append").parquet(f"{root}/versions")

"""The dated price table and its quarantine, as Parquet folders.

The price table is partitioned by ``snapshot_date``.  Writing a snapshot
replaces that snapshot's partition, also with nothing, so a reload never
doubles bars or keeps old ones, and other snapshots are untouched.  Within a
snapshot, rows are clustered by symbol and sorted by date, so files hold
whole series instead of one tiny file per ticker, and readers of one symbol
touch few row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TABLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("close_change", T.DoubleType()),
    T.StructField("day_trend", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

PRICE_REJECTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("bad_lines", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])

BAR_COLUMNS = ["symbol", "snapshot_date", "date", "open", "high", "low", "close", "volume",
               "close_change", "day_trend"]


def replace_partition(df: DataFrame, path: str, **values) -> None:
    """Make ``df`` the whole content of one partition, named by column and value, even if it has no rows."""
    folder = "/".join(f"{name}={value}" for name, value in values.items())
    df.drop(*values).write.mode("overwrite").parquet(f"{path}/{folder}")


def write_partitioned(df: DataFrame, path: str, partition: str, mode: str = "replace",
                      cluster_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` partitioned by ``partition``.

    ``replace`` overwrites only the partitions present in ``df``;
    ``append`` adds files next to what is there.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.partitionBy(partition).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite" if mode == "replace" else "append").parquet(path)


def write_prices(bars: DataFrame, path: str, mode: str = "replace", snapshot=None) -> None:
    """Store price bars, replacing (default) or appending to their snapshots.

    With ``snapshot`` the bars are that snapshot's whole content.
    """
    if snapshot is not None:
        ordered = bars.select(*[f.name for f in PRICE_TABLE.fields]).repartition("symbol").sortWithinPartitions("symbol", "date")
        replace_partition(ordered, path, snapshot_date=snapshot)
        return
    write_partitioned(bars.select(*[f.name for f in PRICE_TABLE.fields]), path, "snapshot_date", mode,
                      cluster_by=("symbol",), sort_by=("symbol", "date"))


def write_rejects(rejects: DataFrame, path: str, snapshots: list) -> None:
    """Make ``rejects`` the quarantine of ``snapshots``; one without rejected files has an empty partition."""
    rows = rejects.select(*[f.name for f in PRICE_REJECTS.fields])
    for snapshot in snapshots:
        replace_partition(rows.where(F.col("snapshot_date") == F.lit(snapshot).cast("date")), path, snapshot_date=snapshot)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_prices(spark: SparkSession, path: str, snapshot=None) -> DataFrame:
    """One snapshot of the price table, the latest by default.

    The snapshot filter is on the partition column, so only that
    snapshot's folder is listed and scanned.
    """
    table = _read(spark, path, PRICE_TABLE)
    if snapshot is None:
        snapshot = table.select(F.max("snapshot_date")).first()[0]
    return table.where(F.col("snapshot_date") == F.lit(snapshot)).select(*BAR_COLUMNS)


def read_rejects(spark: SparkSession, path: str, snapshot=None) -> DataFrame:
    """Quarantined files, of one snapshot or all."""
    table = _read(spark, path, PRICE_REJECTS)
    if snapshot is not None:
        table = table.where(F.col("snapshot_date") == F.lit(snapshot))
    return table

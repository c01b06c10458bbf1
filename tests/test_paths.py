"""Column functions over file paths."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from marketframe.functions.paths import file_ext, file_name, file_stem, snapshot_of


def test_parts_of_a_path(spark):
    # Made-up paths.
    paths = ["data_2024-03-22/stock_data/A.B.csv", "X.CSV", "data_2024-02-30/", None]
    p = F.col("p")
    rows = spark.createDataFrame([(x,) for x in paths], "p string").select(
        file_name(p), file_stem(p, ".csv"), file_stem(p), file_ext(p), snapshot_of(p).cast("string")).collect()
    assert [tuple(r) for r in rows] == [("A.B.csv", "A.B", "A.B", "csv", "2024-03-22"), ("X.CSV", "X.CSV", "X", "csv", None),
                                        ("", "", "", None, None), (None, None, None, None, None)]


def test_a_long_folder_name_costs_no_more_than_reading_it(spark):
    long = spark.range(8).select(F.concat(F.repeat(F.lit("a"), 300_000), F.lit("/X.csv")).alias("p"), "id")
    began = time.monotonic()
    assert {r[0] for r in long.select(file_stem(F.concat("p", F.lit("")), ".csv")).collect()} == {"X"}
    assert time.monotonic() - began < 10

"""Workbook sheet export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.plans.prices import table_path
from marketframe.sources import convert as C
from marketframe.sources.tables import read_table


def excel_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each workbook's first sheet as Parquet with its header row as column names.

    Returns the cells below the header with their column names.
    """
    records = C.sheet_records(read_table(spark, data_dir, "workbook_cells"))
    C.write_sheets(records, table_path(spark, data_dir, "first_sheets")).agg(F.sum("rows")).collect()
    return records.select("path", "row_no", "column_name", "value")


# Reference SQL (DuckDB): body cells of each first sheet named by their header cell.
EXCEL_TO_PARQUET_SQL = """
WITH s AS (SELECT * FROM workbook_cells WHERE sheet_no = 0),
h AS (SELECT path, col_no, value AS header FROM s WHERE row_no = 1)
SELECT b.path, b.row_no, coalesce(h.header, '_c' || CAST(b.col_no AS VARCHAR)) AS column_name, b.value
FROM s b LEFT JOIN h USING (path, col_no) WHERE b.row_no > 1"""

"""Jobs resolving company workbooks to listed tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators import names as N
from marketframe.session import cut, ensure_checkpoint_dir, warehouse_for
from marketframe.sources.tables import input_digest, read_table
from marketframe.sources.versions import version_of


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_cells")


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut(N.dedupe_listing(read_table(spark, data_dir, "listing_lines")))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut(N.clean_company_names(_cells(spark, data_dir)))


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook's company name in the listing's style, with its match key."""
    return N.clean_company_names(_cells(spark, data_dir))


def dedupe_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ticker per listed company name, the last line winning."""
    return N.dedupe_listing(read_table(spark, data_dir, "listing_lines"))


def duplicate_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed under several tickers and the ticker the lookup keeps."""
    return N.duplicate_listing_names(read_table(spark, data_dir, "listing_lines"))


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook names matched to tickers by case-free equality."""
    return N.match_exact(_names(spark, data_dir), _lookup(spark, data_dir))


def match_fuzzy(spark: SparkSession, data_dir: str, min_score: int = 0) -> DataFrame:
    """The best-scoring listed name for each workbook name without an exact match."""
    return N.match_fuzzy(_names(spark, data_dir), _lookup(spark, data_dir), min_score)


def fuzzy_match_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fuzzy match compared against indexed candidates only."""
    return N.match_fuzzy(_names(spark, data_dir), _lookup(spark, data_dir), 0, exact=False)


def fuzzy_candidates_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best listed names for each workbook name without an exact match."""
    return N.fuzzy_candidates(_names(spark, data_dir), _lookup(spark, data_dir), 3)


def fuzzy_match_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubtful fuzzy matches for a person to confirm."""
    return N.review_queue(fuzzy_candidates_top3(spark, data_dir))


WORKBOOK_SYMBOLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("kept", T.BooleanType()),
])


def workbook_inputs(spark: SparkSession, data_dir: str) -> str:
    """A digest of the tables that workbooks are resolved from."""
    return input_digest(spark, data_dir, "workbook_cells", "listing_lines")


def workbook_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook-to-ticker table; names are matched again only when workbooks or the listing have changed."""
    def write(path: str) -> None:
        resolved = cut(N.resolve_symbols(_names(spark, data_dir), _lookup(spark, data_dir)))
        table = resolved.join(N.pick_source(resolved).select("path", "kept"), "path", "left")
        table.select(*WORKBOOK_SYMBOLS.fieldNames()).write.parquet(path)

    path = version_of(spark, warehouse_for(spark, data_dir), "workbook_symbols", workbook_inputs(spark, data_dir), write)
    return spark.read.schema(WORKBOOK_SYMBOLS).parquet(path)


def resolve_workbook_symbols(spark: SparkSession, data_dir: str, min_score: int = 0) -> DataFrame:
    """Every workbook resolved to a ticker with method and score; a fuzzy match below ``min_score`` gives no ticker."""
    accepted = (F.col("method") == "exact") | (F.col("score") >= min_score)
    return workbook_symbols(spark, data_dir).select("path", "name", F.when(accepted, F.col("symbol")).alias("symbol"), "method", "score")


def pick_workbook_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One kept workbook per ticker; the others reported, not overwritten."""
    return N.pick_source(resolve_workbook_symbols(spark, data_dir))


def listing_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed names grouped when they probably denote the same company."""
    ensure_checkpoint_dir(spark)
    return N.name_clusters(_lookup(spark, data_dir))


# Reference SQL (DuckDB) for the name jobs.  DuckDB has no letter-run title
# case, so the cleaned name is checked by the tests against a Python rule.
DEDUPE_LISTING_SQL = """
SELECT lower(name) AS name_key, arg_max(symbol, line_no) AS symbol, min(line_no) AS first_line, count(*) AS lines
FROM listing_lines WHERE name IS NOT NULL GROUP BY 1"""

DUPLICATE_LISTING_NAMES_SQL = """
WITH k AS (SELECT lower(name) AS name_key, symbol, max(line_no) AS last_line
           FROM listing_lines WHERE name IS NOT NULL GROUP BY 1, 2),
m AS (SELECT name_key, count(*) AS n, max(last_line) AS top FROM k GROUP BY 1)
SELECT k.name_key, k.symbol, k.last_line, k.last_line = m.top AS winner FROM k JOIN m USING (name_key) WHERE m.n >= 2"""

# Workbook names cleaned, the lookup, and every (unmatched name, listed name)
# pair scored in full: the brute-force statement of the fuzzy match.
NAME_CTES = r"""
raw_names AS (
  SELECT path, any_value(value) AS raw_name FROM workbook_cells
  WHERE sheet_no = 5 AND row_no = 1 AND col_no = 1 GROUP BY path
),
cleaned AS (
  SELECT path, raw_name,
    replace(array_to_string(list_transform(regexp_extract_all(raw_name, '(\pL+|\PL+)', 1),
      lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), ''), 'Ltd', 'Limited') AS name
  FROM raw_names
),
names AS (SELECT path, raw_name, name, lower(name) AS name_key FROM cleaned),
lookup AS (
  SELECT lower(name) AS name_key, arg_max(symbol, line_no) AS symbol, min(line_no) AS first_line
  FROM listing_lines WHERE name IS NOT NULL GROUP BY 1
),
exact AS (SELECT n.path, n.name, l.symbol FROM names n LEFT JOIN lookup l USING (name_key)),
q AS (
  SELECT path, name, trim(regexp_replace(lower(name), '[^a-z0-9]+', ' ', 'g')) AS qn FROM exact WHERE symbol IS NULL
),
k AS (SELECT *, trim(regexp_replace(name_key, '[^a-z0-9]+', ' ', 'g')) AS kn FROM lookup),
scored AS (
  SELECT q.path, q.name, k.name_key, k.symbol, k.first_line,
    greatest(
      CASE WHEN greatest(length(qn), length(kn)) = 0 THEN 0 ELSE
        floor(100 * (greatest(length(qn), length(kn)) - levenshtein(qn, kn)) / greatest(length(qn), length(kn))) END,
      CASE WHEN greatest(length(qn), length(kn)) = 0 THEN 0 ELSE
        floor(100 * (greatest(length(qn), length(kn)) - levenshtein(
          array_to_string(list_sort(string_split(qn, ' ')), ' '), array_to_string(list_sort(string_split(kn, ' ')), ' ')))
          / greatest(length(qn), length(kn))) END) AS score
  FROM q, k
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, first_line) AS rk FROM scored
),
fuzzy AS (
  SELECT q.path, q.name, r.symbol, CAST(r.score AS INTEGER) AS score
  FROM q LEFT JOIN ranked r ON r.path = q.path AND r.rk = 1
)
"""

CLEAN_COMPANY_NAMES_SQL = "WITH " + NAME_CTES + " SELECT path, raw_name, name, name_key FROM names"
MATCH_EXACT_SQL = "WITH " + NAME_CTES + " SELECT path, name, symbol FROM exact"
MATCH_FUZZY_SQL = "WITH " + NAME_CTES + " SELECT * FROM fuzzy"
FUZZY_CANDIDATES_TOP3_SQL = "WITH " + NAME_CTES + """
SELECT path, CAST(rk AS INTEGER) AS rank, name_key AS candidate, symbol, CAST(score AS INTEGER) AS score
FROM ranked WHERE rk <= 3"""
RESOLVE_WORKBOOK_SYMBOLS_SQL = "WITH " + NAME_CTES + """
SELECT path, name, symbol, 'exact' AS method, 100 AS score FROM exact WHERE symbol IS NOT NULL
UNION ALL SELECT path, name, symbol, 'fuzzy', score FROM fuzzy"""
FUZZY_MATCH_REVIEW_QUEUE_SQL = "WITH " + NAME_CTES + """,
t AS (SELECT path, max(symbol) FILTER (WHERE rk = 1) AS best_symbol, max(score) FILTER (WHERE rk = 1) AS best_score,
        max(symbol) FILTER (WHERE rk = 2) AS runner_up_symbol, max(score) FILTER (WHERE rk = 2) AS runner_up_score
      FROM ranked WHERE rk <= 2 GROUP BY path)
SELECT path, best_symbol, CAST(best_score AS INTEGER) AS best_score, runner_up_symbol,
  CAST(runner_up_score AS INTEGER) AS runner_up_score, CAST(best_score - runner_up_score AS INTEGER) AS margin
FROM t WHERE best_score < 90 OR best_score - runner_up_score <= 3"""
PICK_WORKBOOK_SOURCE_SQL = "WITH " + NAME_CTES + """,
res AS (SELECT path, symbol, 'exact' AS method, 100 AS score FROM exact WHERE symbol IS NOT NULL
        UNION ALL SELECT path, symbol, 'fuzzy', score FROM fuzzy WHERE symbol IS NOT NULL)
SELECT symbol, path, CAST(score AS INTEGER) AS score,
  row_number() OVER (PARTITION BY symbol ORDER BY score DESC, CASE method WHEN 'exact' THEN 0 ELSE 1 END, path) = 1 AS kept
FROM res"""
LISTING_NAME_CLUSTERS_SQL = "WITH RECURSIVE " + NAME_CTES + r""",
kk AS (SELECT name_key, kn, array_to_string(list_sort(string_split(kn, ' ')), ' ') AS ks,
         string_split(kn, ' ')[1] AS fw FROM k),
links AS (
  SELECT a.name_key AS a, b.name_key AS b FROM kk a JOIN kk b ON a.fw = b.fw AND a.name_key < b.name_key
  WHERE greatest(
    CASE WHEN greatest(length(a.kn), length(b.kn)) = 0 THEN 0 ELSE
      floor(100 * (greatest(length(a.kn), length(b.kn)) - levenshtein(a.kn, b.kn)) / greatest(length(a.kn), length(b.kn))) END,
    CASE WHEN greatest(length(a.kn), length(b.kn)) = 0 THEN 0 ELSE
      floor(100 * (greatest(length(a.kn), length(b.kn)) - levenshtein(a.ks, b.ks)) / greatest(length(a.kn), length(b.kn))) END) >= 95
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links UNION SELECT name_key, name_key FROM kk),
reach AS (
  SELECT a AS node, b AS other FROM edges
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
),
lab AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
SELECT node AS name_key, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM lab"""

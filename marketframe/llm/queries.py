"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

Every job reads ``documents``, ``pages`` or ``embeddings`` below ``data_dir``
and returns one row per input row (or per query), with digests that make two
runs, or two corpora, comparable without moving their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (bpe, context_tree, filter_audit, mixing, near_dups, packing, page_text, personal_data, quality_rules, sharding,
                             source_divergence, url_filter, vector_search)
from marketframe.session import cut

BATCH_TEXTS = 1000
BATCH_BYTES = 1 << 23


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of ``BATCH_TEXTS`` or ``BATCH_BYTES``, so that a task's memory holds megabytes of them, not more."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_spec(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of the vocabulary ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = cut(quality_rules.measure(docs, quality_rules.fit(docs)).drop("text"))
    judged = quality_rules.judge(measured, quality_rules.bands(measured))
    return judged.select("doc_id", "words.*", "base_failed", "kept", "lang", "log_ppl")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), tokenizer_spec()).alias("_")).select("doc_id", "_.*")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest ``doc_id`` of its group of copies and near copies."""
    return near_dups.near_duplicate_classes(table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them, chosen by ``doc_id``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    docs = docs.withColumn("held_out", held_out)
    return context_tree.score(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def cycle_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, ... in the order of the sources."""
    return [1.0 + i % 3 for i in range(len(sources))]


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    placed, sources = mixing.place_documents(table(spark, data_dir, "documents"), cycle_weights)
    taken = mixing.mix_plan(placed, sources).groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    return (placed.join(taken, ["source_no", "start"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document after a global shuffle; shards hold equally many documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.write_shards(docs, shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so if there is one."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def search_embeddings(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = vector_search.usable(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    queries = vectors.where(F.col("id") % every == 0)
    return vector_search.search(vectors, queries, k).withColumnRenamed("id", "vec_id")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", page_text.extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document; the spans certain by pattern are counted and hashed apart."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = cut(personal_data.find_candidates(docs).drop("text"))
    spans = personal_data.personal_spans(found, personal_data.fit(found))
    certain = lambda kind: F.size(F.filter(f"personal.{kind}", lambda s: s["certain"])).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *[certain(k) for k in personal_data.KINDS],
                        F.sha2(personal_data.listed(F.col("personal"), True), 256).alias("base_sha256"),
                        personal_data.listed(F.col("personal")).alias("spans"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove of each source, for every order of the filters and every step of it."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return filter_audit.audit_orders(filter_audit.count_masks(docs, labels))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from those of the others in its language, and its ten most telling terms."""
    return source_divergence.divergences(table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str, end_id: int = 1) -> DataFrame:
    """Where every token of every document lies in the packed training sequences, with a checksum of each piece."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_spec(name="word_bpe_49k.json"), end_id)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

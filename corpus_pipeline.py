"""From raw documents to encoded training text, stage by stage.

Each stage reads what the one before it kept, as a Parquet table in the shared
folder, so a lost executor costs one stage's tasks and never an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import bpe, mixing, near_dups, personal_data, quality_rules
from marketframe.llm.queries import bound_batches, cycle_weights, tokenizer_spec
from marketframe.session import shared_root, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word rules and lie within their language's perplexity band."""
    bound_batches(spark)
    packed = docs.select(F.struct("*").alias("row"), "text", "lang")
    # Both the limits and the verdicts read the measures, which take a pass over all texts.
    measured = stored(quality_rules.measure(packed, quality_rules.fit(docs)).drop("text"))
    return quality_rules.judge(measured, quality_rules.bands(measured)).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    bound_batches(spark)
    return near_dups.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What the mix takes of each document, so that sources stand in their target proportions."""
    bound_batches(spark)
    return mixing.mix_documents(docs, cycle_weights)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text of the mix, with their number."""
    bound_batches(spark)
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), tokenizer_spec()).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir`` and return the encoded texts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/marketframe/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

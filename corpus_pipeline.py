"""From raw documents to token ids of a training mixture.

Each stage reads all that the one before kept: documents of low quality go, one
document of each group of near duplicates stays, personal data is masked, sources
are mixed to their target weights, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bpe import encode_and_decode
from tallyspark.llm.mixing import mixed_rows
from tallyspark.llm.near_duplicates import keep_one_of_each
from tallyspark.llm.personal_data import mask_personal_data
from tallyspark.llm.quality import keep_good
from tallyspark.llm.texts import limit_batches, read_table
from tallyspark.sinks.publish import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier keeps; it learns from the ``labels`` table."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return keep_one_of_each(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows where there is one."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them, shuffled in their shards."""
    return mixed_rows(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text."""
    limit_batches(spark)
    return encode_and_decode(docs.select("doc_id", "source", "lang", "text")).select(
        "doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restores_text"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_people),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. Each but the last is written to the
    shared folder and read again, so a lost executor repeats one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)

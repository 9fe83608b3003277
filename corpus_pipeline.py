"""Prepare a document corpus for training: filter, deduplicate, decontaminate, clean, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of the other tables. All but the last return
documents with their columns unchanged; what a stage rejects is gone for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm import bpe_codec, decontamination, quality_rules, secret_scan, simhash
from stridewise.llm.common import read_table
from stridewise.llm.jobs import tokenizer_path
from stridewise.session import fresh_workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.with_verdict(docs, read_table(spark, sf_dir, "labels"))
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by marks and n_chars brought up to date."""
    cleaned = secret_scan.with_secrets(docs, output="_secrets").withColumn("text", F.col("_secrets.clean_text"))
    changed = F.col("_secrets.spans") != ""
    return (cleaned.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, counts and digests."""
    return bpe_codec.with_tokens(docs, tokenizer_path(), output="_tokens").select("doc_id", "lang", "source", "_tokens.*")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret removal", remove_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table, each written to the shared folder before the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_workspace(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

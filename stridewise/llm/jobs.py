"""Corpus jobs: each takes the session and the folder of the tables and returns its report.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm import (
    bpe_codec,
    decontamination,
    html_extraction,
    importance_sampling,
    licenses,
    pii,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
)
from stridewise.llm.common import checkpointed, read_table, split_remainder

TOXIC_FROM = 0.3
GOOD_FROM = 0.5
MOST_TOKENS = 2048


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document."""
    return licenses.find_licenses(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of them is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = split_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(documents, read_table(spark, folder, "labels"), ~held_out)
    return (toxicity.with_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "toxicity.score",
                    (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxicity.passages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    found = secret_scan.with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return (found.select("doc_id", "secrets.*")
                 .select("doc_id", "n_assign", "n_access", "n_hex", sha256("pattern_spans").alias("base_sha256"),
                         "spans", "n_entropy"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe_codec.with_tokens(documents, tokenizer_path(), keep_ids=False)
    return coded.select("doc_id", "tokens.n_tokens", "tokens.ids_sha256", "tokens.decoded_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a third of them is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = split_remainder(F.col("doc_id"), 3) == 1
    model = quality_model.fit_quality(documents, read_table(spark, folder, "labels"), ~held_out)
    return (quality_model.with_quality(documents.select("doc_id", "text"), model, output="score")
            .select("doc_id", held_out.alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the context length."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return (token_counts.with_token_counts(documents, tokenizer_path())
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens")
            .withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    counted = checkpointed(read_table(spark, folder, "documents")
                           .select("doc_id", "lang", quality_rules.text_counts(F.col("text")).alias("text_counts")))
    cutoffs = quality_rules.learned_cutoffs(counted, read_table(spark, folder, "labels"))
    return quality_rules.judged(counted, cutoffs).select("doc_id", *[f"text_counts.{c}" for c in
                                     ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii.with_personal_data(documents, pii.fit_pii(documents)).select("doc_id", "personal_data.*")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", sha256("pattern_spans").alias("base_sha256"),
                        "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return (html_extraction.with_main_text(pages).select("page_id", "url", "text")
            .withColumn("n_chars", F.length("text").cast("long")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document by its likeness to the benchmark, and the quarter that is drawn by it."""
    drawn = importance_sampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte code of each embedding with its error."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))

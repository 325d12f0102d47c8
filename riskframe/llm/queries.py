"""Reports over the text tables of a data folder, one function of (spark, data_dir) each.

Tokenizer files are read from the folder ``tokenizer_dir``, by default the one that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import byte_bpe, exact_copies, languages, licenses, nearest, packing, secret_scan, simhash, token_counts, vector_copies
from riskframe.sources.tables import read_table

CONTEXT_TOKENS = 4_096


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Content of a tokenizer file; the driver reads it and Spark sends it to the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, with how often and where the common phrases stand."""
    found = licenses.find_notices(read_table(spark, data_dir, "documents"))
    base = found.withColumn("base", F.filter("matches", lambda m: m["notice"] < len(licenses.PHRASES)))

    def labels(matches: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return base.select(
        F.col("id").alias("doc_id"), "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens: one row per piece."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer, 1_024)


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to, to check a tokenizer by."""
    return byte_bpe.encoding_digests(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the largest id."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_copies.mark_copies(documents).select("doc_id", "copies.*")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its fingerprint and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=3, most=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that nothing was learned from, which tells the accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = languages.train(documents.where("not held_out"))
    return languages.identify(documents, model, columns=["doc_id", "held_out"]).withColumnRenamed("lang_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for each hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, how many others have a cosine of 0.9 or more, and the group that these links form."""
    return vector_copies.link_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                       tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document, and how many there are of each known form."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    known = F.filter("spans", lambda span: span["kind"] != "literal")
    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and all but the last return them with
the same columns.  ``run`` writes every stage's result to the shared work folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import exact_copies, languages, packing, secret_scan, simhash
from riskframe.llm.frames import free_name
from riskframe.llm.queries import tokenizer_file
from riskframe.session import materialise
from riskframe.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language: those without text or without a letter.

    Without a labelled document there is no model to tell languages by; the same documents go.
    """
    model = languages.train(docs)
    if not model.families:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = languages.identify(docs, model)
    return found.where(F.col(free_name(docs, "lang_pred")) != languages.UNDETERMINED).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, the one with the largest id."""
    marks = free_name(docs, "copies")
    return exact_copies.mark_copies(docs, marks=marks).where(F.col(marks)["kept"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id.

    Rows are numbered, so that documents that share an id, or have none, are told apart.  The
    numbered rows are written out, because numbers may differ when they are computed again.
    """
    key = free_name(docs, "row_key")
    number = F.monotonically_increasing_id().alias("number")
    keyed = materialise(docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", number)), "numbered")
    found = simhash.near_duplicates(keyed, words=3, most=2, id_col=key)
    kept = found.where(F.col("id.number") == F.col("component_id.number")).select(F.col("id.number").alias("kept"))
    return keyed.join(kept, keyed[key]["number"] == kept["kept"], "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a sign; no document goes."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode(), 1_024)


STAGES = [
    ("language ID", keep_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

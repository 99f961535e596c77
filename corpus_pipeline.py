"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is stored
and read again before the next stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm import circulant_minhash, compression_quality, secret_scan, source_mixing, token_offsets
from clickcredit.llm.common import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier does not reject; null texts are judged as empty ones."""
    model = compression_quality.train_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(compression_quality.quality_score(F.col("text"), model) >= compression_quality.GOOD_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; repeated rows count as one.

    Documents without an id cannot be told apart by it, so only exact copies among them go.
    """
    named = docs.where("doc_id is not null")
    kept = circulant_minhash.near_duplicates(named).where("kept").select("doc_id")
    found = named.join(kept, "doc_id", "left_semi").select(docs.columns)
    return found.union(docs.where("doc_id is null")).dropDuplicates(["doc_id", "text"])


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = secret_scan.find_secrets(docs)
    text = F.when(F.col("doc.text").isNotNull(), secret_scan.redact(F.col("text"), F.col("spans")))
    clean = found.select(*((text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))
    # Lengths are taken in a step of their own: beside the redaction itself, Spark returns wrong ones.
    return clean.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def sample_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics have their target shares.

    Documents without a word, null texts included, add nothing to a mix and go. Repeated rows stay or go together.
    """
    return source_mixing.mixing_decisions(docs).where("sampled").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with each token's byte span in the text; null texts are encoded as empty ones."""
    encoded = token_offsets.encode_documents(docs.select("doc_id", "text"), token_offsets.model_bytes())
    return encoded.select("doc_id", "encoding.*")


STAGES = [
    ("compression quality", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source mix", sample_mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

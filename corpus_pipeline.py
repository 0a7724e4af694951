"""From raw documents to packed training sequences.

Five stages, each over everything that the one before kept: documents of low
quality go, one document of each near-duplicate group stays, documents with
benchmark passages go, secrets are blotted out, and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.credentials import redact_secrets
from basketlens.llm.decontamination import benchmark_overlaps
from basketlens.llm.overlap_join import overlap_join
from basketlens.llm.packing import pack_sequences
from basketlens.llm.quality import good_documents
from basketlens.session import output_root
from basketlens.sources.store import replace_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group tied by five-word overlaps of 0.8 or more, the document with the smallest id.

    A row that is repeated as a whole stays once. The join has already dealt the rows by id, so
    that takes no further shuffle.
    """
    copies = overlap_join(docs, n=5, percent=80).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).distinct()


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaked = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the text."""
    cleaned = redact_secrets(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 1024 tokens; TOKENIZER_DIR names the folder of the vocabulary."""
    return pack_sequences(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", keep_unseen),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, folder), output_root(spark), f"corpus_{name.replace(' ', '_')}")
    return docs

"""Prepare a document table for training: from raw documents to token ids.

Each stage takes the session, the documents left by the stage before and the
folder of tables, and returns a DataFrame. All stages but the last keep the
columns of the documents. ``run`` applies them in order and writes each result
to the shared work folder before the next one starts, so a lost executor never
sends the job back to its beginning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import bpe, decontaminate, language, personal_data, similar_documents
from landfall.session import cut_lineage

VOCABULARY = "byte_bpe_50k.json"


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in any language and set ``lang`` for the others."""
    model = language.fit_languages(docs, "doc_id")
    found = language.identify_language(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_documents.keep_one_of_each(docs, "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items, and cut
    the passages of such items out of the others."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontaminate.find_contamination(docs, benchmark)
    kept = decontaminate.cut_hits(found.where(~decontaminate.is_contaminated()))
    size = F.when(F.size("hits") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", size).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, in place of its text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs

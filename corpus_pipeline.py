"""From raw documents to token ids: the steps that make a training corpus.

Each step reads the Parquet table that the one before it wrote.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.bpe import encode_documents
from encore.llm.line_edits import drop_repeated_lines
from encore.llm.line_frequency import keep_good_documents
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.scratch import Scratch
from encore.llm.source_mix import mix_sources


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that earlier documents have, but for two letters at most."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group at a similarity of 0.8 or more."""
    groups = near_duplicate_groups(docs, percent=80)
    kept = groups.where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to reach its weight."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; one row of token ids for each document taken."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("MinHash near-dedup", near_duplicates),
    ("source mix", source_weights),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all steps; a step's table goes when the next one is written."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), f"corpus-{number}")
        scratch.drop(f"corpus-{number - 1}")
    return docs

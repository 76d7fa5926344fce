"""Jobs over a folder of tables, each applying one operator to a whole table.

Every job takes a session and a folder that holds the tables ``documents``,
``pages``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import decode_documents, encode_documents
from encore.llm.chat_perspectives import chat_perspectives
from encore.llm.hash_forest import nearest_neighbours
from encore.llm.license_rules import license_scan
from encore.llm.line_edits import line_report
from encore.llm.line_frequency import quality_report
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.repeated_passages import cut_repeated_passages
from encore.llm.similar_sets import similar_document_groups
from encore.llm.source_mix import mix_plan
from encore.llm.scratch import Scratch
from encore.llm.url_rules import url_verdicts
from encore.llm.vector_codes import encode_vectors, fit_codebooks
from encore.llm.whitening import whiten


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def chat_training_examples(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation rendered once per speaker, with the characters that carry loss."""
    return chat_perspectives(_table(spark, base, "conversations"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    encoded = decode_documents(encode_documents(_table(spark, base, "documents")))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return nearest_neighbours(_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_scan(_table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of every document and whether the quality rules keep it."""
    return quality_report(_table(spark, base, "documents"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_verdicts(_table(spark, base, "pages"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    return mix_plan(_table(spark, base, "documents")).select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of each document repeat earlier documents, exactly or nearly."""
    return line_report(_table(spark, base, "documents"))


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of each document that repeat passages of earlier ones, and a digest of the rest."""
    cut = cut_repeated_passages(_table(spark, base, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen bytes for every vector, with the error that they leave, also by label, and a digest of the codebooks."""
    vectors, scratch = _table(spark, base, "embeddings"), Scratch(spark)
    codebooks = fit_codebooks(vectors)
    digest = sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    coded = scratch.store(encode_vectors(vectors, codebooks, "label"), "codes")
    # Stored, so that Spark knows the size of the sums before it chooses how to join them.
    sums = scratch.store(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_components(spark: SparkSession, base: str) -> DataFrame:
    """Whitened coordinates of every vector along the 32 strongest components."""
    return whiten(_table(spark, base, "embeddings"))


def document_sets(spark: SparkSession, base: str) -> DataFrame:
    """Group of documents that every document is linked to by common shingles, directly or through others."""
    return similar_document_groups(_table(spark, base, "documents"))

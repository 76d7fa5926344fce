"""Near-duplicate documents by one-permutation MinHash.

A document's shingles are hashed once and dealt into bins; the smallest hash
of each bin is its signature, and an empty bin borrows from a full one chosen
at random for that bin.  Bands of the signature name buckets.  Instead of all
pairs of a bucket, its members are compared with one centre, which makes a
star.  The sets of groups that share a bucket and are still apart are joined
exactly, by inverted lists of their rarest shingles.  Every link holds for the two
full shingle sets.

Documents with equal shingle sets are one from the start, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch
from encore.llm.shingles import Shingler, mix
from encore.llm.similar_sets import meet_in_lists, shingle_sets
from encore.operators.graph import component_roots

#: Bins in a band of a signature, and how often a pair that is just similar enough may miss all bands.
ROWS, MISSES = 8, 5e-5


def bands_needed(percent: int) -> int:
    """Bands that a signature needs, so that pairs at a similarity of ``percent`` are not missed."""
    return ceil(log(MISSES) / log(1 - min(percent / 100, 0.99) ** ROWS))


def signature(shingles: np.ndarray, lenders: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of a sorted, non-empty set; ``lenders`` has for each bin all bins in a random order."""
    bins = len(lenders)
    bounds = np.arange(bins, dtype=np.uint64) << np.uint64(64 - (bins - 1).bit_length())
    first = np.searchsorted(shingles, bounds)
    full = np.diff(first, append=len(shingles)) > 0
    if not full.all():
        first = first[np.where(full, np.arange(bins), lenders[np.arange(bins), full[lenders].argmax(axis=1)])]
    return shingles[first]


def sketches(docs: DataFrame, n_bands: int, seed: int = 11) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, bands) for every row of ``docs`` (doc_id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, draw = Shingler(), np.random.default_rng(seed)
        lenders = np.argsort(draw.random((n_bands * ROWS, n_bands * ROWS)), axis=1)
        weights = draw.integers(1, 1 << 63, (n_bands, ROWS), np.uint64) | np.uint64(1)
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch["text"]:
                own = shingler.shingles(text.as_py())
                sizes.append(len(own))
                if len(own):
                    names = mix((signature(own, lenders).reshape(n_bands, ROWS) * weights).sum(axis=1, dtype=np.uint64))
                    keys.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                    bands.append(names.view(np.int64))
                else:
                    keys.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    return _texts(docs).mapInArrow(
        sketch, "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose shingle sets overlap enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, centre, one = Shingler(), None, None
        for batch in batches:
            keep = []
            for src, a, b in zip(batch["src"].to_pylist(), batch["src_text"], batch["dst_text"]):
                # A centre's pairs come one after the other; its set is made once.
                if src != centre:
                    centre, one = src, shingler.shingles(a.as_py())
                other = shingler.shingles(b.as_py())
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("set_key").alias(name), F.col("text").alias(f"{name}_text"))

    return (pairs.distinct().join(side("dst"), "dst").join(side("src"), "src")
            .select("src", "dst", "src_text", "dst_text").mapInArrow(similar, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of distinct five-word shingles, A-Z
    taken as a-z, have a Jaccard similarity of ``percent`` or more;
    component_id is the smallest doc_id that links reach, and kept marks the
    document that has it.  A text of fewer words is one shingle.  A text that
    is missing or has no words is linked with nothing.

    Rows that share a doc_id are judged by their own texts.  Rows without a
    doc_id are kept and take no part; their component_id is NULL.
    """
    scratch = Scratch(docs.sparkSession)
    known = scratch.store(sketches(docs, bands_needed(percent)), "sketches")
    # One document stands for all with its set, however many they are.
    heads = scratch.store(known.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull()).groupBy("set_key")
                          .agg(F.min(F.struct("doc_id", "text_key", "bands")).alias("h")).select("set_key", "h.*"), "sets")
    buckets = heads.select("set_key", "doc_id", F.posexplode("bands").alias("band", "name")).select(
        F.xxhash64("band", "name").alias("bucket"), "set_key", "doc_id")
    crowded = (buckets.groupBy("bucket").agg(F.min(F.struct("doc_id", "set_key")).alias("centre"),
                                             F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    members = scratch.store(buckets.join(crowded, "bucket").select(
        "bucket", "set_key", F.col("centre.set_key").alias("centre")), "buckets")
    wanted = heads.join(members.select("set_key").distinct(), "set_key").select("set_key", "doc_id", "text_key")
    texts = scratch.store(_texts(docs).join(wanted, ["doc_id", "text_key"]).select("set_key", "text")
                          .dropDuplicates(["set_key"]), "texts")

    stars = members.where(F.col("set_key") != F.col("centre")).select(
        F.col("centre").alias("src"), F.col("set_key").alias("dst"))
    roots = component_roots(scratch.store(_confirmed(stars, texts, percent), "links"))
    # Buckets of one group are done; the sets of all others meet again, whatever bucket they share.
    grouped = members.join(roots.withColumnRenamed("id", "set_key"), "set_key", "left").withColumn(
        "group", F.coalesce("root", "set_key"))
    open_ = grouped.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    apart = grouped.join(open_, "bucket").select("set_key").distinct().join(texts, "set_key").select(
        "text", F.col("set_key").alias("wanted_key"))
    roots = meet_in_lists(scratch, scratch.store(shingle_sets(apart), "apart"), roots, percent)
    rooted = heads.join(roots.withColumnRenamed("id", "set_key"), "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component"))
    named = scratch.store(rooted.join(names, "root").select("set_key", "component"), "components")
    scratch.drop("sets", "buckets", "texts", "links", "apart", "lists")
    reached = known.join(named, "set_key", "left")
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), "doc_id")
    return reached.select("doc_id", "n_shingles", component.alias("component_id"),
                          F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))

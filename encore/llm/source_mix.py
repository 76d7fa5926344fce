"""Mix sources to target weights by repeating and sampling whole documents.

Word counts are summed per source and compared with the source's target; the
quotient is the rate at which its documents are repeated.  A document comes
floor(rate) times, plus once more with the probability of the remainder,
decided by a hash of its id, so that a rerun makes the same mix.  Where few or
uneven documents could leave a source far from its target, the hash's seed is the
one of several that comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.text import words_of

#: A table of at most this many sources is sent to every task; beyond it Spark joins by source.
BROADCAST_SOURCES = 100_000


def source_targets(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_rate: float = 3.0) -> DataFrame:
    """(source, source_size, target, n_sources): words to take from each source.

    Sources in code-point order, the missing one last, take ``weights`` in
    turn.  Together they take as many words as all documents have, in
    proportion to their weights, but none over ``max_rate`` times what it has;
    what a full source can't take goes to the others by weight.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.size(words_of(F.col("text")))).cast("long").alias("source_size"))
    ordered = sizes.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(lambda x: (*x[0], x[1]))
    sources = docs.sparkSession.createDataFrame(ordered, "source string, source_size long, place long").select(
        "source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                              (F.col("place") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_rate))).alias("most")).checkpoint()
    # The words per unit of weight rise until no more sources are full; each pass is one sum over the sources.
    total, level, n_full = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        row = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("taken"), F.count_if(full).alias("full"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
                          F.count(F.lit(1)).alias("n")).first()
        if row["full"] == n_full or not row["open"]:
            break
        n_full, level = row["full"], (total - row["taken"]) / row["open"]
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"),
                          F.lit(row["n"]).alias("n_sources"))


def _once_more(seed: Column) -> Column:
    """Whether a document gets the copy that the fraction of ``_rate`` stands for; its id and the seed alone decide."""
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / F.lit(float(1 << 53))
    return chance < F.col("_rate") - F.floor("_rate")


def _best_seeds(docs: DataFrame, known: DataFrame, seeds: range) -> DataFrame:
    """``known`` with the seed that takes each source nearest to its target, the first of equals."""
    sized = docs.select("doc_id", F.col("source").alias("_from"), F.size(words_of(F.col("text"))).alias("_size"))
    drawn = (sized.join(known, F.col("_from").eqNullSafe(F.col("_source"))).groupBy("_source", "_of", "_rate")
             .agg(*[F.sum(F.when(_once_more(F.lit(s)), F.col("_size")).otherwise(0)).alias(f"_{s}") for s in seeds]))
    wanted = F.col("_of.target") - F.floor("_rate") * F.col("_of.source_size")
    away = F.array(*[F.abs(F.col(f"_{s}") - wanted) for s in seeds])
    return drawn.select("_source", "_of", "_rate", (F.array_position(away, F.array_min(away)) + seeds.start - 1).cast("int").alias("_seed"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_rate: float = 3.0, seed: int = 17,
             tries: int = 64) -> DataFrame:
    """``docs`` (doc_id, text, source) with a struct ``_mix``: size, source_size, target, copies.

    ``tries`` seeds from ``seed`` on are compared in one pass over the documents.

    A missing text has no words; rows that share a doc_id are drawn alike.  A
    source without words has the rate 1: nothing is gained or lost by its documents.
    """
    targets = source_targets(docs, weights, max_rate)
    few = targets.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rate = F.least(F.lit(float(max_rate)), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    known = targets.select(F.col("source").alias("_source"), F.struct("source_size", "target").alias("_of"), rate.alias("_rate"))
    known = _best_seeds(docs, F.broadcast(known) if few else known, range(seed, seed + tries)).checkpoint()
    return (docs.join(F.broadcast(known) if few else known, F.col("source").eqNullSafe(F.col("_source")))
            .select(*docs.columns, F.struct(
                F.size(words_of(F.col("text"))).cast("long").alias("size"), F.col("_of.source_size").alias("source_size"),
                F.col("_of.target").alias("target"),
                (F.floor("_rate") + _once_more(F.col("_seed")).cast("int")).cast("long")
                .alias("copies")).alias("_mix")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_rate: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed documents: each row of ``docs`` as many times as the mix takes it."""
    return (mix_plan(docs, weights, max_rate, seed).where("_mix.copies > 0")
            .select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies").cast("int"))).alias("_copy"))
            .select(*docs.columns))

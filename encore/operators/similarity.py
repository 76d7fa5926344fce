"""Near-duplicate detection by MinHash with banded locality-sensitive hashing.

Each item's token set gets ``bands * rows`` MinHash values computed JVM-side
(one seeded hash per token, minimum per seed).  Items sharing a blocking key
and all ``rows`` values of some band become candidates; every candidate is
then verified with the exact Jaccard similarity, so no reported pair is
wrong.  A pair with similarity s is missed with probability
(1 - s**rows) ** bands: with 3 rows and 8 bands that is under 0.4% at s = 0.8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _seeded_hash(seed: int):
    def h(token):
        return F.xxhash64(token, F.lit(seed))
    return h


def minhash_signature(tokens: F.Column, n: int) -> F.Column:
    """``n`` MinHash values of an array of strings (NULL for an empty array)."""
    return F.array(*[F.array_min(F.transform(tokens, _seeded_hash(seed))) for seed in range(n)])


def near_duplicate_pairs(items: DataFrame, block: str, item: str, tokens: str, threshold: float = 0.8,
                         bands: int = 8, rows: int = 3) -> DataFrame:
    """Pairs (block, item_a, item_b), item_a < item_b, whose token sets have Jaccard >= threshold.

    ``items`` holds one or more token sets per item; a pair is near when any
    of their sets are.  Only items in the same ``block`` are compared.
    """
    sets = (items.where(F.size(tokens) > 0).select(block, item, F.array_sort(F.array_distinct(tokens)).alias("t"))
            .distinct())
    sig = sets.withColumn("sig", minhash_signature(F.col("t"), bands * rows))
    banded = sig.select(block, item, "t", F.posexplode(F.array(*[
        F.xxhash64(*[F.col("sig")[b * rows + r] for r in range(rows)]) for b in range(bands)])).alias("band", "key"))
    a = banded.select(F.col(block), F.col(item).alias("item_a"), F.col("t").alias("t_a"), "band", "key")
    b = banded.select(F.col(block), F.col(item).alias("item_b"), F.col("t").alias("t_b"), "band", "key")
    cand = a.join(b, [block, "band", "key"]).where(F.col("item_a") < F.col("item_b"))
    inter = F.size(F.array_intersect("t_a", "t_b"))
    union = F.size(F.array_union("t_a", "t_b"))
    near = cand.where(inter >= F.lit(threshold) * union)
    return near.select(block, "item_a", "item_b").distinct()

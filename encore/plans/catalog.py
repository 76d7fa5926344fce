"""Catalog analytics: near-copy titles by the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import title_tokens
from encore.operators.similarity import near_duplicate_pairs


def near_duplicate_titles(songs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of song ids of one artist whose title token sets have Jaccard >= ``threshold``."""
    items = (songs.where(F.col("song_id").isNotNull() & F.col("title").isNotNull())
             .select("artist_id", "song_id", title_tokens("title").alias("tokens")))
    pairs = near_duplicate_pairs(items, "artist_id", "song_id", "tokens", threshold)
    return pairs.select("artist_id", F.col("item_a").alias("song_id_a"), F.col("item_b").alias("song_id_b"))

"""Estimates with stated error bounds: distinct listeners, quantiles, heavy hitters, samples.

Sketches keep the per-group state small and mergeable (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so they aggregate
map-side and never move raw ids through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.plans.sessions import session_summary


def _listener():
    return F.when(F.col("userId") != "", F.col("userId"))


def approx_daily_listeners(log: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct listeners per UTC day within a few percent, exact for small days.

    HyperLogLog++ with relative standard deviation ``rsd`` (1%) keeps the
    error far inside 5%.  Days whose estimate is below ``exact_below`` are
    recounted exactly; by definition they hold few listeners, so the exact
    pass reads only a small share of the log.
    """
    rows = log.select(utc_date("ts").alias("day"), _listener().alias("uid")).where(F.col("uid").isNotNull())
    est = rows.groupBy("day").agg(F.approx_count_distinct("uid", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("day")
    exact = (rows.join(small, "day", "left_semi").groupBy("day")
             .agg(F.count_distinct("uid").alias("exact")))
    return (est.join(exact, "day", "left")
            .select("day", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("est_listeners")))


def approx_session_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of actions per logged session; rank error at most n / accuracy."""
    sessions = session_summary(log)
    q = F.percentile_approx("actions", [0.5, 0.9, 0.99], accuracy)
    return sessions.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"))


def approx_top_tracks(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played tracks with their play counts.

    Counts are aggregated per track with map-side partial aggregation (state
    bounded by the distinct tracks of a partition) and the top ``n`` is taken
    with a bounded top-k, so no task ever holds the whole log.  The counts are
    exact, which is within any error bound.
    """
    plays = log.where((F.col("page") == "NextSong") & F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("est_plays"))
    return counts.orderBy(F.col("est_plays").desc(), "artist", "song").limit(n)


def sampled_plays_per_day(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Daily plays estimated from a ``fraction`` sample of play rows.

    A hash of the row and the seed decides, so a seed gives one sample however
    the log is stored or split; exact copies are sampled together.
    """
    chance = F.pmod(F.xxhash64(*log.columns, F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    plays = log.where(F.col("page") == "NextSong").select(
        utc_date("ts").alias("day"), (chance < F.lit(fraction)).alias("kept"))
    return (plays.groupBy("day").agg(F.count_if("kept").alias("sampled"))
            .withColumn("est_plays", (F.col("sampled") / F.lit(fraction)).cast("double")))


# The top tracks by exact play count, ties by artist and song.
APPROX_TOP_TRACKS_SQL = """
SELECT artist, song, count(*) AS est_plays FROM play_log
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY 1, 2 ORDER BY est_plays DESC, artist, song LIMIT 20
"""

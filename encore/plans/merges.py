"""Keeping warehouse tables current: upserts, merges, day backfills, exports.

Every job here is idempotent: applying the same input twice leaves the same
rows.  Merges are expressed as a union of old and new rows followed by one
aggregation per key (with map-side partial aggregation), never as row-by-row
updates, so they scale with the data and tolerate hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.sources.json_staging import STAGING_SONGS

USER_STATE_COLUMNS = ["userId", "firstName", "lastName", "gender", "level", "last_ts"]


def _user_candidates(events: DataFrame) -> DataFrame:
    """Dated plays of listeners with an id, as (userId, names, gender, level, ts)."""
    return (events.where((F.col("page") == "NextSong") & F.col("ts").isNotNull() & F.col("userId").isNotNull()
                         & (F.col("userId") != ""))
            .select("userId", "firstName", "lastName", "gender", "level", F.col("ts").cast("bigint").alias("ts")))


def latest_user_rows(candidates: DataFrame) -> DataFrame:
    """One row per listener from the candidate with the greatest ts.

    Ties on ts go to level 'paid', then to the smallest (firstName, lastName,
    gender).  The choice is one min_by per listener, so a listener with a huge
    number of rows is reduced map-side before the shuffle.
    """
    rank = F.struct((-F.col("ts")).alias("a"), F.when(F.col("level") == "paid", 0).otherwise(1).alias("b"),
                    F.col("firstName").alias("c"), F.col("lastName").alias("d"), F.col("gender").alias("e"),
                    F.col("level").alias("f"))
    best = candidates.groupBy("userId").agg(
        F.min_by(F.struct("firstName", "lastName", "gender", "level", "ts"), rank).alias("r"))
    return best.select("userId", "r.firstName", "r.lastName", "r.gender", "r.level",
                       F.col("r.ts").alias("last_ts"))


def user_state(events: DataFrame) -> DataFrame:
    """The one-row-per-listener user table built from a set of events."""
    return latest_user_rows(_user_candidates(events))


def upsert_users(state: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Merge a batch of events into the user table: updates in place, inserts new listeners.

    The current rows take part as candidates with their last_ts, so the result
    equals the rule applied to all events ever merged, and re-applying a batch
    changes nothing.
    """
    current = state.select("userId", "firstName", "lastName", "gender", "level", F.col("last_ts").alias("ts"))
    return latest_user_rows(current.unionByName(_user_candidates(batch_events)))


_SONG_COLUMNS = STAGING_SONGS.fieldNames()
_TIEBREAK = ["year", "duration", "title", "artist_id", "artist_name", "num_songs", "artist_latitude",
             "artist_longitude", "artist_location"]


def best_existing_records(songs: DataFrame) -> DataFrame:
    """One record per song id: the greatest by (year, duration, title, artist_id, artist_name).

    NULLs order lowest; remaining columns only break exact ties.
    """
    order = F.struct(*[F.col(c) for c in _TIEBREAK])
    return (songs.where(F.col("song_id").isNotNull())
            .groupBy("song_id").agg(F.max_by(F.struct(*_SONG_COLUMNS), order).alias("r"))
            .select("r.*"))


def merge_song_catalog(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered records (with their file path) into the catalog, one record per id.

    For an id delivered again, the record from the file whose path sorts last
    replaces all existing ones; other ids keep their best existing record.
    """
    newest = (delivered.where(F.col("song_id").isNotNull())
              .groupBy("song_id").agg(F.max_by(F.struct(*_SONG_COLUMNS), F.col("path")).alias("r"))
              .select("r.*"))
    kept = best_existing_records(existing).join(newest.select("song_id"), "song_id", "left_anti")
    return newest.unionByName(kept)


def export_facts_by_month(facts: DataFrame, path: str) -> None:
    """Write facts as Parquet folders per (year, month) of startTime, replacing any earlier export."""
    out = facts.withColumn("year", F.year("startTime").cast("int")).withColumn(
        "month", F.month("startTime").cast("int"))
    # Rows of a month are brought together for large files; a month too large for one task is split over several.
    (out.hint("rebalance", "year", "month").write.mode("overwrite")
     .partitionBy("year", "month").parquet(path))


def read_export_counts(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("row_count")))


def events_on_day(events: DataFrame, day: str) -> DataFrame:
    """Events whose startTime falls on ``day`` (UTC, from epoch ms)."""
    return events.where(utc_date("ts") == F.lit(day).cast("date"))


__all__ = ["latest_user_rows", "user_state", "upsert_users", "best_existing_records", "merge_song_catalog",
           "export_facts_by_month", "read_export_counts", "events_on_day"]

# Rows per (year, month) of the exported facts, in SQL over the stored tables.
EXPORT_COUNTS_SQL = """
SELECT CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month,
       count(*) AS row_count
FROM play_log p JOIN song_records s ON p.artist = s.artist_name AND p.song = s.title
WHERE p.page = 'NextSong' AND p.userId IS NOT NULL AND s.song_id IS NOT NULL
GROUP BY 1, 2
"""

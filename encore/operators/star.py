"""Star-schema builders: the fact table and the four dimensions.

All builders read staging-shaped events (the log's artist column named
``artistName``) and staged catalog records.  They never deduplicate beyond
what each table's rule says: repeated log rows and repeated catalog records
multiply facts, and a dimension is distinct over its whole row, not its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import duration_text
from encore.functions.time import calendar_parts, start_time

PLAY_PAGE = "NextSong"


def as_staged(play_log: DataFrame) -> DataFrame:
    """View the stored activity log as staging events (artist -> artistName)."""
    return play_log.withColumnRenamed("artist", "artistName")


def as_staging_rows(play_log: DataFrame) -> DataFrame:
    """The stored activity log with the column types of the staging table: whole numbers become their digits."""
    return as_staged(play_log).withColumns({"registration": duration_text("registration"), "status": F.col("status").cast("string")})


def plays(events: DataFrame, page: str = PLAY_PAGE) -> DataFrame:
    """Song plays: rows whose page equals ``page`` exactly."""
    return events.where(F.col("page") == F.lit(page))


def known_listener_plays(events: DataFrame) -> DataFrame:
    """Plays with a non-NULL user id (an empty id is kept)."""
    return plays(events).where(F.col("userId").isNotNull())


def catalog_keys(songs: DataFrame) -> DataFrame:
    """Catalog records usable for matching: song_id present, four columns only."""
    return (songs.where(F.col("song_id").isNotNull())
            .select("song_id", "artist_id", "artist_name", "title"))


def match_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Pair each play with every catalog record of the same artist name and title.

    Text compares exactly.  The join is an equi-join on both text keys; Spark
    chooses broadcast or sort-merge from measured sizes, and adaptive execution
    splits hot keys (a few songs draw a large share of plays).
    """
    p = known_listener_plays(events)
    s = catalog_keys(songs)
    return p.join(s, (p["artistName"] == s["artist_name"]) & (p["song"] == s["title"]), "inner")


FACT_COLUMNS = ["startTime", "userId", "level", "songId", "artistId", "sessionId", "location",
                "userAgent"]


def build_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows (without the surrogate key): one per (play, matching record) pair."""
    m = match_songs(events, songs)
    return m.select(
        start_time("ts").alias("startTime"), "userId", "level",
        F.col("song_id").alias("songId"), F.col("artist_id").alias("artistId"),
        "sessionId", "location", "userAgent")


def build_users(events: DataFrame) -> DataFrame:
    """Distinct (userId, firstName, lastName, gender, level) over plays of known users."""
    return (known_listener_plays(events)
            .select("userId", "firstName", "lastName", "gender", "level").distinct())


def build_songs(songs: DataFrame) -> DataFrame:
    """Distinct catalog songs; duration is compared as a number, then written as text."""
    distinct = (songs.where(F.col("song_id").isNotNull())
                .select(F.col("song_id").alias("songId"), "title",
                        F.col("artist_id").alias("artistId"), "year", "duration")
                .distinct())
    return distinct.withColumn("duration", duration_text("duration"))


def build_artists(songs: DataFrame) -> DataFrame:
    """Distinct artists of records with a location and both coordinates."""
    return (songs.where(F.col("artist_location").isNotNull()
                        & F.col("artist_latitude").isNotNull()
                        & F.col("artist_longitude").isNotNull())
            .select(F.col("artist_id").alias("artistId"), F.col("artist_name").alias("artistName"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def distinct_seconds(events: DataFrame) -> DataFrame:
    """Each distinct event second of all events, not only plays."""
    return events.select(start_time("ts").alias("startTime")).distinct()


def build_time(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Time dimension rows for seconds not already loaded, with calendar parts.

    Parts are derived after de-duplication, so each second is computed once.
    A NULL second is kept (a NULL never matches the loaded keys) so that the
    required-column check rejects it at write time.
    """
    seconds = distinct_seconds(events)
    if existing is not None:
        seconds = seconds.join(existing.select("startTime"), "startTime", "left_anti")
    return seconds.select("startTime", *calendar_parts("startTime"))


def new_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` that ``stored`` does not hold, compared as whole rows; NULL equals NULL."""
    other = stored.toDF(*[f"_stored_{c}" for c in stored.columns])
    same = [rows[c].eqNullSafe(other[f"_stored_{c}"]) for c in rows.columns]
    return rows.join(other, same, "left_anti")


# The same tables stated in SQL over the stored log (play_log) and catalog (song_records).
USER_DIMENSION_SQL = """
SELECT DISTINCT userId, firstName, lastName, gender, level FROM play_log
WHERE page = 'NextSong' AND userId IS NOT NULL
"""

SONG_DIMENSION_SQL = """
SELECT songId, title, artistId, year,
       CASE WHEN duration = floor(duration) AND abs(duration) < 1e15 THEN CAST(CAST(duration AS BIGINT) AS VARCHAR)
            ELSE CAST(duration AS VARCHAR) END AS duration
FROM (SELECT DISTINCT song_id AS songId, title, artist_id AS artistId, year, duration
      FROM song_records WHERE song_id IS NOT NULL)
"""

ARTIST_DIMENSION_SQL = """
SELECT DISTINCT artist_id AS artistId, artist_name AS artistName, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
WHERE artist_location IS NOT NULL AND artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
"""

TIME_DIMENSION_SQL = """
SELECT startTime, CAST(hour(startTime) AS INTEGER) AS hour, CAST(day(startTime) AS INTEGER) AS day,
       CAST(weekofyear(startTime) AS INTEGER) AS week, CAST(month(startTime) AS INTEGER) AS month,
       CAST(year(startTime) AS INTEGER) AS year, CAST(dayofweek(startTime) AS INTEGER) AS weekday
FROM (SELECT DISTINCT date_trunc('second', epoch_ms(ts)) AS startTime FROM play_log)
"""

STAR_COUNTS_SQL = f"""
SELECT 'songplay_table' AS table_name, count(*) AS row_count
FROM play_log p JOIN song_records s ON p.artist = s.artist_name AND p.song = s.title
WHERE p.page = 'NextSong' AND p.userId IS NOT NULL AND s.song_id IS NOT NULL
UNION ALL SELECT 'user_table', count(*) FROM ({USER_DIMENSION_SQL})
UNION ALL SELECT 'song_table', count(*) FROM ({SONG_DIMENSION_SQL})
UNION ALL SELECT 'artist_table', count(*) FROM ({ARTIST_DIMENSION_SQL})
UNION ALL SELECT 'time_table', count(*) FROM ({TIME_DIMENSION_SQL})
"""

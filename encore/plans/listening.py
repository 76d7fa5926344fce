"""Listening analytics over the activity log and the fact table.

Each function takes DataFrames and returns one; the SQL constants beside them
state the same result in portable SQL (DuckDB dialect) over the stored tables
``play_log`` and ``song_records`` and are used as test oracles.

All aggregations are hash aggregations with map-side partial aggregation, so
a very active listener or a very popular song does not concentrate work in
one task.  Distinct counts shuffle (group, id) pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import match_key, platform
from encore.functions.time import start_time, utc_date, weekday_sunday0
from encore.operators.star import as_staged, build_artists, build_songplays, catalog_keys



def next_song():
    """Rows that are song plays."""
    return F.col("page") == F.lit("NextSong")


def listener():
    """The user id, NULL for logged-out rows (NULL or empty id)."""
    return F.when(F.col("userId") != F.lit(""), F.col("userId"))


# Facts as the fact table holds them (without the surrogate key), in SQL.
FACTS_SQL = """
SELECT date_trunc('second', epoch_ms(p.ts)) AS startTime, p.userId, p.level,
       s.song_id AS songId, s.artist_id AS artistId, p.sessionId, p.location, p.userAgent,
       s.year AS year
FROM play_log p JOIN song_records s ON p.artist = s.artist_name AND p.song = s.title
WHERE p.page = 'NextSong' AND p.userId IS NOT NULL AND s.song_id IS NOT NULL
"""


def facts(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows from the stored log and catalog."""
    return build_songplays(as_staged(log), songs)


def plays_per_hour_of_day(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day (0-23) of the play's second."""
    return (log.where(next_song())
            .groupBy(F.hour(start_time("ts")).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners")))


PLAYS_PER_HOUR_OF_DAY_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM play_log WHERE page = 'NextSong' GROUP BY 1
"""


def plays_per_weekday(log: DataFrame) -> DataFrame:
    """Plays per weekday (0 Sunday to 6 Saturday) and each weekday's share of all plays."""
    per_day = (log.where(next_song())
               .groupBy(weekday_sunday0(start_time("ts")).alias("weekday"))
               .agg(F.count(F.lit(1)).alias("plays")))
    # At most seven rows reach this window.
    total = F.sum("plays").over(Window.partitionBy())
    return per_day.select("weekday", "plays", (F.col("plays") / total).cast("double").alias("share"))


PLAYS_PER_WEEKDAY_SQL = """
SELECT weekday, plays, plays / sum(plays) OVER () AS share FROM (
  SELECT CAST(dayofweek(epoch_ms(ts)) AS INTEGER) AS weekday, count(*) AS plays
  FROM play_log WHERE page = 'NextSong' GROUP BY 1)
"""


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: listeners with any action, listeners who played, and plays."""
    return (log.groupBy(utc_date("ts").alias("day"))
            .agg(F.count_distinct(listener()).alias("active_users"),
                 F.count_distinct(F.when(next_song(), listener())).alias("playing_users"),
                 F.count_if(next_song()).alias("plays")))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(DISTINCT NULLIF(userId, '')) AS active_users,
       count(DISTINCT NULLIF(userId, '')) FILTER (WHERE page = 'NextSong') AS playing_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM play_log GROUP BY 1
"""


def plays_by_level_per_day(log: DataFrame) -> DataFrame:
    """Per UTC day and level as written: plays and distinct listeners."""
    return (log.where(next_song())
            .groupBy(utc_date("ts").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners")))


PLAYS_BY_LEVEL_PER_DAY_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, level, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2
"""


def new_users_per_day(log: DataFrame) -> DataFrame:
    """Listeners per UTC day of their first logged action."""
    first = (log.where(listener().isNotNull())
             .groupBy("userId").agg(F.min("ts").alias("first_ts")))
    return (first.groupBy(utc_date("first_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_users")))


NEW_USERS_PER_DAY_SQL = """
SELECT CAST(epoch_ms(first_ts) AS DATE) AS day, count(*) AS new_users FROM (
  SELECT userId, min(ts) AS first_ts FROM play_log
  WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId)
GROUP BY 1
"""


def _monday(d):
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def weekly_cohort_retention(log: DataFrame) -> DataFrame:
    """Per cohort (Monday of the week of first play) and week offset: active listeners and cohort size."""
    weeks = (log.where(next_song() & listener().isNotNull())
             .select("userId", _monday(utc_date("ts")).alias("week")).distinct())
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "userId")
    offsets = active.select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "userId")
    counts = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("listeners"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "listeners", "cohort_size")


WEEKLY_COHORT_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
cohorts AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
       count(*) AS listeners, s.cohort_size
FROM weeks w JOIN cohorts c USING (userId) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""


def error_rate_per_hour(log: DataFrame) -> DataFrame:
    """Per clock hour with traffic: requests, 404 responses and their rate."""
    hour_start = start_time(F.floor(F.col("ts") / F.lit(3_600_000)) * F.lit(3_600_000))
    return (log.groupBy(hour_start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 404).alias("errors"))
            .withColumn("error_rate", (F.col("errors") / F.col("requests")).cast("double")))


ERROR_RATE_PER_HOUR_SQL = """
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate
FROM play_log GROUP BY 1
"""


def guest_traffic_per_day(log: DataFrame) -> DataFrame:
    """Rows of logged-out and guest visitors per UTC day, auth and page."""
    return (log.where(F.col("auth").isin("Logged Out", "Guest"))
            .groupBy(utc_date("ts").alias("day"), "auth", "page")
            .agg(F.count(F.lit(1)).alias("views")))


GUEST_TRAFFIC_PER_DAY_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, auth, page, count(*) AS views
FROM play_log WHERE auth IN ('Logged Out', 'Guest') GROUP BY 1, 2, 3
"""


def user_agent_platforms(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per client platform parsed from the browser string."""
    return (log.where(next_song())
            .groupBy(platform("userAgent").alias("platform"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners")))


USER_AGENT_PLATFORMS_SQL = r"""
SELECT CASE WHEN userAgent IS NULL OR strpos(userAgent, '(') = 0 THEN 'unknown'
            ELSE regexp_replace(regexp_extract(userAgent, '\(([^;)]*)', 1), '^\s+|\s+$', '', 'g')
       END AS platform,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM play_log WHERE page = 'NextSong' GROUP BY 1
"""


def engagement_by_level(log: DataFrame) -> DataFrame:
    """Per level: sessions, plays, adverts, errors and plays per session of listeners with an id."""
    return (log.where(listener().isNotNull())
            .groupBy("level")
            .agg(F.count_distinct("userId", "sessionId").alias("sessions"),
                 F.count_if(next_song()).alias("plays"),
                 F.count_if(F.col("page") == "Roll Advert").alias("adverts"),
                 F.count_if(F.col("status") == 404).alias("errors"))
            .withColumn("plays_per_session", (F.col("plays") / F.col("sessions")).cast("double")))


ENGAGEMENT_BY_LEVEL_SQL = """
SELECT level, count(DISTINCT (userId, sessionId)) AS sessions,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE page = 'NextSong')) / count(DISTINCT (userId, sessionId)) AS plays_per_session
FROM play_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY level
"""


def churned_users(log: DataFrame) -> DataFrame:
    """Listeners who confirmed cancellation: when, their level then, plays before and active days."""
    listeners = log.where(listener().isNotNull())
    churn = (listeners.where(F.col("page") == "Cancellation Confirmation")
             .groupBy("userId").agg(F.min(F.struct("ts", "level")).alias("c"))
             .select("userId", F.col("c.ts").alias("churn_ts"), F.col("c.level").alias("level_at_churn")))
    rows = listeners.join(churn, "userId")
    stats = (rows.groupBy("userId")
             .agg(F.count_if(next_song() & (F.col("ts") < F.col("churn_ts"))).alias("plays_before"),
                  F.count_distinct(F.when(F.col("ts") <= F.col("churn_ts"), utc_date("ts"))).alias("active_days")))
    return churn.join(stats, "userId").select("userId", "churn_ts", "level_at_churn", "plays_before", "active_days")


CHURNED_USERS_SQL = """
WITH l AS (SELECT * FROM play_log WHERE userId IS NOT NULL AND userId <> ''),
c AS (SELECT userId, min(ts) AS churn_ts FROM l WHERE page = 'Cancellation Confirmation' GROUP BY userId),
lv AS (SELECT c.userId, min(l.level) AS level_at_churn FROM c JOIN l ON l.userId = c.userId
       AND l.ts = c.churn_ts AND l.page = 'Cancellation Confirmation' GROUP BY c.userId)
SELECT c.userId, c.churn_ts, lv.level_at_churn,
       count(*) FILTER (WHERE l.page = 'NextSong' AND l.ts < c.churn_ts) AS plays_before,
       count(DISTINCT CAST(epoch_ms(l.ts) AS DATE)) FILTER (WHERE l.ts <= c.churn_ts) AS active_days
FROM c JOIN l ON l.userId = c.userId JOIN lv ON lv.userId = c.userId
GROUP BY c.userId, c.churn_ts, lv.level_at_churn
"""


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Sessions that viewed the upgrade page, those that then submitted an upgrade, and the rate."""
    per_session = (log.where(listener().isNotNull())
                   .groupBy("userId", "sessionId")
                   .agg(F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_view"),
                        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit")))
    viewed = F.col("first_view").isNotNull()
    converted = viewed & (F.col("last_submit") >= F.col("first_view"))
    out = per_session.agg(F.count_if(viewed).alias("viewed"), F.count_if(converted).alias("converted"))
    return out.withColumn("conversion", F.when(F.col("viewed") > 0,
                                               (F.col("converted") / F.col("viewed")).cast("double")))


UPGRADE_FUNNEL_SQL = """
WITH s AS (
  SELECT userId, sessionId, min(ts) FILTER (WHERE page = 'Upgrade') AS first_view,
         max(ts) FILTER (WHERE page = 'Submit Upgrade') AS last_submit
  FROM play_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId, sessionId)
SELECT count(*) FILTER (WHERE first_view IS NOT NULL) AS viewed,
       count(*) FILTER (WHERE first_view IS NOT NULL AND last_submit >= first_view) AS converted,
       CASE WHEN count(*) FILTER (WHERE first_view IS NOT NULL) > 0 THEN
         (count(*) FILTER (WHERE first_view IS NOT NULL AND last_submit >= first_view))
         / count(*) FILTER (WHERE first_view IS NOT NULL) END AS conversion
FROM s
"""


def user_listening_summary(log: DataFrame) -> DataFrame:
    """Per listener: plays, distinct tracks, listening seconds, sessions, first and last play."""
    track = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.struct("artist", "song"))
    return (log.where(next_song() & listener().isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct(track).alias("distinct_tracks"),
                 F.sum("length").alias("listening_seconds"),
                 F.count_distinct("sessionId").alias("sessions"),
                 F.min("ts").alias("_first"), F.max("ts").alias("_last"))
            .select("userId", "plays", "distinct_tracks", "listening_seconds", "sessions",
                    start_time("_first").alias("first_play"), start_time("_last").alias("last_play")))


USER_LISTENING_SUMMARY_SQL = """
SELECT userId, count(*) AS plays,
       count(DISTINCT (artist, song)) FILTER (WHERE artist IS NOT NULL AND song IS NOT NULL) AS distinct_tracks,
       sum(length) AS listening_seconds, count(DISTINCT sessionId) AS sessions,
       date_trunc('second', epoch_ms(min(ts))) AS first_play,
       date_trunc('second', epoch_ms(max(ts))) AS last_play
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' GROUP BY userId
"""


def listening_time_per_user_day(log: DataFrame) -> DataFrame:
    """Per listener and UTC day: plays and listening seconds."""
    return (log.where(next_song() & listener().isNotNull())
            .groupBy("userId", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds")))


LISTENING_TIME_PER_USER_DAY_SQL = """
SELECT userId, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS plays, sum(length) AS seconds
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' GROUP BY 1, 2
"""


def repeat_listens(log: DataFrame, min_plays: int = 5) -> DataFrame:
    """(listener, artist, song) played at least ``min_plays`` times, with the count."""
    return (log.where(next_song() & listener().isNotNull() & F.col("artist").isNotNull()
                      & F.col("song").isNotNull())
            .groupBy("userId", "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
            .where(F.col("plays") >= min_plays))


REPEAT_LISTENS_SQL = """
SELECT userId, artist, song, count(*) AS plays FROM play_log
WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""


def _top(df: DataFrame, n: int, order) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank; a top-k, not a sort of everything."""
    top = df.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(facts_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` songs with the most fact rows (ties by songId), ranked from 1."""
    counts = facts_df.groupBy("songId").agg(F.count(F.lit(1)).alias("plays"))
    return _top(counts, n, [F.col("plays").desc(), F.col("songId").asc()]).select("rank", "songId", "plays")


TOP_SONGS_SQL = f"""
WITH f AS ({FACTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, songId) AS INTEGER) AS rank, songId, count(*) AS plays
FROM f GROUP BY songId ORDER BY plays DESC, songId LIMIT 10
"""


def top_artists(facts_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` artists with the most fact rows (ties by artistId), with distinct listeners, ranked from 1."""
    counts = facts_df.groupBy("artistId").agg(F.count(F.lit(1)).alias("plays"),
                                              F.count_distinct("userId").alias("listeners"))
    return _top(counts, n, [F.col("plays").desc(), F.col("artistId").asc()]).select(
        "rank", "artistId", "plays", "listeners")


TOP_ARTISTS_SQL = f"""
WITH f AS ({FACTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, artistId) AS INTEGER) AS rank, artistId,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM f GROUP BY artistId ORDER BY plays DESC, artistId LIMIT 10
"""


def top_songs_per_user(facts_df: DataFrame, n: int = 3) -> DataFrame:
    """Each listener's ``n`` most played songs by fact rows (ties by songId), ranked from 1."""
    counts = facts_df.groupBy("userId", "songId").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("userId").orderBy(F.col("plays").desc(), F.col("songId").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("userId", "rank", "songId", "plays"))


TOP_SONGS_PER_USER_SQL = f"""
WITH f AS ({FACTS_SQL}),
c AS (SELECT userId, songId, count(*) AS plays FROM f GROUP BY 1, 2),
r AS (SELECT userId, CAST(row_number() OVER (PARTITION BY userId ORDER BY plays DESC, songId) AS INTEGER) AS rank,
             songId, plays FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def plays_per_release_year(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Facts and distinct songs per release year of the matched catalog record (0 is unknown)."""
    p = as_staged(log).where(next_song() & F.col("userId").isNotNull())
    s = songs.where(F.col("song_id").isNotNull()).select("song_id", "artist_name", "title", "year")
    m = p.join(s, (p["artistName"] == s["artist_name"]) & (p["song"] == s["title"]))
    return m.groupBy("year").agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("songs"))


PLAYS_PER_RELEASE_YEAR_SQL = f"""
WITH f AS ({FACTS_SQL})
SELECT year, count(*) AS plays, count(DISTINCT songId) AS songs FROM f GROUP BY year
"""


def artist_location_plays(facts_df: DataFrame, songs: DataFrame) -> DataFrame:
    """Per non-empty artist location: artists, facts and distinct listeners of those facts."""
    places = (build_artists(songs).where(F.col("location") != "")
              .select("artistId", F.col("location").alias("artist_location")).distinct())
    return (facts_df.select("artistId", "userId").join(places, "artistId")
            .groupBy(F.col("artist_location").alias("location"))
            .agg(F.count_distinct("artistId").alias("artists"), F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("userId").alias("listeners")))


ARTIST_LOCATION_PLAYS_SQL = f"""
WITH f AS ({FACTS_SQL}),
a AS (SELECT DISTINCT artist_id AS artistId, artist_location AS location FROM song_records
      WHERE artist_location IS NOT NULL AND artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
        AND artist_location <> '')
SELECT a.location, count(DISTINCT f.artistId) AS artists, count(*) AS plays,
       count(DISTINCT f.userId) AS listeners
FROM f JOIN a ON f.artistId = a.artistId GROUP BY a.location
"""


def hourly_plays_rollup(facts_df: DataFrame) -> DataFrame:
    """Fact counts per (year, month, day, hour) rolled up to day, month, year and grand total."""
    t = F.col("startTime")
    parts = facts_df.select(F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"),
                            F.dayofmonth(t).cast("int").alias("day"), F.hour(t).cast("int").alias("hour"))
    return (parts.rollup("year", "month", "day", "hour")
            .agg(F.count(F.lit(1)).alias("plays"))
            .select("year", "month", "day", "hour", "plays"))


HOURLY_PLAYS_ROLLUP_SQL = f"""
WITH f AS ({FACTS_SQL})
SELECT CAST(year(startTime) AS INTEGER) AS year, CAST(month(startTime) AS INTEGER) AS month,
       CAST(day(startTime) AS INTEGER) AS day, CAST(hour(startTime) AS INTEGER) AS hour, count(*) AS plays
FROM f GROUP BY ROLLUP (1, 2, 3, 4)
"""


def _matchable_pairs(songs: DataFrame) -> DataFrame:
    """Distinct (artist_name, title) pairs of records with a song id."""
    return catalog_keys(songs).select("artist_name", "title").distinct()


def match_rate_per_day(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day: plays by known listeners, those matching a catalog record, and the rate."""
    p = log.where(next_song() & F.col("userId").isNotNull())
    pairs = _matchable_pairs(songs).withColumn("_hit", F.lit(True))
    m = p.join(pairs, (p["artist"] == pairs["artist_name"]) & (p["song"] == pairs["title"]), "left")
    return (m.groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("_hit").isNotNull()).alias("matched"))
            .withColumn("match_rate", (F.col("matched") / F.col("plays")).cast("double")))


MATCH_RATE_PER_DAY_SQL = """
WITH pairs AS (SELECT DISTINCT artist_name, title FROM song_records WHERE song_id IS NOT NULL)
SELECT CAST(epoch_ms(p.ts) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE pr.artist_name IS NOT NULL) AS matched,
       (count(*) FILTER (WHERE pr.artist_name IS NOT NULL)) / count(*) AS match_rate
FROM play_log p LEFT JOIN pairs pr ON p.artist = pr.artist_name AND p.song = pr.title
WHERE p.page = 'NextSong' AND p.userId IS NOT NULL GROUP BY 1
"""


def unmatched_plays(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Tracks as written that match no catalog record: plays and distinct listeners."""
    p = log.where(next_song() & F.col("userId").isNotNull())
    pairs = _matchable_pairs(songs)
    missing = p.join(pairs, (p["artist"] == pairs["artist_name"]) & (p["song"] == pairs["title"]), "left_anti")
    return (missing.groupBy("artist", "song")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners")))


UNMATCHED_PLAYS_SQL = """
SELECT artist, song, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM play_log p
WHERE page = 'NextSong' AND userId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_records s WHERE s.song_id IS NOT NULL
                  AND s.artist_name = p.artist AND s.title = p.song)
GROUP BY artist, song
"""


def ambiguous_catalog_matches(log: DataFrame, songs: DataFrame) -> DataFrame:
    """(artist, title) pairs held by several song ids: ids, records and the plays they multiply."""
    pairs = (songs.where(F.col("song_id").isNotNull())
             .groupBy("artist_name", "title")
             .agg(F.count_distinct("song_id").alias("song_ids"), F.count(F.lit(1)).alias("records"))
             .where(F.col("song_ids") >= 2))
    p = log.where(next_song() & F.col("userId").isNotNull())
    hits = (p.join(pairs.select("artist_name", "title"),
                   (p["artist"] == pairs["artist_name"]) & (p["song"] == pairs["title"]), "left_semi")
            .groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays")))
    out = pairs.join(hits, (pairs["artist_name"] == hits["artist"]) & (pairs["title"] == hits["song"]), "left")
    return out.select("artist_name", "title", "song_ids", "records",
                      F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"))


AMBIGUOUS_CATALOG_MATCHES_SQL = """
WITH pairs AS (
  SELECT artist_name, title, count(DISTINCT song_id) AS song_ids, count(*) AS records
  FROM song_records WHERE song_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2),
hits AS (SELECT artist, song, count(*) AS plays FROM play_log
         WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1, 2)
SELECT pairs.artist_name, pairs.title, song_ids, records, coalesce(hits.plays, 0) AS plays
FROM pairs LEFT JOIN hits ON hits.artist = pairs.artist_name AND hits.song = pairs.title
"""


def normalized_song_match(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Facts matched on tolerant text keys (NFC, trimmed, blanks collapsed, lower case).

    Both sides are keyed once with an Arrow-batched normalizer; the join is
    then an ordinary equi-join on the keys.  ``exact`` flags pairs whose raw
    strings were equal.
    """
    p = (as_staged(log).where(next_song() & F.col("userId").isNotNull())
         .select("ts", "userId", "level", "sessionId", "location", "userAgent", "artistName", "song",
                 match_key("artistName").alias("_ka"), match_key("song").alias("_kt")))
    s = (catalog_keys(songs)
         .select("song_id", "artist_id", "artist_name", "title",
                 match_key("artist_name").alias("_sa"), match_key("title").alias("_st")))
    m = p.join(s, (p["_ka"] == s["_sa"]) & (p["_kt"] == s["_st"]))
    exact = (F.col("artistName") == F.col("artist_name")) & (F.col("song") == F.col("title"))
    return m.select(start_time("ts").alias("startTime"), "userId", "level", F.col("song_id").alias("songId"),
                    F.col("artist_id").alias("artistId"), "sessionId", "location", "userAgent",
                    exact.alias("exact"))


NORMALIZED_SONG_MATCH_SQL = r"""
WITH p AS (SELECT *, lower(trim(regexp_replace(nfc_normalize(artist), '\s+', ' ', 'g'))) AS ka,
                  lower(trim(regexp_replace(nfc_normalize(song), '\s+', ' ', 'g'))) AS kt
           FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL),
s AS (SELECT *, lower(trim(regexp_replace(nfc_normalize(artist_name), '\s+', ' ', 'g'))) AS sa,
             lower(trim(regexp_replace(nfc_normalize(title), '\s+', ' ', 'g'))) AS st
      FROM song_records WHERE song_id IS NOT NULL)
SELECT date_trunc('second', epoch_ms(p.ts)) AS startTime, p.userId, p.level, s.song_id AS songId,
       s.artist_id AS artistId, p.sessionId, p.location, p.userAgent,
       (p.artist = s.artist_name AND p.song = s.title) AS exact
FROM p JOIN s ON p.ka = s.sa AND p.kt = s.st
"""

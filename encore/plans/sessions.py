"""Session and sequence analytics: logged sessions, gap sessions, transitions.

Everything order-dependent goes through :mod:`encore.operators.ordered`, which
windows by (key, day) and stitches day boundaries from a small per-day
summary, so a listener with a huge share of the log is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.operators.ordered import DAY_MS, last_non_null, previous_values, time_bucket



def next_song():
    """Rows that are song plays."""
    return F.col("page") == F.lit("NextSong")


def listener():
    """The user id, NULL for logged-out rows (NULL or empty id)."""
    return F.when(F.col("userId") != F.lit(""), F.col("userId"))

SESSION = ["userId", "sessionId"]
GAP_MS = 1_800_000


def logged_sessions(log: DataFrame) -> DataFrame:
    """Rows that belong to a logged session: userId and sessionId both present."""
    return log.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull())


def session_summary(log: DataFrame) -> DataFrame:
    """Per logged session (userId, sessionId): first and last ts, length, actions and plays."""
    return (logged_sessions(log).groupBy(*SESSION)
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("actions"), F.count_if(next_song()).alias("plays"))
            .select(*SESSION, "start_ts", "end_ts",
                    ((F.col("end_ts") - F.col("start_ts")) / F.lit(1000.0)).alias("duration_s"),
                    "actions", "plays"))


SESSION_SUMMARY_SQL = """
SELECT userId, sessionId, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(max(ts) - min(ts) AS DOUBLE) / 1000.0 AS duration_s,
       count(*) AS actions, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM play_log WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY userId, sessionId
"""


def session_slots(log: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Each listener's actions per slot of ``gap_ms``: (userId, slot, first_ts, last_ts, actions, plays).

    Rows of one slot are always of one session, so slots of any parts of the
    log can be added up before sessions are formed from them.
    """
    return (log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
            .groupBy("userId", time_bucket("ts", gap_ms).alias("slot"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("actions"),
                 F.count_if(next_song()).alias("plays")))


def sessions_of_slots(slots: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = DAY_MS) -> DataFrame:
    """:func:`gap_sessions` from the :func:`session_slots` of all parts of a log."""
    whole = slots.groupBy("userId", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("actions").alias("actions"),
        F.sum("plays").alias("plays"))
    bucket = time_bucket("first_ts", bucket_ms)
    linked = previous_values(whole, ["userId"], ["first_ts"], ["last_ts"], bucket)
    starts = F.col("prev_last_ts").isNull() | (F.col("first_ts") - F.col("prev_last_ts") > gap_ms)
    labelled = last_non_null(linked, ["userId"], ["first_ts"], F.when(starts, F.col("first_ts")), "session_start", bucket)
    return labelled.groupBy("userId", "session_start").agg(
        F.max("last_ts").alias("session_end"), F.sum("actions").alias("actions"), F.sum("plays").alias("plays"))


def gap_sessions(log: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = DAY_MS) -> DataFrame:
    """Sessions derived from inactivity gaps longer than ``gap_ms`` per listener.

    Rows are first reduced to one per (listener, ts) with their action and
    play counts (a partial aggregation), so equal timestamps never split a
    session and the ordered pass sees each instant once.
    """
    instants = (log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
                .groupBy("userId", "ts")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(next_song()).alias("p")))
    bucket = time_bucket("ts", bucket_ms)
    with_prev = previous_values(instants, ["userId"], ["ts"], ["ts"], bucket)
    starts = F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_ms))
    flagged = with_prev.withColumn("_start", F.when(starts, F.col("ts")))
    labelled = last_non_null(flagged, ["userId"], ["ts"], F.col("_start"), "session_start", bucket)
    return (labelled.groupBy("userId", "session_start")
            .agg(F.max("ts").alias("session_end"), F.sum("n").cast("bigint").alias("actions"),
                 F.sum("p").cast("bigint").alias("plays")))


GAP_SESSIONS_SQL = """
WITH r AS (SELECT userId, ts, page FROM play_log WHERE userId IS NOT NULL AND userId <> ''),
d AS (SELECT DISTINCT userId, ts FROM r),
s AS (SELECT userId, ts, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                          OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS st
      FROM d),
g AS (SELECT userId, ts, max(CASE WHEN st = 1 THEN ts END) OVER (PARTITION BY userId ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM s)
SELECT r.userId, g.session_start, max(r.ts) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE r.page = 'NextSong') AS plays
FROM r JOIN g ON r.userId = g.userId AND r.ts = g.ts GROUP BY r.userId, g.session_start
"""


def page_transitions(log: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Counts of each page followed directly by another within a session (copies counted once)."""
    with_prev = previous_values(logged_sessions(log), SESSION, ["ts", "itemInSession"], ["page", "ts"],
                                time_bucket("ts", bucket_ms), distinct_rows=True)
    return (with_prev.where(F.col("prev_ts").isNotNull())
            .groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("transitions")))


PAGE_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM play_log WHERE userId IS NOT NULL AND sessionId IS NOT NULL),
o AS (SELECT page, lag(page) OVER w AS from_page, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, page NULLS FIRST))
SELECT from_page, page AS to_page, count(*) AS transitions FROM o WHERE rn > 1 GROUP BY 1, 2
"""

FEEDBACK_PAGES = ("Thumbs Up", "Thumbs Down", "Add to Playlist")


def song_feedback(log: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Plays and feedback per track, each feedback action credited to the track then playing.

    Within a session rows are ordered by ts and itemInSession; on a tie, plays
    come before other actions and then order by artist and song, so the
    credit is deterministic.
    """
    track_play = next_song() & F.col("artist").isNotNull() & F.col("song").isNotNull()
    relevant = (log.where(track_play | F.col("page").isin(*FEEDBACK_PAGES))
                .withColumn("_not_play", F.when(track_play, 0).otherwise(1)))
    credited = last_non_null(relevant, SESSION, ["ts", "itemInSession", "_not_play", "artist", "song"],
                             F.when(track_play, F.struct("artist", "song")), "_track",
                             time_bucket("ts", bucket_ms), distinct_rows=True)
    plays = (credited.where(F.col("_not_play") == 0).groupBy("artist", "song")
             .agg(F.count(F.lit(1)).alias("plays")))
    actions = (credited.where(F.col("page").isin(*FEEDBACK_PAGES) & F.col("_track").isNotNull())
               .groupBy(F.col("_track.artist").alias("artist"), F.col("_track.song").alias("song"))
               .agg(F.count_if(F.col("page") == "Thumbs Up").alias("thumbs_up"),
                    F.count_if(F.col("page") == "Thumbs Down").alias("thumbs_down"),
                    F.count_if(F.col("page") == "Add to Playlist").alias("playlist_adds")))
    out = plays.join(actions, ["artist", "song"], "full")
    return out.select("artist", "song", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ("plays", "thumbs_up", "thumbs_down", "playlist_adds")])


SONG_FEEDBACK_SQL = """
WITH d AS (SELECT DISTINCT * FROM play_log),
r AS (SELECT *, (page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS tp FROM d
      WHERE (page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL)
         OR page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
c AS (SELECT page, tp,
        last(CASE WHEN tp THEN artist END IGNORE NULLS) OVER w AS a,
        last(CASE WHEN tp THEN song END IGNORE NULLS) OVER w AS s
      FROM r WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, CASE WHEN tp THEN 0 ELSE 1 END,
                          artist NULLS FIRST, song NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT artist, song, count(*) AS plays FROM r WHERE tp GROUP BY 1, 2),
f AS (SELECT a AS artist, s AS song,
        count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
        count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
        count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
      FROM c WHERE NOT tp AND a IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(p.artist, f.artist) AS artist, coalesce(p.song, f.song) AS song,
       coalesce(p.plays, 0) AS plays, coalesce(f.thumbs_up, 0) AS thumbs_up,
       coalesce(f.thumbs_down, 0) AS thumbs_down, coalesce(f.playlist_adds, 0) AS playlist_adds
FROM p FULL JOIN f ON p.artist = f.artist AND p.song = f.song
"""


def level_changes(log: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Every change of a listener's level between consecutive rows, with its time and direction."""
    rows = (log.where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("level").isNotNull())
            .select("userId", "ts", "level").distinct())
    with_prev = previous_values(rows, ["userId"], ["ts", "level"], ["level"], time_bucket("ts", bucket_ms))
    return (with_prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
            .select("userId", F.col("ts").alias("change_ts"), F.col("prev_level").alias("from_level"),
                    F.col("level").alias("to_level")))


LEVEL_CHANGES_SQL = """
WITH r AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev
           FROM play_log WHERE userId IS NOT NULL AND userId <> '' AND level IS NOT NULL)
SELECT userId, ts AS change_ts, prev AS from_level, level AS to_level FROM r
WHERE prev IS NOT NULL AND prev <> level
"""


def user_level_history(log: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """One row per listener and period of unchanged level, with validity bounds and a current flag."""
    rows = (log.where(next_song() & F.col("userId").isNotNull() & (F.col("userId") != ""))
            .select("userId", "ts", "level").distinct())
    with_prev = previous_values(rows, ["userId"], ["ts", "level"], ["level", "ts"], time_bucket("ts", bucket_ms))
    starts = (with_prev.where(F.col("prev_ts").isNull()
                              | ~F.col("prev_level").eqNullSafe(F.col("level")))
              .select("userId", "level", F.col("ts").alias("valid_from")))
    # One row per period: far fewer rows than the log, even for the busiest listener.
    w = Window.partitionBy("userId").orderBy("valid_from", "level")
    nxt = F.lead("valid_from", 1).over(w)
    return starts.select("userId", "level", "valid_from", nxt.alias("valid_to"),
                         nxt.isNull().alias("is_current"))


USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level NULLS FIRST) AS prev,
                  row_number() OVER (PARTITION BY userId ORDER BY ts, level NULLS FIRST) AS rn
           FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
s AS (SELECT userId, level, ts AS valid_from FROM r WHERE rn = 1 OR prev IS DISTINCT FROM level)
SELECT userId, level, valid_from,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY valid_from, level) AS valid_to,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY valid_from, level) IS NULL AS is_current
FROM s
"""


def concurrent_sessions_peak(log: DataFrame) -> DataFrame:
    """Most sessions open at one millisecond, per UTC day, by a sweep over open/close events.

    Each session contributes +1 at its first ts and -1 just after its last.
    The sweep runs per day; the number already open when a day starts comes
    from a running sum over the per-day totals, a table with one row per day.
    """
    spans = (logged_sessions(log).groupBy(*SESSION)
             .agg(F.min("ts").alias("s"), F.max("ts").alias("e")))
    deltas = (spans.select(F.col("s").alias("t"), F.lit(1).alias("d"))
              .unionByName(spans.select((F.col("e") + 1).alias("t"), F.lit(-1).alias("d")))
              .groupBy("t").agg(F.sum("d").alias("d"))
              .withColumn("day", utc_date("t")))
    per_day = deltas.groupBy("day").agg(F.sum("d").alias("day_total"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day in range: the running sum is over a small table.
    wd = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    base = (days.join(per_day, "day", "left")
            .select("day", F.coalesce(F.sum("day_total").over(wd), F.lit(0)).alias("base")))
    wt = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (deltas.join(base, "day")
              .select("day", "t", (F.col("base") + F.sum("d").over(wt)).alias("open")))
    day_start_ms = (F.unix_date("day").cast("bigint") * F.lit(DAY_MS))
    at_start = base.where(F.col("base") > 0).select("day", day_start_ms.alias("t"), F.col("base").alias("open"))
    # A change in the day's first millisecond has its own count, and what was open before it no longer holds.
    at_start = at_start.join(deltas.select("t"), "t", "left_anti").select("day", "t", "open")
    candidates = inside.unionByName(at_start)
    best = candidates.groupBy("day").agg(F.max(F.struct("open", (-F.col("t")).alias("neg_t"))).alias("b"))
    return best.select("day", F.col("b.open").cast("bigint").alias("peak_sessions"),
                       (-F.col("b.neg_t")).cast("bigint").alias("peak_ts")).where(F.col("peak_sessions") > 0)




CONCURRENT_SESSIONS_PEAK_SQL = """
WITH s AS (SELECT userId, sessionId, min(ts) AS s, max(ts) AS e FROM play_log
           WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY 1, 2),
agg AS (SELECT t, CAST(sum(d) AS BIGINT) AS d FROM (SELECT s AS t, 1 AS d FROM s UNION ALL SELECT e + 1, -1 FROM s)
        GROUP BY t),
run AS (SELECT t, CAST(sum(d) OVER (ORDER BY t) AS BIGINT) AS open FROM agg),
days AS (SELECT CAST(range AS DATE) AS day FROM range(
           (SELECT CAST(CAST(epoch_ms(min(t)) AS DATE) AS TIMESTAMP) FROM agg),
           (SELECT CAST(CAST(epoch_ms(max(t)) AS DATE) AS TIMESTAMP) FROM agg) + INTERVAL 1 DAY, INTERVAL 1 DAY)),
starts AS (SELECT day, epoch_ms(CAST(day AS TIMESTAMP)) AS t,
                  (SELECT CAST(coalesce(sum(d), 0) AS BIGINT) FROM agg WHERE agg.t < epoch_ms(CAST(day AS TIMESTAMP))) AS open
           FROM days),
cand AS (SELECT CAST(epoch_ms(t) AS DATE) AS day, t, open FROM run
         UNION ALL SELECT day, t, open FROM starts WHERE open > 0 AND t NOT IN (SELECT t FROM agg)),
peak AS (SELECT day, max(open) AS peak FROM cand GROUP BY day)
SELECT cand.day, peak.peak AS peak_sessions, min(cand.t) AS peak_ts
FROM cand JOIN peak ON cand.day = peak.day AND cand.open = peak.peak
WHERE peak.peak > 0 GROUP BY cand.day, peak.peak
"""


SKIP_MS = 30_000


def skip_rate_per_track(log: DataFrame, skip_ms: int = SKIP_MS, bucket_ms: int = DAY_MS) -> DataFrame:
    """Per track: plays, and skips (plays followed by another play within ``skip_ms`` in the session).

    Copies count once; plays are ordered within (userId, sessionId) by ts,
    itemInSession, artist and song.  skip_rate = skips / plays.
    """
    plays = logged_sessions(log).where(next_song() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    with_prev = previous_values(plays, SESSION, ["ts", "itemInSession"], ["artist", "song", "ts"],
                                time_bucket("ts", bucket_ms), distinct_rows=True)
    skips = (with_prev.where(F.col("prev_ts").isNotNull() & (F.col("ts") - F.col("prev_ts") < skip_ms))
             .groupBy(F.col("prev_artist").alias("artist"), F.col("prev_song").alias("song"))
             .agg(F.count(F.lit(1)).alias("skips")))
    counts = with_prev.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    out = counts.join(skips, ["artist", "song"], "left")
    return out.select("artist", "song", "plays", F.coalesce("skips", F.lit(0)).cast("bigint").alias("skips"),
                      (F.coalesce("skips", F.lit(0)) / F.col("plays")).cast("double").alias("skip_rate"))


SKIP_RATE_PER_TRACK_SQL = """
WITH p AS (SELECT DISTINCT * FROM play_log
           WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND page = 'NextSong'
             AND artist IS NOT NULL AND song IS NOT NULL),
o AS (SELECT ts, lag(ts) OVER w AS prev_ts, lag(artist) OVER w AS prev_artist, lag(song) OVER w AS prev_song
      FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, artist, song)),
s AS (SELECT prev_artist AS artist, prev_song AS song, count(*) AS skips FROM o
      WHERE prev_ts IS NOT NULL AND ts - prev_ts < 30000 GROUP BY 1, 2),
c AS (SELECT artist, song, count(*) AS plays FROM p GROUP BY 1, 2)
SELECT c.artist, c.song, c.plays, coalesce(s.skips, 0) AS skips, coalesce(s.skips, 0) / c.plays AS skip_rate
FROM c LEFT JOIN s ON s.artist = c.artist AND s.song = c.song
"""

#: Upper bounds of the session-length buckets (actions per session); the last bucket is open.
LENGTH_BUCKETS = (1, 5, 20, 100)


def session_length_histogram(log: DataFrame) -> DataFrame:
    """Logged sessions bucketed by actions ('1', '2-5', '6-20', '21-100', '>100'), with mean length."""
    s = session_summary(log)
    a = F.col("actions")
    bucket = (F.when(a <= 1, "1").when(a <= 5, "2-5").when(a <= 20, "6-20").when(a <= 100, "21-100")
              .otherwise(">100"))
    return (s.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("duration_s").alias("avg_duration_s")))


SESSION_LENGTH_HISTOGRAM_SQL = """
SELECT CASE WHEN actions <= 1 THEN '1' WHEN actions <= 5 THEN '2-5' WHEN actions <= 20 THEN '6-20'
            WHEN actions <= 100 THEN '21-100' ELSE '>100' END AS bucket,
       count(*) AS sessions, avg(CAST(end_ts - start_ts AS DOUBLE) / 1000.0) AS avg_duration_s
FROM (SELECT count(*) AS actions, min(ts) AS start_ts, max(ts) AS end_ts FROM play_log
      WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY userId, sessionId)
GROUP BY 1
"""


REACTIVATION_DAYS = 14


def listener_reactivation(log: DataFrame, min_gap_days: int = REACTIVATION_DAYS) -> DataFrame:
    """Listeners coming back after at least ``min_gap_days`` days without any action, per week.

    A listener's active days are the UTC dates of their rows; a return is an
    active day at least ``min_gap_days`` after the previous one.  One row per
    week (its Monday) with returns: returns, and listeners (distinct).
    """
    days = (log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
            .select("userId", utc_date("ts").alias("day")).distinct()
            .withColumn("_n", F.unix_date("day")))
    # Days are few per listener; the bucket groups a listener's days by year.
    with_prev = previous_values(days, ["userId"], ["_n"], ["_n"], F.floor(F.col("_n") / F.lit(366)))
    back = with_prev.where(F.col("prev__n").isNotNull() & (F.col("_n") - F.col("prev__n") >= min_gap_days))
    week = F.date_sub("day", ((F.dayofweek("day") + 5) % 7).cast("int"))
    return (back.groupBy(week.alias("week"))
            .agg(F.count(F.lit(1)).alias("returns"), F.count_distinct("userId").alias("listeners")))


LISTENER_REACTIVATION_SQL = """
WITH d AS (SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS day FROM play_log
           WHERE userId IS NOT NULL AND userId <> ''),
g AS (SELECT userId, day, lag(day) OVER (PARTITION BY userId ORDER BY day) AS prev FROM d)
SELECT CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS returns, count(DISTINCT userId) AS listeners
FROM g WHERE prev IS NOT NULL AND datediff('day', prev, day) >= 14 GROUP BY 1
"""

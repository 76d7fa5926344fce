"""Subscriptions: who pays, whom the money goes to, who comes back and who shares an account.

The SQL beside each function states the same result over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.operators.ordered import DAY_MS, previous_values, time_bucket
from encore.plans.listening import listener, next_song

#: An absence after which a listener counts as coming back.
ABSENCE_MS = 14 * DAY_MS


def _month(ts: str) -> F.Column:
    return F.trunc(utc_date(ts), "month")


def monthly_subscribers(log: DataFrame) -> DataFrame:
    """Paying listeners at the start and end of every month, and how many came and went.

    A listener pays if the latest of their rows says 'paid' and does not
    confirm a cancellation.  The log is reduced to one row per listener and
    month before anything is ordered.
    """
    rows = log.where(listener().isNotNull())
    paid, left = F.col("level") == "paid", F.col("page") == "Cancellation Confirmation"
    ends = (rows.groupBy("userId", _month("ts").alias("month"))
            .agg(F.max(F.struct("ts", F.coalesce(paid, F.lit(False)).alias("x"))).alias("paid"),
                 F.max(F.struct("ts", F.coalesce(left, F.lit(False)).alias("x"))).alias("left"))
            .select("userId", "month", (F.col("paid.x") & ~F.col("left.x")).alias("pays")))
    before = F.lag("pays", 1, False).over(Window.partitionBy("userId").orderBy("month"))
    changes = (ends.withColumn("before", before).groupBy("month")
               .agg(F.count_if(F.col("pays") & ~F.col("before")).alias("gained"),
                    F.count_if(~F.col("pays") & F.col("before")).alias("lost")))
    months = (changes.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
              .select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month")))
    # From here on there is one row per month.
    closing = F.sum(F.col("gained") - F.col("lost")).over(Window.orderBy("month"))
    return (months.join(changes, "month", "left").na.fill(0, ["gained", "lost"]).withColumn("closing", closing)
            .select("month", (F.col("closing") - F.col("gained") + F.col("lost")).alias("opening"), "gained", "lost",
                    "closing"))


MONTHLY_SUBSCRIBERS_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month FROM play_log WHERE userId <> ''),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
latest AS (SELECT m.month, r.userId, max(r.ts) AS ts FROM months m JOIN r ON r.month <= m.month GROUP BY ALL),
state AS (SELECT l.month, l.userId,
                 bool_or(r.level = 'paid') AND NOT bool_or(r.page = 'Cancellation Confirmation') AS pays
          FROM latest l JOIN r USING (userId, ts) GROUP BY ALL),
s AS (SELECT month, userId FROM state WHERE pays),
c AS (SELECT month, (SELECT count(*) FROM s WHERE s.month = m.month - INTERVAL 1 MONTH) AS opening,
             (SELECT count(*) FROM s WHERE s.month = m.month) AS closing,
             (SELECT count(*) FROM s JOIN s b ON b.userId = s.userId AND b.month = s.month - INTERVAL 1 MONTH
              WHERE s.month = m.month) AS stayed
      FROM months m)
SELECT month, opening, closing - stayed AS gained, opening - stayed AS lost, closing FROM c
"""


def monthly_artist_payouts(log: DataFrame, songs: DataFrame) -> DataFrame:
    """What each artist earns per month if every paying listener's unit is split over what they played.

    Plays of tracks that the catalog lacks do not count.  A play is shared by
    all artists that carry its name and title.
    """
    plays = (log.where(next_song() & (F.col("level") == "paid") & listener().isNotNull()).distinct()
             .groupBy(_month("ts").alias("month"), "userId", "artist", "song").agg(F.count(F.lit(1)).alias("plays")))
    tracks = (songs.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
              .groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
              .agg(F.collect_set("artist_id").alias("artists")))
    matched = plays.join(tracks, ["artist", "song"])
    totals = matched.groupBy("month", "userId").agg(F.sum("plays").alias("total"))
    part = F.col("plays") / F.col("total") / F.size("artists")
    per_listener = (matched.join(totals, ["month", "userId"])
                    .select("month", "userId", "plays", part.alias("part"), F.explode("artists").alias("artist_id"))
                    .groupBy("month", "artist_id", "userId").agg(F.sum("plays").alias("plays"), F.sum("part").alias("part")))
    return per_listener.groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("part").alias("payout"))


MONTHLY_ARTIST_PAYOUTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong' AND level = 'paid' AND userId <> ''),
p AS (SELECT row_number() OVER () AS play, userId, artist, song,
             CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month FROM d),
a AS (SELECT DISTINCT artist_name, title, artist_id FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL),
m AS (SELECT p.play, p.userId, p.month, a.artist_id, count(*) OVER (PARTITION BY p.play) AS artists
      FROM p JOIN a ON p.artist = a.artist_name AND p.song = a.title),
t AS (SELECT userId, month, count(DISTINCT play) AS total FROM m GROUP BY ALL)
SELECT month, artist_id, count(*) AS plays, count(DISTINCT userId) AS listeners, sum(1.0 / total / artists) AS payout
FROM m JOIN t USING (userId, month) GROUP BY month, artist_id
"""


def reactivation_level_shift(log: DataFrame, absence_ms: int = ABSENCE_MS) -> DataFrame:
    """Each return of a listener after a long absence, with their level before it and at the end of that stay."""
    moments = (log.where(listener().isNotNull()).groupBy("userId", "ts").agg(F.max("level").alias("level")))
    with_prev = previous_values(moments, ["userId"], ["ts"], ["ts", "level"], time_bucket("ts"))
    returns = with_prev.where(F.col("ts") - F.col("prev_ts") >= absence_ms)
    latest = moments.groupBy("userId").agg(F.max_by(F.struct("level"), "ts").alias("latest"))
    # Returns of one listener are at least an absence apart, so they are few.
    next_stay = F.lead(F.struct(F.col("prev_level").alias("level"))).over(Window.partitionBy("userId").orderBy("ts"))
    return (returns.withColumn("ended", next_stay).join(latest, "userId")
            .select("userId", F.col("prev_ts").alias("last_seen_ts"), F.col("ts").alias("return_ts"),
                    F.col("prev_level").alias("level_before"), F.coalesce("ended", "latest")["level"].alias("level_after")))


REACTIVATION_LEVEL_SHIFT_SQL = """
WITH m AS (SELECT userId, ts, max(level) AS level FROM play_log WHERE userId <> '' GROUP BY ALL),
g AS (SELECT *, lag(ts) OVER w AS last_ts, lag(level) OVER w AS last_level FROM m WINDOW w AS (PARTITION BY userId ORDER BY ts)),
s AS (SELECT *, count(*) FILTER (WHERE ts - last_ts >= 1209600000) OVER (PARTITION BY userId ORDER BY ts) AS stay FROM g),
e AS (SELECT userId, stay, arg_max(level, ts) AS level_after FROM s GROUP BY ALL)
SELECT userId, last_ts AS last_seen_ts, ts AS return_ts, last_level AS level_before, level_after
FROM s JOIN e USING (userId, stay) WHERE ts - last_ts >= 1209600000
"""


def account_sharing(log: DataFrame) -> DataFrame:
    """Listeners with several sessions playing music at once: for how long, and how many at most.

    A track sounds for its length in whole seconds, or until the next one of
    its session starts.  Intervals are cut at midnight, so that each day of a
    busy account is swept on its own.
    """
    plays = (log.where(next_song() & listener().isNotNull() & F.col("sessionId").isNotNull() & (F.col("length") >= 1))
             .groupBy("userId", "sessionId", "ts").agg((F.floor(F.max("length")) * 1000).cast("bigint").alias("ms")))
    followed = (previous_values(plays, ["userId", "sessionId"], ["ts"], ["ts", "ms"], time_bucket("ts"))
                .where(F.col("prev_ts").isNotNull())
                .select("userId", F.col("prev_ts").alias("start"), F.least(F.col("prev_ts") + F.col("prev_ms"), "ts").alias("end")))
    final = (plays.groupBy("userId", "sessionId").agg(F.max(F.struct("ts", "ms")).alias("p"))
             .select("userId", F.col("p.ts").alias("start"), (F.col("p.ts") + F.col("p.ms")).alias("end")))
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY_MS), F.floor((F.col("end") - 1) / DAY_MS)))
    pieces = followed.unionByName(final).select("userId", "start", "end", day.alias("day")).select(
        "userId", "day", F.greatest("start", F.col("day") * DAY_MS).alias("start"),
        F.least("end", (F.col("day") + 1) * DAY_MS).alias("end"))
    steps = (pieces.select("userId", "day", F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("d")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("d"))))
        .alias("s")).groupBy("userId", "day", F.col("s.t").alias("t")).agg(F.sum("s.d").alias("d")))
    order = Window.partitionBy("userId", "day").orderBy("t")
    playing = steps.select("userId", F.sum("d").over(order).alias("playing"), (F.lead("t").over(order) - F.col("t")).alias("ms"))
    return (playing.where(F.col("playing") >= 2).groupBy("userId")
            .agg(F.sum("ms").alias("shared_ms"), F.max("playing").alias("peak_sessions")))


ACCOUNT_SHARING_SQL = """
WITH p AS (SELECT userId, sessionId, ts, CAST(floor(max(length)) AS BIGINT) * 1000 AS ms FROM play_log
           WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL AND length >= 1 GROUP BY ALL),
i AS (SELECT userId, ts AS s, least(ts + ms, lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts)) AS e FROM p),
d AS (SELECT userId, t, sum(d) AS d FROM (SELECT userId, s AS t, 1 AS d FROM i UNION ALL SELECT userId, e, -1 FROM i) GROUP BY ALL),
o AS (SELECT userId, sum(d) OVER w AS playing, lead(t) OVER w - t AS ms FROM d WINDOW w AS (PARTITION BY userId ORDER BY t))
SELECT userId, CAST(sum(ms) AS BIGINT) AS shared_ms, CAST(max(playing) AS BIGINT) AS peak_sessions
FROM o WHERE playing >= 2 GROUP BY userId
"""

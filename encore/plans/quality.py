"""Data-quality reports: staged-log rules, copies, catalog conflicts, star checks.

Reports only read; they never change a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans.specs import ARTIST_TABLE, SONG_TABLE, SONGPLAY_TABLE, TIME_TABLE, USER_TABLE, TableSpec
from encore.sources.tables import PLAY_LOG

LOG_COLUMNS = PLAY_LOG.fieldNames()
_2018 = 1_514_764_800_000  # 2018-01-01 00:00:00 UTC in epoch ms
_2020 = 1_577_836_800_000  # 2020-01-01 00:00:00 UTC in epoch ms


#: Log rows that one task holds while it looks for copies, about.
TASK_ROWS = 200_000


def copies_together(log: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` rows of ``log`` dealt so that copies meet, over as many tasks as keep each one's share small.

    Nearly all rows differ, so counting copies before they are dealt would only fill memory.
    """
    usual = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return log.repartition(max(usual, rows // TASK_ROWS + 1), "userId", "ts", "sessionId", "itemInSession")


def dedupe_event_log(log: DataFrame) -> DataFrame:
    """One row per distinct log row (NULL equals NULL) with its number of copies."""
    return copies_together(log, log.count()).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_EVENT_LOG_SQL = f"""
SELECT {", ".join(LOG_COLUMNS)}, count(*) AS copies FROM play_log GROUP BY ALL
"""


def _rules() -> list[tuple[str, F.Column]]:
    page, level, method, status = F.col("page"), F.col("level"), F.col("method"), F.col("status")
    not_play = page.isNull() | (page != "NextSong")
    return [
        ("play_missing_track", (page == "NextSong")
         & (F.col("artist").isNull() | F.col("song").isNull() | F.col("length").isNull())),
        ("track_on_non_play", not_play & F.col("song").isNotNull()),
        ("bad_length", F.col("length").isNotNull() & ~(F.col("length") > 0)),
        ("bad_level", level.isNull() | ~level.isin("free", "paid")),
        ("bad_method", method.isNull() | ~method.isin("GET", "PUT")),
        ("bad_status", status.isNull() | ~status.isin(200, 307, 404)),
        ("logged_in_without_user", (F.col("auth") == "Logged In")
         & (F.col("userId").isNull() | (F.col("userId") == ""))),
        ("ts_out_of_range", (F.col("ts") < _2018) | (F.col("ts") >= _2020)),
    ]


def validate_staged_events(log: DataFrame) -> DataFrame:
    """Rows breaking each rule, one row per rule (zero counts included)."""
    rules = _rules()
    counts = log.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    extra = (copies_together(log, log.count()).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_row")))
    names = [name for name, _ in rules] + ["repeated_row"]
    both = counts.unionByName(extra, allowMissingColumns=True)
    stacked = both.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations"))
                                              for n in names])).alias("r"))
    return (stacked.where(F.col("r.violations").isNotNull())
            .select("r.rule", F.col("r.violations").cast("bigint").alias("violations")))


VALIDATE_STAGED_EVENTS_SQL = """
SELECT 'play_missing_track' AS rule, count(*) FILTER (WHERE page = 'NextSong' AND (artist IS NULL OR song IS NULL OR length IS NULL)) AS violations FROM play_log
UNION ALL SELECT 'track_on_non_play', count(*) FILTER (WHERE (page IS NULL OR page <> 'NextSong') AND song IS NOT NULL) FROM play_log
UNION ALL SELECT 'bad_length', count(*) FILTER (WHERE length IS NOT NULL AND NOT length > 0) FROM play_log
UNION ALL SELECT 'bad_level', count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) FROM play_log
UNION ALL SELECT 'bad_method', count(*) FILTER (WHERE method IS NULL OR method NOT IN ('GET', 'PUT')) FROM play_log
UNION ALL SELECT 'bad_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 307, 404)) FROM play_log
UNION ALL SELECT 'logged_in_without_user', count(*) FILTER (WHERE auth = 'Logged In' AND (userId IS NULL OR userId = '')) FROM play_log
UNION ALL SELECT 'ts_out_of_range', count(*) FILTER (WHERE ts < 1514764800000 OR ts >= 1577836800000) FROM play_log
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM play_log GROUP BY {cols})
""".format(cols=", ".join(LOG_COLUMNS))


def artist_identity_conflicts(songs: DataFrame) -> DataFrame:
    rows = songs.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    names = (rows.groupBy(F.col("artist_name").alias("value"))
             .agg(F.count_distinct("artist_id").alias("variants"))
             .where(F.col("variants") >= 2).select(F.lit("name").alias("kind"), "value", "variants"))
    ids = (rows.groupBy(F.col("artist_id").alias("value"))
           .agg(F.count_distinct("artist_name").alias("variants"))
           .where(F.col("variants") >= 2).select(F.lit("id").alias("kind"), "value", "variants"))
    return names.unionByName(ids)


ARTIST_IDENTITY_CONFLICTS_SQL = """
SELECT 'name' AS kind, artist_name AS value, count(DISTINCT artist_id) AS variants FROM song_records
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY artist_name HAVING count(DISTINCT artist_id) >= 2
UNION ALL
SELECT 'id', artist_id, count(DISTINCT artist_name) FROM song_records
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2
"""

# -- checks over the star tables ----------------------------------------------------------


def _key_text(spec: TableSpec) -> F.Column:
    c = F.col(spec.key[0])
    if spec.key[0] == "startTime":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def check_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared primary-key values held by two or more rows, per star table."""
    out = None
    for spec in (SONGPLAY_TABLE, USER_TABLE, SONG_TABLE, ARTIST_TABLE, TIME_TABLE):
        dup = (tables[spec.name].groupBy(_key_text(spec).alias("key_value"))
               .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)
               .select(F.lit(spec.name).alias("table_name"), "key_value", "row_count"))
        out = dup if out is None else out.unionByName(dup)
    return out


def _orphan_links(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    f = tables[SONGPLAY_TABLE.name]
    links = [(USER_TABLE, "userId"), (SONG_TABLE, "songId"), (ARTIST_TABLE, "artistId"),
             (TIME_TABLE, "startTime")]
    out = []
    for spec, col in links:
        keys = tables[spec.name].select(col).distinct()
        out.append((spec.name, f.join(keys, f[col] == keys[col], "left_anti")))
    return out


def orphan_fact_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per fact and missing dimension link."""
    parts = [rows.select(F.lit(name).alias("dimension"), "startTime", "userId", "songId", "artistId", "sessionId")
             for name, rows in _orphan_links(tables)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """For every column of tables that SQL knows by ``names``: rows, NULLs and distinct values.

    Values are counted per column before they are counted as distinct, so that
    a value of any frequency reaches the last step once.
    """
    def one(name: str) -> DataFrame:
        fields = spark.table(name).schema.fields
        # 0.0 and -0.0 are one value.
        text = [f"CAST(`{f.name}`{' + 0D' if f.dataType == T.DoubleType() else ''} AS STRING)" for f in fields]
        pairs = ", ".join(f"'{f.name}', {value}" for f, value in zip(fields, text))
        return spark.sql(f"""
            SELECT '{name}' AS table_name, column_name, coalesce(sum(n), 0) AS row_count,
                   coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS nulls, count(value) AS distinct_values
            FROM explode(array({", ".join(f"'{f.name}'" for f in fields)})) AS c(column_name)
            LEFT JOIN (SELECT column_name, value, count(*) AS n
                       FROM (SELECT stack({len(fields)}, {pairs}) AS (column_name, value) FROM {name})
                       GROUP BY column_name, value) USING (column_name)
            GROUP BY column_name""")

    return reduce(DataFrame.unionByName, map(one, names))


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, NULLs per required column and orphan facts per dimension."""
    parts = []
    for spec in (SONGPLAY_TABLE, USER_TABLE, SONG_TABLE, ARTIST_TABLE, TIME_TABLE):
        df = tables[spec.name]
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"nulls:{c}") for c in spec.required]
        names = ["rows"] + [f"nulls:{c}" for c in spec.required]
        one = df.agg(*aggs)
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(spec.name).alias("table_name"), F.lit(n).alias("check"),
                     F.col(f"`{n}`").cast("bigint").alias("value")) for n in names])).alias("r")).select("r.*"))
    for name, rows in _orphan_links(tables):
        parts.append(rows.agg(F.count(F.lit(1)).cast("bigint").alias("value"))
                     .select(F.lit(SONGPLAY_TABLE.name).alias("table_name"),
                             F.lit(f"orphans:{name}").alias("check"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def songplays_wide_view(tables: dict[str, DataFrame]) -> DataFrame:
    """Each fact left-joined to its user, song, artist and time rows.

    A play has a fact for every matching song, so there are far more facts than
    plays or songs.  Users and times therefore meet the distinct plays, songs and
    artists the distinct songs, and facts move only to meet these two.  The
    columns that facts are joined by are required ones, never NULL.
    """
    facts, users, songs, artists, times = (
        tables[spec.name] for spec in (SONGPLAY_TABLE, USER_TABLE, SONG_TABLE, ARTIST_TABLE, TIME_TABLE))
    play, record = ["startTime", "userId", "level"], ["songId", "artistId"]
    plays = (facts.select(*play).distinct()
             .join(times.select("startTime", "hour", "weekday"), "startTime", "left")
             .join(users.select("userId", "level", "firstName", "lastName"), ["userId", "level"], "left"))
    records = (facts.select(*record).distinct()
               .join(songs.select("songId", "title"), "songId", "left")
               .join(artists.select("artistId", "artistName"), "artistId", "left"))
    return (facts.select(*play, *record, "sessionId").join(plays, play, "left").join(records, record, "left")
            .select("startTime", "userId", "firstName", "lastName", "level", "songId", "title", "artistId", "artistName",
                    "sessionId", "hour", "weekday"))


# Each distinct log row once, in SQL over the stored log.
DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM play_log"


def _star_ctes() -> str:
    from encore.operators.star import (ARTIST_DIMENSION_SQL, SONG_DIMENSION_SQL, TIME_DIMENSION_SQL,
                                       USER_DIMENSION_SQL)
    facts = """
SELECT date_trunc('second', epoch_ms(p.ts)) AS startTime, p.userId, p.level, s.song_id AS songId,
       s.artist_id AS artistId, p.sessionId, p.location, p.userAgent
FROM play_log p JOIN song_records s ON p.artist = s.artist_name AND p.song = s.title
WHERE p.page = 'NextSong' AND p.userId IS NOT NULL AND s.song_id IS NOT NULL"""
    return (f"WITH f AS ({facts}), u AS ({USER_DIMENSION_SQL}), s AS ({SONG_DIMENSION_SQL}), "
            f"a AS ({ARTIST_DIMENSION_SQL}), t AS ({TIME_DIMENSION_SQL})")


# The star-table reports stated in SQL over the stored log and catalog.
CHECK_DUPLICATE_KEYS_SQL = _star_ctes() + """
SELECT 'user_table' AS table_name, userId AS key_value, count(*) AS row_count FROM u GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'song_table', songId, count(*) FROM s GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'artist_table', artistId, count(*) FROM a GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'time_table', strftime(startTime, '%Y-%m-%d %H:%M:%S'), count(*) FROM t GROUP BY 2 HAVING count(*) >= 2
"""

ORPHAN_FACT_ROWS_SQL = _star_ctes() + """
SELECT 'user_table' AS dimension, startTime, userId, songId, artistId, sessionId FROM f
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.userId = f.userId)
UNION ALL SELECT 'song_table', startTime, userId, songId, artistId, sessionId FROM f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.songId = f.songId)
UNION ALL SELECT 'artist_table', startTime, userId, songId, artistId, sessionId FROM f
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.artistId = f.artistId)
UNION ALL SELECT 'time_table', startTime, userId, songId, artistId, sessionId FROM f
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.startTime = f.startTime)
"""


def _null_checks(table: str, alias: str, columns, extra_zero=()) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'rows' AS \"check\", count(*) AS value FROM {alias}"]
    parts += [f"SELECT '{table}', 'nulls:{c}', CAST(0 AS BIGINT) FROM (SELECT 1) AS one" for c in extra_zero]
    parts += [f"SELECT '{table}', 'nulls:{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {alias}" for c in columns]
    return "\nUNION ALL ".join(parts)


LOAD_REPORT_SQL = _star_ctes() + "\n" + "\nUNION ALL ".join([
    _null_checks("songplay_table", "f", SONGPLAY_TABLE.required[1:], extra_zero=("songplayId",)),
    _null_checks("user_table", "u", USER_TABLE.required),
    _null_checks("song_table", "s", SONG_TABLE.required),
    _null_checks("artist_table", "a", ARTIST_TABLE.required),
    _null_checks("time_table", "t", TIME_TABLE.required),
    """SELECT 'songplay_table', 'orphans:user_table', count(*) FROM f WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.userId = f.userId)
UNION ALL SELECT 'songplay_table', 'orphans:song_table', count(*) FROM f WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.songId = f.songId)
UNION ALL SELECT 'songplay_table', 'orphans:artist_table', count(*) FROM f WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.artistId = f.artistId)
UNION ALL SELECT 'songplay_table', 'orphans:time_table', count(*) FROM f WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.startTime = f.startTime)"""])

SONGPLAYS_WIDE_VIEW_SQL = _star_ctes() + """
SELECT f.startTime, f.userId, u.firstName, u.lastName, f.level, f.songId, s.title, f.artistId, a.artistName,
       f.sessionId, t.hour, t.weekday
FROM f LEFT JOIN u ON f.userId = u.userId AND f.level = u.level
LEFT JOIN s ON f.songId = s.songId LEFT JOIN a ON f.artistId = a.artistId LEFT JOIN t ON f.startTime = t.startTime
"""

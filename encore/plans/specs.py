"""Declarative specs of the seven warehouse tables.

One spec per table drives its storage schema, which columns must never be
NULL, the declared primary key (reported, not enforced), the sort order of
stored files and the surrogate-key column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from encore.sources.json_staging import STAGING_EVENTS, STAGING_SONGS
from encore.sources.tables import PLAY_LOG

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    sort_key: str | None = None
    identity: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


STAGING_EVENTS_TABLE = TableSpec("staging_events_table", STAGING_EVENTS)
STAGING_SONGS_TABLE = TableSpec("staging_songs_table", STAGING_SONGS)

SONGPLAY_TABLE = TableSpec(
    "songplay_table",
    _schema(("songplayId", L), ("startTime", TS), ("userId", S), ("level", S), ("songId", S),
            ("artistId", S), ("sessionId", I), ("location", S), ("userAgent", S)),
    required=("songplayId", "startTime", "userId", "level", "songId", "artistId", "sessionId",
              "location", "userAgent"),
    key=("songplayId",), identity="songplayId")

USER_TABLE = TableSpec(
    "user_table",
    _schema(("userId", S), ("firstName", S), ("lastName", S), ("gender", S), ("level", S)),
    required=("userId", "firstName", "lastName", "gender", "level"),
    key=("userId",), sort_key="userId")

SONG_TABLE = TableSpec(
    "song_table",
    _schema(("songId", S), ("title", S), ("artistId", S), ("year", I), ("duration", S)),
    required=("songId", "title", "artistId", "year", "duration"),
    key=("songId",), sort_key="songId")

ARTIST_TABLE = TableSpec(
    "artist_table",
    _schema(("artistId", S), ("artistName", S), ("location", S), ("latitude", D), ("longitude", D)),
    required=("artistId", "artistName", "location"),
    key=("artistId",), sort_key="artistId")

TIME_TABLE = TableSpec(
    "time_table",
    _schema(("startTime", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
            ("weekday", I)),
    required=("startTime", "hour", "day", "week", "month", "year", "weekday"),
    key=("startTime",), sort_key="startTime")

STAR_TABLES = (SONGPLAY_TABLE, USER_TABLE, SONG_TABLE, ARTIST_TABLE, TIME_TABLE)
STAGING_TABLES = (STAGING_EVENTS_TABLE, STAGING_SONGS_TABLE)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES}

#: Raw log lines the event staging rejected, and why.
EVENT_QUARANTINE = TableSpec(
    "event_quarantine", _schema(("file_path", S), ("line_no", I), ("reason", S)),
    required=("file_path", "line_no", "reason"))

#: Lines that the staging of a large single file rejected: whole, as lines have no number there.
BULK_QUARANTINE = TableSpec(
    "bulk_quarantine", _schema(("file_path", S), ("line", S), ("reason", S)), required=("file_path", "line", "reason"))

#: Raw catalog files the song staging rejected, and why.
SONG_QUARANTINE = TableSpec(
    "song_quarantine", _schema(("path", S), ("reason", S)), required=("path", "reason"))

#: Log files claimed by an incremental load, per batch (written before staging).
LOG_FILE_CLAIMS = TableSpec(
    "log_file_claims", _schema(("batch_id", S), ("file_path", S)), required=("batch_id", "file_path"))

#: Log files whose batch finished staging, with their line counts.
LOADED_LOG_FILES = TableSpec(
    "loaded_log_files", _schema(("file_path", S), ("staged_rows", L), ("bad_lines", L), ("batch_id", S)),
    required=("file_path", "staged_rows", "bad_lines", "batch_id"))

SPECS.update({s.name: s for s in (EVENT_QUARANTINE, BULK_QUARANTINE, SONG_QUARANTINE, LOG_FILE_CLAIMS, LOADED_LOG_FILES)})

#: One row per listener with their latest details and level.
USER_STATE = TableSpec(
    "user_state", _schema(("userId", S), ("firstName", S), ("lastName", S), ("gender", S), ("level", S),
                          ("last_ts", L)),
    required=("userId", "last_ts"), key=("userId",), sort_key="userId")

#: The staged catalog kept at one record per song id.
CATALOG = TableSpec("song_catalog", STAGING_SONGS, required=("song_id",), key=("song_id",), sort_key="song_id")

SPECS.update({s.name: s for s in (USER_STATE, CATALOG)})

#: Per-micro-batch latest rows per listener; the user table is the latest row over all of them.
USER_CHANGES = TableSpec("user_changes", USER_STATE.schema, required=("userId", "last_ts"))

SPECS.update({USER_CHANGES.name: USER_CHANGES})

#: What streams count, as sums that may be added up in any order: plays per window and listener, requests per minute, ...
WINDOW_PLAYS = TableSpec(
    "window_plays", _schema(("window_start", TS), ("listener", S), ("plays", L)), required=("plays",))
MINUTE_REQUESTS = TableSpec(
    "minute_requests", _schema(("minute_start", TS), ("requests", L), ("errors", L)), required=("requests", "errors"))

#: ... and each listener's actions per slot of time that is too short to hold a gap between sessions.
SESSION_SLOTS = TableSpec(
    "session_slots", _schema(("userId", S), ("slot", L), ("first_ts", L), ("last_ts", L), ("actions", L), ("plays", L)),
    required=("userId", "actions", "plays"))

#: Each distinct row of the activity log once.
DISTINCT_EVENTS = TableSpec("distinct_events", PLAY_LOG)

SPECS.update({s.name: s for s in (WINDOW_PLAYS, MINUTE_REQUESTS, SESSION_SLOTS, DISTINCT_EVENTS)})

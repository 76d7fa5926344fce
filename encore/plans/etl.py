"""The warehouse jobs: reset, stage raw JSON, populate the star schema.

``run_etl`` is restartable.  Every step appends under a load id derived from
the run id and the step, and the warehouse publishes each append atomically
and at most once.  A run that stopped anywhere (during parsing, during a
write, between steps) can be started again with the same run id; committed
steps are skipped and the rest run against exactly the table state an
uninterrupted run would have seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import merges
from encore.plans.specs import (
    ARTIST_TABLE, BULK_QUARANTINE, EVENT_QUARANTINE, LOADED_LOG_FILES, LOG_FILE_CLAIMS, SONG_QUARANTINE, SONG_TABLE,
    SONGPLAY_TABLE, STAGING_EVENTS_TABLE, STAGING_SONGS_TABLE, STAR_TABLES, STAGING_TABLES, TIME_TABLE,
    USER_TABLE,
)
from encore.plans.warehouse import Warehouse
from encore.sources import json_staging as js

WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES
SIDE_TABLES = (EVENT_QUARANTINE, SONG_QUARANTINE, LOG_FILE_CLAIMS, LOADED_LOG_FILES)


class Stopped(Exception):
    """Raised by a progress hook to stop a run between two steps."""


def reset_warehouse(wh: Warehouse) -> None:
    """Leave the staging and star tables (and their side tables) empty."""
    wh.reset(WAREHOUSE_TABLES + SIDE_TABLES)


def ensure_tables(wh: Warehouse) -> None:
    for spec in WAREHOUSE_TABLES + SIDE_TABLES:
        wh.create(spec)


def _with_outcome(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("_outcome", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")))


def stage_events(wh: Warehouse, lines: DataFrame, path_rows, load_id: str) -> None:
    """Append good log lines to staging and bad ones to the quarantine, each at most once.

    Lines are parsed once and written in one job, split by outcome.
    """
    parsed = _with_outcome(js.parse_event_lines(lines, path_rows))
    wh.append_split(parsed, "_outcome", [("good", STAGING_EVENTS_TABLE), ("bad", EVENT_QUARANTINE)], load_id)


def stage_bulk_file(wh: Warehouse, uri: str, path_rows, load_id: str) -> None:
    """Stage the event log from one large file; bad lines are set aside whole, with the reason."""
    for spec in (STAGING_EVENTS_TABLE, BULK_QUARANTINE):
        wh.create(spec)
    parsed = _with_outcome(js.parse_bulk_lines(js.read_bulk_log(wh.spark, uri), path_rows))
    wh.append_split(parsed, "_outcome", [("good", STAGING_EVENTS_TABLE), ("bad", BULK_QUARANTINE)], load_id)


def stage_songs(wh: Warehouse, files: DataFrame, load_id: str) -> None:
    """Append good song files to staging and bad ones to the quarantine, each at most once."""
    parsed = _with_outcome(js.parse_song_files(files))
    wh.append_split(parsed, "_outcome", [("good", STAGING_SONGS_TABLE), ("bad", SONG_QUARANTINE)], load_id)


def populate(wh: Warehouse, load_id: str, events: DataFrame | None = None, songs: DataFrame | None = None,
             progress: Callable[[str], None] | None = None) -> None:
    """Append facts, users, songs, artists and times, in that order.

    By default the inputs are the staging tables.  Each append is atomic; a
    NULL in a required column stops the run at that table, leaving earlier
    tables committed and later ones untouched.
    """
    events = wh.table(STAGING_EVENTS_TABLE.name) if events is None else events
    songs = wh.table(STAGING_SONGS_TABLE.name) if songs is None else songs
    steps = [
        (SONGPLAY_TABLE, lambda: star.build_songplays(events, songs)),
        (USER_TABLE, lambda: star.build_users(events)),
        (SONG_TABLE, lambda: star.build_songs(songs)),
        (ARTIST_TABLE, lambda: star.build_artists(songs)),
        (TIME_TABLE, lambda: star.build_time(events, wh.table(TIME_TABLE.name))),
    ]
    for spec, build in steps:
        if not wh.has_load(spec.name, load_id):
            wh.append(spec, build(), load_id)
        if progress:
            progress(spec.name)


def run_etl(wh: Warehouse, lines: DataFrame, path_rows, files: DataFrame, run_id: str | None = None,
            progress: Callable[[str], None] | None = None) -> DataFrame:
    """Stage raw log lines and song files, then fill the star schema.

    ``run_id`` names the run; restarting with the same id resumes it.  Output:
    rows per staging and star table after the run.
    """
    run_id = run_id or uuid.uuid4().hex
    ensure_tables(wh)
    stage_events(wh, lines, path_rows, f"{run_id}-events")
    if progress:
        progress(STAGING_EVENTS_TABLE.name)
    stage_songs(wh, files, f"{run_id}-songs")
    if progress:
        progress(STAGING_SONGS_TABLE.name)
    populate(wh, f"{run_id}-star", progress=progress)
    return wh.row_counts(WAREHOUSE_TABLES)


def nightly_load(wh: Warehouse, lines: DataFrame, path_rows, files: DataFrame, load_id: str) -> DataFrame:
    """Stage one night's log lines and song files and bring the star tables up to date.

    The star tables end as a full reload would leave them.  New plays meet all
    songs, and earlier plays meet the songs that arrived now; a dimension gains
    only rows that it does not hold.  No stored row is written again, so
    facts keep their keys.  Everything is appended under ``load_id``: a run that
    stopped is finished by calling it again, and a finished one adds nothing.

    Output: for each staging and star table, its rows before this load and the rows that it added.
    """
    ensure_tables(wh)
    stage_events(wh, lines, path_rows, load_id)
    stage_songs(wh, files, load_id)
    events, songs = wh.load(STAGING_EVENTS_TABLE.name, load_id), wh.load(STAGING_SONGS_TABLE.name, load_id)
    all_songs, earlier = wh.table(STAGING_SONGS_TABLE.name), wh.before(STAGING_EVENTS_TABLE.name, load_id)
    steps = [
        (SONGPLAY_TABLE, lambda _: star.build_songplays(events, all_songs).unionByName(star.build_songplays(earlier, songs))),
        (USER_TABLE, lambda stored: star.new_rows(star.build_users(events), stored)),
        (SONG_TABLE, lambda stored: star.new_rows(star.build_songs(songs), stored)),
        (ARTIST_TABLE, lambda stored: star.new_rows(star.build_artists(songs), stored)),
        (TIME_TABLE, lambda stored: star.build_time(events, stored)),
    ]
    for spec, build in steps:
        if not wh.has_load(spec.name, load_id):
            wh.append(spec, build(wh.before(spec.name, load_id)), load_id)
    counts = [wh.before(s.name, load_id).agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
        wh.load(s.name, load_id).agg(F.count(F.lit(1)).alias("rows_added"))).select(
            F.lit(s.name).alias("table_name"), "rows_before", "rows_added") for s in WAREHOUSE_TABLES]
    return reduce(DataFrame.unionByName, counts)


def replay_day(wh: Warehouse, events: DataFrame, songs: DataFrame, day: str, load_id: str) -> None:
    """Replace one day (UTC) of the fact table by the facts that ``events`` of that day give.

    The new facts are stored before the old ones go, so a run that stops loses
    nothing and is finished by calling it again with the same ``load_id``.
    Facts of other days keep their rows and keys.
    """
    wh.append(SONGPLAY_TABLE, star.build_songplays(merges.events_on_day(events, day), songs), load_id)
    old = wh.before(SONGPLAY_TABLE.name, load_id).where(F.to_date("startTime") == F.lit(day).cast("date"))
    with wh.temporary(old.select("startTime").distinct()) as seconds:
        wh.erase(SONGPLAY_TABLE, "startTime", seconds, spare=load_id)


def erase_listeners(wh: Warehouse) -> DataFrame:
    """Erase listeners who cancelled the service from every table that names them, for good.

    Rows without a listener stay, as do the tables that name none.  Staged
    events go last: they say who left, so a run that stopped can be repeated.
    Output: for each table, the rows erased and the rows left.
    """
    events = wh.table(STAGING_EVENTS_TABLE.name)
    left = events.where((F.col("page") == "Cancellation Confirmation") & (F.col("userId") != "")).select("userId").distinct()
    tables = (SONGPLAY_TABLE, USER_TABLE, STAGING_EVENTS_TABLE)
    counts = []
    with wh.temporary(left) as gone:
        for spec in tables:
            before = wh.table(spec.name).count()
            wh.erase(spec, "userId", gone)
            after = wh.table(spec.name).count()
            counts.append((spec.name, before - after, after))
    return wh.spark.createDataFrame(counts, "table_name string, rows_erased bigint, rows_left bigint")


def run_etl_from_folders(wh: Warehouse, log_uri: str, path_rows, song_uri: str, run_id: str | None = None,
                         progress: Callable[[str], None] | None = None) -> DataFrame:
    """:func:`run_etl` over raw folders: every log file and song file under the two URIs.

    Nested folders are read; each log file is split into numbered lines.
    """
    spark = wh.spark
    return run_etl(wh, js.read_log_files(spark, log_uri), path_rows, js.read_song_files(spark, song_uri),
                   run_id, progress)


def load_new_log_files(wh: Warehouse, lines: DataFrame, path_rows) -> DataFrame:
    """Stage only log files no earlier load claimed; a file (path) is the unit.

    Before staging, a batch records which files it claims.  A batch that
    claimed files but did not finish (stopped part way) is completed first,
    with exactly its claimed files, so nothing is staged twice and nothing is
    skipped.  Output: per loaded file, lines staged and lines quarantined.
    """
    for spec in (STAGING_EVENTS_TABLE, EVENT_QUARANTINE, LOG_FILE_CLAIMS, LOADED_LOG_FILES):
        wh.create(spec)
    claims = wh.table(LOG_FILE_CLAIMS.name)
    finished = set(wh.loads(LOADED_LOG_FILES.name))
    unfinished = [b for b in wh.loads(LOG_FILE_CLAIMS.name) if b not in finished]
    for batch in unfinished:
        files = claims.where(F.col("batch_id") == batch).select("file_path")
        _stage_batch(wh, lines, path_rows, files, batch)

    claimed = wh.table(LOG_FILE_CLAIMS.name).select("file_path")
    new_files = lines.select("file_path").distinct().join(claimed, "file_path", "left_anti")
    if not new_files.isEmpty():
        batch = uuid.uuid4().hex
        wh.append(LOG_FILE_CLAIMS, new_files.select(F.lit(batch).alias("batch_id"), "file_path"), batch)
        files = wh.table(LOG_FILE_CLAIMS.name).where(F.col("batch_id") == batch).select("file_path")
        _stage_batch(wh, lines, path_rows, files, batch)
    return wh.table(LOADED_LOG_FILES.name).select("file_path", "staged_rows", "bad_lines")


def _stage_batch(wh: Warehouse, lines: DataFrame, path_rows, files: DataFrame, batch: str) -> None:
    batch_lines = lines.join(files, "file_path", "left_semi")
    stage_events(wh, batch_lines, path_rows, batch)
    if wh.has_load(LOADED_LOG_FILES.name, batch):
        return
    # Every non-blank line was either staged or quarantined, so per-file counts
    # follow from a line count and the batch's quarantine, without parsing again.
    text = F.col("line")
    lines_per_file = (batch_lines.where(text.isNotNull() & ~text.rlike(js.BLANK))
                      .groupBy("file_path").agg(F.count(F.lit(1)).alias("lines")))
    bad_per_file = (wh.load(EVENT_QUARANTINE.name, batch).groupBy("file_path")
                    .agg(F.count(F.lit(1)).alias("bad_lines")))
    ledger = (files.join(lines_per_file, "file_path", "left").join(bad_per_file, "file_path", "left")
              .select("file_path",
                      (F.coalesce("lines", F.lit(0)) - F.coalesce("bad_lines", F.lit(0))).cast("bigint")
                      .alias("staged_rows"),
                      F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
                      F.lit(batch).alias("batch_id")))
    wh.append(LOADED_LOG_FILES, ledger, batch)

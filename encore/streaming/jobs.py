"""Structured Streaming versions of the warehouse jobs.

Every query keeps its progress in a checkpoint under the shared folder, so a
stopped query resumes where it left off.  Each micro-batch is appended to
warehouse tables under a load id of its own, which the warehouse publishes at
most once, so a batch that is repeated after a stop changes nothing.

Rows are never dropped for lateness: every row counts, however late it arrives.
Streams therefore keep no state of their own.  A batch adds its own counts, in a
form that can be added up in any order, and a reader adds up those of all
batches.  A batch's work grows with the batch, not with what came before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from encore.functions.time import start_time
from encore.operators import star
from encore.plans import etl, merges, quality, sessions
from encore.plans.specs import (
    DISTINCT_EVENTS, EVENT_QUARANTINE, MINUTE_REQUESTS, SESSION_SLOTS, SONGPLAY_TABLE, STAGING_EVENTS_TABLE, USER_CHANGES,
    WINDOW_PLAYS, TableSpec,
)
from encore.plans.warehouse import Warehouse

WINDOW_MS = 300_000
MINUTE_MS = 60_000


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _floor_to(ts: F.Column, width_ms: int) -> F.Column:
    return start_time(F.floor(ts / F.lit(width_ms)) * F.lit(width_ms))


def load_id(batch: DataFrame, batch_id: int) -> str:
    """Name of a micro-batch's load: the same after a restart, another one for every other stream.

    Streams number their batches from 0 each, so the number alone would make
    two streams into one table take each other's loads for their own.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("the streaming query has no id to name its loads by")
    return f"stream-{stream}-{batch_id}"


# -- staging ---------------------------------------------------------------------------------

def stage_events_stream(lines: DataFrame, path_rows, wh: Warehouse) -> DataStreamWriter:
    """Stage each micro-batch of raw log lines: good rows and quarantined lines, once each."""
    for spec in (STAGING_EVENTS_TABLE, EVENT_QUARANTINE):
        wh.create(spec)

    def write(batch: DataFrame, batch_id: int) -> None:
        etl.stage_events(wh, batch, path_rows, load_id(batch, batch_id))

    return lines.writeStream.foreachBatch(write)


def _append_stream(rows: DataFrame, wh: Warehouse, spec: TableSpec,
                   build: Callable[[DataFrame], DataFrame]) -> DataStreamWriter:
    """Append what ``build`` makes of each micro-batch to a table, once."""
    wh.create(spec)

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.append(spec, build(batch), load_id(batch, batch_id))

    return rows.writeStream.foreachBatch(write)


# -- windows ---------------------------------------------------------------------------------

def plays_per_window_stream(log: DataFrame, wh: Warehouse) -> DataStreamWriter:
    """Count plays per five-minute window and listener; read with :func:`plays_per_window_result`."""
    return _append_stream(log, wh, WINDOW_PLAYS, lambda batch: star.plays(batch).groupBy(
        _floor_to(F.col("ts"), WINDOW_MS).alias("window_start"), F.col("userId").alias("listener"))
        .agg(F.count(F.lit(1)).alias("plays")))


def plays_per_window_result(wh: Warehouse) -> DataFrame:
    """Plays and distinct listeners per window over all batches so far."""
    known = F.when(F.col("listener") != "", F.col("listener"))
    return (wh.table(WINDOW_PLAYS.name).groupBy("window_start", known.alias("listener")).agg(F.sum("plays").alias("plays"))
            .groupBy("window_start").agg(F.sum("plays").alias("plays"), F.count("listener").alias("listeners"))
            .select("window_start", F.timestamp_add("MINUTE", F.lit(5), F.col("window_start")).alias("window_end"),
                    "plays", "listeners"))


def error_minutes_stream(log: DataFrame, wh: Warehouse) -> DataStreamWriter:
    """Count requests and errors per minute; read with :func:`error_alerts_result`."""
    return _append_stream(log, wh, MINUTE_REQUESTS, lambda batch: batch.groupBy(
        _floor_to(F.col("ts"), MINUTE_MS).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 404).alias("errors")))


def error_alerts_result(wh: Warehouse, min_requests: int = 100, max_rate: float = 0.05) -> DataFrame:
    """Minutes with enough requests and too many errors, over all batches so far."""
    minutes = wh.table(MINUTE_REQUESTS.name).groupBy("minute_start").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    return minutes.where((F.col("requests") >= min_requests) & (F.col("errors") / F.col("requests") > max_rate))


# -- sessions --------------------------------------------------------------------------------

def gap_sessions_stream(log: DataFrame, wh: Warehouse) -> DataStreamWriter:
    """Add each batch's actions to their slots of time; a late row can extend or merge sessions."""
    return _append_stream(log, wh, SESSION_SLOTS, sessions.session_slots)


def gap_sessions_result(wh: Warehouse) -> DataFrame:
    """Sessions over all batches so far."""
    return sessions.sessions_of_slots(wh.table(SESSION_SLOTS.name))


# -- de-duplication, facts and upserts ---------------------------------------------------------

def dedupe_stream(log: DataFrame, wh: Warehouse) -> DataStreamWriter:
    """Emit each distinct row once, however late its copies arrive.

    A batch is compared with the stored rows of its own span of time only.
    """
    wh.create(DISTINCT_EVENTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        load = load_id(batch, batch_id)
        if wh.has_load(DISTINCT_EVENTS.name, load):
            return
        first, last, rows = batch.agg(F.min("ts"), F.max("ts"), F.count(F.lit(1))).first()
        stored = wh.table(DISTINCT_EVENTS.name).where(F.col("ts").between(first, last) | F.col("ts").isNull())
        wh.append(DISTINCT_EVENTS, star.new_rows(quality.copies_together(batch, rows).distinct(), stored), load)

    return log.writeStream.foreachBatch(write)


def songplays_stream(log: DataFrame, songs: DataFrame, wh: Warehouse) -> DataStreamWriter:
    """Facts from arriving plays matched against the catalog; keys distinct across batches."""
    wh.create(SONGPLAY_TABLE)
    facts = star.build_songplays(star.as_staged(log), songs)

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.append(SONGPLAY_TABLE, batch, load_id(batch, batch_id))

    return facts.writeStream.foreachBatch(write)


def user_upsert_stream(log: DataFrame, wh: Warehouse, fold_after: int = 50) -> DataStreamWriter:
    """Keep the one-row-per-listener table current; the latest event wins.

    Each micro-batch appends only its own latest row per listener, and every
    ``fold_after`` batches the table is written anew with one row per listener.
    The latest-wins rule can be applied in any grouping and any number of
    times, so the current table is the rule applied over all stored rows
    (:func:`current_users`), however late rows arrived.
    """
    wh.create(USER_CHANGES)

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.append(USER_CHANGES, merges.user_state(batch), load_id(batch, batch_id))
        if len(wh.loads(USER_CHANGES.name)) > fold_after:
            wh.overwrite(USER_CHANGES, current_users(wh))

    return log.writeStream.foreachBatch(write)


def current_users(wh: Warehouse) -> DataFrame:
    """The user table: one row per listener from all appended changes."""
    changes = wh.table(USER_CHANGES.name)
    return merges.latest_user_rows(changes.withColumnRenamed("last_ts", "ts"))


# Final results of the windowed streams, in SQL over the stored log.
PLAYS_PER_WINDOW_SQL = """
SELECT make_timestamp(CAST(floor(ts / 300000) * 300000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(ts / 300000) * 300000000 AS BIGINT) + 300000000) AS window_end,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2
"""

ERROR_ALERTS_SQL = """
SELECT minute_start, requests, errors FROM (
  SELECT make_timestamp(CAST(floor(ts / 60000) * 60000000 AS BIGINT)) AS minute_start, count(*) AS requests,
         count(*) FILTER (WHERE status = 404) AS errors
  FROM play_log GROUP BY 1)
WHERE requests >= 100 AND errors / requests > 0.05
"""

"""Streaming jobs equal their batch counterparts; merges are idempotent and follow their rules."""

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from encore.functions.time import start_time
from encore.operators import star
from encore.plans import etl, merges, sessions
from encore.plans.specs import SONGPLAY_TABLE
from encore.plans.warehouse import Warehouse
from encore.sources import json_staging as js
from encore.sources.tables import LOG_LINES, PLAY_LOG, play_log, song_records
from encore.streaming import jobs as streams

from fixtures import EVENTS, PATHS, log_lines
from helpers import bag


@pytest.fixture(scope="module")
def split_log(spark, data_root, tmp_path_factory):
    """The small log written as several files, newest rows first, to arrive late and out of order."""
    folder = str(tmp_path_factory.mktemp("stream-in"))
    log = play_log(spark, f"{data_root}/sf0.001")
    ordered = log.withColumn("_k", F.floor(F.col("ts") / 86_400_000 / 10)).orderBy(F.col("_k").desc())
    for i, k in enumerate(sorted({r._k for r in ordered.select("_k").distinct().collect()}, reverse=True)):
        ordered.where(F.col("_k") == k).drop("_k").write.parquet(f"{folder}/part-{i:03d}")
    return folder, log


def _stream(spark, folder):
    return spark.readStream.schema(PLAY_LOG).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(folder)


def test_stream_dedupe_and_sessions_match_batch(spark, split_log, tmp_root):
    folder, log = split_log
    wh = Warehouse(spark, tmp_root)
    streams.run_until_caught_up(streams.dedupe_stream(_stream(spark, folder), wh), f"{tmp_root}/ck1")
    assert bag(wh.table("distinct_events").collect()) == bag(log.distinct().collect())
    streams.run_until_caught_up(streams.gap_sessions_stream(_stream(spark, folder), wh), f"{tmp_root}/ck2")
    assert len(wh.loads("session_slots")) > 1
    assert bag(streams.gap_sessions_result(wh).collect()) == bag(sessions.gap_sessions(log).collect())


def test_copies_in_later_batches_are_dropped(spark, tmp_root):
    # Made-up actions: a copy far apart in arrival, one without a time, and rows that differ in a missing value only.
    row = lambda ts, song: {**{f.name: None for f in PLAY_LOG}, "ts": ts, "song": song}
    for i, rows in enumerate([[row(5, "a"), row(None, "a")], [row(9, None)], [row(5, "a"), row(5, None), row(None, "a")]]):
        spark.createDataFrame(rows, PLAY_LOG).coalesce(1).write.parquet(f"{tmp_root}/in/{i}")
    wh = Warehouse(spark, f"{tmp_root}/wh")
    streams.run_until_caught_up(streams.dedupe_stream(_stream(spark, f"{tmp_root}/in"), wh), f"{tmp_root}/ck")
    assert bag(wh.table("distinct_events").select("ts", "song").collect()) == bag([(5, "a"), (None, "a"), (9, None), (5, None)])


def test_a_batch_that_was_stored_but_not_recorded_counts_once(spark, split_log, tmp_root):
    folder, log = split_log
    wh = Warehouse(spark, f"{tmp_root}/wh")
    for name, start in (("windows", streams.plays_per_window_stream), ("minutes", streams.error_minutes_stream),
                        ("sessions", streams.gap_sessions_stream), ("events", streams.dedupe_stream)):
        checkpoint = f"{tmp_root}/{name}"
        streams.run_until_caught_up(start(_stream(spark, folder), wh), checkpoint)
        # As if the job had stopped after it stored the last batch and before it recorded its progress.
        last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
        for mark in (last, f"{checkpoint}/commits/.{os.path.basename(last)}.crc"):
            os.rename(mark, f"{tmp_root}/{name}-{os.path.basename(mark)}")
        streams.run_until_caught_up(start(_stream(spark, folder), wh), checkpoint)
    assert streams.plays_per_window_result(wh).agg(F.sum("plays")).first()[0] == log.where("page = 'NextSong'").count()
    assert wh.table("minute_requests").agg(F.sum("requests")).first()[0] == log.count()
    assert bag(streams.gap_sessions_result(wh).collect()) == bag(sessions.gap_sessions(log).collect())
    assert wh.table("distinct_events").count() == log.distinct().count()


def test_stream_windows_and_alerts(spark, split_log, tmp_root):
    folder, log = split_log
    wh = Warehouse(spark, tmp_root)
    streams.run_until_caught_up(streams.plays_per_window_stream(_stream(spark, folder), wh), f"{tmp_root}/ck-p")
    got = {r.window_start: (r.plays, r.listeners) for r in streams.plays_per_window_result(wh).collect()}
    pdf = log.where("page = 'NextSong'").select("ts", "userId").toPandas()
    pdf["w"] = pdf.ts // 300_000
    # The window start is compared as UTC seconds, whatever the session's time zone.
    expected = {w: (len(g), g.userId[g.userId != ""].nunique()) for w, g in pdf.groupby("w")}
    assert {int((start - datetime(1970, 1, 1)).total_seconds()) // 300: counts for start, counts in got.items()} == expected


def test_stream_user_upsert_late_rows_do_not_override(spark, split_log, tmp_root):
    folder, log = split_log
    wh = Warehouse(spark, tmp_root)
    streams.run_until_caught_up(streams.user_upsert_stream(_stream(spark, folder), wh, fold_after=3), f"{tmp_root}/ck")
    expected = merges.user_state(star.as_staged(log))
    assert bag(streams.current_users(wh).collect()) == bag(expected.collect())
    assert 1 <= len(wh.loads("user_changes")) <= 3


def test_stream_staging_exactly_once_across_restart(spark, tmp_root):
    folder = f"{tmp_root}/lines"
    log_lines(spark, extra=["{bad"]).write.parquet(f"{folder}/a")
    wh = Warehouse(spark, f"{tmp_root}/wh")
    reader = spark.readStream.schema(LOG_LINES).option("recursiveFileLookup", "true")
    streams.run_until_caught_up(streams.stage_events_stream(reader.parquet(folder), PATHS, wh), f"{tmp_root}/ck")
    log_lines(spark, EVENTS[:2], file_path="log_data/b.json").write.parquet(f"{folder}/b")
    streams.run_until_caught_up(streams.stage_events_stream(reader.parquet(folder), PATHS, wh), f"{tmp_root}/ck")
    streams.run_until_caught_up(streams.stage_events_stream(reader.parquet(folder), PATHS, wh), f"{tmp_root}/ck")
    assert wh.table("staging_events_table").count() == 9
    assert wh.table("event_quarantine").count() == 1


def test_stream_songplays_keys_distinct(spark, split_log, data_root, tmp_root):
    folder, log = split_log
    songs = song_records(spark, f"{data_root}/sf0.001")
    wh = Warehouse(spark, tmp_root)
    streams.run_until_caught_up(streams.songplays_stream(_stream(spark, folder), songs, wh), f"{tmp_root}/ck")
    facts = wh.table("songplay_table")
    ids = [r.songplayId for r in facts.select("songplayId").collect()]
    assert len(ids) == len(set(ids))
    expected = star.build_songplays(star.as_staged(log), songs)
    assert bag(facts.drop("songplayId").collect()) == bag(expected.collect())


def test_user_upsert_rules_and_idempotence(spark):
    base = dict(EVENTS[0], page="NextSong")
    rows = [dict(base, userId="u", ts=10, level="free", firstName="B"),
            dict(base, userId="u", ts=10, level="paid", firstName="C"),
            dict(base, userId="u", ts=5, level="free", firstName="A"),
            dict(base, userId="v", ts=1, level="free", firstName="Z"),
            dict(base, userId="", ts=99, level="paid")]
    parsed = js.good_events(js.parse_event_lines(log_lines(spark, rows), PATHS))
    state = merges.user_state(parsed.where(F.col("ts") < 10))
    batch = parsed.where(F.col("ts") >= 10)
    once = merges.upsert_users(state, batch)
    twice = merges.upsert_users(once, batch)
    expected = [("u", "C", "Lee", "X", "paid", 10), ("v", "Z", "Lee", "X", "free", 1)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_merge_song_catalog(spark):
    cols = "song_id string, num_songs int, title string, artist_name string, artist_latitude double, " \
           "year int, duration double, artist_id string, artist_longitude double, artist_location string"
    existing = spark.createDataFrame([
        ("S1", 1, "a", "n", None, 2000, 10.0, "A", None, ""),
        ("S1", 1, "a", "n", None, 2001, 9.0, "A", None, ""),
        ("S2", 1, "b", "n", None, 0, 1.0, "A", None, ""),
        (None, 1, "z", "n", None, 0, 1.0, "A", None, "")], cols)
    delivered = spark.createDataFrame([
        ("song_data/a.json", "S2", 1, "b-new", "n", None, 1999, 2.0, "A", None, ""),
        ("song_data/b.json", "S2", 1, "b-newer", "n", None, 1999, 2.0, "A", None, ""),
        ("song_data/c.json", "S3", 1, "c", "n", None, 1999, 2.0, "A", None, "")], "path string, " + cols)
    merged = merges.merge_song_catalog(existing, delivered)
    again = merges.merge_song_catalog(merged, delivered)
    got = sorted((r.song_id, r.title, r.year) for r in again.collect())
    assert got == [("S1", "a", 2001), ("S2", "b-newer", 1999), ("S3", "c", 1999)]


def test_replayed_day_is_replaced_in_the_fact_table(spark, data_root, tmp_root):
    base = f"{data_root}/sf0.001"
    log, songs = star.as_staged(play_log(spark, base)), song_records(spark, base)
    wh = Warehouse(spark, tmp_root)
    wh.create(SONGPLAY_TABLE)
    wh.append(SONGPLAY_TABLE, star.build_songplays(log, songs), "initial")
    dated = F.to_date("startTime").cast("string")
    days = sorted({r[0] for r in wh.table(SONGPLAY_TABLE.name).select(dated).distinct().collect()})
    day = days[len(days) // 2]
    others = bag(wh.table(SONGPLAY_TABLE.name).where(dated != day).collect())
    # Every other event of the day, and events of other days, which are not taken.
    half = log.where((F.to_date(start_time("ts")).cast("string") != day) | (F.floor(F.col("ts") / 1000) % 2 == 0))
    for events, load in ((half, "a"), (half, "a"), (half, "b"), (log.limit(0), "c"), (log.limit(0), "d")):
        etl.replay_day(wh, events, songs, day, load)
        expected = star.build_songplays(events, songs).where(dated == day)
        got = wh.table(SONGPLAY_TABLE.name)
        assert bag(got.where(dated == day).drop("songplayId").collect()) == bag(expected.collect())
        assert bag(got.where(dated != day).collect()) == others
        assert (load in "ab") == (expected.count() > 0)


def test_stream_error_alerts_thresholds(spark, tmp_root):
    """Made-up requests: only a minute with >= 100 requests and > 5% errors raises an alert."""
    minute = 60_000
    rows = []
    for m, n, errors in ((0, 100, 6), (1, 100, 5), (2, 99, 50), (3, 250, 13)):
        for i in range(n):
            rows.append((m * minute + i, 404 if i < errors else 200))
    full = [(None, "Logged In", "F", "M", 0, "L", None, "free", "Town", "GET", "Home", None, 1, None, status, ts,
             "UA", "1") for ts, status in rows]
    df = spark.createDataFrame(full, PLAY_LOG)
    # Later minutes arrive first, so earlier minutes are late.
    df.where(F.col("ts") >= 2 * minute).write.parquet(f"{tmp_root}/in/a")
    df.where(F.col("ts") < 2 * minute).write.parquet(f"{tmp_root}/in/b")
    stream = spark.readStream.schema(PLAY_LOG).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(f"{tmp_root}/in")
    wh = Warehouse(spark, f"{tmp_root}/wh")
    streams.run_until_caught_up(streams.error_minutes_stream(stream, wh), f"{tmp_root}/ck")
    got = sorted((r.requests, r.errors) for r in streams.error_alerts_result(wh).collect())
    assert got == [(100, 6), (250, 13)]

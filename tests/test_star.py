import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import etl
from encore.plans.specs import ARTIST_TABLE, SONGPLAY_TABLE, STAR_TABLES, TIME_TABLE, USER_TABLE
from encore.plans.warehouse import Warehouse
from encore.sources import json_staging as js

from fixtures import PATHS, log_lines, song_files


@pytest.fixture()
def staged(spark):
    events = js.good_events(js.parse_event_lines(log_lines(spark), PATHS))
    songs = js.good_songs(js.parse_song_files(song_files(spark)))
    return events, songs


def test_fact_rows(staged):
    events, songs = staged
    rows = sorted(tuple(r) for r in star.build_songplays(events, songs).collect())
    t1, t2 = dt.datetime(2018, 11, 1, 21, 1, 46), dt.datetime(2018, 11, 1, 21, 1, 47)
    assert rows == [
        (t1, "1", "free", "S1", "A1", 7, "Rome", "UA"),
        (t1, "1", "free", "S1", "A1", 7, "Rome", "UA"),
        (t1, "1", "paid", "S2", "A2", 7, "Rome", "UA"),
        (t2, "", "free", "S3", "A1", 7, "Rome", "UA"),
    ]


def test_dimensions(staged):
    events, songs = staged
    users = sorted((r.userId, r.level) for r in star.build_users(events).collect())
    assert users == [("", "free"), ("1", "free"), ("1", "paid"), ("2", "free")]
    assert sorted((r.songId, r.duration) for r in star.build_songs(songs).collect()) == [
        ("S1", "200.5"), ("S2", "180"), ("S3", "99.25")]
    assert sorted((r.artistId, r.artistName) for r in star.build_artists(songs).collect()) == [
        ("A1", "Ann"), ("A1", "Ann feat. Cy"), ("A3", "Dee")]
    times = sorted(tuple(r) for r in star.build_time(events).collect())
    assert times == [
        (dt.datetime(2018, 3, 11, 2, 30), 2, 11, 10, 3, 2018, 0),
        (dt.datetime(2018, 11, 1, 21, 1, 46), 21, 1, 44, 11, 2018, 4),
        (dt.datetime(2018, 11, 1, 21, 1, 47), 21, 1, 44, 11, 2018, 4),
        (dt.datetime(2018, 11, 4, 0, 30), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 12, 31, 0, 0), 0, 31, 1, 12, 2018, 1),
    ]


def test_run_etl_and_checks(spark, tmp_root):
    from encore.plans import quality
    wh = Warehouse(spark, tmp_root)
    etl.reset_warehouse(wh)
    counts = {r.table_name: r.row_count for r in
              etl.run_etl(wh, log_lines(spark), PATHS, song_files(spark)).collect()}
    assert counts == {"staging_events_table": 7, "staging_songs_table": 5, "songplay_table": 4,
                      "user_table": 4, "song_table": 3, "artist_table": 3, "time_table": 5}
    tables = {s.name: wh.table(s.name) for s in STAR_TABLES}
    dups = sorted((r.table_name, r.key_value, r.row_count) for r in quality.check_duplicate_keys(tables).collect())
    assert dups == [("artist_table", "A1", 2), ("user_table", "1", 2)]
    orphans = [(r.dimension, r.artistId) for r in quality.orphan_fact_rows(tables).collect()]
    assert orphans == [("artist_table", "A2")]
    report = {(r.table_name, r.check): r.value for r in quality.load_report(tables).collect()}
    assert report[("songplay_table", "rows")] == 4
    assert report[("songplay_table", "orphans:artist_table")] == 1
    assert report[("songplay_table", "orphans:time_table")] == 0
    assert report[("user_table", "nulls:userId")] == 0
    ids = [r.songplayId for r in wh.table(SONGPLAY_TABLE.name).collect()]
    assert len(set(ids)) == 4 and min(ids) >= 0


def test_second_run_appends_except_seen_seconds(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    etl.reset_warehouse(wh)
    etl.run_etl(wh, log_lines(spark), PATHS, song_files(spark))
    counts = {r.table_name: r.row_count for r in
              etl.run_etl(wh, log_lines(spark), PATHS, song_files(spark)).collect()}
    # Staging doubles; facts are built from doubled staging on both sides of the match.
    assert counts == {"staging_events_table": 14, "staging_songs_table": 10, "songplay_table": 20,
                      "user_table": 8, "song_table": 6, "artist_table": 6, "time_table": 5}
    ids = [r.songplayId for r in wh.table(SONGPLAY_TABLE.name).collect()]
    assert len(ids) == len(set(ids)) == 20


def test_null_required_value_stops_at_that_table(spark, tmp_root):
    from fixtures import EVENTS
    events = [dict(e) for e in EVENTS]
    events[0]["userAgent"] = None
    wh = Warehouse(spark, tmp_root)
    etl.reset_warehouse(wh)
    with pytest.raises(PySparkException):
        etl.run_etl(wh, log_lines(spark, events), PATHS, song_files(spark))
    assert wh.table("staging_events_table").count() == 7
    assert wh.table(SONGPLAY_TABLE.name).count() == 0
    assert wh.table(USER_TABLE.name).count() == 0


def test_null_ts_fails_time_load_only(spark, tmp_root):
    from fixtures import EVENTS
    events = [dict(e) for e in EVENTS]
    events[3]["ts"] = None
    wh = Warehouse(spark, tmp_root)
    etl.reset_warehouse(wh)
    with pytest.raises(PySparkException):
        etl.run_etl(wh, log_lines(spark, events), PATHS, song_files(spark))
    assert wh.table(ARTIST_TABLE.name).count() == 3
    assert wh.table(TIME_TABLE.name).count() == 0


def test_incremental_time_load_adds_only_new_seconds(spark, tmp_root, staged):
    events, _ = staged
    wh = Warehouse(spark, tmp_root)
    wh.create(TIME_TABLE)
    first = events.where(F.col("ts").isin(1541106106796, 1541106106999, 1541291400000))
    wh.append(TIME_TABLE, star.build_time(first, wh.table(TIME_TABLE.name)))
    assert wh.table(TIME_TABLE.name).count() == 2
    wh.append(TIME_TABLE, star.build_time(events, wh.table(TIME_TABLE.name)))
    assert wh.table(TIME_TABLE.name).count() == 5
    wh.append(TIME_TABLE, star.build_time(events, wh.table(TIME_TABLE.name)))
    assert wh.table(TIME_TABLE.name).count() == 5

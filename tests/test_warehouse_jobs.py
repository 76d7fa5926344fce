"""Jobs that change a filled warehouse: nightly loads, erasing, rebuilding and one large log file."""

import glob
import json
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import etl, jobs, quality
from encore.plans.specs import ALL_TABLES, SONGPLAY_TABLE, STAGING_EVENTS_TABLE, STAGING_SONGS_TABLE, STAR_TABLES, USER_TABLE
from encore.plans.warehouse import Warehouse
from encore.sources import json_staging as js
from encore.sources.tables import read_table
from fixtures import EVENTS, PATHS, SONGS, log_lines, song_files
from helpers import bag

LEFT = "Cancellation Confirmation"


def contents(wh, spec):
    """Rows of a table, repeats included, without surrogate keys."""
    return bag(wh.table(spec.name).drop(spec.identity or "").collect())


def reloaded(wh, root):
    """The star tables that one load of everything staged in ``wh`` gives."""
    fresh = Warehouse(wh.spark, root)
    etl.ensure_tables(fresh)
    etl.populate(fresh, "all", events=wh.table(STAGING_EVENTS_TABLE.name), songs=wh.table(STAGING_SONGS_TABLE.name))
    return fresh


def test_late_songs_give_facts_to_earlier_plays(spark, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    first = etl.nightly_load(wh, log_lines(spark, EVENTS[:4]), PATHS, song_files(spark, SONGS[2:3]), "one").collect()
    assert {r.table_name: (r.rows_before, r.rows_added) for r in first}["songplay_table"] == (0, 1)
    kept = {tuple(r) for r in wh.table(SONGPLAY_TABLE.name).collect()}
    # Alpha arrives twice, after its play; the events of the first night are sent again.
    for night in ("two", "two"):
        second = {r.table_name: (r.rows_before, r.rows_added) for r in etl.nightly_load(
            wh, log_lines(spark, EVENTS), PATHS, song_files(spark, SONGS[:4]), night).collect()}
        # The old play of Alpha gains two facts and that of Beta one; the new plays meet all songs.
        assert second["songplay_table"] == (1, 2 + 1 + 2 + 2 + 1)
        assert second["staging_events_table"] == (4, 7) and second["song_table"] == (1, 2)
    facts = wh.table(SONGPLAY_TABLE.name).collect()
    assert kept <= {tuple(r) for r in facts} and len({r.songplayId for r in facts}) == len(facts)
    fresh = reloaded(wh, f"{tmp_root}/fresh")
    for spec in STAR_TABLES:
        assert contents(wh, spec) == contents(fresh, spec), spec.name
    nothing = etl.nightly_load(wh, log_lines(spark, []), PATHS, song_files(spark, []), "three").collect()
    assert all(r.rows_added == 0 for r in nothing)


def test_nightly_load_of_the_tables_equals_a_reload(spark, small_dir, tmp_root):
    wh = jobs.filled_warehouse(spark, small_dir, "test-nightly")
    etl.populate(wh, "initial")
    got = etl.nightly_load(wh, read_table(spark, small_dir, "log_lines"), PATHS, read_table(spark, small_dir, "song_files"), "n")
    fresh = reloaded(wh, tmp_root)
    for spec in STAR_TABLES:
        assert contents(wh, spec) == contents(fresh, spec), spec.name
    assert {r.table_name: r.rows_before + r.rows_added for r in got.collect()} == {
        s.name: wh.table(s.name).count() for s in ALL_TABLES}


def test_new_rows_compares_null_with_null(spark):
    rows = spark.createDataFrame([("a", None), ("a", 1.0), (None, None), ("b", 0.0)], "k string, v double")
    stored = spark.createDataFrame([("a", None), (None, None), ("b", -0.0)], "k string, v double")
    assert [tuple(r) for r in star.new_rows(rows, stored).collect()] == [("a", 1.0)]


def files_of(wh, spec):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{wh.root}/{spec.name}-*/**/part-*.parquet", recursive=True)}


def test_erased_listeners_are_in_no_file(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    # Made-up listeners: 1 leaves, 2 stays, one has an empty id; the first night names nobody who leaves.
    leaves = {**EVENTS[3], "userId": "1", "page": LEFT}
    nights = [([e for e in EVENTS if e["userId"] != "1"], "a"), ([*EVENTS[:3], leaves, {**leaves, "userId": ""}], "b")]
    for events, night in nights:
        etl.nightly_load(wh, log_lines(spark, events), PATHS, song_files(spark, SONGS), night)
    # An earlier version of the user table holds the listener too.
    wh.overwrite(USER_TABLE, wh.table(USER_TABLE.name))
    tables = (SONGPLAY_TABLE, USER_TABLE, STAGING_EVENTS_TABLE)
    rows = {s.name: [tuple(r) for r in wh.table(s.name).collect() if r.userId != "1"] for s in tables}
    untouched = {f: t for s in tables for f, t in files_of(wh, s).items()
                 if not spark.read.parquet(f).where("userId = '1'").count()}
    before = {s.name: wh.table(s.name).count() for s in tables}
    got = {r.table_name: (r.rows_erased, r.rows_left) for r in etl.erase_listeners(wh).collect()}
    assert got == {n: (before[n] - len(r), len(r)) for n, r in rows.items()} and all(e for e, _ in got.values())
    for spec in tables:
        assert bag(wh.table(spec.name).collect()) == bag(rows[spec.name])
        for f, changed in files_of(wh, spec).items():
            assert spark.read.parquet(f).where("userId = '1'").count() == 0
            assert untouched.get(f, changed) == changed
    assert not glob.glob(f"{tmp_root}/_cleaned-*") + glob.glob(f"{tmp_root}/_temporary-*")
    assert all(r.rows_erased == 0 for r in etl.erase_listeners(wh).collect())


def test_erasing_moves_no_row_and_keeps_each_file(spark, tmp_root):
    # Made-up listeners; the file has many row groups, which several tasks read.
    wh = Warehouse(spark, tmp_root)
    wh.create(USER_TABLE)
    folder = f"{wh.folder(USER_TABLE.name)}/load=a"
    rows = spark.range(0, 20_000, 1, 1).selectExpr("lpad(id, 5, '0') AS userId", "uuid() AS firstName", "'Lee' AS lastName", "'X' AS gender", "'free' AS level")
    rows.write.option("parquet.block.size", "65536").parquet(folder)
    files = list(files_of(wh, USER_TABLE))
    gone = spark.createDataFrame([("00007",), ("19999",)], "userId string")
    plan = wh._rest(USER_TABLE, "userId", F.broadcast(gone), files)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange hash" not in plan and "Sort" not in plan
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        wh.erase(USER_TABLE, "userId", gone)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert list(files_of(wh, USER_TABLE)) == files and len(files) == 1
    left = [r.userId for r in spark.read.parquet(files[0]).coalesce(1).collect()]
    assert left == [f"{i:05d}" for i in range(20_000) if i not in (7, 19_999)]


def test_rebuilt_warehouse_is_the_same_and_old_files_are_gone(spark, small_dir, tmp_root):
    wh = Warehouse(spark, tmp_root)
    first = bag(jobs._rebuild_and_verify(wh, small_dir).collect())
    old = set(glob.glob(f"{tmp_root}/*_table-*"))
    assert bag(jobs._rebuild_and_verify(wh, small_dir).collect()) == first
    assert old and not old & set(glob.glob(f"{tmp_root}/*"))
    profile = {r[:2]: r[2:] for r in first}
    for spec in ALL_TABLES:
        for column in spec.columns:
            values = [r[0] for r in spark.table(spec.name).select(column).collect()]
            known = {v for v in values if v is not None}
            assert profile[spec.name, column] == (len(values), values.count(None), len(known)), column


def test_profile_of_an_empty_table(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.reset([USER_TABLE])
    wh.register_views([USER_TABLE])
    from encore.plans.quality import table_profile
    assert bag(table_profile(spark, ["user_table"]).collect()) == bag([("user_table", c, 0, 0, 0) for c in USER_TABLE.columns])


def test_stored_keys_take_next_to_no_room(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.create(SONGPLAY_TABLE)
    row = spark.range(0, 50_000, 1, 1).selectExpr("timestamp_ntz'2018-11-01 00:00:00' AS startTime", "'1' AS userId", "'free' AS level", "'S' AS songId",
                                                  "'A' AS artistId", "1 AS sessionId", "'Rome' AS location", "'UA' AS userAgent")
    wh.append(SONGPLAY_TABLE, row)
    [file] = files_of(wh, SONGPLAY_TABLE)
    assert pq.read_metadata(file).row_group(0).column(0).path_in_schema == "songplayId"
    assert os.path.getsize(file) < 50_000
    assert wh.table(SONGPLAY_TABLE.name).select("songplayId").distinct().count() == 50_000


def test_wide_view_moves_facts_twice(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    etl.nightly_load(wh, log_lines(spark, EVENTS), PATHS, song_files(spark, SONGS), "a")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        view = quality.songplays_wide_view(jobs.star_tables(wh))
        plan = spark._jvm.PythonSQLUtils.explainString(view._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    # Only facts have a session.
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*sessionId", plan)) == 2
    # Three of the four facts are of artist A1, who has two names.
    assert view.count() == 7


def test_one_large_file_is_read_by_many_tasks(spark, tmp_root):
    # Made-up lines of all lengths, some bad or blank, some with a carriage return, the last one without a line feed.
    draw = random.Random(6)
    lines = [json.dumps({**EVENTS[i % 7], "ts": i, "location": "é" * draw.randrange(300)}, ensure_ascii=bool(i % 2)) for i in range(900)]
    lines[5:5] = ["{broken", "", " \r", lines[3] + "\r", lines[3]]
    path = f"{tmp_root}/events.json"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert js.read_bulk_log(spark, path).rdd.getNumPartitions() > 20
        wh = Warehouse(spark, f"{tmp_root}/wh")
        etl.stage_bulk_file(wh, path, PATHS, "bulk")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_path string, line_no int, line string")
    expected = js.good_events(js.parse_event_lines(table, PATHS)).collect()
    assert bag(wh.table(STAGING_EVENTS_TABLE.name).collect()) == bag(expected) and len(expected) == 902
    assert [(r.line, r.reason) for r in wh.table("bulk_quarantine").collect()] == [("{broken", "not_json")]


def test_appends_take_new_key_ranges(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    assert [wh._files.reserve(f"{tmp_root}/keys") for _ in range(12)] == list(range(12))
    # The last of a million ranges still fits.
    assert 1_000_000 << 43 < 2 ** 63


@pytest.mark.parametrize("table", ["small", "odd"])
def test_erase_job(spark, small_dir, odd_dir, table):
    folder = small_dir if table == "small" else odd_dir
    log = read_table(spark, folder, "play_log")
    gone = {r.userId for r in log.where(log.page == LEFT).collect()} - {None, ""}
    rows = [r.userId in gone for r in log.select("userId").collect()]
    got = {r.table_name: (r.rows_erased, r.rows_left) for r in jobs.erase_listeners(spark, folder).collect()}
    assert got["staging_events_table"] == (sum(rows), len(rows) - sum(rows)) and len(got) == 3

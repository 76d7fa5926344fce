import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from encore.plans.specs import SONGPLAY_TABLE, USER_TABLE
from encore.plans.warehouse import Warehouse, publish

USERS = [("3", "C", "c", "F", "free"), ("1", "A", "a", "M", "paid"), ("2", "B", "b", "F", "free")]


def _users(spark, rows=USERS):
    return spark.createDataFrame(rows, "userId string, firstName string, lastName string, gender string, level string")


def test_create_is_idempotent_and_starts_empty(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.create(USER_TABLE)
    wh.create(USER_TABLE)
    assert wh.table(USER_TABLE.name).count() == 0


def test_reset_twice_leaves_empty_tables(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.reset([USER_TABLE])
    wh.append(USER_TABLE, _users(spark))
    wh.reset([USER_TABLE])
    wh.reset([USER_TABLE])
    assert wh.table(USER_TABLE.name).count() == 0


def test_rejected_append_adds_nothing(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.create(USER_TABLE)
    bad = _users(spark, USERS + [("4", None, "d", "M", "free")])
    with pytest.raises(PySparkException, match="NULL in required column user_table.firstName"):
        wh.append(USER_TABLE, bad)
    assert wh.table(USER_TABLE.name).count() == 0
    assert wh.loads(USER_TABLE.name) == []


def test_load_id_is_applied_once(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.create(USER_TABLE)
    assert wh.append(USER_TABLE, _users(spark), "batch-1")
    assert not wh.append(USER_TABLE, _users(spark), "batch-1")
    assert wh.table(USER_TABLE.name).count() == 3


def test_dimension_files_are_sorted_with_disjoint_ranges(spark, tmp_root):
    rows = [(f"{i:05d}", "f", "l", "M", "free") for i in range(500, 0, -1)]
    wh = Warehouse(spark, tmp_root)
    wh.create(USER_TABLE)
    wh.append(USER_TABLE, _users(spark, rows).repartition(7))
    files = sorted(glob.glob(os.path.join(wh.folder(USER_TABLE.name), "load=*", "*.parquet")))
    ranges = []
    for f in files:
        ids = pq.read_table(f).column("userId").to_pylist()
        if ids:
            assert ids == sorted(ids)
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_surrogate_keys_distinct_across_appends(spark, tmp_root):
    import datetime as dt
    row = (dt.datetime(2018, 11, 1), "1", "free", "S1", "A1", 7, "Rome", "UA")
    facts = spark.createDataFrame([row] * 50, "startTime timestamp_ntz, userId string, level string, songId string, "
                                              "artistId string, sessionId int, location string, userAgent string")
    wh = Warehouse(spark, tmp_root)
    wh.create(SONGPLAY_TABLE)
    wh.append(SONGPLAY_TABLE, facts.repartition(3))
    wh.append(SONGPLAY_TABLE, facts.repartition(5))
    ids = [r.songplayId for r in wh.table(SONGPLAY_TABLE.name).collect()]
    assert len(ids) == 100 and len(set(ids)) == 100 and min(ids) >= 0


def test_publish_once(spark, tmp_root):
    df = spark.range(3)
    assert publish(df, f"{tmp_root}/out")
    assert not publish(spark.range(10), f"{tmp_root}/out")
    assert spark.read.parquet(f"{tmp_root}/out").count() == 3


def test_hidden_pending_folders_are_not_read(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.create(USER_TABLE)
    wh.append(USER_TABLE, _users(spark))
    # An append stopped part way leaves only a hidden folder behind.
    _users(spark).write.parquet(os.path.join(wh.folder(USER_TABLE.name), "_pending-stopped"))
    assert wh.table(USER_TABLE.name).count() == 3


def test_append_split_publishes_empty_outcomes_and_resumes(spark, tmp_root):
    from pyspark.sql import functions as F

    from encore.plans.specs import EVENT_QUARANTINE, STAGING_EVENTS_TABLE
    from encore.sources import json_staging as js
    from fixtures import PATHS, log_lines

    wh = Warehouse(spark, tmp_root)
    for spec in (STAGING_EVENTS_TABLE, EVENT_QUARANTINE):
        wh.create(spec)
    parsed = js.parse_event_lines(log_lines(spark), PATHS).withColumn(
        "_outcome", F.when(F.col("reason").isNull(), "good").otherwise("bad"))
    targets = [("good", STAGING_EVENTS_TABLE), ("bad", EVENT_QUARANTINE)]
    wh.append_split(parsed, "_outcome", targets, "b1")
    # Every line is good: the quarantine still records the load, with no rows.
    assert wh.has_load(EVENT_QUARANTINE.name, "b1")
    assert wh.table(EVENT_QUARANTINE.name).count() == 0
    assert wh.table(STAGING_EVENTS_TABLE.name).count() == 7
    # A second batch stopped after publishing only its staged rows resumes with the rest.
    bad = js.parse_event_lines(log_lines(spark, extra=["{broken"]), PATHS).withColumn(  # made-up bad line
        "_outcome", F.when(F.col("reason").isNull(), "good").otherwise("bad"))
    wh.append_split(bad, "_outcome", [("good", STAGING_EVENTS_TABLE)], "b2")
    wh.append_split(bad, "_outcome", targets, "b2")
    wh.append_split(bad, "_outcome", targets, "b2")
    assert wh.table(STAGING_EVENTS_TABLE.name).count() == 14
    assert [(r.line_no, r.reason) for r in wh.table(EVENT_QUARANTINE.name).collect()] == [(8, "not_json")]


def test_drop_retires_table_and_create_starts_empty(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.create(USER_TABLE)
    wh.append(USER_TABLE, _users(spark))
    old = wh.folder(USER_TABLE.name)
    wh.drop(USER_TABLE)
    assert not wh.exists(USER_TABLE.name)
    with pytest.raises(LookupError):
        wh.table(USER_TABLE.name)
    wh.drop(USER_TABLE)
    wh.create(USER_TABLE)
    assert wh.folder(USER_TABLE.name) != old
    assert wh.table(USER_TABLE.name).count() == 0

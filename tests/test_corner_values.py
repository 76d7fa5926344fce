"""Hand-computed corner cases: numbers as text, midnight, undated rows, samples, two streams into one table."""

import datetime

import pytest
from pyspark.sql import functions as F

from encore.functions.text import duration_text
from encore.plans import estimates, merges, quality, sessions
from encore.plans.specs import STAGING_EVENTS_TABLE
from encore.plans.warehouse import Warehouse
from encore.sources.tables import LOG_LINES, PLAY_LOG
from encore.streaming import jobs as streams

from fixtures import PATHS, log_lines

DAY = 86_400_000


@pytest.mark.parametrize("value, text", [
    (0.0005, "0.0005"), (12345678.9, "12345678.9"), (200.0, "200"), (259.95, "259.95"), (2e7, "20000000"), (-0.00012, "-0.00012"),
    (0.0, "0"), (100.5, "100.5")])
def test_durations_have_no_exponent(spark, value, text):
    assert spark.range(1).select(duration_text(F.lit(value))).first()[0] == text


def test_session_that_ends_at_midnight_is_not_open_after_it(spark):
    rows = [("1", 1, DAY - 10), ("1", 1, DAY - 1), ("2", 2, DAY + 50), ("2", 2, DAY + 60)]
    log = spark.createDataFrame(rows, "userId string, sessionId int, ts long").withColumn("page", F.lit("Home"))
    got = sorted(tuple(r) for r in sessions.concurrent_sessions_peak(log).collect())
    assert got == [(datetime.date(1970, 1, 1), 1, DAY - 10), (datetime.date(1970, 1, 2), 1, DAY + 50)]


def test_undated_play_never_wins(spark):
    rows = [("1", "free", 5), ("1", "paid", None), ("2", None, 7), ("3", "paid", None)]
    events = spark.createDataFrame(rows, "userId string, level string, ts long").select(
        "*", F.lit("NextSong").alias("page"), *[F.lit("x").alias(c) for c in ("firstName", "lastName", "gender")])
    assert {(r.userId, r.level, r.last_ts) for r in merges.user_state(events).collect()} == {("1", "free", 5), ("2", None, 7)}


def test_sample_does_not_depend_on_partitions(spark):
    log = spark.range(20_000).select(F.col("id").alias("ts"), F.lit("NextSong").alias("page"))
    one, many = (estimates.sampled_plays_per_day(log.repartition(n)).first() for n in (1, 7))
    assert one == many and 120 < one.sampled < 280


def test_two_streams_into_one_warehouse_keep_all_rows(spark, tmp_root):
    wh, lines = Warehouse(spark, f"{tmp_root}/wh"), log_lines(spark)
    lines.write.parquet(f"{tmp_root}/in")
    read = lambda: spark.readStream.schema(LOG_LINES).parquet(f"{tmp_root}/in")
    counts = []
    for checkpoint in ("a", "b", "a"):
        streams.run_until_caught_up(streams.stage_events_stream(read(), PATHS, wh), f"{tmp_root}/ck-{checkpoint}")
        wh.register_views([STAGING_EVENTS_TABLE])
        counts.append(spark.sql(f"SELECT count(*) FROM {STAGING_EVENTS_TABLE.name}").first()[0])
    assert counts[0] > 0 and counts[1:] == [2 * counts[0]] * 2


def test_copies_are_counted_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 20)
    rows = [{"userId": str(i % 50), "ts": i % 200, "length": -0.0 if i < 200 else 0.0} for i in range(400)]
    found = quality.dedupe_event_log(spark.createDataFrame(rows, PLAY_LOG))
    shares = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert found.where("copies = 2").count() == found.count() == 200 and max(shares) <= 40

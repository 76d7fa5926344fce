"""Sessions, concurrency, estimates, PageRank and near-duplicates against brute force."""

import collections
import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.operators.graph import pagerank
from encore.operators.similarity import near_duplicate_pairs
from encore.plans import estimates, sessions
from encore.sources.tables import PLAY_LOG, play_log

DAY = 86_400_000


def _log(spark, rows):
    """Rows of (userId, sessionId, ts, page) padded to the log's columns (made-up activity)."""
    full = [(None, "Logged In", "F", "M", i, "L", None, "free", "Town", "GET", page, None, sid, None, 200, ts,
             "UA", uid) for i, (uid, sid, ts, page) in enumerate(rows)]
    return spark.createDataFrame(full, PLAY_LOG)


def test_concurrent_sessions_peak_brute_force(spark):
    rnd = random.Random(1)
    rows = []
    for s in range(40):
        uid, sid = rnd.choice(["1", "2", "", "77"]), s % 9
        start = rnd.randrange(0, 4 * DAY)
        for _ in range(rnd.randrange(1, 4)):
            rows.append((uid, sid, start + rnd.randrange(0, DAY), "Home"))
    got = {(r.day, r.peak_sessions, r.peak_ts) for r in sessions.concurrent_sessions_peak(_log(spark, rows)).collect()}
    spans = collections.defaultdict(list)
    for uid, sid, ts, _ in rows:
        spans[(uid, sid)].append(ts)
    ivals = [(min(v), max(v)) for v in spans.values()]
    points = sorted({p for a, b in ivals for p in (a, b + 1)} | {d * DAY for d in range(0, 7)})
    best = {}
    for p in points:
        open_n = sum(1 for a, b in ivals if a <= p <= b)
        day = dt.date(1970, 1, 1) + dt.timedelta(days=p // DAY)
        if open_n and (day not in best or open_n > best[day][0]):
            best[day] = (open_n, p)
    assert got == {(d, n, p) for d, (n, p) in best.items()}


def test_gap_sessions_equal_times_and_exact_gap(spark):
    rows = [("1", 1, 0, "NextSong"), ("1", 1, 0, "Home"), ("1", 1, 1_800_000, "NextSong"),
            ("1", 1, 3_600_001, "Home"), ("1", 1, 10 * DAY, "NextSong"), ("2", 5, 5, "Home")]
    got = sorted(tuple(r) for r in sessions.gap_sessions(_log(spark, rows), bucket_ms=3_600_000).collect())
    assert got == [("1", 0, 1_800_000, 3, 2), ("1", 3_600_001, 3_600_001, 1, 0),
                   ("1", 10 * DAY, 10 * DAY, 1, 1), ("2", 5, 5, 1, 0)]


def test_estimates_within_bounds(spark, data_root):
    log = play_log(spark, f"{data_root}/sf0.01")
    pdf = log.select("ts", "userId", "page").toPandas()
    pdf["day"] = pd.to_datetime(pdf.ts // 1000, unit="s").dt.date
    exact = pdf[pdf.userId.fillna("") != ""].groupby("day").userId.nunique()
    est = {r.day: r.est_listeners for r in estimates.approx_daily_listeners(log).collect()}
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n
        if n <= 100:
            assert est[day] == n
    q = estimates.approx_session_length_quantiles(log).first()
    sizes = np.sort(pdf.assign(uid=pdf.userId).groupby([log.select("userId", "sessionId").toPandas().userId,
                                                          log.select("sessionId").toPandas().sessionId]).size()
                    .to_numpy())
    n = len(sizes)
    for value, target in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = np.nonzero(sizes == value)[0]
        assert len(ranks) and np.min(np.abs(ranks + 1 - target * n)) <= 0.01 * n + 1
    plays = pdf[pdf.page == "NextSong"]
    sample = {r.day: r for r in estimates.sampled_plays_per_day(log).collect()}
    for day, count in plays.groupby("day").size().items():
        assert abs(sample[day].est_plays - count) <= 5 * np.sqrt(99 * count)


def test_top_tracks_exact_counts(spark, data_root):
    log = play_log(spark, f"{data_root}/sf0.001")
    pdf = log.where("page = 'NextSong' and artist is not null and song is not null").select("artist", "song").toPandas()
    counts = pdf.groupby(["artist", "song"]).size().sort_values(ascending=False)
    got = estimates.approx_top_tracks(log).collect()
    assert len(got) == min(20, len(counts))
    for r in got:
        assert counts[(r.artist, r.song)] == r.est_plays
    assert sorted((r.est_plays for r in got), reverse=True) == list(counts.iloc[:len(got)])


def test_pagerank_matches_dense_solution(spark):
    rnd = random.Random(4)
    n = 30
    edges = [(rnd.randrange(n), rnd.randrange(n), float(rnd.randrange(1, 4))) for _ in range(70)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long, weight double").groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"))
    got = {r.id: r.rank for r in pagerank(nodes, e).collect()}
    w = np.zeros((n, n))
    for s, d, wt in edges:
        w[s, d] += wt
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        out = w.sum(axis=1)
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (share @ w + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in range(n):
        assert abs(got[i] - r[i]) < 1e-10


def test_near_duplicates_brute_force(spark):
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(12)]
    items = []
    for i in range(120):
        base = rnd.sample(words, 6)
        if i % 3 == 0 and items:
            base = list(items[-1][2])
            if rnd.random() < 0.5:
                base[0] = rnd.choice(words)
        items.append((f"A{i % 4}", f"S{i:03d}", base))
    df = spark.createDataFrame(items, "artist string, song string, tokens array<string>")
    got = {(r.item_a, r.item_b) for r in near_duplicate_pairs(df, "artist", "song", "tokens").collect()}
    truth = set()
    for a in items:
        for b in items:
            if a[0] == b[0] and a[1] < b[1]:
                sa, sb = set(a[2]), set(b[2])
                if len(sa & sb) >= 0.8 * len(sa | sb):
                    truth.add((a[1], b[1]))
    assert got <= truth
    assert len(got) >= 0.95 * len(truth)

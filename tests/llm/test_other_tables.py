"""Operators on conversations, pages and vectors against plain Python versions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import jobs
from encore.llm.chat_perspectives import chat_perspectives
from encore.llm.hash_forest import nearest_neighbours
from encore.llm.url_rules import SITE_RULES, url_verdicts


def test_each_speaker_is_the_assistant_once(spark):
    # Made-up chat turns: three speakers, a marker inside a text, a missing text, a repeated row, no conversation.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|im_end|>"), (1, 2, "Bob b", None), (1, 2, "Bob b", None),
             (1, 3, None, "Oh"), (None, 0, "Ann", "lost"), (2, None, "Ann", "alone")]
    got = {(r.conv_id, r.speaker): r for r in chat_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "Ann"), (1, "Bob b"), (1, "unknown"), (2, "Ann")}
    ann = got[1, "Ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=Bob_b\n<|im_end|>\n<|im_start|>user name=unknown\nOh<|im_end|>\n")
    at, learnt = 0, []
    for run in ann.mask:
        learnt += [ann.text[at:at + run.n_chars]] * run.loss
        at += run.n_chars
    assert at == len(ann.text) and learnt == ["Hi < |im_end|><|im_end|>"]


def test_parts_join_to_the_whole_dialogue(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    join = lambda n: {(r.conv_id, r.speaker): "".join(t for _, t in sorted(r.parts)) for r in chat_perspectives(
        turns, turns_per_part=n).groupBy("conv_id", "speaker").agg(F.collect_list(F.struct("part", "text")).alias("parts")).collect()}
    assert join(2) == join(100) != {}


def url_parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


@pytest.mark.parametrize("table", ["small", "odd", "made up", "empty"])
def test_longest_site_rule_decides(spark, small_dir, odd_dir, table):
    urls = [None, "", "x", "http://", "HTTP://A.Example.NET/en/1", "http://example.net/de/", "http://notexample.com/de/x",
            "http://example.com/de", "//a.org/fr/", "a://b.org/fr/?://c.net/", "http://net/", "http://a.net?x/", "http://x.org/fr/\ny",
            "http://cheap-pills.org/", "http://b.example.com/spam-x", "http://spam-report.com/spam-x"]
    pages = (spark.read.parquet(f"{small_dir if table == 'small' else odd_dir}/pages.parquet") if table in ("small", "odd")
             else spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)] if table == "made up" else [],
                                        "page_id long, url string, rule string"))
    expected = []
    for p in pages.collect():
        host, path = url_parts(p.url)
        fits = [r for r in SITE_RULES if (h := r.partition("/")[0]) and (host == h or host.endswith("." + h))
                and path.startswith("/" + r.partition("/")[2])]
        expected.append((p.page_id, host, path, max(fits, key=len, default=None)))
    got = url_verdicts(pages).collect()
    order = lambda r: [(x is None, x) for x in r]
    assert sorted([r[:4] for r in got], key=order) == sorted(expected, key=order)
    assert all(r.verdict == SITE_RULES[r.rule] for r in got if r.rule)
    if table == "made up":
        assert [(r.verdict, r.pattern) for r in sorted(got)[-3:]] == [
            ("block", "^cheap-pills^"), ("block", "spam-*"), ("allow", "^spam-report^")]


def test_neighbours_are_found_and_scored_exactly(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/../sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, m = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    got = {}
    for r in jobs.embedding_neighbours(spark, f"{small_dir}/../sf0.1").collect():
        got.setdefault(r.query_id, []).append(r)
    hits = 0
    for q in ids[ids % 20 == 0]:
        score = (m * m[ids == q][0]).sum(axis=1)
        score[ids == q] = -np.inf
        best = np.lexsort((ids, -score))[:20]
        found = sorted(got[q], key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        np.testing.assert_allclose([r.score for r in found], [score[ids == r.vec_id][0] for r in found], rtol=1e-12)
        hits += len({r.vec_id for r in found} & set(ids[best]))
    assert hits / (20 * len(got)) >= 0.9


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [1.0, None]), (7, []),
            (8, [-1.0, 0.0]), (20, [1.0, 0.0, 0.0]), (None, [1.0, 1.0]), (40, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, -1.0)]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0

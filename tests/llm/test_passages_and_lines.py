"""Repeated passages and lines against plain Python versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import line_edits
from encore.llm.line_edits import drop_repeated_lines, line_report
from encore.llm.repeated_passages import cut_repeated_passages, passage_runs, shared_strings

_draw = random.Random(3)
_words = lambda n: " ".join("".join(_draw.choices("abcdeé", k=5)) for _ in range(n))
_shared = _words(30)

#: Made-up rows: missing, empty and very long texts, runs of one letter, shared passages, repeated rows and ids.
ODD = [(1, None), (2, ""), (3, "x" * 300), (4, "x" * 49), (5, "y" + "x" * 60 + "z"), (6, _words(20_000)),
       (7, _shared), (8, _words(9) + _shared[:80] + _words(9)), (8, _words(9) + _shared[:80] + _words(9)), (9, _shared + _shared),
       (10, _shared[11:61]), (11, _shared[11:60]), (None, _shared), (12, "\0" * 70 + _shared[-55:]), (13, "\0" * 55), (-4, _shared[-70:])]


@pytest.fixture(params=["small", "odd", "made up", "empty"])
def docs(request, spark, small_dir, odd_dir):
    if request.param in ("small", "odd"):
        return spark.read.parquet(f"{small_dir if request.param == 'small' else odd_dir}/documents.parquet")
    return spark.createDataFrame(ODD if request.param == "made up" else [], "doc_id long, text string").withColumn("kept", F.lit(1))


def key(row):
    return tuple((x is None, x) for x in row)


def test_passages_equal_a_table_of_all_strings(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc)
    expected = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if doc is not None and first[text[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    for size in (20_000, 4_000_000):
        got = [(r.doc_id, r.n_bytes, sum(s.length for s in r.spans), len(r.spans), bytes(r.kept))
               for r in cut_repeated_passages(docs, batch_bytes=size).collect()]
        assert sorted(got, key=key) == sorted(expected, key=key)


def test_joined_texts_give_the_runs_of_each_text():
    texts = [t.encode() for _, t in ODD if t and len(t.encode()) >= 50]
    owner, *joined = (x.tolist() for x in passage_runs(texts, 50))
    single = [(i, *run) for i, text in enumerate(texts) for run in zip(*(x.tolist() for x in passage_runs([text], 50)[1:]))]
    assert list(zip(owner, *joined)) == single


def test_only_strings_of_several_documents_are_compared():
    hashes, docs = np.array([5, 7, 5, 9, 7, 7], np.uint64), np.array([1, 2, 3, 4, 2, 2])
    assert shared_strings(hashes, docs).tolist() == [True, False, True, False, False, False]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits, crowd", [(1, 32), (2, 32), (3, 32), (1, 0), (2, 0), (3, 3)])
def test_line_join_equals_all_pairs(spark, monkeypatch, edits, crowd):
    monkeypatch.setattr(line_edits, "CROWD", crowd)
    draw, lines = random.Random(edits), []
    for _ in range(25):
        line = "".join(draw.choices("abé ", k=draw.randint(18, 40)))
        for _ in range(8):
            other = list(line)
            for _ in range(draw.randint(0, 4)):
                at = draw.randrange(len(other))
                other[at:at + draw.randint(0, 1)] = draw.choices("abé", k=draw.randint(0, 1))
            lines.append("".join(other))
    draw.shuffle(lines)
    rows = [(i, "\n".join(lines[5 * i:5 * i + 5] + ["short"])) for i in range(40)]
    first = {}
    for i, text in rows:
        for line in text.split("\n"):
            if len(line) >= 20:
                first.setdefault(line, i)
    near = {a: [b for b in first if first[b] < first[a] and distance(a, b) <= edits] for a in first}
    expected = []
    for i, text in rows:
        own = {line for line in text.split("\n") if len(line) >= 20}
        exact = {line for line in own if first[line] < i}
        close = {line for line in own - exact if near[line]}
        expected.append((i, len(own), len(exact), len(close), sum(len(near[line]) for line in exact | close)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r[:5] for r in line_report(docs, edits).collect()) == expected
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs, edits).collect()}
    for (i, text), (_, n, exact, close, _) in zip(rows, expected):
        assert len({line for line in left[i].split("\n") if len(line) >= 20}) == n - exact - close


def test_lines_of_odd_documents(docs):
    assert line_report(docs).count() == docs.count()
    docs = docs.withColumns({name: F.lit(1) for name in ("_id", "_doc", "_lines", "_gone", "_left", "__doc")})
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns and left.count() <= docs.count()


def test_lines_that_share_only_a_segment_are_not_paired(spark, monkeypatch):
    # Made-up lines of equal length with the same beginning and other letters after it.
    draw = random.Random(5)
    rows = [(i, "the same beginning here " + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=48))) for i in range(30)]
    rows.append((30, rows[0][1][:-1] + "?"))
    met, store = [], line_edits.Scratch.store

    def counted(self, df, label):
        stored = store(self, df, label)
        if label == "met-lines":
            met.append(stored.count())
        return stored

    monkeypatch.setattr(line_edits.Scratch, "store", counted)
    found = line_report(spark.createDataFrame(rows, "doc_id long, text string")).where("n_near > 0").collect()
    assert [(r.doc_id, r.n_links) for r in found] == [(30, 1)]
    assert met[0] < 30

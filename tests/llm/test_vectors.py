"""Vector codes and whitening against plain NumPy versions, on the tables and on rows made up here."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import jobs
from encore.llm.vector_codes import encode_vectors, fit_codebooks, nearest_entries, walsh
from encore.llm.whitening import  whiten

NAN, INF = float("nan"), float("inf")

#: Made-up rows: no vector, no component, odd components, ties, repeated rows, a short vector, no id.
ODD = [(3, [1.0, 0.0, 0.5, -0.25], "a"), (1, [1.0, 0.0, 0.5, -0.25], None), (2, None, "a"), (4, [NAN, 1.0, 1.0, 1.0], "a"),
       (5, [None, 1.0, 1.0, 1.0], "a"), (6, [INF, 1.0, 1.0, 1.0], "a"), (7, [0.0, 0.0, 0.0, 0.0], None), (8, [2.0, 1.0], "a"),
       (9, [], "b"), (9, [], "b"), (None, [1.0, -3.0, 0.5, 7.0], "b")]
SCHEMA = "vec_id long, embedding array<double>, label string, v string, codes int, n int"


def vectors_of(spark, folder):
    return spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").toPandas()


def kept(table):
    """vec_id, components and label of the usable rows, by vec_id."""
    good = [r for r in table.itertuples() if r.embedding is not None and np.isfinite(np.array(r.embedding, float)).all()]
    return ([r.vec_id for r in good], np.array([r.embedding for r in good], float), [r.label for r in good])


@pytest.mark.parametrize("table", ["small", "odd"])
def test_codes_equal_plain_rounds(spark, small_dir, odd_dir, table):
    folder = small_dir if table == "small" else odd_dir
    ids, m, labels = kept(vectors_of(spark, folder))
    parts = np.floor(256 * m).astype(np.int64).reshape(len(ids), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()
    distance = lambda: ((parts[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(2):
        codes = distance().argmin(-1)
        for p, k in np.ndindex(books.shape[:2]):
            if (codes[:, p] == k).any():
                books[p, k] = parts[codes[:, p] == k, p].sum(0) // (codes[:, p] == k).sum()
    codes, errors = distance().argmin(-1), distance().min(-1).sum(-1)
    label = [None if x is None or x != x else int(x) for x in labels]
    by_label = {x: sum(int(e) for e, y in zip(errors, label) if x == y) for x in label}
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    expected = [(i, bytes(c.tolist()).hex(), e, by_label[x], digest) for i, c, e, x in zip(ids, codes, errors, label)]
    assert sorted(map(tuple, jobs.embedding_codes(spark, folder).collect())) == sorted(expected)


def test_entries_leave_early_but_never_wrongly():
    draw = np.random.default_rng(1)
    for width in (1, 3, 4, 7):
        parts, entries = draw.integers(-9, 9, (500, width)), draw.integers(-9, 9, (40, width))
        distance = ((parts[:, None] - entries) ** 2).sum(-1)
        index, least = nearest_entries(parts, entries)
        assert (index == distance.argmin(1)).all() and (least == distance.min(1)).all()
    changes = np.count_nonzero(np.diff(walsh(16)), axis=1)
    assert changes.tolist() == list(range(16)) and (walsh(16) @ walsh(16).T == 16 * np.eye(16)).all()


def test_odd_vectors_get_codes(spark):
    table = spark.createDataFrame([(*r, "x", 1, 1) for r in ODD], SCHEMA)
    books = fit_codebooks(table, parts=2, entries=3, rounds=1, scale=4)
    # Starts with vec_ids 1, 3 and 7; 1 and 3 are equal, so the second entry gets no parts and stays.
    assert books.tolist() == [[[5, -2], [4, 0], [0, 0]], [[2, -1], [2, -1], [0, 5]]]
    got = encode_vectors(table, books, "label", scale=4).collect()
    assert sorted(((r.vec_id or 0, r.codes, r.error, r.label) for r in got), key=repr) == sorted([
        (1, [1, 0], 0, None), (3, [1, 0], 0, "a"), (7, [2, 0], 5, None), (8, [1, 0], 37, "a"), (9, [2, 0], 5, "b"),
        (9, [2, 0], 5, "b"), (0, [0, 2], 634, "b")], key=repr)
    empty = fit_codebooks(table.limit(0))
    assert empty.shape[:2] == (16, 0) and encode_vectors(table.limit(0), empty).count() == 0
    with pytest.raises(Exception, match="too large for exact sums"):
        fit_codebooks(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>"))


@pytest.mark.parametrize("table", ["small", "odd"])
def test_whitened_vectors_equal_numpy(spark, small_dir, odd_dir, table):
    folder = small_dir if table == "small" else odd_dir
    ids, m, _ = kept(vectors_of(spark, folder))
    x = np.floor(64 * m).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    got = jobs.embedding_components(spark, folder).toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == np.repeat(ids, 32).tolist() and got.component.tolist() == [*range(1, 33)] * len(ids)
    whitened = got.whitened.to_numpy().reshape(-1, 32)
    np.testing.assert_allclose(np.abs(whitened), np.abs(centred @ vectors / np.sqrt(values)), atol=1e-9)
    np.testing.assert_allclose(whitened.T @ whitened / len(ids), np.eye(32), atol=1e-9)
    np.testing.assert_allclose(got.explained[:32], values / (centred ** 2).sum() * len(x), rtol=1e-9)
    assert got.deviation.tolist()[::32] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert (got.n == len(ids)).all() and got.identity_error.max() < 1e-9


def test_odd_vectors_are_whitened_or_left_out(spark):
    table = spark.createDataFrame([(*r, "x", 1, 1) for r in ODD], SCHEMA)
    got = whiten(table)
    rows = got.groupBy("vec_id").agg(F.count("whitened").alias("k"), F.max("identity_error").alias("e")).collect()
    # Three different vectors beside zero, so three components; vec_id 9 has two rows.
    assert {r.vec_id: r.k for r in rows} == {1: 3, 3: 3, 7: 3, 8: 3, 9: 6, None: 3}
    assert max(r.e for r in rows) < 1e-9
    assert whiten(table.limit(0)).count() == 0 == whiten(table.where("vec_id in (1, 3)")).count()

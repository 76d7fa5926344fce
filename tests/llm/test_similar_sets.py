"""Groups of similar documents against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from encore.llm.similar_sets import least_common, similar_document_groups, subset_limit

#: Made-up rows: missing and blank texts, few words, ties, repeated rows and ids, no id, one shingle more or less.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One TWO"), (6, "two one"), (7, "a b c d e"), (7, "a b c d e"),
       (7, "v w x y z"), (9, "v w x y z"), (None, "a b c d e"), (10, "a b c d e f g h i"), (11, "A b c d e f g h"),
       (12, "a b c d e f g"), (13, "é a b c d"), (14, "x " * 50_000), (15, "x x x x x")]


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows, percent=80):
    sets = [(i, shingles(t)) for i, t in rows]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        (i, one), (j, other) = sets[a], sets[b]
        if i is not None and j is not None and one and other and 100 * len(one & other) >= percent * len(one | other):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min(i for (i, _), h in zip(sets, group) if g == h and i is not None)
             for g in set(group) if any(i is not None for (i, _), h in zip(sets, group) if g == h)}
    return [(i, len(s), None if i is None else least[g]) for (i, s), g in zip(sets, group)]


def check(spark, rows, percent=80):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, set_key string, n int")
    got = similar_document_groups(table, percent).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(all_pairs(rows, percent), key=repr)


@pytest.mark.parametrize("percent", [80, 60])
def test_odd_rows(spark, percent):
    check(spark, ODD, percent)


def test_no_rows(spark):
    assert similar_document_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("table", ["small", "odd"])
def test_tables(spark, small_dir, odd_dir, table):
    docs = spark.read.parquet(f"{small_dir if table == 'small' else odd_dir}/documents.parquet")
    got = similar_document_groups(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(all_pairs([(r.doc_id, r.text) for r in docs.collect()]), key=repr)


def test_short_texts_that_overlap_around_the_limit(spark):
    # Made-up texts: runs of a few numbered words, so that sets of 1 to 25 shingles overlap in all degrees.
    draw = random.Random(4)
    rows = []
    for i in range(250):
        start = draw.randrange(40)
        rows.append((i, " ".join(f"w{j}" for j in range(start, start + draw.randrange(3, 30)))))
    check(spark, rows)


def test_pages_that_share_most_of_their_text(spark):
    # Made-up pages: 400 shared words and 20 to 70 of their own, so that they are linked only if both have few.
    draw = random.Random(5)
    shared = " ".join(f"s{j}" for j in range(400))
    rows = [(i, shared + "".join(f" p{i}w{j}" for j in range(draw.randrange(20, 70)))) for i in range(120)]
    # Some pages also share a part with one other page.
    rows += [(200 + i, rows[i][1] + f" e{i}") for i in range(0, 120, 9)]
    check(spark, rows)


def test_sizes():
    assert least_common(4, 5, 80) == 4 and least_common(10, 10, 80) == 9
    assert subset_limit(1.0, 80) < subset_limit(50.0, 80) < 40

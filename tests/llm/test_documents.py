"""Document operators against plain Python versions, on the small and the odd tables and on rows made up here."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import jobs
from encore.llm.bpe import decode_documents, encode_documents
from encore.llm.license_rules import RULES, SENTENCES, license_scan
from encore.llm.line_frequency import keep_good_documents, quality_report
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.source_mix import mix_plan, mix_sources

SCHEMA = "doc_id long, text string, source string, size string, kept string, mix string"
LONG = "aB1 " * 30_000

#: Made-up rows: missing and blank texts, a very long one, ties, repeated rows and repeated ids.
ODD = [
    (1, None, "a", "x", "x", "x"), (2, "", None, None, None, None), (3, " \t\n ", "b", "x", "x", "x"),
    (4, LONG, "a", "x", "x", "x"), (5, "one two three", "c", "x", "x", "x"), (5, "one two three", "c", "x", "x", "x"),
    (6, "One TWO three", "c", "x", "x", "x"), (7, "<|endoftext|>ΣΑΣ İ don't x\x1cy é", "é", "x", "x", "x"),
    (None, "one two three", "c", "x", "x", "x"), (8, "w" * 20_000, None, "x", "x", "x"),
    (9, " ".join(f"w{i}" for i in range(40)), "b", "x", "x", "x"),
    (10, " ".join(f"w{i}" for i in range(1, 41)), "b", "x", "x", "x"),
]


@pytest.fixture(params=["small", "odd", "made up", "empty"])
def docs(request, spark, small_dir, odd_dir):
    if request.param in ("small", "odd"):
        return spark.read.parquet(f"{small_dir if request.param == 'small' else odd_dir}/documents.parquet")
    return spark.createDataFrame(ODD if request.param == "made up" else [], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def key(row):
    return tuple((x is None, x) for x in row)


def same(got, expected):
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_tokens_equal_the_library_and_decode_back(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected.append((row.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)))
    got = decode_documents(encode_documents(docs)).collect()
    same([(r.doc_id, tuple(r.token_ids), r.decoded) for r in got], expected)


def test_token_digests(spark, small_dir):
    row = jobs.document_tokens(spark, small_dir).orderBy("doc_id").first()
    ids = encode_documents(spark.read.parquet(f"{small_dir}/documents.parquet").where(F.col("doc_id") == row.doc_id)).first()
    assert row.n_tokens == len(ids.token_ids)
    assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids.token_ids)).encode()).hexdigest()


def word_counts(text):
    found = words(text)
    places = defaultdict(list)
    for i in range(len(found) - 7):
        places[tuple(found[i:i + 8])].append(i)
    covered = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(8)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(found) < 20 or 100 * len(covered) > 30 * len(found))


def test_word_rules(docs):
    got = quality_report(docs).drop("n_boilerplate_chars").collect()
    same([r[:7] for r in got], [(r.doc_id, *word_counts(r.text)) for r in docs.collect()])
    assert not any(r.kept for r in got if r.base_failed)


def test_frequent_lines_go_and_depleted_documents_with_them(spark):
    own = lambda i: " ".join(f"own{chr(97 + i)}{chr(97 + j)}" for j in range(25))
    menu = " ".join(f"menu{chr(97 + j)}" for j in range(25))
    rows = [(i, f"{menu}\n{own(i)}", "h") for i in range(5)] + [(9, menu.upper(), "h"), (10, menu, "other"), (11, own(9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.kept for r in quality_report(docs, max_texts=3).collect()}
    assert got == {0: True, 1: True, 2: True, 3: True, 4: True, 9: False, 10: True, 11: True}
    left = {r.doc_id: r.text for r in keep_good_documents(docs, max_texts=3).collect()}
    assert left[0] == rows[0][1] and left[1] == own(1) and 9 not in left and left[10] == menu


def test_exact_copies_are_not_boilerplate(spark):
    text = " ".join(f"w{chr(97 + i)}" for i in range(26))
    docs = spark.createDataFrame([(i, text, "h") for i in range(50)], "doc_id long, text string, source string")
    assert all(r.kept for r in quality_report(docs, max_texts=3).collect())


def shingle_set(text):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    n = min(5, len(found))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()


def test_near_duplicate_groups_equal_all_pairs(docs):
    same_groups_as_all_pairs(docs)


def test_pages_with_much_boilerplate_equal_all_pairs(spark):
    """Made-up pages that share most words; own texts differ in length, and some pages share a passage of theirs."""
    menu = " ".join(f"menu{i}" for i in range(850))
    rows = []
    for i in range(400):
        passage = " ".join(f"p{i % 40}x{j}" for j in range(60 if i % 3 == 0 else 0))
        own = " ".join(f"own{i}x{j}" for j in range(60 + i * 37 % 80))
        rows.append((i, f"{menu} {passage} {own}"))
    same_groups_as_all_pairs(spark.createDataFrame(rows, "doc_id long, text string"))


def same_groups_as_all_pairs(docs):
    rows = docs.collect()
    sets = [shingle_set(r.text) for r in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and rows[i].doc_id is not None and rows[j].doc_id is not None:
                if min(len(sets[i]), len(sets[j])) * 100 >= 85 * max(len(sets[i]), len(sets[j])):
                    if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                        group[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[root(i)] = min(least.get(root(i), r.doc_id), r.doc_id)
    expected = []
    for i, r in enumerate(rows):
        component = None if r.doc_id is None else least[root(i)]
        expected.append((r.doc_id, len(sets[i]), component, r.doc_id == component))
    same(near_duplicate_groups(docs).collect(), expected)


def test_mix_reaches_targets(docs):
    rows = docs.select("doc_id", "text", "source").collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len(words(r.text))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share >= 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] if full else weight[s] * share for s in full or open_}
        left -= sum(3.0 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    got = mix_plan(docs)
    seen = got.select("doc_id", "source", "_mix.*").collect()
    assert len(seen) == len(rows)
    for r in seen:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        rate = r.target / r.source_size if r.source_size else 1
        assert int(rate - 1e-9) <= r.copies <= min(3, int(rate + 1e-9) + 1)
    assert sorted(r.copies for r in got.select("_mix.copies").collect()) == sorted(r.copies for r in seen)
    assert mix_sources(docs).count() == sum(r.copies for r in seen)


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"),
                                    F.element_at(F.array(*map(F.lit, "ppqqqqqqr")), (F.col("id") % 9 + 1).cast("int")).alias("source"))
    for r in mix_plan(docs).groupBy("source").agg(F.sum(F.col("_mix.size") * F.col("_mix.copies")).alias("taken"),
                                                  F.first("_mix.target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.05)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_each_source_of_the_tables_comes_near_its_target(spark, small_dir, scale):
    mix = jobs.source_mix(spark, f"{small_dir}/../{scale}")
    docs = spark.read.parquet(f"{small_dir}/../{scale}/documents.parquet").select("doc_id", "source")
    for r in mix.join(docs, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.05), r.source


def test_licenses(spark, docs):
    assert license_scan(docs).count() == docs.count()
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without "
           "limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of "
           "the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following "
           "conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or "
           "substantial portions of the Software.")
    rows = [(1, mit), (2, "no mark here\nLicensed under the APACHE License, Version 2.0.\nmore"), (3, "A license."), (4, None),
            (5, "Released under the MIT License. Licensed under CC BY-NC 4.0!"),
            (6, "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.")]
    got = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.licenses for k, r in got.items()} == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [],
                                                      5: ["CC-BY-NC-4.0", "MIT"], 6: []}
    assert got[1].unexplained == [] and got[6].unexplained == ["gpl_no_warranty"]


def licenses_of(spark, text):
    return license_scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().licenses


def test_gpl_notice(spark):
    assert licenses_of(spark, """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""") == ["GPL-3.0-or-later"]


def test_wording_of_two_sentences_is_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="not one sentence"):
        license_scan(docs, {"x": ["Free software: take it"]}, [("X", ["x"])])


def test_whole_mit_file(spark):
    """The name in the copyright line is made up."""
    assert licenses_of(spark, """MIT License

Copyright (c) 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""") == ["MIT"]


def test_each_license_rule_with_its_wording(spark):
    rows = [(i, ".\n\n".join(SENTENCES[s][0] for s in wanted) + ".") for i, (_, wanted) in enumerate(RULES)]
    got = {r.doc_id: r.licenses for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(RULES)}


def test_bsd_with_three_clauses_and_lgpl(spark):
    """The names of holder and program are made up."""
    assert licenses_of(spark, """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of Example Works nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""") == ["BSD-3-Clause"]
    assert licenses_of(spark, """Examplelib is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""") == ["LGPL-2.1-or-later"]

"""Remove lines that repeat a line of an earlier document, exactly or with a few letters changed.

Two lines within t edits share at least one of t + 1 segments into which the
one is cut, shifted by a few places at most in the other.  So every different
line is filed under its own segments, looked up under the substrings that
could be a segment of a line of its length or up to t less.  Of lines that
meet, only those with nearly the same letters are paired and compared, with an
edit distance that gives up beyond t.

Variants of one popular line share segments by the thousand.  Where many lines
are filed under one segment, they are cut into more pieces instead: all but t
of these must match, which few variants do that are not within t edits.
"""

from __future__ import annotations

import json
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch
from encore.llm.text import unused_names, with_text

#: The texts of at most this many lines that met another are looked up with a list sent to every task.
BROADCAST_LINES = 1_000_000
#: A segment under which more different lines are filed is crowded.
CROWD = 32
#: Pieces into which lines of crowded segments are cut.
PIECES = 10


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` when a line is cut into edits + 1, the later ones longer by at most 1."""
    size, longer = F.floor(length / (edits + 1)), length % (edits + 1)
    over = F.greatest(F.lit(0), F.lit(i - edits - 1) + longer)
    return (size * i + over).cast("int"), (size + (F.lit(i) > edits - longer).cast("int")).cast("int")


def _file_names(line: Column, length: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """Hashes under which a line is filed, and others under which it is looked up as well."""
    own, others = [], []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            start, size = _segment(length - shorter, i, edits)
            # Fewer edits than segments lie on either side of the one that is shared.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                name = F.xxhash64(F.substring(line, start + shift + 1, size), length - shorter, F.lit(i))
                (own if shorter == shift == 0 else others).append(name)
    return own, others


def _letters(line: Column) -> Column:
    """One bit for each letter a to z that stands in the line an odd number of times; an edit flips two at most."""
    odd = lambda c: (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit("")))) % 2
    return sum((F.shiftleft(odd(c), i) for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")), F.lit(0)).cast("int")


def _may_link(edits: int) -> Column:
    """Whether two lines that meet, ``a`` and ``b``, are of different documents and have letters that ``edits`` edits can make equal."""
    return (F.col("a_doc") != F.col("b_doc")) & (F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2 * edits)


def _ways(edits: int) -> list[dict]:
    """Ways in which a line can equal another, up to ``edits`` letters shorter, but for ``edits`` of its PIECES.

    ``runs`` are the pieces between those left out, from ``first`` up to ``end``, and how far each has moved.
    """
    ways = []
    for number, left_out in enumerate(combinations(range(PIECES), edits)):
        for moves in product(range(-edits, edits + 1), repeat=edits):
            if sum(map(abs, moves)) <= edits and sum(moves) >= 0:
                runs = zip((0, *(i + 1 for i in left_out)), (*left_out, PIECES), (0, *accumulate(moves)))
                ways.append({"number": number, "shorter": sum(moves), "own": not any(moves),
                             "runs": [dict(zip(("first", "end", "moved"), run)) for run in runs if run[0] < run[1]]})
    return ways


def _piece_names(line: Column, ways: list[dict]) -> Column:
    """One hash for each of these ways."""
    run = "array<struct<first: int, end: int, moved: int>>"
    known = F.from_json(F.lit(json.dumps(ways)), f"array<struct<number: int, shorter: int, runs: {run}>>")

    def name(way: Column) -> Column:
        length = F.length(line) - way["shorter"]
        start = lambda piece: F.floor(length * piece / PIECES).cast("int")
        return F.xxhash64(way["number"], length, F.transform(way["runs"], lambda r: F.substring(
            line, start(r["first"]) + r["moved"] + 1, start(r["end"]) - start(r["first"]))))

    return F.array_distinct(F.transform(known, name))


def _crowded_pairs(texts: DataFrame, edits: int) -> DataFrame:
    """Pairs (src, dst) of ``texts`` (id, first_doc, line) that are equal but for ``edits`` pieces."""
    ways = _ways(edits)

    def filed(ways: list[dict], side: str) -> DataFrame:
        return texts.select(F.explode(_piece_names(F.col("line"), ways)).alias("name"), F.col("id").alias(f"{side}_id"),
                            F.col("first_doc").alias(f"{side}_doc"), _letters(F.col("line")).alias(f"{side}_letters"))

    return _ordered(filed([w for w in ways if w["own"]], "a").join(filed(ways, "b"), "name").where(_may_link(edits)))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Different pairs (src, dst), the line that occurs first as ``src``."""
    earlier = F.col("a_doc") < F.col("b_doc")
    return pairs.select(F.when(earlier, F.col("a_id")).otherwise(F.col("b_id")).alias("src"),
                        F.when(earlier, F.col("b_id")).otherwise(F.col("a_id")).alias("dst")).distinct()


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line): each document's different lines of at least ``min_chars`` characters."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(line) >= min_chars)
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(F.array_distinct(lines)).alias("line"))


def similar_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> tuple[DataFrame, DataFrame]:
    """Different lines (id, first_doc, n_docs), and their links (src, dst) across documents within ``edits`` edits.

    ``src`` is the line that occurs first.
    """
    lines = _long_lines(docs, min_chars).select("doc_id", "line", F.xxhash64("line").alias("id"))
    own, others = _file_names(F.col("line"), F.length("line"), edits)
    names = [f"n{k}" for k in range(len(own) + len(others))]
    scratch = Scratch(docs.sparkSession)
    index = scratch.store(
        lines.select("id", "doc_id", _letters(F.col("line")).alias("letters"), *[c.alias(n) for c, n in zip(own + others, names)])
        .groupBy("id").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n_docs"),
                           *[F.first(n).alias(n) for n in ("letters", *names)]), "line-index")

    def filed(columns: list[str], side: str) -> DataFrame:
        return index.select(F.explode(F.array(*columns)).alias("name"), F.col("id").alias(f"{side}_id"),
                            F.col("first_doc").alias(f"{side}_doc"), F.col("letters").alias(f"{side}_letters"))

    crowded = scratch.store(filed(names[:len(own)], "a").groupBy("name").count().where(F.col("count") > CROWD)
                            .select("name"), "crowded-segments")
    # A crowded segment is one row without a line: lines that look it up have no ``dst`` and are compared by pieces.
    single = filed(names[:len(own)], "a").join(crowded, "name", "left_anti").unionByName(crowded, allowMissingColumns=True)
    met = scratch.store(_ordered(single.join(filed(names, "b"), "name").where(
        F.col("a_id").isNull() | _may_link(edits))), "met-lines")
    known = scratch.store(index.select("id", "first_doc", "n_docs"), "lines")
    scratch.drop("line-index", "crowded-segments")
    wanted = (met.withColumn("crowded", F.col("dst").isNull()).select(F.explode(F.array("src", "dst")).alias("id"), "crowded")
              .where("id IS NOT NULL").groupBy("id").agg(F.max("crowded").alias("crowded")))
    wanted = scratch.store(wanted.join(known.select("id", "first_doc"), "id"), "wanted-lines")
    few = wanted.count() <= BROADCAST_LINES
    found = lines.join(F.broadcast(wanted) if few else wanted, "id").where(F.col("doc_id") == F.col("first_doc"))
    texts = scratch.store(found.select("id", "first_doc", "crowded", "line").dropDuplicates(["id"]), "line-texts")
    pairs = met.where("dst IS NOT NULL").unionByName(_crowded_pairs(texts.where("crowded"), edits)).distinct()
    links = (pairs.join(texts.select(F.col("id").alias("src"), F.col("line").alias("a")), "src")
             .join(texts.select(F.col("id").alias("dst"), F.col("line").alias("b")), "dst")
             .where(F.levenshtein("a", "b", edits) >= 0).select("src", "dst"))
    links = scratch.store(links, "line-links")
    scratch.drop("met-lines", "wanted-lines", "line-texts")
    return known, links


def _repeats(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """(doc_id, lines, exact, near, links, first_docs) for documents that repeat lines of earlier ones."""
    known, links = similar_lines(docs, edits, min_chars)
    near = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("links"), F.min("src").alias("src"))
    sources = known.select(F.col("id").alias("src"), F.col("first_doc").alias("near_doc"))
    near = near.join(sources, "src").select("id", "links", "near_doc")
    judged = known.join(near, "id", "left").where((F.col("n_docs") > 1) | F.col("links").isNotNull())
    held = _long_lines(docs, min_chars).select("doc_id", F.xxhash64("line").alias("id"))
    exact = F.col("doc_id") > F.col("first_doc")
    return (held.join(judged, "id").where(exact | F.col("links").isNotNull()).groupBy("doc_id").agg(
        F.collect_set("id").alias("lines"), F.count_if(exact).alias("exact"), F.count_if(~exact).alias("near"),
        F.sum(F.coalesce("links", F.lit(0))).alias("links"),
        F.sort_array(F.collect_set(F.when(exact, F.col("first_doc")).otherwise(F.col("near_doc")))).alias("first_docs")))


def line_report(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """(doc_id, n_lines, n_exact, n_near, n_links, first_docs) for every row of ``docs`` (doc_id, text).

    ``n_lines`` counts a document's different lines of ``min_chars`` characters
    or more; shorter ones are never compared.  ``n_exact`` of them stand in a
    document with a smaller doc_id, and ``n_near`` more are within ``edits``
    edits of a line that first stands in one; ``n_links`` counts the earlier
    lines near any of its repeated lines, and ``first_docs`` lists documents
    that had the repeated lines before.

    A missing or empty text has no lines.  Rows without a doc_id are not
    compared.  Rows that share a doc_id count as one document.
    """
    repeats = _repeats(docs, edits, min_chars).withColumnRenamed("doc_id", "_id")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.length(line) >= min_chars)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (docs.select("doc_id", F.size(F.array_distinct(lines)).cast("long").alias("n_lines"))
            .join(repeats, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "n_lines", count("exact").alias("n_exact"), count("near").alias("n_near"),
                    count("links").alias("n_links"), F.coalesce("first_docs", F.array().cast("array<long>")).alias("first_docs")))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that ``line_report`` counts, nor lines that a document repeats itself.

    Documents that lose all their words this way go: others have said everything they say.
    """
    doc, lines, gone, left = unused_names(docs, "doc", "lines", "gone", "left")
    repeats = _repeats(docs, edits, min_chars).select(F.col("doc_id").alias(doc), F.col("lines").alias(lines))
    # Short lines differ by their place, so that only long ones are taken for repeats.
    placed = F.array_distinct(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        line.alias("line"), F.when(F.length(line) < min_chars, i).otherwise(-1).alias("i"))))
    remaining = F.array_join(F.transform(F.filter(placed, lambda x: (x["i"] >= 0) | ~F.array_contains(
        F.col(gone), F.xxhash64(x["line"]))), lambda x: x["line"]), "\n")
    kept = (docs.join(repeats, F.col("doc_id") == F.col(doc), "left")
            .withColumn(gone, F.coalesce(lines, F.array().cast("array<long>"))).withColumn(left, remaining)
            .where(F.rlike(left, F.lit(r"[^\x20\x09-\x0D]")) | (F.size(gone) == 0)))
    return with_text(kept, F.col(left)).select(*docs.columns)

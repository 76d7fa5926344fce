"""Groups of documents whose sets of word shingles overlap, by a size-aware join.

A set can only be linked if enough of its shingles are in other sets too.  All
shingles are counted first, and most sets are out by that alone.

Of the others, small sets meet by subsets: a link needs a certain number of
common shingles, so each set names all its subsets of that size, and two sets
that name the same one are linked without a comparison.  Subsets grow fast with
the size of a set.  From the size where they cost more than lists do, a set is
looked up in inverted lists: for each shingle, the sets that have it, rarest
shingles first.  A list is not paired out.  Its sets are compared with the one
that has the fewest shingles of its own, groups that are linked become one, and
shingles that only one group has are dropped, with the sets that have too few left.
What no such comparison links any more is compared set by set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch
from encore.llm.shingles import Shingler, mix
from encore.operators.graph import component_roots

#: Shingles that one task counts, and that a task gathers before it sends them there.
COUNTED, SENT = 1_000_000, 2_000_000

#: Shingles of each set that are looked up first; most groups of near copies come together by them.
FIRST_LOOK = 8

_LOW = np.uint64(0xFFFFFFFF)


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key) for every row; no key without shingles."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_key"])

    return _texts(docs).mapInArrow(measure, "doc_id long, n_shingles long, set_key long")


def _common(docs: DataFrame, slots: int) -> DataFrame:
    """(tag, common): how many shingles of a set other sets have too; the tag is the lower half of its key.

    Shingles are dealt into ``slots`` by the upper half of their hash and compared by the
    lower one.  Sets that share a tag count together, so a set may seem to have too many, never too few.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, waiting, n = Shingler(), [], 0

        def flush() -> pa.RecordBatch:
            hashes = np.concatenate([s for s, _ in waiting])
            tags = np.repeat(np.array([t for _, t in waiting], np.uint64), [len(s) for s, _ in waiting])
            slot = ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(slot, kind="stable")
            named, starts = np.unique(slot[order], return_index=True)
            # Copies of a text in one task are sent once.
            rows = [np.unique(part).tobytes() for part in np.split((hashes << np.uint64(32) | tags)[order], starts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(named), pa.array(rows, pa.binary())], ["slot", "found"])

        for batch in batches:
            for text in batch["text"]:
                own = shingler.shingles(text.as_py())
                if len(own):
                    waiting.append((own, _set_key(own) & int(_LOW)))
                    n += len(own)
                if n >= SENT:
                    yield flush()
                    waiting, n = [], 0
        if waiting:
            yield flush()

    def count(found: pa.Table) -> pa.Table:
        both = np.unique(np.frombuffer(b"".join(found["found"].to_pylist()), np.uint64))
        again = np.diff(both >> np.uint64(32), prepend=np.uint64(0), append=np.uint64(0)) == 0
        again[0], again[-1] = False, False
        tags, times = np.unique(both[again[1:] | again[:-1]] & _LOW, return_counts=True)
        # Most sets have shingles in most slots: their counts travel packed, by parts of the tags.
        part = tags % np.uint64(parts)
        rows = [(int(p), tags[part == p].astype(np.uint32).tobytes(), times[part == p].astype(np.uint32).tobytes())
                for p in np.unique(part)]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("part", "tags", "times"), zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.binary(), pa.binary()))})

    def add(packed: pa.Table) -> pa.Table:
        tags, times = (np.frombuffer(b"".join(packed[c].to_pylist()), np.uint32) for c in ("tags", "times"))
        named, place = np.unique(tags, return_inverse=True)
        return pa.table({"tag": named.astype(np.int64), "common": np.bincount(place, times, len(named)).astype(np.int64)})

    parts = 1 + slots // 4
    return (_texts(docs).where("doc_id is not null").mapInArrow(send, "slot int, found binary")
            .groupBy("slot").applyInArrow(count, "part int, tags binary, times binary")
            .groupBy("part").applyInArrow(add, "tag long, common long"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(set_key, n, shingles) for ``texts`` (text, wanted_key); shingles are sorted by their hash."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(text.as_py()) for text in batch["text"]]
            keys = [_set_key(s) if len(s) else None for s in sets]
            found = pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_key", "n", "shingles"])
            # Rows that repeat a doc_id may have other texts.
            yield found.filter(pa.array([a == b for a, b in zip(keys, batch["wanted_key"].to_pylist())], pa.bool_()))

    return texts.mapInArrow(shingle, "set_key long, n long, shingles array<long>").dropDuplicates(["set_key"])


def least_common(n: int, m: int, percent: int) -> int:
    """Shingles that sets of ``n`` and ``m`` must have in common to be linked."""
    return -(-percent * (n + m) // (100 + percent))


@cache
def _partners(n: int, limit: int, percent: int) -> list[tuple[int, int]]:
    """(m, common shingles needed) for all sizes up to ``limit`` of sets that a set of ``n`` may be linked to."""
    return [(m, least_common(n, m, percent)) for m in range(1, limit + 1) if least_common(n, m, percent) <= min(n, m)]


def subset_limit(holders: float, percent: int) -> int:
    """The largest size at which subsets are cheaper than lists of ``holders`` sets for each shingle."""
    n = 1
    while sum(comb(n + 1, c) for _, c in _partners(n + 1, n + 1, percent)) <= (n + 1) * holders:
        n += 1
    return n


def _meet_by_subsets(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """Pairs (src, dst) that connect all sets of up to ``limit`` shingles that are similar enough."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, sides = [], [], []
            for key, shingles in zip(batch["set_key"].to_pylist(), batch["shingles"]):
                own = mix(shingles.values.to_numpy().view(np.uint64))
                for m, common in _partners(len(own), limit, percent):
                    # A subset is named by the sum of its hashes, and by both sizes: others need another number.
                    chosen = np.array(list(combinations(range(len(own)), common)))
                    sizes = mix(np.array([min(m, len(own)) << 32 | max(m, len(own))], np.uint64))
                    names.append(mix(own[chosen].sum(axis=1, dtype=np.uint64) + sizes).view(np.int64))
                    keys += [key] * len(chosen)
                    sides += [np.sign(len(own) - m)] * len(chosen)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.concatenate(names)), pa.array(sides, pa.int32())], ["dst", "subset", "side"])

    named = sets.where(F.col("n") <= limit).select("set_key", "shingles").mapInArrow(name, "dst long, subset long, side int")
    # Sets of different sizes are linked across: with only one of the sizes there is no link.
    met = (named.groupBy("subset").agg(F.min("dst").alias("src"), F.max("dst").alias("last"), F.min("side").alias("lower"),
                                       F.max("side").alias("upper"))
           .where("src < last and (lower = 0 or lower < upper)").select("subset", "src"))
    return named.join(met, "subset").where("src < dst").select("src", "dst").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (src, dst) that have enough shingles in common."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), F.col("shingles").alias(f"{name}_set"))

    common = F.size(F.array_intersect("src_set", "dst_set"))
    enough = (100 + percent) * common >= percent * (F.size("src_set") + F.size("dst_set"))
    return pairs.distinct().join(side("dst"), "dst").join(side("src"), "src").where(enough).select("src", "dst")


def _merged(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    known = links if roots is None else roots.select(F.col("id").alias("src"), F.col("root").alias("dst")).unionByName(links)
    return component_roots(known)


def meet_in_lists(scratch: Scratch, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``roots`` (id, root) with all links between ``sets`` (set_key, n, shingles) that are still apart."""

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(roots.withColumnRenamed("id", "set_key"), "set_key", "left").withColumn(
            "group", F.coalesce("root", "set_key")).drop("root")

    def stars(entries: DataFrame, order: Column) -> DataFrame:
        centre = entries.groupBy("shingle").agg(F.min(F.struct(order, "set_key", "group")).alias("centre"))
        return entries.join(centre, "shingle").where(F.col("group") != F.col("centre.group")).select(
            F.col("centre.set_key").alias("src"), F.col("set_key").alias("dst"))

    first = sets.select("set_key", "n", F.explode(F.slice("shingles", 1, FIRST_LOOK)).alias("shingle"))
    roots = _merged(roots, scratch.store(_confirmed(stars(grouped(first), F.col("n")), sets, percent), "links"))

    rows = sets.select("set_key", "n", F.explode("shingles").alias("shingle"))
    needed = F.ceil(percent * F.col("n") / 100)
    own = Window.partitionBy("set_key")
    while True:
        now = grouped(rows)
        shared = (now.groupBy("shingle").agg(F.count(F.lit(1)).alias("having"), F.min("group").alias("least"),
                                             F.max("group").alias("most")).where("least != most").select("shingle", "having"))
        # What a set has in common with other groups is among these; the rest is its own.
        rows = scratch.store(now.join(shared, "shingle").withColumns({
            "common": F.count(F.lit(1)).over(own),
            "place": F.row_number().over(own.orderBy("having", "shingle"))}).where(F.col("common") >= needed), "lists")
        # Two sets that are similar enough share one of so many of their rarest shingles.
        entries = rows.where(F.col("place") <= F.col("common") - needed + 1)
        links = scratch.store(_confirmed(stars(entries, F.col("n") - F.col("common")), sets, percent), "links")
        last = links.isEmpty()
        if last:
            # At the first shingle that two sets share, they can have no more in common than either has from there on.
            rest = entries.withColumn("rest", F.col("common") - F.col("place") + 1)
            a, b = (rest.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in ("set_key", "group", "n", "rest")])
                    for side in "ab")
            enough = (100 + percent) * F.least("a_rest", "b_rest") >= percent * (F.col("a_n") + F.col("b_n"))
            pairs = a.join(b, "shingle").where((F.col("a_group") < F.col("b_group")) & enough)
            links = scratch.store(_confirmed(pairs.select(F.col("a_set_key").alias("src"), F.col("b_set_key").alias("dst")),
                                             sets, percent), "links")
        if not links.isEmpty():
            roots = _merged(roots, links)
        if last:
            return roots
        rows = rows.select("set_key", "n", "shingle")


def similar_document_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of distinct five-word shingles, A-Z
    taken as a-z, have a Jaccard similarity of ``percent`` or more;
    component_id is the smallest doc_id that links reach.  A text of fewer
    words is one shingle.  A text that is missing or has no words is linked
    with nothing.  No link is left out.

    Rows that share a doc_id are judged by their own texts.  Rows without a
    doc_id take no part; their component_id is NULL.
    """
    scratch = Scratch(docs.sparkSession)
    known = scratch.store(_sizes(docs), "sizes")
    total = known.agg(F.sum("n_shingles")).first()[0] or 0
    heads = known.where("set_key is not null and doc_id is not null").groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"))
    common = _common(docs, 1 + total // COUNTED)
    wanted = scratch.store(
        heads.withColumn("tag", F.col("set_key").bitwiseAND(F.lit(int(_LOW)))).join(common, "tag")
        .where(100 * F.col("common") >= percent * F.col("n_shingles")).select("doc_id", F.col("set_key").alias("wanted_key")),
        "wanted")
    sets = scratch.store(shingle_sets(_texts(docs).join(wanted, "doc_id").select("text", "wanted_key")), "sets")

    held, different = sets.select(F.explode("shingles").alias("s")).agg(F.count("s"), F.approx_count_distinct("s")).first()
    limit = subset_limit(held / max(different, 1), percent)
    roots = _merged(None, _meet_by_subsets(sets, limit, percent))
    # Small sets stay in the lists as far as larger ones may be linked to them.
    listed = sets.where(100 * F.col("n") >= percent * (limit + 1))
    roots = meet_in_lists(scratch, listed, roots, percent)

    rooted = heads.join(roots.withColumnRenamed("id", "set_key"), "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component"))
    named = scratch.store(rooted.join(names, "root").select("set_key", "component"), "components")
    scratch.drop("wanted", "sets", "links", "lists")
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), "doc_id")
    return known.join(named, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))

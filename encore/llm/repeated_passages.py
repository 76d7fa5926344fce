"""Cut passages that an earlier document has word for word, found with suffix arrays.

A passage counts from ``size`` bytes.  Suffixes are compared by their first
``size`` bytes and dealt to slots so that equal ones meet: the slot comes from
the smallest hash of the short strings inside the passage.  In its slot every
new batch of documents gets a sorted array of its suffixes, which is scanned
against the arrays of earlier batches for matches; arrays of like size are
merged, so that their number grows with the logarithm of the suffixes.  Only
suffixes whose hash several documents have go into the arrays.

Before any suffix moves, slots exchange only hashes, to find those that more
than one document has.  Everything else, most of a corpus, stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shingles import mix

#: Bytes of the short strings whose smallest hash names a passage's slot.
ANCHOR = 20
#: Suffixes that make a new batch in a slot, about.
BATCH = 1 << 17
#: Bytes of text that are hashed at a time: they and their hashes stay in a core's cache.
PIECE = 1 << 16


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of each string of ``size`` bytes in ``data``, put together from strings of 1, 2, 4 ... bytes."""
    part, n, base = data + np.uint64(1), 1, np.full(1, 0x9E3779B97F4A7C15, np.uint64)
    whole, done = np.zeros(len(data) + 1, np.uint64), 0
    while True:
        if size & n:
            end = len(data) - done - n + 1
            whole, done = whole[:end] * base + part[done:done + end], done + n
        if 2 * n > size:
            return mix(whole)
        part, n, base = part[:-n] * base + part[n:], 2 * n, base * base


def pieces(texts: list[bytes], size: int) -> Iterator[slice]:
    """Cut ``texts`` into neighbours of about ``size`` bytes together, so that one array call serves many short texts."""
    start, n = 0, 0
    for i, text in enumerate(texts):
        n += len(text)
        if n >= size or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, n = i + 1, 0


def passage_runs(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with one smallest hash: the text's place, the run's first byte and end there, the hash.

    Every text has at least ``size`` bytes.
    """
    least, n, width = string_hashes(np.frombuffer(b"".join(texts), np.uint8), ANCHOR), 1, size - ANCHOR + 1
    while 2 * n <= width:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    if width > n:
        least = np.minimum(least[:n - width], least[width - n:])
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    begins, stops = ends - lengths, ends - size + 1
    new = np.concatenate([[True], least[1:] != least[:-1]])
    # Strings between a text's last passage and the next text lie in two texts and are left out.
    new[begins] = new[stops[:-1]] = True
    starts = np.flatnonzero(new)
    owner = np.searchsorted(ends, starts, side="right")
    last = np.append(starts[1:], len(least))
    inside = starts < stops[owner]
    starts, last, owner = starts[inside], last[inside], owner[inside]
    return owner, starts - begins[owner], last - begins[owner] + size - 1, mix(least[starts])


def shared_strings(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which strings have a hash that several documents have."""
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]])[:len(order)])
    if not len(starts):
        return np.zeros(0, bool)
    ids = docs[order]
    several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
    out = np.empty(len(order), bool)
    out[order] = np.repeat(several, np.diff(np.append(starts, len(order))))
    return out


class SuffixLevels:
    """Sorted arrays of suffixes, each with the first document that has it."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _firsts(suffixes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct suffixes, their smallest document, and the place of every suffix among them."""
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        return ordered[starts], np.minimum.reduceat(docs[order], starts), place

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which suffixes of a new batch also start in a smaller document of this or an earlier batch."""
        own, first, place = self._firsts(suffixes, docs)
        least = first.copy()
        for known, known_first in self.levels:
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            least = np.where(known[at] == own, np.minimum(least, known_first[at]), least)
        self.levels.append((own, first))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            (a, a_first), (b, b_first) = self.levels.pop(), self.levels.pop()
            self.levels.append(self._firsts(np.concatenate([b, a]), np.concatenate([b_first, a_first]))[:2])
        return least[place] < docs


def _spans(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _places(counts: np.ndarray, size: int) -> np.ndarray:
    """Where the strings of ``size`` bytes start in joined texts that have ``counts`` of them each."""
    return np.arange(counts.sum()) + np.repeat(np.arange(len(counts)) * (size - 1), counts)


def _lists(values: np.ndarray | pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def cut_repeated_passages(docs: DataFrame, size: int = 50, batch_bytes: int = 4_000_000) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs`` (doc_id, text).

    ``spans`` are the runs of bytes (start, length), in order, that lie in a
    string of ``size`` bytes which also starts in a document with a smaller
    doc_id; ``kept`` is the rest of the text's UTF-8 bytes, which may end
    inside a character.  Strings are judged on the text as it came.

    A missing text is empty.  Rows without a doc_id are neither cut nor looked
    at by others; rows that share a doc_id don't cut each other.
    """
    if size <= ANCHOR:
        raise ValueError(f"passages must be longer than {ANCHOR} bytes")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = total // batch_bytes + 1
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("batch"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def ordered(table: pa.Table) -> pa.Table:
        """A batch's rows in an order that is the same whenever the batch is read, so that a place names a row."""
        return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def runs(table: pa.Table) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows long enough, some at a time: their texts; by run of passages the text's place, row, doc_id, start, end and name.

        A name is a slot and 32 more bits of the hash.
        """
        rows = [(row, doc, data) for row, (doc, data) in enumerate(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
                if doc is not None and len(data) >= size]
        texts_ = [data for *_, data in rows]
        for part in pieces(texts_, PIECE):
            owner, starts, ends, hashes = passage_runs(texts_[part], size)
            places, ids = (np.array([r[i] for r in rows[part]], np.int64)[owner] for i in (0, 1))
            slot = (hashes >> np.uint64(32)) % np.uint64(slots)
            yield texts_[part], owner, places, ids, starts, ends, ((slot << np.uint64(32)) + (hashes & np.uint64(0xFFFFFFFF))).astype(np.int64)

    def offer(table: pa.Table) -> pa.Table:
        """The batch's different names by slot, and which of them several of its documents have."""
        found = [(names, ids) for _, _, _, ids, _, _, names in runs(ordered(table))]
        names, ids = (np.concatenate([np.array([], np.int64), *x]) for x in (zip(*found) if found else ((), ())))
        several = shared_strings(names, ids)
        names, at = np.unique(names, return_index=True)
        slot, first = np.unique(names >> 32, return_index=True)
        ends = np.append(first, len(names))
        return pa.table({"slot": slot, "batch": np.full(len(slot), table["batch"][0].as_py()),
                         "keys": _lists(names.astype(np.uint32).view(np.int32), ends), "several": _lists(several[at], ends)})

    def shared(table: pa.Table) -> pa.Table:
        """For each batch of a slot, its keys that more than one document has."""
        lists = [(b.as_py(), k.values.to_numpy(), s.values.to_numpy(zero_copy_only=False))
                 for b, k, s in zip(table["batch"], table["keys"], table["several"])]
        keys, n = np.unique(np.concatenate([k for _, k, _ in lists]), return_counts=True)
        common = np.union1d(keys[n > 1], np.concatenate([k[s] for _, k, s in lists]))
        kept = [k[np.isin(k, common)] for _, k, _ in lists]
        return pa.table({"batch": [b for b, *_ in lists], "slot": [table["slot"][0].as_py()] * len(lists),
                         "keys": _lists(np.concatenate(kept), np.cumsum([0, *map(len, kept)]))})

    def send(table: pa.Table, common: pa.Table) -> pa.Table:
        """Runs of passages under shared keys, by slot; a run that an earlier document of the batch has is settled here."""
        known = np.sort(np.concatenate([np.array([], np.int64), *[
            (s.as_py() << 32) + k.values.to_numpy().view(np.uint32).astype(np.int64) for s, k in zip(common["slot"], common["keys"])]]))
        found, first = [], {}
        for texts_, owner, rows, ids, starts, ends, names in runs(ordered(table)) if len(known) else ():
            kept = known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names
            for i, row, doc, start, end, name in zip(*(x[kept].tolist() for x in (owner, rows, ids, starts, ends, names))):
                text = texts_[i][start:end]
                settled = first.setdefault(text, doc) < doc
                found.append((name >> 32, row, start, doc, end - start, None if settled else text))
        found.sort(key=lambda x: x[:3])
        slot, row, start, doc, length, text = map(list, zip(*found)) if found else ([], [], [], [], [], [])
        slots_here, at = np.unique(np.array(slot, np.int64), return_index=True)
        ends = np.append(at, len(slot))
        return pa.table({"slot": slots_here, "batch": np.full(len(slots_here), table["batch"][0].as_py() if len(table) else 0),
                         "docs": _lists(np.array(doc, np.int64), ends), "rows": _lists(np.array(row, np.int32), ends),
                         "starts": _lists(np.array(start, np.int32), ends),
                         "lengths": _lists(np.array(length, np.int32), ends), "texts": _lists(pa.array(text, pa.binary()), ends)})

    def match(table: pa.Table) -> pa.Table:
        """Spans of the slot's runs that start in smaller documents, by batch of documents."""
        flat = lambda name: np.concatenate([x.values.to_numpy(zero_copy_only=False) for x in table[name]])
        docs_, rows, starts, lengths, texts_ = map(flat, ("docs", "rows", "starts", "lengths", "texts"))
        batches = np.repeat(table["batch"].to_numpy(), [len(x) for x in table["docs"]])
        order = np.argsort(docs_, kind="stable")
        levels, first, done, waiting = SuffixLevels(), {}, [], []
        for i in order.tolist():
            text = texts_[i]
            if text is None or first.setdefault(text, docs_[i]) < docs_[i]:
                done.append((batches[i], rows[i], starts[i], lengths[i]))
            else:
                waiting.append(i)

        # A suffix whose hash no other document has matches nothing; the others are compared byte by byte.
        runs_ = [texts_[i] for i in waiting]
        counts = lengths[waiting] - size + 1
        ids, ends = np.repeat(docs_[waiting], counts), np.cumsum(counts)
        parts = list(pieces(runs_, BATCH * 8))
        hashes = [string_hashes(np.frombuffer(b"".join(runs_[p]), np.uint8), size)[_places(counts[p], size)] for p in parts]
        compared = shared_strings(np.concatenate([np.array([], np.uint64), *hashes]), ids)
        hit = np.zeros(len(ids), bool)
        for p in parts:
            at = np.flatnonzero(compared[ends[p.start] - counts[p.start]:ends[p.stop - 1]])
            if len(at):
                joined = np.frombuffer(b"".join(runs_[p]), np.uint8)
                suffixes = np.lib.stride_tricks.sliding_window_view(joined, size)[_places(counts[p], size)[at]]
                at += ends[p.start] - counts[p.start]
                hit[at] = levels.add(suffixes.view(f"S{size}").ravel(), ids[at])
        # Runs of hits end with their run of passages.
        for a, b in zip(*_spans(hit)):
            i = int(np.searchsorted(ends, a, side="right"))
            while a < b:
                begin, end = ends[i] - counts[i], min(b, ends[i])
                done.append((batches[waiting[i]], rows[waiting[i]], starts[waiting[i]] + a - begin, end - a + size - 1))
                a, i = end, i + 1
        done.sort()
        batch, row, start, length = (np.array(c, np.int64) for c in (zip(*done) if done else ([], [], [], [])))
        each, at = np.unique(batch, return_index=True)
        ends = np.append(at, len(batch))
        return pa.table({"batch": each, "rows": _lists(row, ends), "starts": _lists(start, ends), "lengths": _lists(length, ends)})

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        covered: dict[int, list[tuple[int, int]]] = {}
        for places, starts, lengths in zip(spans["rows"], spans["starts"], spans["lengths"]):
            for row, start, length in zip(places.as_py(), starts.as_py(), lengths.as_py()):
                covered.setdefault(row, []).append((start, start + length))
        rows, table = [], ordered(table)
        for row, (doc, text) in enumerate(zip(table["doc_id"].to_pylist(), table["text"])):
            data, gone, kept, at = text.as_py(), [], [], 0
            for start, end in sorted(covered.get(row, ())):
                # Spans that touch or overlap are one.
                if gone and start <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], end)
                else:
                    gone.append([start, end])
            for start, end in gone:
                kept.append(data[at:start])
                at = end
            rows.append({"doc_id": doc, "n_bytes": len(data), "kept": b"".join(kept) + data[at:],
                         "spans": [{"start": a, "length": b - a} for a, b in gone]})
        span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
        return pa.Table.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)),
                                                     ("kept", pa.binary())]))

    by_batch = texts.groupBy("batch")
    common = (by_batch.applyInArrow(offer, "slot long, batch long, keys array<int>, several array<boolean>")
              .groupBy("slot").applyInArrow(shared, "batch long, slot long, keys array<int>"))
    spans = (by_batch.cogroup(common.groupBy("batch"))
             .applyInArrow(send, "slot long, batch long, docs array<long>, rows array<int>, starts array<int>, lengths array<int>, texts array<binary>")
             .groupBy("slot").applyInArrow(match, "batch long, rows array<long>, starts array<long>, lengths array<long>"))
    return by_batch.cogroup(spans.groupBy("batch")).applyInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")

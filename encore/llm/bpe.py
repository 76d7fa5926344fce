"""Byte-pair encoding of whole documents, and decoding back.

A word starts as a doubly linked list of symbols.  All neighbouring pairs
that the vocabulary can merge wait in a priority queue by merge rank; the
best is merged, its new neighbours join the queue, and entries whose symbols
have changed meanwhile are skipped when they come up.  A word of n symbols
takes n log n steps, so that a document without any blank is no trouble.

The vocabulary file is one of the ``tokenizers`` library.  That library only
normalises and cuts text into words here; each different word is merged once
and remembered.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words, and runs of text between blanks, that a worker remembers from before and as many since.
REMEMBERED = 150_000
#: Documents decoded at once.
DECODED = 500
#: Letters whose lower case and normal form need no library, and signs that never belong to a word.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SIGNS = r""".,:;!?*&%$#|<>()"/=+_-"""
#: Runs of text that hold nothing else, and the words in them.
PLAIN = re.compile(f"[{LETTERS}{SIGNS}]+")
PLAIN_WORDS = re.compile(f"[{LETTERS}]+|[{SIGNS}]+")


#: Merge ranks are found by the left id shifted by this many bits plus the right one; queue entries hold rank and place alike.
BITS = 32
PLACE = (1 << BITS) - 1


def merge_word(symbols: list[int], ranks: dict[int, int], merges: list[tuple[int, int, int]]) -> list[int]:
    """Merge the symbol ids of one word by rank, leftmost first among equals.

    ``merges`` has the left, right and merged id of each rank.  Ids below 0 are never merged, and left out.
    """
    n = len(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    queue = [ranks[pair] << BITS | i for i in range(n - 1) if (pair := symbols[i] << BITS | symbols[i + 1]) in ranks]
    heapq.heapify(queue)
    while queue:
        entry = heapq.heappop(queue)
        i = entry & PLACE
        left, right, merged = merges[entry >> BITS]
        j = after[i]
        if j < 0 or symbols[i] != left or symbols[j] != right:
            continue  # stale: one of the two has been merged since
        symbols[i], symbols[j] = merged, -1
        after[i] = k = after[j]
        after[j] = -1
        if k >= 0:
            before[k] = i
            if (pair := merged << BITS | symbols[k]) in ranks:
                heapq.heappush(queue, ranks[pair] << BITS | i)
        if (h := before[i]) >= 0 and (pair := symbols[h] << BITS | merged) in ranks:
            heapq.heappush(queue, ranks[pair] << BITS | h)
    return [s for s in symbols if s >= 0]


class Memory(dict):
    """Results by key, made when first asked for; what has not been asked for in a long time is forgotten."""

    def __init__(self, make: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self[key] = self.older.get(key) or self.make(key)
        return value


class WordBpe:
    """Encoder for a vocabulary of lower-cased words with end-of-word marks."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab = model["vocab"]
        self.merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in model["merges"]]
        self.ranks = {a << BITS | b: rank for rank, (a, b, _) in enumerate(self.merges)}
        self.end = model["end_of_word_suffix"]
        library = Tokenizer.from_file(path)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        #: Special tokens are found in the text as it is.
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        #: The vocabulary writes a letter beyond ASCII as one sign for each of its bytes.
        self.signs = {i: self.cut(chr(i))[0][0] for i in range(0xDF, 0x100) if PLAIN.match(chr(i))}
        self.words, self.chunks = Memory(self.word), Memory(self.chunk)
        self.strings = pa.array([s for s, _ in sorted((self.vocab | self.special).items(), key=lambda x: x[1])])

    def word(self, word: str) -> tuple[int, ...]:
        symbols = [self.vocab.get(s, -1) for s in word[:-1]]
        symbols.append(self.vocab.get(word[-1] + self.end, -1))
        return tuple(merge_word(symbols, self.ranks, self.merges))

    def chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a run of text without blanks; no token reaches beyond it."""
        if chunk.isascii() and chunk.isalpha():
            return self.words[chunk.lower()]
        if PLAIN.fullmatch(chunk):
            words = PLAIN_WORDS.findall(chunk.lower())
            if not chunk.isascii():
                words = [w.translate(self.signs) for w in words]
        else:
            words = [w for w, _ in self.cut(self.normalize(chunk))]
        return tuple(i for w in words for i in self.words[w])

    def encode(self, text: str) -> Iterator[int]:
        for part in self.specials.split(text) if "<|" in text else (text,):
            if part in self.special:
                yield self.special[part]
            else:
                yield from chain.from_iterable(map(self.chunks.__getitem__, part.replace("\n", " ").split(" ")))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary strings of each list of ids, joined by blanks as the library does without a decoder."""
        # ``flatten`` has the values of a slice only; its offsets start where the slice does.
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.strings.take(ids.flatten())), " ")


def vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: The broadcast value of each application and vocabulary, so that a worker has one encoder however many jobs it serves.
_HELD: dict[tuple[str, str], Broadcast] = {}


def _worker_encoder(spark: SparkSession, path: str | None) -> Callable[[], WordBpe]:
    """A function that gives a Python worker its encoder.

    A broadcast value lasts as long as the worker, so the words that one task
    has merged are known to the next.
    """
    path = vocabulary_path(path)
    key = spark.sparkContext.applicationId, path
    if key not in _HELD:
        _HELD[key] = spark.sparkContext.broadcast({})
    held = _HELD[key]

    def encoder() -> WordBpe:
        if "encoder" not in held.value:
            held.value["encoder"] = WordBpe(path)
        return held.value["encoder"]

    return encoder


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, token_ids) for every row of ``docs`` (doc_id, text).

    ``path`` names a vocabulary file that every worker can read; by default
    word_bpe_49k.json in the folder TOKENIZER_DIR.  No special tokens are
    added; those written in a text are encoded as such.  A missing or empty
    text has no tokens.
    """
    encoder = _worker_encoder(docs.sparkSession, path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder()
        for texts in batches:
            flat, ends = array("i"), [0]
            for text in texts:
                flat.extend(own.encode(text.as_py()))
                ends.append(len(flat))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))

    return docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("token_ids"))


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` (token_ids) with a column ``decoded``; a missing list gives an empty text.

    An id outside the vocabulary stops the job: it was made with another one.
    """
    encoder = _worker_encoder(encoded.sparkSession, path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            parts = [encoder().decode(ids.slice(i, DECODED)) for i in range(0, len(ids), DECODED)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    none = F.array().cast("array<int>")
    return encoded.withColumn("decoded", decode(F.coalesce("token_ids", none)))

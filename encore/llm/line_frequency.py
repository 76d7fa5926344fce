"""Document quality rules with line frequencies across documents.

Lines that many documents of one host repeat are boilerplate: menus, cookie
notices, footers.  Lines are normalised and hashed, the different texts that
hold each line are counted per host, lines above the limit are taken out, and
documents of which too little is left are rejected.  Rules that need one
document only are judged beside them.

Exact copies of a document count as one text: they are duplicates, not
boilerplate.  The first document with a frequent line keeps it, so nothing
that was ever written disappears altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.text import WORD_CHAR, let, with_text, words_of


def _line_keys(text: Column) -> Column:
    """Hash and length of every line of a text, without regard to case, outer blanks and digits."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0")
    return F.transform(F.split(plain, "\n"), lambda line: F.struct(
        F.xxhash64(F.trim(line)).alias("line"), F.length(F.trim(line)).alias("n_chars")))


def _repeated_words(words: Column, window: int) -> Column:
    """Number of words that windows of ``window`` words found at least twice in the text cover."""

    def covered(hashes: Column) -> Column:
        # Equal windows lie side by side once sorted by hash; each run of two or more gives its places.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(F.transform(p, lambda x, k: F.when(
            F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"]), x["i"])), lambda i: i.isNotNull()))
        # Each repeated window adds the words that the ones before it have not covered.
        return F.aggregate(
            F.sort_array(twice), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, i: F.struct((i + window).alias("end"), (s["n"] + i + window - F.greatest(s["end"], i)).alias("n")),
            lambda s: s["n"])

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) < window, 0).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def _word_rules(text: Column, window: int) -> Column:
    """Word and line counts of a text as one struct."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.rlike(line, F.lit(WORD_CHAR)))
    return let(words_of(text), lambda words: let(lines, lambda own: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        _repeated_words(words, window).cast("long").alias("n_repeat_words"))))


def _frequent_lines(docs: DataFrame, host: str, max_texts: int) -> DataFrame:
    """(host, text_key, lines, n_chars): the frequent lines that each text has to give up."""
    lines = (docs.select(F.col(host).alias("host"), F.xxhash64("text").alias("text_key"), "doc_id",
                         F.explode(_line_keys(F.col("text"))).alias("l"))
             .where("l.n_chars > 0")
             .groupBy("host", "text_key", F.col("l.line").alias("line"), F.col("l.n_chars").alias("n_chars"))
             .agg(F.min("doc_id").alias("doc_id")))
    frequent = (lines.groupBy(F.col("host").alias("_host"), F.col("line").alias("_line"))
                .agg(F.count(F.lit(1)).alias("_texts"), F.min(F.struct("doc_id", "text_key")).alias("_first"))
                .where(F.col("_texts") > max_texts))
    return (lines.join(frequent, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")))
            .where(F.col("text_key") != F.col("_first.text_key"))
            .groupBy("host", "text_key").agg(F.collect_set("line").alias("lines"), F.sum("n_chars").alias("n_chars")))


def _judged(docs: DataFrame, host: str, max_texts: int, min_left: float, min_words: int, max_repeated: int,
            window: int) -> DataFrame:
    frequent = _frequent_lines(docs, host, max_texts).select(
        F.col("host").alias("_host"), F.col("text_key").alias("_key"), F.col("lines").alias("_frequent"),
        F.col("n_chars").alias("_lost"))
    base = docs.withColumns({
        "_counts": _word_rules(F.col("text"), window), "_text_key": F.xxhash64("text"),
        "_chars": F.aggregate(F.array_distinct(_line_keys(F.col("text"))), F.lit(0), lambda n, x: n + x["n_chars"])})
    failed = (F.col("_counts.n_words") < min_words) | (
        100 * F.col("_counts.n_repeat_words") > max_repeated * F.col("_counts.n_words"))
    depleted = F.coalesce(F.col("_chars") - F.col("_lost") < min_left * F.col("_chars"), F.lit(False))
    return (base.join(frequent, (F.col("_text_key") == F.col("_key")) & F.col(host).eqNullSafe(F.col("_host")), "left")
            .withColumns({"_failed": failed, "_kept": ~failed & ~depleted}))


def quality_report(docs: DataFrame, host: str = "source", max_texts: int = 100, min_left: float = 0.2,
                   min_words: int = 20, max_repeated: int = 30, window: int = 8) -> DataFrame:
    """Word counts and verdict for every row of ``docs`` (doc_id, text and the ``host`` column).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and n_boilerplate_chars.  A text fails
    the word rules with fewer than ``min_words`` words or when windows of
    ``window`` words found twice cover more than ``max_repeated`` percent of it.  It is
    depleted when less than ``min_left`` of its distinct lines' characters is
    left without lines that over ``max_texts`` different texts of its host hold.

    A missing text is an empty one and fails.  Documents without a host form a
    host of their own.  Repeated rows get the same verdict each.
    """
    return _judged(docs, host, max_texts, min_left, min_words, max_repeated, window).select(
        "doc_id", "_counts.n_words", "_counts.word_chars",
        "_counts.n_symbols",
        "_counts.n_dup_lines", "_counts.n_repeat_words", F.col("_failed").alias("base_failed"),
        F.col("_kept").alias("kept"), F.coalesce("_lost", F.lit(0)).cast("long").alias("n_boilerplate_chars"))


def keep_good_documents(docs: DataFrame, host: str = "source", max_texts: int = 100, min_left: float = 0.2,
                        min_words: int = 20, max_repeated: int = 30, window: int = 8) -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, without their boilerplate lines."""
    kept = _judged(docs, host, max_texts, min_left, min_words, max_repeated, window).where("_kept")
    left = F.filter(F.arrays_zip(F.split("text", "\n").alias("line"), _line_keys(F.col("text")).alias("key")),
                    lambda x: ~F.array_contains(F.col("_frequent"), x["key"]["line"]))
    text = F.when(F.col("_frequent").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda x: x["line"]), "\n"))
    return with_text(kept, text).select(*docs.columns)

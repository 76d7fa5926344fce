"""Allow or block pages by their URL with large lists of rules.

Every rule has at least one literal word.  It is filed under the word that
the fewest URLs contain; a URL's own words fetch the rules filed under them,
and only those run their regular expressions.  With tens of thousands of
rules a URL still tries only a handful.

Two kinds of rules share the index.  A site rule, such as ``example.net/en/``,
holds for a host, its subdomains and all paths that start with its path; the
longest one that fits decides.  A pattern rule uses ``*`` for anything and
``^`` for a separator or the end; it is asked only where no site rule fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Patterns over host and path.  An allowing pattern overrules blocking ones.
PATTERN_RULES = {
    "spam-*": "block", "^cheap-pills^": "block", "^adult-*^": "block", "^ads-track^": "block",
    "^casino^": "block", "^torrent^": "block", "^doubleclick^": "block", "^spam-report^": "allow",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _words(address: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(address), r"[^\p{L}\p{N}]+"), ""))


def _site_regex(rule: str) -> str:
    host, _, path = rule.partition("/")
    return rf"(?:[^/]*\.)?{re.escape(host)}{re.escape('/' + path)}"


def _pattern_regex(rule: str) -> str:
    parts = {"*": ".*", "^": r"(?:^|$|[^\w%])"}
    return ".*?" + "".join(parts.get(c, re.escape(c)) for c in rule)


def _rule_words(rule: str, site: bool) -> list[str]:
    """Words of a rule that every URL it fits has as whole words: none that the rule leaves open at either end."""
    text = f"^{rule}" if site else rule
    open_left, open_right = r"(?<![^\W_])(?<!\*)", r"(?![^\W_])(?!\*)"
    words = re.findall(open_left + r"[^\W_]+" + open_right, text.lower())
    # A word at the very end of a rule may go on in the URL, and one at the start of a pattern may have begun before.
    if words and re.search(r"[^\W_]$", text):
        words = words[:-1]
    if words and not site and re.match(r"[^\W_]", text):
        words = words[1:]
    return words


def url_verdicts(pages: DataFrame, site_rules: dict[str, str] | None = None,
                 pattern_rules: dict[str, str] | None = None, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict, pattern) for every row of ``pages`` (page_id, url).

    ``rule`` is the site rule that decided, else NULL; ``pattern`` the pattern
    rule that decided, else NULL; pages that no rule fits get ``default``.  A
    missing URL, or one without ``://``, has an empty host and path and fits no
    site rule.  Rules travel to the tasks in full: the list is part of the job.
    """
    sites = SITE_RULES if site_rules is None else site_rules
    patterns = PATTERN_RULES if pattern_rules is None else pattern_rules
    rules = ([(r, v, True, re.compile(_site_regex(r), re.S), _rule_words(r, True)) for r, v in sites.items()]
             + [(r, v, False, re.compile(_pattern_regex(r), re.S), _rule_words(r, False)) for r, v in patterns.items()])
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    address = F.concat("host", "path")
    literal = sorted({w for *_, words in rules for w in words})
    # One count for each word that a rule could be filed under; other words of the corpus never leave the executors.
    seen = {r["word"]: r["count"] for r in parts.select(F.explode(F.array_intersect(
        _words(address), F.array(*map(F.lit, literal)).cast("array<string>"))).alias("word"))
        .groupBy("word").count().collect()}
    filed: dict[str, list[tuple]] = {}
    for rule, verdict, site, regex, words in rules:
        # A rule without a whole word of its own is tried on every URL.
        filed.setdefault(min(words, key=lambda w: (seen.get(w, 0), w), default=""), []).append(
            (rule, verdict, site, regex))

    def judge(address: str, words: list[str]) -> tuple[str | None, str, str | None]:
        fits = [r for w in ("", *words) for r in filed.get(w, ()) if r[3].match(address)]
        best = max((r for r in fits if r[2]), key=lambda r: (len(r[0]), r[0]), default=None)
        if best:
            return best[0], best[1], None
        # Allowing patterns first, then by name.
        found = min((r for r in fits if not r[2]), key=lambda r: (r[1] != "allow", r[0]), default=None)
        return (None, found[1], found[0]) if found else (None, default, None)

    @F.pandas_udf("rule string, verdict string, pattern string")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for addresses, words in batches:
            yield pd.DataFrame([judge(a, w) for a, w in zip(addresses, words)], columns=["rule", "verdict", "pattern"],
                               dtype=object)

    return (parts.withColumn("_judged", verdicts(address, _words(address)))
            .select("page_id", "host", "path", "_judged.rule", "_judged.verdict", "_judged.pattern"))

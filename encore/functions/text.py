"""Text expressions: catalog number formatting, client platforms, tolerant matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duration_text(d: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Whole numbers lose their trailing '.0' (200.0 gives '200').  Spark prints the
    shortest round-tripping form; what it would print in
    scientific notation is written as plain digits.
    """
    d = F.col(d) if isinstance(d, str) else d
    whole_large = (F.abs(d) >= 1e7) & (F.abs(d) < 9e15) & (d == F.floor(d))
    printed = d.cast("string")
    # Wide enough for the 17 digits that a double can need on either side of these bounds.
    places = F.when(F.abs(d) < 1, printed.cast("decimal(38,30)").cast("string")).otherwise(
        printed.cast("decimal(38,12)").cast("string"))
    plain = F.regexp_replace(places, r"\.?0+$", "")
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(whole_large, d.cast("bigint").cast("string"))
            .when(F.contains(printed, F.lit("E")) & (F.abs(d) > 1e-12) & (F.abs(d) < 1e25), plain)
            .otherwise(F.regexp_replace(d.cast("string"), r"\.0$", "")))


def platform(user_agent: Column | str) -> Column:
    """Client platform: the text after the first '(' up to the next ';' or ')', trimmed.

    'unknown' when the browser string is NULL or holds no '('.
    """
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    inner = F.regexp_extract(ua, r"\(([^;)]*)", 1)
    has_paren = F.instr(ua, "(") > 0
    return F.when(ua.isNull() | ~has_paren, F.lit("unknown")).otherwise(
        F.regexp_replace(inner, r"^\s+|\s+$", ""))


def _normalize_one(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@F.pandas_udf(T.StringType())
def match_key(s: pd.Series) -> pd.Series:
    """Tolerant comparison key: NFC, trimmed, inner blanks collapsed, lower case.

    Python is used because Spark has no Unicode normalization function; the
    work is Arrow-batched and the per-value helper is tiny.
    """
    return s.map(_normalize_one)


@F.pandas_udf(T.ArrayType(T.StringType()))
def title_tokens(s: pd.Series) -> pd.Series:
    """Distinct word tokens of a title after NFC and lower-casing.

    Words are split on white space and punctuation; empty pieces are dropped.
    """
    import regex

    splitter = regex.compile(r"[\s\p{P}]+")

    def tok(x):
        if x is None:
            return None
        parts = splitter.split(unicodedata.normalize("NFC", x).lower())
        return sorted({p for p in parts if p})

    return s.map(tok)

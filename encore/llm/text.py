"""Text expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: blank, tab and the line and page ends of ASCII.
BLANKS = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """Words of a text: runs of anything but white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text; a column ``n_chars`` is kept in step with it."""
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns(changed)


def unused_names(docs: DataFrame, *names: str) -> list[str]:
    """These names, each with as many underscores in front as it takes to differ from the columns of ``docs``."""
    taken = max((len(c) - len(c.lstrip("_")) for c in docs.columns), default=0)
    return ["_" * (taken + 1) + name for name in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where the optimizer moves or repeats expressions.

    A column used inside a lambda may be replaced by what defines it, and then
    runs again for every element of an array.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))

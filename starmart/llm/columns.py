"""Column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: the space and \t \n \v \f \r.
BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it, inner functions included."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _split_trimmed(text: Column) -> Column:
    """The words of a text that begins and ends with one; single blanks are split without a pattern, which is faster."""
    odd = text.rlike(r"[\x09\x0B-\x0D]|[ \n]{2}")
    return F.when(odd, F.split(text, r"[\x20\x09-\x0D]+")).otherwise(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "))


def words(text: Column) -> Column:
    """The words between ASCII white space; none for null."""
    return let(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
        lambda trimmed: F.when(trimmed == "", F.array().cast("array<string>")).otherwise(_split_trimmed(trimmed)),
    )


def count_words(trimmed: Column) -> Column:
    """How many words a text without outer blanks has; where single spaces part them, from its length alone."""
    spaces = F.char_length(trimmed) - F.char_length(F.replace(trimmed, F.lit(" "), F.lit("")))
    odd = trimmed.rlike(r"[\x09-\x0D]| {2}")
    return F.when(trimmed == "", 0).when(odd, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(spaces + 1)

"""Column expressions on text that several corpus jobs share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What counts as white space: \x09 to \x0D and the space.
BLANKS = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def pieces(text: Column, gap: str) -> Column:
    """The stretches of ``text`` between matches of ``gap``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def words(text: Column) -> Column:
    """The words of ``text`` between white space; none for null."""
    return pieces(text, r"[ \t-\r]+")


def runs(items: Column, n: int) -> Column:
    """A 64-bit hash of every ``n`` neighbouring items, in order; none if there are fewer.

    ``items`` should be a plain column: an expression would be worked out anew for every item.
    """
    places = F.when(F.size(items) >= n, F.sequence(F.lit(0), F.size(items) - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.lit(n), *(F.get(items, i + k) for k in range(n))))


def settled(rows: DataFrame) -> DataFrame:
    """``rows`` as they are, behind a step that later filters are not moved in front of.

    Moved there, a filter would repeat the expressions it reads, those on arrays once for every item.
    """
    return rows.select(F.inline(F.array(F.struct(*(F.col(f"`{c}`") for c in rows.columns)))))

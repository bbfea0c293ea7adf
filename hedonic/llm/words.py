"""Words and runs of words as column expressions.

A word is a maximal run of ASCII letters and digits and of characters beyond
ASCII; A-Z count as a-z, other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; ``lower`` does just that, and faster, where all is ASCII."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def words_of(text: Column) -> Column:
    """The words, in order; a null text has none."""
    def inner(parts: Column) -> Column:
        """Without the empty strings before a first and after a last separator."""
        before = (F.get(parts, F.lit(0)) == "").cast("int")
        after = (F.get(parts, F.size(parts) - 1) == "").cast("int")
        return F.slice(parts, before + 1, F.greatest(F.size(parts) - before - after, F.lit(0)))
    return let(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN), inner)


def up_to(n: Column) -> Column:
    """0, 1, ... n - 1; empty if n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def run_hashes(words: Column, size: int) -> Column:
    """A hash for every word and those after it, ``size`` in all; the last ones have fewer."""
    return let(words, lambda w: F.transform(
        w, lambda word, i: F.xxhash64(word, *(F.get(w, i + step) for step in range(1, size)))))

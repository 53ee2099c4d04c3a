"""Column expressions for words and word shingles."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII stay as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def space_joined(text: Column, separators: str = r"\x20\x09-\x0D") -> Column:
    """The words of ``text`` joined by one space: runs of ``separators`` end words. Null counts as empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{separators}]+", " "))


def shingles(words: Column, n: int) -> Column:
    """Every run of ``n`` words of a space-joined text, in order, repeats included.

    A text with fewer words gives its whole word sequence, one without words
    an empty array.
    """
    word, more = "[^ ]++", "(?: [^ ]++)"
    short = rf"|\A{word}{more}{{0,{n - 2}}}+\z" if n > 1 else ""
    return F.regexp_extract_all(words, F.lit(rf"(?:^| )(?=({word}{more}{{{n - 1}}}{short}))"), F.lit(1))

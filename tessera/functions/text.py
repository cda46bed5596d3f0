"""Tokens and document names of text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by runs of ASCII space or tab; every other character, other Unicode
# spaces included, belongs to a word.
WORD_SEPARATOR = "[ \t]+"


def base_name(path: str | Column) -> Column:
    """Text after the last '/' of a path: files of one name in different folders share it."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def split_words(line: str | Column) -> Column:
    """All pieces of a line between separator runs, empty pieces included.

    A leading separator run yields an empty piece 0, so the real words keep their positions
    once empty pieces are dropped.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, WORD_SEPARATOR, -1)

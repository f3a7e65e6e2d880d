"""Column expressions that split text lines into tokens.

All splitting follows one rule: a token is a maximal run of characters that
are not separators, so leading, trailing and repeated separators never yield
empty tokens.  Everything here is a built-in Spark expression, so it runs in
the JVM inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of free text: space, carriage return and line feed.  Tabs and
# punctuation stay inside tokens.
WORD_SEPARATORS = " \r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(col: Column | str, separators: str = " ") -> Column:
    """Split ``col`` at any of the given separator characters, dropping empty tokens.

    ``split_tokens(value, ",")`` gives the comma fields of a CSV-like line
    without quoting rules; ``split_tokens(value, WORD_SEPARATORS)`` gives the
    words of free text.  A null input gives null.
    """
    if len(separators) == 1:
        pattern = re.escape(separators)
    else:
        pattern = "[" + "".join(re.escape(ch) for ch in separators) + "]"
    return F.array_remove(F.split(_col(col), pattern), "")


def words(col: Column | str) -> Column:
    """The words of a text line: maximal runs of characters other than space, CR and LF."""
    return split_tokens(col, WORD_SEPARATORS)


def token(tokens: Column, position: int) -> Column:
    """The 1-based ``position``-th token, or null when the line is shorter."""
    return F.get(tokens, position - 1)


def tokens_from(tokens: Column, position: int, sep: str = " ") -> Column:
    """Tokens from 1-based ``position`` onward joined by ``sep`` ('' when none)."""
    rest = F.slice(tokens, position, F.greatest(F.size(tokens) - position + 1, F.lit(0)))
    return F.array_join(rest, sep)

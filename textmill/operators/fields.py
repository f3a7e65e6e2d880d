"""Field-level steps on delimited lines: counting, picking and checking fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.tokens import split_tokens, token
from textmill.functions.values import not_blank


def field_count_filter(lines: DataFrame, sep: str, n: int, col: str = "value") -> DataFrame:
    """Keep lines with exactly ``n`` tokens when split at ``sep`` (empty tokens dropped)."""
    return lines.filter(F.size(split_tokens(col, sep)) == n)


def field_project(lines: DataFrame, sep: str, names: Sequence[str], col: str = "value") -> DataFrame:
    """Add the first ``len(names)`` tokens of ``col`` as columns; missing tokens are null, extras ignored."""
    tokens = split_tokens(col, sep)
    return lines.select("*", *[token(tokens, i + 1).alias(name) for i, name in enumerate(names)])


def non_blank_filter(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is null, empty or only whitespace."""
    return df.filter(not_blank(col))

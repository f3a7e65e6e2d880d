"""Integer lines: strict parsing, the floored maximum and the quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.values import integer_problem, strict_long


def parse_integer_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add ``n`` (the strict 64-bit value or null) and ``reason`` (why it is bad, or null)."""
    return lines.withColumn("n", strict_long(col)).withColumn("reason", integer_problem(col))


def max_value(parsed: DataFrame, col: str = "n", floor: int | None = 0) -> DataFrame:
    """One row ``max_value``: the largest non-null ``col``, never below ``floor``.

    Each task keeps one partial maximum, so only one value per task crosses
    the shuffle.  ``floor=None`` gives the plain SQL maximum (null when empty).
    """
    largest = F.max(col)
    if floor is not None:
        largest = F.greatest(F.coalesce(largest, F.lit(floor)), F.lit(floor)).cast("bigint")
    return parsed.agg(largest.alias("max_value"))


def max_value_per_file(parsed: DataFrame, col: str = "n", floor: int = 0) -> DataFrame:
    """Per path: floored maximum of valid values and the counts of valid and bad lines."""
    return parsed.groupBy("path").agg(
        F.greatest(F.coalesce(F.max(col), F.lit(floor)), F.lit(floor)).cast("bigint").alias("max_value"),
        F.count(col).alias("valid_lines"),
        F.count_if(F.col(col).isNull()).alias("bad_lines"),
    )


def integer_quarantine(parsed: DataFrame) -> DataFrame:
    """``(path, offset, value, reason)`` for every line that is not a strict integer."""
    return parsed.filter(F.col("reason").isNotNull()).select("path", "offset", "value", "reason")

"""Token counting over text lines.

Counting is a grouped aggregation with map-side partial counts, so a very
frequent word is combined inside every map task before the shuffle and never
arrives at one reducer as millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.tokens import WORD_SEPARATORS, split_tokens


def explode_tokens(
    df: DataFrame,
    col: str = "value",
    keep: Sequence[str] = (),
    separators: str = WORD_SEPARATORS,
    name: str = "word",
) -> DataFrame:
    """One row per token of ``col``, with the ``keep`` columns; empty lines give no row."""
    return df.select(*keep, F.explode(split_tokens(col, separators)).alias(name))


def count_tokens(df: DataFrame, col: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, word, cnt)``: occurrences of each token, optionally per group."""
    tokens = explode_tokens(df, col, keep=by)
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, cnt)``: how often each token occurs over all lines, repeats included."""
    return count_tokens(lines, col)


def distinct_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word)``: each token once, however many lines hold it."""
    return explode_tokens(lines, col).distinct()


def word_count_per_file(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(path, word, cnt)``: token occurrences counted separately for each file."""
    return count_tokens(lines, col, by=("path",))


def total_tokens(lines: DataFrame, col: str = "value") -> Column:
    """Aggregate expression: the number of tokens over all lines."""
    return F.sum(F.size(split_tokens(col, WORD_SEPARATORS))).cast("bigint")


def top_k_per_group(
    counts: DataFrame, group: str, key: str = "word", cnt: str = "cnt", k: int = 10, spread: int = 64
) -> DataFrame:
    """The ``k`` rows with the highest ``cnt`` per ``group`` (ties by ``key``), with ``rank``.

    Two rounds keep any one group out of a single task: each group is first
    cut into ``spread`` slices by a hash of the key and trimmed to ``k`` rows
    per slice, so the second ranking sees at most ``spread * k`` rows per group.
    """
    order = [F.col(cnt).desc(), F.col(key).asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(spread)))
    first = sliced.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
    survivors = first.filter(F.col("_r") <= k).drop("_r", "_slice")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def count_word_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(first, second, cnt)``: occurrences of adjacent word pairs inside each line.

    Pairs never cross lines; a line with fewer than two words gives none.
    The pairs come from zipping the word array with itself shifted by one,
    which is linear in the line length, and like single-word counts they are
    counted partially on each task first.
    """
    tokens = lines.select(split_tokens(col, WORD_SEPARATORS).alias("_t"))
    n = F.size("_t")
    pairs = F.arrays_zip(F.slice("_t", 1, n - 1).alias("first"), F.slice("_t", 2, n - 1).alias("second"))
    exploded = tokens.filter(n >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("cnt")
    )

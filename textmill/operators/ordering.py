"""Total orders, 1-based positions and the fixed-range bucketed sort.

Positions are computed without funnelling rows into one task.  The rows are
range-partitioned and sorted by the order; each row is tagged with its task
and its index inside the task; the tagged rows are written to the work area
so the tags stay fixed; then a table with one row per (task, group) gives
each task its starting position.  That table is bounded by the number of
tasks plus the number of groups, so it is broadcast, and a row's position is
its task's start plus its index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.tokens import split_tokens, token
from textmill.functions.values import integer_problem, strict_long
from textmill.session import materialize

# Bits of a monotonically increasing id that hold the row index in its task.
_ROW_INDEX_MASK = (1 << 33) - 1


def range_bucket(key: Column | str, n: int = 3, max_value: int = 100) -> Column:
    """Fixed-width range of an integer key: ``key div (max_value div n + 1)``.

    Keys at or above ``max_value`` go to the last range ``n - 1``; division
    truncates toward zero, so with the defaults -33..33 give 0, 34..67 give 1
    and 68 upward give 2.  With ``n <= 1`` everything is range 0.
    """
    k = F.col(key) if isinstance(key, str) else key
    if n <= 1:
        return F.lit(0)
    width = max_value // n + 1
    return F.when(k >= max_value, F.lit(n - 1)).otherwise((k / F.lit(width)).cast("bigint")).cast("int")


def _running_before(col: str, window) -> Column:
    """Sum of ``col`` over the rows before the current one in ``window`` (0 for the first)."""
    return F.coalesce(F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: str | None = None,
    label: str = "ordered",
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    With ``group_by`` the positions restart at 1 for every value of that
    column, and rows are ordered by the group first.  Rows that tie on every
    order column take consecutive positions in an unspecified order.  The
    group count should stay small (it bounds the broadcast offset table).
    """
    order = ([F.col(group_by).asc()] if group_by else []) + list(order_by)
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_INDEX_MASK)).alias("_index"),
    )
    frozen = materialize(tagged, label)

    keys = ["_task"] + ([group_by] if group_by else [])
    sizes = frozen.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    if group_by:
        # Rows of the same group in earlier tasks, and rows of earlier groups
        # in the same task (a task holds a contiguous run of groups).
        starts = sizes.select(
            *keys,
            _running_before("_rows", Window.partitionBy(group_by).orderBy("_task")).alias("_before"),
            _running_before("_rows", Window.partitionBy("_task").orderBy(group_by)).alias("_skip"),
        )
    else:
        starts = sizes.select(
            *keys,
            _running_before("_rows", Window.orderBy("_task")).alias("_before"),
            F.lit(0).cast("bigint").alias("_skip"),
        )
    joined = frozen.join(F.broadcast(starts), keys)
    pos = (F.col("_before") + F.col("_index") - F.col("_skip") + 1).cast("bigint")
    return joined.select(*df.columns, pos.alias(name))


def parse_count_lines(lines: DataFrame, col: str = "value", lower_bound: int | None = -34) -> DataFrame:
    """Parse 'label count' lines: add ``sort_key`` and ``reason`` (null when usable).

    A line is split at spaces with empty tokens dropped.  ``reason`` is
    'token_count' for other than 2 tokens, 'not_integer' when the count is
    not a strict 64-bit integer, and 'below_range' when it is at or below
    ``lower_bound`` (no bound when ``None``).
    """
    tokens = split_tokens(col, " ")
    count_text = token(tokens, 2)
    key = strict_long(count_text)
    reason = F.when(F.size(tokens) != 2, F.lit("token_count")).when(integer_problem(count_text).isNotNull(), F.lit("not_integer"))
    if lower_bound is not None:
        reason = reason.when(key <= lower_bound, F.lit("below_range"))
    return lines.withColumn("sort_key", F.when(F.size(tokens) == 2, key)).withColumn("reason", reason)


def _order(df: DataFrame, key: str, tie: str) -> list[Column]:
    """``key`` descending, ``tie`` ascending, then the line's ``path, offset`` when present.

    The last two make every row's sort key distinct, so even one line
    repeated across a third of the input is split between range partitions
    instead of landing in one task.  Rows equal in ``key`` and ``tie`` are
    interchangeable, so this does not change any result.
    """
    extra = [F.col(c).asc() for c in ("path", "offset") if c in df.columns]
    return [F.col(key).desc(), F.col(tie).asc(), *extra]


def sort_desc(df: DataFrame, key: str, tie: str = "line") -> DataFrame:
    """Rows ordered by ``key`` descending, ties by ``tie`` ascending, with positions."""
    return number_rows(df, _order(df, key, tie), label="sort-desc")


def bucketed_sort(
    df: DataFrame, key: str, tie: str = "line", n: int = 3, max_value: int = 100
) -> DataFrame:
    """Add ``bucket`` (the fixed key range) and ``pos`` (position inside the bucket).

    Inside each bucket rows run by ``key`` descending, then ``tie``
    ascending; buckets ascend, so the concatenation is not globally sorted.
    Unlike one reducer per range, the work is spread over all tasks however
    the keys are skewed across the ranges.
    """
    with_bucket = df.withColumn("bucket", range_bucket(key, n, max_value))
    return number_rows(with_bucket, _order(df, key, tie), group_by="bucket", label="bucketed-sort")


def bucket_order(key: str, tie: str = "line", df: DataFrame | None = None) -> list[Column]:
    """Sort order that writes each bucket's rows in position order."""
    rest = _order(df, key, tie) if df is not None else [F.col(key).desc(), F.col(tie).asc()]
    return [F.col("bucket").asc(), *rest]

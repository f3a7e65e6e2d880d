"""Durations named in log messages, and exact percentiles of whole numbers per group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.operators import logs
from textmill.session import materialize

# A token of digits whose next token is 'ms'; tokens of a message have one space between them.
DURATION_PATTERN = r"(?<![^ ])([0-9]+)(?= ms(?: |\z))"


def exact_percentiles(rows: DataFrame, group: str, value: str, percents: Mapping[str, int], count: str = "n") -> DataFrame:
    """Per ``group``: the number of rows as ``count``, and for each named percent the least value that so many rows don't exceed.

    ``value`` is a whole number from 0.  Rows are first counted by value.  The
    values of a group are then cut into slices by their ten leading bits, so
    that no task has to sort all of them, and sums over slices carry on.
    """
    shift = F.greatest(F.length(F.bin("_value")) - 10, F.lit(0))
    counted = rows.groupBy(group, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_shift", shift)
    sliced = counted.withColumn("_slice", F.col("_shift") * 1024 + F.expr("shiftright(_value, _shift)"))
    sliced = materialize(sliced.drop("_shift"), "value-counts")
    everything = Window.partitionBy(group)
    earlier = everything.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(group, "_slice").agg(F.sum("_rows").alias("_held"))
    slices = slices.select(group, "_slice", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"), F.sum("_held").over(everything).alias("_all"))
    own = Window.partitionBy(group, "_slice").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = sliced.withColumn("_own", F.sum("_rows").over(own)).join(slices, [group, "_slice"])
    enough = lambda percent: (F.col("_before") + F.col("_own")) * 100 >= F.col("_all") * percent
    least = [F.min(F.when(enough(percent), F.col("_value"))).alias(name) for name, percent in percents.items()]
    return reached.groupBy(group).agg(F.max("_all").alias(count), *least)


def operation_times(lines: DataFrame) -> DataFrame:
    """Per logger, the durations in its messages: ``durations, median_ms, p99_ms, max_ms``.

    'Served 12 blocks in 340 ms' names one duration, 340.  Numbers beyond 64
    bits are left out, and so are loggers without any duration.
    """
    fields = logs.log_fields(lines).filter(F.col("is_record") & ~F.col("short_time"))
    found = F.regexp_extract_all("message", F.lit(DURATION_PATTERN), F.lit(1)).alias("found")
    named = logs.distinct_lines(fields.select(*logs.LINE_KEY, "logger", found).filter(F.size("found") > 0), ["logger", "found"])
    times = named.select("logger", F.explode("found").alias("digits")).select("logger", F.col("digits").try_cast("bigint").alias("ms"))
    return exact_percentiles(times.filter("ms is not null"), "logger", "ms", {"median_ms": 50, "p99_ms": 99, "max_ms": 100}, "durations")

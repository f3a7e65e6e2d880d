"""Jobs over 'label count' lines: the fixed-range bucketed sort, the total order and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import fields, ordering, sketches
from textmill.plans.sql_parts import INTEGER_SHAPE, SPACE_TOKENS
from textmill.session import fresh_dir
from textmill.sources.sinks import check_output
from textmill.sources.tables import read_lines

_COUNT_LINES = f"""
parsed AS (
  SELECT path, "offset", value, tk,
         CASE WHEN len(tk) = 2 AND regexp_full_match(tk[2], {INTEGER_SHAPE}) THEN TRY_CAST(tk[2] AS BIGINT) END AS k
  FROM (SELECT path, "offset", value, {SPACE_TOKENS} AS tk FROM freq_lines)
),
valid AS (SELECT value AS line, k FROM parsed WHERE k IS NOT NULL AND k > -34),
bucketed AS (
  SELECT line, k, CAST(CASE WHEN k >= 68 THEN 2 WHEN k >= 34 THEN 1 ELSE 0 END AS INTEGER) AS bucket FROM valid
)
"""

BUCKETED_SORT_SQL = f"""
WITH {_COUNT_LINES}
SELECT bucket, line, k AS sort_key, row_number() OVER (PARTITION BY bucket ORDER BY k DESC, line) AS pos FROM bucketed
"""

FREQUENCY_SORT_DESC_SQL = f"""
WITH {_COUNT_LINES}
SELECT value AS line, k AS sort_key, row_number() OVER (ORDER BY k DESC, value) AS pos FROM parsed WHERE k IS NOT NULL
"""

RANGE_BUCKET_COUNTS_SQL = f"""
WITH {_COUNT_LINES}
SELECT bucket, count(*) AS lines, min(k) AS min_key, max(k) AS max_key FROM bucketed GROUP BY bucket
"""

SORT_LINE_QUARANTINE_SQL = f"""
WITH {_COUNT_LINES}
SELECT path, "offset", value,
       CASE WHEN len(tk) <> 2 THEN 'token_count' WHEN k IS NULL THEN 'not_integer' ELSE 'below_range' END AS reason
FROM parsed WHERE len(tk) <> 2 OR k IS NULL OR k <= -34
"""

TWO_TOKEN_COUNT_LINES_SQL = f"""
SELECT path, "offset", value FROM (SELECT path, "offset", value, {SPACE_TOKENS} AS tk FROM freq_lines) WHERE len(tk) = 2
"""


def valid_count_lines(lines: DataFrame, lower_bound: int | None = -34) -> DataFrame:
    """``(line, sort_key, path, offset)`` of usable 'label count' lines, repeats kept."""
    parsed = ordering.parse_count_lines(lines, lower_bound=lower_bound)
    return parsed.filter(F.col("reason").isNull()).select(F.col("value").alias("line"), "sort_key", "path", "offset")


def sort_quarantine(lines: DataFrame) -> DataFrame:
    """``(path, offset, value, reason)`` of lines the bucketed sort cannot use."""
    parsed = ordering.parse_count_lines(lines)
    return parsed.filter(F.col("reason").isNotNull()).select("path", "offset", "value", "reason")


def write_bucketed_sort(lines: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Replace ``out_dir`` with one ``bucket=N`` folder per count range, lines in position order.

    One range shuffle sorts by bucket, count descending and line; the
    partitioned write keeps that order, so the part files of a bucket folder
    taken in name order list its lines by position.  Lines with a bad count
    go to ``quarantine_dir`` as a Parquet table.
    """
    check_output(out_dir, [lines])
    check_output(quarantine_dir, [lines])
    sort_quarantine(lines).filter(F.col("reason") != "token_count").write.mode("overwrite").parquet(quarantine_dir)
    valid = valid_count_lines(lines).withColumn("bucket", ordering.range_bucket("sort_key"))
    ordered = valid.orderBy(*ordering.bucket_order("sort_key", df=valid))
    ordered.select(F.col("line").alias("value"), "bucket").write.mode("overwrite").partitionBy("bucket").text(out_dir)


def bucketed_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 'label count' lines in three fixed count ranges, each by count descending."""
    lines = read_lines(spark, tables_dir, "freq_lines")
    out = fresh_dir(spark, "bucketed_sort")
    write_bucketed_sort(lines, out, out + "-quarantine")
    ranked = ordering.bucketed_sort(valid_count_lines(lines), "sort_key")
    return ranked.select("bucket", "line", "sort_key", "pos")


def frequency_sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid 'label count' lines in one total order, largest count first."""
    valid = valid_count_lines(read_lines(spark, tables_dir, "freq_lines"), lower_bound=None)
    return ordering.sort_desc(valid, "sort_key").select("line", "sort_key", "pos")


def range_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How valid lines spread over the three fixed count ranges."""
    valid = valid_count_lines(read_lines(spark, tables_dir, "freq_lines"))
    return valid.groupBy(ordering.range_bucket("sort_key").alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("sort_key").alias("min_key"), F.max("sort_key").alias("max_key")
    )


def sort_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the bucketed sort cannot use, with the reason."""
    return sort_quarantine(read_lines(spark, tables_dir, "freq_lines"))


def approx_sort_key_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts at the 1/3 and 2/3 quantiles: boundaries of three equally full ranges."""
    valid = valid_count_lines(read_lines(spark, tables_dir, "freq_lines"))
    return sketches.approx_integer_quantiles(valid, "sort_key", [1 / 3, 2 / 3]).withColumnRenamed("value", "boundary")


def two_token_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'label count' lines with exactly two space-separated tokens, whatever the count token holds."""
    return fields.field_count_filter(read_lines(spark, tables_dir, "freq_lines"), " ", 2)

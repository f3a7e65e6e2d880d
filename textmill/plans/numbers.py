"""Jobs over files of one integer per line: the floored maximum and bad-line quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import numbers
from textmill.plans.sql_parts import INTEGER_SHAPE
from textmill.session import fresh_dir
from textmill.sources.sinks import check_output, text_sink
from textmill.sources.tables import read_lines

MAX_VALUE_SQL = f"""
SELECT CAST(greatest(coalesce(max(TRY_CAST(value AS BIGINT)) FILTER (WHERE regexp_full_match(value, {INTEGER_SHAPE})), 0), 0) AS BIGINT) AS max_value
FROM number_lines
"""

NUMBER_LINE_QUARANTINE_SQL = f"""
SELECT path, "offset", value,
       CASE WHEN NOT regexp_full_match(value, {INTEGER_SHAPE}) THEN 'not_integer' ELSE 'out_of_range' END AS reason
FROM number_lines
WHERE NOT regexp_full_match(value, {INTEGER_SHAPE}) OR TRY_CAST(value AS BIGINT) IS NULL
"""

MAX_VALUE_PER_FILE_SQL = f"""
SELECT path,
       CAST(greatest(coalesce(max(n), 0), 0) AS BIGINT) AS max_value,
       count(n) AS valid_lines,
       count(*) - count(n) AS bad_lines
FROM (SELECT path, CASE WHEN regexp_full_match(value, {INTEGER_SHAPE}) THEN TRY_CAST(value AS BIGINT) END AS n
      FROM number_lines)
GROUP BY path
"""


def write_max_value(lines: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Write the floored maximum as one text line to ``out_dir`` and bad lines to ``quarantine_dir``.

    Bad lines never stop the job; they are kept with their reason as a
    Parquet table.
    """
    check_output(quarantine_dir, [lines])
    parsed = numbers.parse_integer_lines(lines)
    numbers.integer_quarantine(parsed).write.mode("overwrite").parquet(quarantine_dir)
    text_sink(numbers.max_value(parsed), out_dir, ["max_value"], inputs=[lines])


def max_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest valid integer of ``number_lines``, floored at zero, read back from its text output."""
    out = fresh_dir(spark, "max_value")
    write_max_value(read_lines(spark, tables_dir, "number_lines"), out, out + "-quarantine")
    return spark.read.text(out, lineSep="\n").select(F.col("value").cast("bigint").alias("max_value"))


def number_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of ``number_lines`` that are not strict 64-bit integers, with the reason."""
    return numbers.integer_quarantine(numbers.parse_integer_lines(read_lines(spark, tables_dir, "number_lines")))


def max_value_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: floored maximum and the counts of valid and bad lines."""
    return numbers.max_value_per_file(numbers.parse_integer_lines(read_lines(spark, tables_dir, "number_lines")))

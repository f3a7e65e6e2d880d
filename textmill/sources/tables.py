"""Line tables: text files held one line per row.

A line table has ``path string`` (the file), ``offset bigint`` (byte offset of
the line, so file order is ascending offset within a path) and ``value
string`` (the line without its break).  Rows with equal ``(path, offset)``
are copies of one line.  Reading a Parquet line table lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ("path", "offset", "value")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one Parquet dataset per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a line table, keeping only ``path, offset, value``."""
    return read_table(spark, tables_dir, name).select(*LINE_COLUMNS)

"""Reports over the ``fs_listing`` table of a shared file system."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from textmill.operators import filesystem
from textmill.sources.tables import read_table

# End of the listing period minus 90 days: files unused since then are cold.
COLD_CUTOFF = dt.datetime(2024, 12, 28, tzinfo=dt.timezone.utc)

FILE_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS name, length, mtime AS modified
FROM fs_listing WHERE NOT is_dir AND length > 0 AND NOT regexp_matches(path, '(^|/)[_.]')
"""

STORAGE_BY_OWNER_SQL = """
SELECT owner, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes, CAST(sum(length * replication) AS BIGINT) AS raw_bytes
FROM fs_listing WHERE NOT is_dir GROUP BY owner
"""

SMALL_FILES_BY_DIRECTORY_SQL = """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS files,
       count(*) FILTER (WHERE length < 1048576) AS small_files, CAST(sum(length) AS BIGINT) AS bytes
FROM fs_listing WHERE NOT is_dir GROUP BY 1
"""

DIRECTORY_SIZE_ROLLUP_SQL = """
SELECT d.path AS directory, count(f.path) AS files, CAST(coalesce(sum(f.length), 0) AS BIGINT) AS bytes
FROM (SELECT path FROM fs_listing WHERE is_dir) d
LEFT JOIN (SELECT path, length FROM fs_listing WHERE NOT is_dir) f ON starts_with(f.path, d.path || '/')
GROUP BY d.path
"""

FILES_MODIFIED_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', mtime) AS DATE) AS day, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes
FROM fs_listing WHERE NOT is_dir GROUP BY 1
"""

COLD_FILES_BY_OWNER_SQL = """
SELECT owner, count(*) AS files,
       count(*) FILTER (WHERE coalesce(atime, mtime) < TIMESTAMPTZ '2024-12-28 00:00:00+00') AS cold_files,
       CAST(coalesce(sum(length) FILTER (WHERE coalesce(atime, mtime) < TIMESTAMPTZ '2024-12-28 00:00:00+00'), 0) AS BIGINT) AS cold_bytes
FROM fs_listing WHERE NOT is_dir GROUP BY owner
"""

OWNER_GROWTH_PER_MONTH_SQL = """
SELECT owner, CAST(date_trunc('month', CAST(timezone('UTC', mtime) AS DATE)) AS DATE) AS month, count(*) AS files,
       CAST(sum(length) AS BIGINT) AS bytes
FROM fs_listing WHERE NOT is_dir GROUP BY 1, 2
"""

STALE_DIRECTORIES_SQL = """
SELECT d.path AS directory, count(*) AS files, CAST(sum(f.length) AS BIGINT) AS bytes, max(f.mtime) AS newest
FROM (SELECT path FROM fs_listing WHERE is_dir) d
JOIN (SELECT path, length, mtime FROM fs_listing WHERE NOT is_dir) f ON starts_with(f.path, d.path || '/')
GROUP BY d.path
HAVING max(f.mtime) < TIMESTAMPTZ '2024-12-28 00:00:00+00'
"""

PUBLIC_FILE_AUDIT_SQL = """
SELECT f.path, f.owner, f.length, count(d.path) AS barriers, arg_max(d.path, length(d.path)) AS nearest_barrier
FROM fs_listing f
LEFT JOIN fs_listing d ON d.is_dir AND substr(d.permission, 9, 1) NOT IN ('x', 't') AND starts_with(f.path, d.path || '/')
WHERE NOT f.is_dir AND substr(f.permission, 7, 1) = 'r' GROUP BY ALL
"""


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fs_listing")


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files with name, size and modification time."""
    return filesystem.file_inventory(_listing(spark, tables_dir))


def storage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: files, bytes and replicated bytes."""
    return filesystem.storage_by_owner(_listing(spark, tables_dir))


def small_files_by_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory: direct files, small files and bytes."""
    return filesystem.small_files_by_directory(_listing(spark, tables_dir))


def directory_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory: files and bytes beneath it at any depth."""
    return filesystem.directory_size_rollup(_listing(spark, tables_dir))


def files_modified_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of last modification: files and bytes."""
    return filesystem.files_modified_per_day(_listing(spark, tables_dir))


def cold_files_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: files, and files not used since the cold cutoff with their bytes."""
    return filesystem.cold_files_by_owner(_listing(spark, tables_dir), COLD_CUTOFF)


def owner_growth_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and UTC month of last modification: files and bytes, to follow storage growth."""
    return filesystem.owner_growth_per_month(_listing(spark, tables_dir))


def stale_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories whose newest file below them predates the cold cutoff, with files and bytes."""
    return filesystem.stale_directories(_listing(spark, tables_dir), COLD_CUTOFF)


def public_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that every user may read, with the folders above them that still keep others out."""
    return filesystem.public_files(_listing(spark, tables_dir))

"""Reports over a file-system listing: inventory, storage, small files, rollups, age.

The listing has one row per file or directory with ``path, is_dir, length,
replication, block_size, owner, owner_group, permission, mtime, atime``.
Every report is a grouped aggregation with partial aggregation, so an owner
or a directory that holds most entries is combined on each task first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.values import ancestor_directories, last_path_component, parent_directory, utc_day

# A component starting with '_' or '.' marks job markers and hidden files.
HIDDEN_COMPONENT_PATTERN = r"(\A|/)[_.]"

SMALL_FILE_BYTES = 1_048_576


def files_only(listing: DataFrame) -> DataFrame:
    """Entries that are not directories."""
    return listing.filter(~F.col("is_dir"))


def file_inventory(listing: DataFrame) -> DataFrame:
    """``(path, name, length, modified)`` of data files: non-empty, not hidden, not markers."""
    data = files_only(listing).filter((F.col("length") > 0) & ~F.col("path").rlike(HIDDEN_COMPONENT_PATTERN))
    return data.select("path", last_path_component("path").alias("name"), "length", F.col("mtime").alias("modified"))


def storage_by_owner(listing: DataFrame) -> DataFrame:
    """Per owner: file count, bytes and bytes times replication."""
    return files_only(listing).groupBy("owner").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.col("length") * F.col("replication")), F.lit(0)).cast("bigint").alias("raw_bytes"),
    )


def small_files_by_directory(listing: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per directory with direct files: files, files under ``small_bytes`` and their bytes."""
    files = files_only(listing).withColumn("directory", parent_directory("path"))
    return files.groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("length") < small_bytes).alias("small_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def directory_size_rollup(listing: DataFrame) -> DataFrame:
    """Per listed directory: files and bytes beneath it at any depth (0 when none).

    Each file is counted once for every ancestor directory: the rows grow
    with path depth, not with the number of directories, and the hot top
    directories are summed partially on each task before the shuffle.
    """
    files = files_only(listing).select(F.explode(ancestor_directories("path")).alias("directory"), "length")
    sums = files.groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )
    dirs = listing.filter(F.col("is_dir")).select(F.col("path").alias("directory"))
    joined = dirs.join(sums, "directory", "left")
    return joined.select(
        "directory",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def files_modified_per_day(listing: DataFrame) -> DataFrame:
    """Per UTC day of last modification: file count and bytes."""
    return files_only(listing).groupBy(utc_day("mtime").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")
    )


def cold_files_by_owner(listing: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per owner: files, and files (and their bytes) last used before ``cutoff``.

    Last use is the access time, or the modification time where access times
    are not kept.  ``cutoff`` must be timezone-aware.
    """
    if cutoff.tzinfo is None:
        raise ValueError("cutoff must carry a time zone")
    cutoff_micros = int(cutoff.timestamp() * 1_000_000)
    last_use = F.unix_micros(F.coalesce("atime", "mtime"))
    cold = last_use < F.lit(cutoff_micros)
    return files_only(listing).groupBy("owner").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(cold).alias("cold_files"),
        F.coalesce(F.sum(F.when(cold, F.col("length"))), F.lit(0)).cast("bigint").alias("cold_bytes"),
    )


def owner_growth_per_month(listing: DataFrame) -> DataFrame:
    """Per owner and UTC month of last modification (first day of the month): files and bytes."""
    month = F.trunc(utc_day("mtime"), "month").alias("month")
    return files_only(listing).groupBy("owner", month).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")
    )


def stale_directories(listing: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Listed directories whose newest file at any depth was modified before ``cutoff``.

    ``(directory, files, bytes, newest)`` over all files beneath each such
    directory; directories with no file below them are not reported.
    """
    if cutoff.tzinfo is None:
        raise ValueError("cutoff must carry a time zone")
    files = files_only(listing).select(F.explode(ancestor_directories("path")).alias("directory"), "length", "mtime")
    below = files.groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"), F.max("mtime").alias("newest")
    )
    stale = below.filter(F.unix_micros("newest") < F.lit(int(cutoff.timestamp() * 1_000_000)))
    dirs = listing.filter(F.col("is_dir")).select(F.col("path").alias("directory"))
    return stale.join(dirs, "directory", "left_semi")


def public_files(listing: DataFrame) -> DataFrame:
    """Files that every user may read, and the folders above them that keep others out.

    One row per file: ``path, owner, length, barriers, nearest_barrier``.  A
    barrier is a listed directory at any depth above the file that others can't
    enter.  They are looked up once for every directory, not for every file.
    """
    may = lambda at, *allowed: F.substring("permission", at, 1).isin(*allowed)
    files = files_only(listing).filter(may(7, "r")).select("path", "owner", "length", parent_directory("path").alias("directory"))
    closed = listing.filter(F.col("is_dir") & ~may(9, "x", "t")).select(F.col("path").alias("barrier"))
    # A path below the directory, as only what is above a path counts.
    above = files.select("directory").distinct().withColumn("barrier", F.explode(ancestor_directories(F.concat("directory", F.lit("/")))))
    blocked = above.join(closed, "barrier").groupBy("directory").agg(
        F.count(F.lit(1)).alias("barriers"), F.max_by("barrier", F.length("barrier")).alias("nearest_barrier")
    )
    found = files.join(blocked, "directory", "left")
    return found.select("path", "owner", "length", F.coalesce("barriers", F.lit(0)).cast("bigint").alias("barriers"), "nearest_barrier")

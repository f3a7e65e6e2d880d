"""Daemon log lines: record detection, parsing, routing and per-line checks.

A line is split at spaces with empty tokens dropped.  It is a *record* when it
has at least four tokens and the first is exactly ten characters long; only
the length of the date is checked, so 'Connection reset by peer' is a record
dated 'Connection'.  A record whose time token is shorter than two characters
cannot be routed to an hour and is set aside.

Every derived column is a pure function of the line, so copies of a line
(equal ``path, offset``) derive equal columns.  Deduplication therefore runs
after parsing and filtering, on the narrow derived columns, which keeps the
shuffle small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.tokens import split_tokens, token, tokens_from
from textmill.functions.values import seconds_between, utc_log_time

RECORD_COLUMNS = ("date", "time", "hour", "level", "logger", "message")

# The record test as one pass over the line: optional leading spaces, a first
# token of exactly ten characters, then at least three more space-separated
# tokens.  Filters on it are pushed into the scan stage without re-splitting.
RECORD_PATTERN = r"\A *[^ ]{10} +[^ ]+ +[^ ]+ +[^ ]+"

# A record whose second token is a single character (too short for an hour).
SHORT_TIME_PATTERN = r"\A *[^ ]{10} +[^ ] "
LINE_KEY = ("path", "offset")


def log_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add the parsed fields of every line.

    ``is_record``, ``short_time`` and the record columns ``date, time, hour,
    level, logger, message``; ``message`` is tokens five onward joined by one
    space ('' when there are none).  The record columns are null on lines
    that are not records.  The line is split once, in its own projection, and
    every field reads that token array.
    """
    split = lines.withColumn("_tokens", split_tokens(col, " "))
    t = F.col("_tokens")
    is_record = F.col(col).rlike(RECORD_PATTERN)

    def when_record(c: Column) -> Column:
        return F.when(is_record, c)

    return split.select(
        *[F.col(c) for c in lines.columns],
        is_record.alias("is_record"),
        (is_record & F.col(col).rlike(SHORT_TIME_PATTERN)).alias("short_time"),
        when_record(token(t, 1)).alias("date"),
        when_record(token(t, 2)).alias("time"),
        when_record(F.substring(token(t, 2), 1, 2)).alias("hour"),
        when_record(token(t, 3)).alias("level"),
        when_record(token(t, 4)).alias("logger"),
        when_record(tokens_from(t, 5)).alias("message"),
    )


def record_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Keep the lines that are records: four or more tokens, the first ten characters long."""
    return lines.filter(F.col(col).rlike(RECORD_PATTERN))


def distinct_lines(df: DataFrame, cols: Sequence[str | Column] = ()) -> DataFrame:
    """One row per ``(path, offset)``, keeping only ``cols`` besides the key.

    Copies of a line are equal in every column, and ``cols`` must be derived
    from the line, so distinct rows are distinct lines.  Deduplicating on all
    selected columns plans a hash aggregate (``dropDuplicates`` on a key would
    sort string columns instead), with partial deduplication on each task
    before the exchange.  Select only the columns a result needs: only they
    cross the shuffle.
    """
    return df.select(*LINE_KEY, *cols).distinct()


def log_records(lines: DataFrame) -> DataFrame:
    """Distinct, routable records: ``path, offset, date, time, hour, level, logger, message``."""
    fields = log_fields(lines).filter(F.col("is_record") & ~F.col("short_time"))
    return distinct_lines(fields, RECORD_COLUMNS)


def short_time_records(lines: DataFrame) -> DataFrame:
    """Distinct records whose time token is too short to give an hour."""
    fields = log_fields(lines).filter(F.col("short_time"))
    return distinct_lines(fields, ["value", F.lit("short_time").alias("reason")])


def line_quarantine(lines: DataFrame) -> DataFrame:
    """``(path, offset, value, reason)`` for distinct lines that do not become records."""
    fields = log_fields(lines)
    reason = F.when(~F.col("is_record"), F.lit("not_a_record")).when(F.col("short_time"), F.lit("short_time"))
    bad = fields.select(*LINE_KEY, "value", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return distinct_lines(bad, ["value", "reason"])


def level_folder() -> Column:
    """Folder name of a record's level: the level itself, or a shortened one with its hash.

    Any third token counts as a level, and file systems limit names to 255
    bytes, of which escaping may take three per character.
    """
    level = F.col("level")
    short = F.concat(F.substring(level, 1, 16), F.lit("-"), F.md5(level))
    return F.when(F.octet_length(level) > 80, short).otherwise(level)


def log_route(date: Column | str, time: Column | str, level: Column | str) -> Column:
    """The original output route 'yyyy/MM/dd/HH/LEVEL', built from raw tokens."""
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    lv = F.col(level) if isinstance(level, str) else level
    return F.concat(F.translate(d, "-", "/"), F.lit("/"), F.substring(t, 1, 2), F.lit("/"), lv)


def render_record(prefix: Sequence[str] = ("date", "time", "level", "logger")) -> Column:
    """Tab-separated text of a record; a non-empty message is followed by one space."""
    msg = F.col("message")
    tail = F.concat(msg, F.when(msg != "", F.lit(" ")).otherwise(F.lit("")))
    return F.concat_ws("\t", *[F.col(c) for c in prefix], tail)


def record_times(lines: DataFrame) -> DataFrame:
    """Distinct records with a valid UTC time: ``path, offset, host, level, event_time, lag``.

    ``lag`` is shipped_at minus the written time, in seconds.
    """
    fields = log_fields(lines).filter(F.col("is_record") & ~F.col("short_time"))
    timed = fields.withColumn("event_time", utc_log_time("date", "time")).filter(F.col("event_time").isNotNull())
    cols = ["host", "level", "event_time", seconds_between("shipped_at", "event_time").alias("lag")]
    return distinct_lines(timed, cols)


def file_metrics(lines: DataFrame) -> DataFrame:
    """Per path: distinct lines, records, other lines and the file size in bytes.

    The size is the last line's offset plus its UTF-8 length plus one break.
    """
    fields = log_fields(lines)
    per_line = distinct_lines(
        fields, ["is_record", (F.col("offset") + F.octet_length("value") + 1).alias("_end")]
    )
    return per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_record").alias("records"),
        F.count_if(~F.col("is_record")).alias("error_lines"),
        F.max_by("_end", "offset").alias("bytes"),
    )


def longest_gaps(timed: DataFrame, group: str = "host", ts: str = "event_time", slice_unit: str = "minute") -> DataFrame:
    """Per ``group``: record count and the longest gap between consecutive ``ts`` values, in seconds.

    Sorting a whole group in one task would put a busy host's every record
    into one window.  Instead each group is cut into time slices: gaps inside
    a slice come from a window over that slice only, and the gap across each
    slice boundary is the next slice's first time minus the previous slice's
    last time, from a window over one summary row per slice.  A group with a
    single record has a longest gap of 0.
    """
    micros = F.unix_micros(F.col(ts))
    sliced = timed.select(group, micros.alias("_t"), F.date_trunc(slice_unit, F.col(ts)).alias("_slice"))
    inside = sliced.withColumn(
        "_gap", F.col("_t") - F.lag("_t").over(Window.partitionBy(group, "_slice").orderBy("_t"))
    )
    per_slice = inside.groupBy(group, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_gap").alias("_inner")
    )
    across = per_slice.withColumn(
        "_cross", F.col("_first") - F.lag("_last").over(Window.partitionBy(group).orderBy("_slice"))
    )
    widest = F.greatest(F.coalesce("_inner", F.lit(0)), F.coalesce("_cross", F.lit(0)))
    return across.groupBy(group).agg(
        F.sum("_n").cast("bigint").alias("records"), (F.max(widest) / F.lit(1_000_000.0)).alias("longest_gap_seconds")
    )

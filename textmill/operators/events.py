"""Log lines in sequence: whole events, escalating warnings and incidents of errors.

What comes before a row decides its event or incident.  One machine or file may
hold much of the input, so a sequence is never one window: it is cut into slices,
and a summary row of each slice carries the last value over to the next ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.values import utc_log_time
from textmill.operators import logs

# Slices of files in bytes, and of times in microseconds.
FILE_SLICE = 1 << 22
TIME_SLICE = 3_600_000_000


def last_before(rows: DataFrame, group: str, order: str, value: Column, width: int, name: str, source: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the group's rows with a smaller ``order``.

    ``order`` is a whole number, distinct within a group; ``width`` is how
    much of it one slice spans.  Null where no row comes before.  ``source``
    may give the same rows with copies among them, if these cost less to read:
    the last value of each slice is taken from there.
    """
    slices = {"_slice": F.floor(F.col(order) / width), "_value": value}
    own = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumns(slices).withColumn("_inside", F.last("_value", ignorenulls=True).over(own))
    sliced = (rows if source is None else source).withColumns(slices)
    ends = sliced.groupBy(group, "_slice").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(order))).alias("_end"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(group, "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    joined = inside.join(carried, [group, "_slice"])
    return joined.select(*rows.columns, F.coalesce("_inside", "_carried").alias(name))


def timed_fields(lines: DataFrame) -> DataFrame:
    """``log_fields`` of all lines with ``logged_at``: a record's time, null on every other line."""
    fields = logs.log_fields(lines)
    return fields.withColumn("logged_at", F.when(~F.col("short_time"), utc_log_time("date", "time")))


def event_starts(lines: DataFrame, *cols: str, levels: Sequence[str] = ()) -> DataFrame:
    """Every distinct line with ``event``, the offset of the timed record it belongs to, and ``cols``.

    ``event`` is null for lines before the first timed record of their file.
    With ``levels``, in upper case, timed records of other levels are left out:
    they only end the event before them.
    """
    kept = ["value", "logged_at", "level", "logger", *cols]
    timed = F.col("logged_at").isNotNull()
    fields = timed_fields(lines).withColumn("_other", timed & ~F.upper("level").isin(*levels) if levels else F.lit(False))
    # Most lines of a log are such records, so only their places are sent on.
    fields = fields.select(*logs.LINE_KEY, "_other", *[F.when(~F.col("_other"), F.col(c)).alias(c) for c in kept])
    distinct = logs.distinct_lines(fields, ["_other", *kept])
    start = F.when(timed | F.col("_other"), F.col("offset"))
    marked = last_before(distinct, "path", "offset", start, FILE_SLICE, "event", source=fields)
    return marked.filter(~F.col("_other")).withColumn("event", F.coalesce(start, "event")).drop("_other")


def assemble_events(marked: DataFrame, *cols: str) -> DataFrame:
    """One row per event of ``event_starts``: ``path, offset, logged_at, level, logger, extra_lines, text``.

    ``cols`` are further columns to take from the event's first line.
    """
    of_first = lambda c: F.max(F.when(F.col("offset") == F.col("event"), F.col(c))).alias(c)
    lines = F.transform(F.sort_array(F.collect_list(F.struct("offset", "value"))), lambda line: line["value"])
    events = marked.filter("event is not null").groupBy("path", "event").agg(
        of_first("logged_at"), of_first("level"), of_first("logger"), (F.count(F.lit(1)) - 1).alias("extra_lines"), F.array_join(lines, "\n").alias("text"),
        *[of_first(c) for c in cols],
    )
    return events.withColumnRenamed("event", "offset")


def _host_levels(lines: DataFrame, *cols: str) -> DataFrame:
    """Distinct timed records of named hosts: ``host, micros, level`` in upper case, and ``cols``."""
    timed = timed_fields(lines).filter(F.col("logged_at").isNotNull() & F.col("host").isNotNull())
    return logs.distinct_lines(timed, ["host", F.unix_micros("logged_at").alias("micros"), F.upper("level").alias("level"), *cols])


def escalations(lines: DataFrame, seconds: int = 60) -> DataFrame:
    """Per host: its WARN records, and those that a later ERROR record follows within ``seconds``.

    An error of the same instant is not later.  Letter case of levels is ignored.
    """
    records = _host_levels(lines).filter(F.col("level").isin("WARN", "ERROR"))
    # Backwards in time, so that the last error before an instant is the next one after it.
    instants = records.groupBy("host", (-F.col("micros")).alias("back")).agg(
        F.count_if(F.col("level") == "WARN").alias("warnings"), F.max(F.col("level") == "ERROR").alias("is_error")
    )
    followed = last_before(instants, "host", "back", F.when(F.col("is_error"), F.col("back")), TIME_SLICE, "next_error")
    soon = F.col("back") - F.col("next_error") <= seconds * 1_000_000
    counts = followed.filter("warnings > 0").groupBy("host").agg(
        F.sum("warnings").alias("warn_records"), F.coalesce(F.sum(F.when(soon, F.col("warnings"))), F.lit(0)).cast("bigint").alias("escalated")
    )
    return counts


def incidents(lines: DataFrame, quiet_seconds: int = 600) -> DataFrame:
    """Errors of each host, grouped where at most ``quiet_seconds`` lie between one and the next.

    One row per incident: ``host, started_at, ended_at, records, loggers``.
    ERROR and FATAL records count, whatever their letter case.
    """
    errors = _host_levels(lines, "logger").filter(F.col("level").isin("ERROR", "FATAL"))
    counted = errors.groupBy("host", "micros", "logger").agg(F.count(F.lit(1)).alias("n"))
    instants = counted.select("host", "micros").distinct()
    spaced = last_before(instants, "host", "micros", F.col("micros"), TIME_SLICE, "before")
    opens = F.col("before").isNull() | (F.col("micros") - F.col("before") > quiet_seconds * 1_000_000)
    start = F.when(opens, F.col("micros"))
    placed = last_before(spaced, "host", "micros", start, TIME_SLICE, "start").withColumn("start", F.coalesce(start, "start"))
    known = counted.join(placed.select("host", "micros", "start"), ["host", "micros"])
    # By logger first, so that a long incident isn't counted in one task.
    by_logger = known.groupBy("host", "start", "logger").agg(F.sum("n").alias("n"), F.max("micros").alias("last"))
    return by_logger.groupBy("host", "start").agg(
        F.timestamp_micros(F.max("last")).alias("ended_at"), F.sum("n").alias("records"), F.count(F.lit(1)).alias("loggers")
    ).select("host", F.timestamp_micros("start").alias("started_at"), "ended_at", "records", "loggers")


def failure_groups(lines: DataFrame) -> DataFrame:
    """ERROR and FATAL events with a stack trace, grouped by what failed and where.

    One row per ``exception, place`` with ``events, hosts, first_seen,
    last_seen``.  The exception is named by the last 'Caused by: ' line, else by
    the line above the first frame; it is '' where that is the log record
    itself.  The place is the first frame below that line, without its file
    name and line number, which change between versions.
    """
    frame, cause = "\n\tat ", "\nCaused by: "
    levels = ("ERROR", "FATAL")
    found = assemble_events(event_starts(lines, "host", levels=levels), "host")
    # What is left of other events has no first line, and so no level.
    failed = found.filter(F.upper("level").isin(*levels) & F.contains("text", F.lit(frame)))
    first_frame = lambda text: F.regexp_extract(text, r"\n\tat ([^(\n]*)", 1)
    root = F.substring_index("text", cause, -1)
    above = F.substring_index("text", frame, 1)
    named = F.when(F.contains("text", F.lit(cause)), root).when(F.contains(above, F.lit("\n")), F.substring_index(above, "\n", -1)).otherwise("")
    exception = F.substring_index(F.substring_index(named, "\n", 1), ":", 1)
    # Without a cause line ``root`` is the whole text.
    place = F.when(F.contains(root, F.lit(frame)), first_frame(root)).otherwise(first_frame(F.col("text")))
    # By host first, so that a frequent failure isn't counted in one task.
    by_host = failed.groupBy(exception.alias("exception"), place.alias("place"), "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last")
    )
    return by_host.groupBy("exception", "place").agg(
        F.sum("n").alias("events"), F.count("host").alias("hosts"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )

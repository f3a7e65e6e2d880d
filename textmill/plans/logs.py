"""Jobs over shipped daemon log lines: ETL to partitioned text, checks and reports.

``log_lines`` rows are ``path, offset, value, host, shipped_at``; rows with
equal ``(path, offset)`` are re-delivered copies of one line and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.tokens import split_tokens, words
from textmill.functions.values import utc_log_time
from textmill.operators import events, logs, sketches, timings
from textmill.operators.ordering import number_rows
from textmill.plans.sql_parts import LOG_TOKENS, TIMED_RECORDS, WORDS
from textmill.session import fresh_dir, materialize
from textmill.sources.files import file_path
from textmill.sources.sinks import check_output, partitioned_text_sink, routed_text_sink
from textmill.sources.tables import read_table

PARTITION_COLUMNS = ("date", "hour", "level")

# Parts of a route that are file names everywhere: not empty, '.' or '..', no ':' or control
# character.  Spark's readers skip names that open with '.' or '_', so these are left out too.
USABLE_ROUTE = r"\A[^/:\x00-\x1F._][^/:\x00-\x1F]*(/[^/:\x00-\x1F._][^/:\x00-\x1F]*)*\z"
ROUTE_PART_BYTES = 200

# Schema for reading the ETL output back: partition values stay strings, so
# hour '09' is not turned into the number 9.
LOG_OUTPUT_SCHEMA = "value string, date string, hour string, level string"

_RECORD_COLUMNS = """
path, "offset", tk[1] AS date, tk[2] AS time, substr(tk[2], 1, 2) AS hour, tk[3] AS level, tk[4] AS logger,
array_to_string(tk[5:], ' ') AS message
"""

LOG_ETL_SQL = f"""
WITH {LOG_TOKENS}
SELECT {_RECORD_COLUMNS} FROM log_records
"""

LOG_LINE_QUARANTINE_SQL = f"""
WITH {LOG_TOKENS}
SELECT path, "offset", value,
       CASE WHEN len(tk) < 4 OR length(tk[1]) <> 10 THEN 'not_a_record' ELSE 'short_time' END AS reason
FROM log_tokens WHERE len(tk) < 4 OR length(tk[1]) <> 10 OR length(tk[2]) < 2
"""

LOG_ROUTE_COUNTS_SQL = f"""
WITH {LOG_TOKENS}
SELECT replace(tk[1], '-', '/') || '/' || substr(tk[2], 1, 2) || '/' || tk[3] AS route, count(*) AS lines
FROM log_records GROUP BY 1
"""

LOG_DAY_EXTRACT_SQL = f"""
WITH {LOG_TOKENS}, etl AS (SELECT {_RECORD_COLUMNS} FROM log_records)
SELECT date, time, hour, level, logger, message FROM etl WHERE date = '2025-03-14'
"""

JOB_METRICS_SQL = f"""
WITH {LOG_TOKENS}
SELECT (SELECT count(*) FROM log_tokens) AS line_count,
       (SELECT count(DISTINCT w) FROM (SELECT unnest({WORDS}) AS w FROM log_distinct)) AS word_count,
       (SELECT count(*) FROM log_tokens WHERE NOT (len(tk) >= 4 AND length(tk[1]) = 10)) AS error_lines
"""

LOG_FILE_METRICS_SQL = f"""
WITH {LOG_TOKENS}
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE len(tk) >= 4 AND length(tk[1]) = 10) AS records,
       count(*) FILTER (WHERE NOT (len(tk) >= 4 AND length(tk[1]) = 10)) AS error_lines,
       arg_max("offset" + strlen(value) + 1, "offset") AS bytes
FROM log_tokens GROUP BY path
"""

LOG_MESSAGE_WORD_COUNT_SQL = f"""
WITH {LOG_TOKENS}
SELECT level, word, count(*) AS cnt
FROM (SELECT tk[3] AS level, unnest(tk[5:]) AS word FROM log_records) GROUP BY 1, 2
"""

LOG_LOGGER_COUNTS_SQL = f"""
WITH {LOG_TOKENS}
SELECT tk[4] AS logger, tk[3] AS level, count(*) AS records FROM log_records GROUP BY 1, 2
"""

LOG_COUNTS_BY_HOST_LEVEL_SQL = f"""
WITH {LOG_TOKENS}
SELECT host, tk[3] AS level, count(*) AS records FROM log_records GROUP BY 1, 2
"""

LOG_LINE_DEDUP_SQL = """
SELECT DISTINCT path, "offset", value, host, shipped_at FROM log_lines
"""

LOG_DELIVERY_LAG_SQL = f"""
WITH {TIMED_RECORDS}
SELECT host, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late_records, max(lag) AS max_lag_seconds
FROM lagged GROUP BY host
"""

LOG_ETL_INCREMENTAL_SQL = LOG_ETL_SQL

LOG_HOST_SILENCE_SQL = f"""
WITH {TIMED_RECORDS},
gaps AS (
  SELECT host, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY host ORDER BY event_time) AS gap
  FROM timed WHERE event_time IS NOT NULL
)
SELECT host, count(*) AS records, coalesce(max(gap), 0) / 1000000.0 AS longest_gap_seconds FROM gaps GROUP BY host
"""

LOG_LOGGER_FIRST_SEEN_SQL = f"""
WITH {TIMED_RECORDS}
SELECT tk[4] AS logger, count(*) AS records, count(DISTINCT host) AS hosts,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM timed WHERE event_time IS NOT NULL GROUP BY 1
"""

LOG_ERROR_SHARE_PER_HOUR_SQL = f"""
WITH {TIMED_RECORDS}
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE upper(tk[3]) IN ('ERROR', 'FATAL')) AS error_records,
       (count(*) FILTER (WHERE upper(tk[3]) IN ('ERROR', 'FATAL'))) / count(*) AS error_share
FROM timed WHERE event_time IS NOT NULL GROUP BY 1
"""

LOG_EVENT_ASSEMBLY_SQL = f"""
WITH {TIMED_RECORDS},
starts AS (SELECT path, "offset", event_time, tk[3] AS level, tk[4] AS logger FROM timed WHERE event_time IS NOT NULL),
marked AS (
  SELECT l.path, l."offset", l.value, max(s."offset") OVER (PARTITION BY l.path ORDER BY l."offset") AS event
  FROM log_distinct l LEFT JOIN starts s USING (path, "offset")
)
SELECT path, s."offset", event_time AS logged_at, level, logger, count(*) - 1 AS extra_lines,
       string_agg(value, chr(10) ORDER BY m."offset") AS text
FROM marked m JOIN starts s USING (path) WHERE m.event = s."offset" GROUP BY ALL
"""

LOG_MESSAGE_PATTERNS_SQL = f"""
WITH {LOG_TOKENS}
SELECT tk[3] AS level, tk[4] AS logger, regexp_replace(array_to_string(tk[5:], ' '), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS records, count(DISTINCT host) AS hosts
FROM log_records GROUP BY ALL
"""

LOG_LEVEL_TRANSITIONS_SQL = f"""
WITH {TIMED_RECORDS},
host_records AS (SELECT host, event_time AS t, upper(tk[3]) AS level FROM timed WHERE event_time IS NOT NULL AND host IS NOT NULL)
SELECT host, count(*) AS warn_records, count(*) FILTER (WHERE EXISTS (
  SELECT 1 FROM host_records e WHERE e.host = w.host AND e.level = 'ERROR' AND e.t > w.t AND e.t <= w.t + INTERVAL 60 SECOND
)) AS escalated
FROM host_records w WHERE level = 'WARN' GROUP BY host
"""

LOG_ERROR_INCIDENTS_SQL = f"""
WITH {TIMED_RECORDS},
errors AS (
  SELECT host, event_time AS t, tk[4] AS logger, lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS before
  FROM timed WHERE event_time IS NOT NULL AND host IS NOT NULL AND upper(tk[3]) IN ('ERROR', 'FATAL')
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR t > before + INTERVAL 600 SECOND)
    OVER (PARTITION BY host ORDER BY t ROWS UNBOUNDED PRECEDING) AS incident
  FROM errors
)
SELECT host, min(t) AS started_at, max(t) AS ended_at, count(*) AS records, count(DISTINCT logger) AS loggers
FROM numbered GROUP BY host, incident
"""

LOG_ROUTE_READBACK_SQL = f"""
WITH {LOG_TOKENS}
SELECT replace(tk[1], '-', '/') || '/' || substr(tk[2], 1, 2) || '/' || tk[3] AS route,
       array_to_string(tk[1:4], chr(9)) || chr(9) || array_to_string(tk[5:], ' ') || CASE WHEN len(tk) > 4 THEN ' ' ELSE '' END AS line
FROM log_records
"""

LOG_OPERATION_TIMES_SQL = f"""
WITH {LOG_TOKENS},
found AS (
  SELECT tk[4] AS logger, unnest(list_filter(tk[5:], lambda w, i: regexp_full_match(w, '[0-9]+') AND tk[i + 5] = 'ms')) AS digits
  FROM log_records
),
times AS (
  SELECT logger, count(*) AS n, list_sort(list(CAST(digits AS BIGINT))) AS ms
  FROM found WHERE TRY_CAST(digits AS BIGINT) IS NOT NULL GROUP BY logger
)
SELECT logger, n AS durations, ms[(50 * n + 99) // 100] AS median_ms, ms[(99 * n + 99) // 100] AS p99_ms, ms[n] AS max_ms FROM times
"""

LOG_FAILURE_GROUPS_SQL = f"""
WITH events AS ({LOG_EVENT_ASSEMBLY_SQL}),
hosts AS (SELECT DISTINCT path, "offset", host FROM log_lines),
failures AS (
  SELECT logged_at, host, string_split(text, chr(10)) AS l FROM events JOIN hosts USING (path, "offset") WHERE upper(level) IN ('ERROR', 'FATAL')
),
marked AS (
  SELECT *, list_filter(range(2, len(l) + 1), lambda i: starts_with(l[i], chr(9) || 'at ')) AS frames,
         list_max(list_filter(range(2, len(l) + 1), lambda i: starts_with(l[i], 'Caused by: '))) AS named
  FROM failures
),
causes AS (SELECT *, coalesce(named, frames[1] - 1) AS cause FROM marked WHERE len(frames) > 0)
SELECT CASE WHEN cause = 1 THEN '' ELSE string_split(CASE WHEN named IS NULL THEN l[cause] ELSE substr(l[cause], 12) END, ':')[1] END AS exception,
       string_split(substr(l[coalesce(list_filter(frames, lambda i: i > cause)[1], frames[1])], 5), '(')[1] AS place,
       count(*) AS events, count(DISTINCT host) AS hosts, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM causes GROUP BY 1, 2
"""

LOG_TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY logged_at, path, "offset") AS position, logged_at, path, "offset", text FROM ({LOG_EVENT_ASSEMBLY_SQL})
"""


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped log lines with the columns the log jobs use, copies included."""
    return read_table(spark, tables_dir, "log_lines").select("path", "offset", "value", "host", "shipped_at")


def write_log_etl(lines: DataFrame, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Replace ``out_dir`` with tab-separated records in ``date=/hour=/level=`` folders.

    Copies of a line are written once.  Records with a one-character time go
    to ``quarantine_dir`` as a Parquet table instead.  The partitioned write
    is rebalanced, so a busy hour and level is written by several tasks.
    Returns the records; they are parsed once, into the work area.
    """
    check_output(out_dir, [lines])
    check_output(quarantine_dir, [lines])
    logs.short_time_records(lines).write.mode("overwrite").parquet(quarantine_dir)
    records = materialize(logs.log_records(lines), "log-records")
    routed = records.select(logs.render_record().alias("line"), "date", "hour", logs.level_folder().alias("level"))
    partitioned_text_sink(routed, out_dir, "line", PARTITION_COLUMNS)
    return records


def parse_log_output(df: DataFrame) -> DataFrame:
    """Turn lines of the ETL output back into ``date, time, hour, level, logger, message``.

    A line is 'date<TAB>time<TAB>level<TAB>logger<TAB>message', the message
    followed by one space when it is not empty; messages may hold tabs.
    """
    parts = F.split("value", "\t", 5)
    tail = F.get(parts, 4)
    message = F.when(tail == "", F.lit("")).otherwise(tail.substr(F.lit(1), F.length(tail) - 1))
    return df.select(
        "date", F.get(parts, 1).alias("time"), "hour", F.get(parts, 2).alias("level"), F.get(parts, 3).alias("logger"), message.alias("message")
    )


def read_log_day(spark: SparkSession, out_dir: str, day: str) -> DataFrame:
    """Records of one day from an ETL output folder, reading only that day's partitions."""
    df = spark.read.schema(LOG_OUTPUT_SCHEMA).text(out_dir, lineSep="\n").filter(F.col("date") == day)
    return parse_log_output(df)


def log_partitions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per partition of an ETL output folder: ``date, hour, level``, its records and its data files."""
    lines = spark.read.schema(LOG_OUTPUT_SCHEMA).text(out_dir, lineSep="\n").withColumn("file", F.col("_metadata.file_path"))
    # A level too long for a folder name is only whole in the line.
    level = F.split("value", "\t", 4)[2].alias("level")
    per_file = lines.groupBy("date", "hour", level, "file").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.groupBy("date", "hour", "level").agg(F.sum("lines").alias("records"), F.count(F.lit(1)).alias("files"))


def log_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse log lines into records, write them partitioned by date, hour and level, return the records."""
    lines = read_log_lines(spark, tables_dir)
    out = fresh_dir(spark, "log_etl")
    return write_log_etl(lines, out, out + "-quarantine")


def log_day_extract(spark: SparkSession, tables_dir: str, day: str = "2025-03-14") -> DataFrame:
    """Run the ETL, then read back only the partitions of ``day``."""
    lines = read_log_lines(spark, tables_dir)
    out = fresh_dir(spark, "log_etl")
    write_log_etl(lines, out, out + "-quarantine")
    return read_log_day(spark, out, day)


def log_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct log lines that do not become records, with the reason."""
    return logs.line_quarantine(read_log_lines(spark, tables_dir))


def log_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per original output route 'yyyy/MM/dd/HH/LEVEL'."""
    fields = logs.log_fields(read_log_lines(spark, tables_dir)).filter(F.col("is_record") & ~F.col("short_time"))
    routed = logs.distinct_lines(fields, [logs.log_route("date", "time", "level").alias("route")])
    return routed.groupBy("route").agg(F.count(F.lit(1)).alias("lines"))


def job_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of run counters: distinct lines, distinct tokens and lines that are not records.

    The line counts and the token count are two partial aggregations; their
    one-row results are stacked and folded into a single row.
    """
    lines = read_log_lines(spark, tables_dir)
    per_line = logs.distinct_lines(logs.log_fields(lines), ["is_record"])
    line_counts = per_line.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.lit(None).cast("bigint").alias("word_count"),
        F.count_if(~F.col("is_record")).alias("error_lines"),
    )
    tokens = lines.select(F.explode(words("value")).alias("word")).distinct()
    word_counts = tokens.agg(
        F.lit(None).cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("word_count"),
        F.lit(None).cast("bigint").alias("error_lines"),
    )
    stacked = line_counts.unionByName(word_counts)
    return stacked.agg(
        F.coalesce(F.max("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.max("word_count"), F.lit(0)).cast("bigint").alias("word_count"),
        F.coalesce(F.max("error_lines"), F.lit(0)).cast("bigint").alias("error_lines"),
    )


def log_file_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: distinct lines, records, other lines and size in bytes."""
    return logs.file_metrics(read_log_lines(spark, tables_dir))


def write_route_layout(lines: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Write records to files ``yyyy/MM/dd/HH/LEVEL-r-NNNNN`` in the new folder ``out_dir``.

    The names are built from raw tokens.  Records whose tokens can't be file
    names, such as '..' or very long ones, replace the Parquet table
    ``quarantine_dir`` instead: ``path, offset, route, line, reason``.
    """
    check_output(quarantine_dir, [lines])
    fields = logs.log_fields(lines).filter(F.col("is_record") & ~F.col("short_time"))
    records = logs.distinct_lines(fields, [logs.log_route("date", "time", "level").alias("route"), logs.render_record().alias("line")])
    records = materialize(records, "routed-records")
    short = F.forall(F.split("route", "/", -1), lambda part: F.octet_length(part) <= ROUTE_PART_BYTES)
    usable = F.col("route").rlike(USABLE_ROUTE) & short
    records.filter(~usable).withColumn("reason", F.lit("unusable_route")).write.mode("overwrite").parquet(quarantine_dir)
    routed_text_sink(records.filter(usable), out_dir, F.col("line"), F.col("route"), inputs=[lines])


def read_route_layout(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(route, line)`` of all records under ``out_dir``; the route is where a file lies, without its ``-`` and suffix."""
    # Whole files, since readers of single lines drop a U+FEFF at the start of a file.
    files = spark.read.schema("value string").option("recursiveFileLookup", "true").text(out_dir, wholetext=True)
    name = F.substring_index(file_path(), f"/{out_dir.rstrip('/').rpartition('/')[2]}/", -1)
    route = F.regexp_replace(name, "-r-[0-9]+\\z", "")
    return files.select(route.alias("route"), F.explode(F.split("value", "\n", -1)).alias("line")).filter("line != ''")


def log_etl_route_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write records by original route and return ``(route, line)`` as read back from the folder."""
    return log_route_readback(spark, tables_dir)


def log_route_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read from files named by route, as ``(route, line)``; routes that can't be file names are set aside."""
    out = fresh_dir(spark, "route_layout")
    write_route_layout(read_log_lines(spark, tables_dir), out, out + "-quarantine")
    return read_route_layout(spark, out)


def log_message_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level and message word: occurrences over distinct records."""
    fields = logs.log_fields(read_log_lines(spark, tables_dir)).filter(F.col("is_record") & ~F.col("short_time"))
    tokens = logs.distinct_lines(fields, ["level", "message"]).select("level", F.explode(split_tokens("message", " ")).alias("word"))
    return tokens.groupBy("level", "word").agg(F.count(F.lit(1)).alias("cnt"))


def log_logger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per logger and level."""
    fields = logs.log_fields(read_log_lines(spark, tables_dir)).filter(F.col("is_record") & ~F.col("short_time"))
    return logs.distinct_lines(fields, ["logger", "level"]).groupBy("logger", "level").agg(F.count(F.lit(1)).alias("records"))


def log_counts_by_host_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per host and level; a missing host is a group of its own."""
    fields = logs.log_fields(read_log_lines(spark, tables_dir)).filter(F.col("is_record") & ~F.col("short_time"))
    return logs.distinct_lines(fields, ["host", "level"]).groupBy("host", "level").agg(F.count(F.lit(1)).alias("records"))


def write_line_dedup(lines: DataFrame, out_dir: str) -> None:
    """Replace ``out_dir`` with a Parquet table holding each ``(path, offset)`` line once."""
    check_output(out_dir, [lines])
    # Copies are equal in every column, so distinct rows are distinct lines.
    lines.distinct().write.mode("overwrite").parquet(out_dir)


def log_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log line once, all columns unchanged, written as a table and read back."""
    out = fresh_dir(spark, "log_line_dedup")
    write_line_dedup(read_log_lines(spark, tables_dir), out)
    return spark.read.parquet(out)


def log_delivery_lag(spark: SparkSession, tables_dir: str, late_seconds: float = 3600.0) -> DataFrame:
    """Per host: timed records, records later than ``late_seconds`` and the largest lag."""
    timed = logs.record_times(read_log_lines(spark, tables_dir))
    return timed.groupBy("host").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > late_seconds).alias("late_records"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )


def approx_delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: exact record count and approximate median, 95th and 99th percentile lag."""
    timed = logs.record_times(read_log_lines(spark, tables_dir))
    return sketches.approx_quantiles(timed, "lag", [0.5, 0.95, 0.99], by=["host"], names=["p50", "p95", "p99"])


def log_error_share_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the records' own time: records, ERROR or FATAL records (any case) and their share."""
    timed = logs.record_times(read_log_lines(spark, tables_dir))
    is_error = F.upper("level").isin("ERROR", "FATAL")
    # Whole hours since the epoch, as some session time zones are off by half an hour.
    hour = F.timestamp_seconds(F.floor(F.unix_micros("event_time") / 3_600_000_000) * 3600)
    hourly = timed.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_error).alias("error_records")
    )
    return hourly.withColumn("error_share", (F.col("error_records") / F.col("records")).cast("double"))


def log_host_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: timed records and the longest silence between consecutive records, in seconds."""
    timed = logs.record_times(read_log_lines(spark, tables_dir))
    return logs.longest_gaps(timed, "host", "event_time")


def log_logger_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logger: timed records, distinct named hosts, and the first and last record time."""
    fields = logs.log_fields(read_log_lines(spark, tables_dir)).filter(F.col("is_record") & ~F.col("short_time"))
    timed = fields.withColumn("event_time", utc_log_time("date", "time")).filter(F.col("event_time").isNotNull())
    distinct = logs.distinct_lines(timed, ["logger", "host", "event_time"])
    return distinct.groupBy("logger").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("host").alias("hosts"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def write_log_events(lines: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Replace ``out_dir`` with a Parquet table of whole log events, and ``quarantine_dir`` with lines before any.

    A timed record starts an event; stack traces and other lines after it
    belong to it, up to the next timed record of their file.
    """
    check_output(out_dir, [lines])
    check_output(quarantine_dir, [lines])
    marked = materialize(events.event_starts(lines), "event-lines")
    events.assemble_events(marked).write.mode("overwrite").parquet(out_dir)
    early = marked.filter("event is null").select("path", "offset", "value", F.lit("before_first_event").alias("reason"))
    early.write.mode("overwrite").parquet(quarantine_dir)


def log_event_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole log events: each timed record with the stack trace and other lines that follow it."""
    out = fresh_dir(spark, "log_events")
    write_log_events(read_log_lines(spark, tables_dir), out, out + "-quarantine")
    return spark.read.parquet(out)


def log_level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: WARN records, and those followed by an ERROR record within a minute."""
    return events.escalations(read_log_lines(spark, tables_dir))


def log_error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of each host: errors with at most ten minutes between one and the next."""
    return events.incidents(read_log_lines(spark, tables_dir))


def log_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per level, logger and message with its numbers masked, and the hosts that wrote them."""
    fields = logs.log_fields(read_log_lines(spark, tables_dir)).filter(F.col("is_record") & ~F.col("short_time"))
    pattern = F.regexp_replace("message", "[0-9]+", "#").alias("pattern")
    distinct = logs.distinct_lines(fields, ["level", "logger", "host", pattern])
    # By host first, so that a frequent message isn't counted in one task.
    by_host = distinct.groupBy("level", "logger", "pattern", "host").agg(F.count(F.lit(1)).alias("n"))
    return by_host.groupBy("level", "logger", "pattern").agg(F.sum("n").alias("records"), F.count("host").alias("hosts"))


def log_operation_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logger: how many durations its messages name, and their exact median, 99th percentile and maximum."""
    return timings.operation_times(read_log_lines(spark, tables_dir))


def log_failure_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures with a stack trace by root exception and place in the code: how many, on how many hosts, since when."""
    return events.failure_groups(read_log_lines(spark, tables_dir))


def write_timeline(lines: DataFrame, out_dir: str) -> DataFrame:
    """Replace ``out_dir`` with text files that hold the events of all log files in order of time.

    The order of the files' names is the order of time; an event's lines stay
    together.  Returns the events with their ``position``, from 1; events of
    one instant are ordered by path and offset.
    """
    check_output(out_dir, [lines])
    found = events.assemble_events(events.event_starts(lines)).select("logged_at", "path", "offset", "text")
    placed = number_rows(found, [F.col(c).asc() for c in ("logged_at", "path", "offset")], label="timeline", name="position")
    placed = materialize(placed.select("position", *found.columns), "timeline")
    placed.orderBy("position").select("text").write.mode("overwrite").text(out_dir)
    return placed


def log_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log events of all machines in one order of time, also written as text files."""
    return write_timeline(read_log_lines(spark, tables_dir), fresh_dir(spark, "log_timeline"))

"""Strict value checks: 64-bit integers, blank names, UTC log times and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else.  \A and \z anchor
# the whole string: a '$' anchor would also accept a trailing line break.
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A string holding at least one character that is not Java whitespace.  Java
# whitespace is tab, LF, VT, FF, CR, U+001C-U+001F, U+2028, U+2029 and the
# Unicode space separators except the no-break spaces U+00A0, U+2007, U+202F.
NOT_BLANK_PATTERN = r"\P{javaWhitespace}"

# Exact digit counts of a log time 'yyyy-MM-dd HH:mm:ss,SSS'.
LOG_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOG_TIME_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_integer_shape(col: Column | str) -> Column:
    """True when the whole string is an optional sign and ASCII digits."""
    return _col(col).rlike(STRICT_INTEGER_PATTERN)


def strict_long(col: Column | str) -> Column:
    """The string as a bigint when it is a strict, in-range integer, else null.

    The shape check runs first, because Spark's own cast trims blanks and
    would accept ' 5'.  Values of the right shape that do not fit in 64 bits
    also give null.
    """
    c = _col(col)
    return F.when(has_integer_shape(c), c.try_cast("bigint"))


def integer_problem(col: Column | str) -> Column:
    """Why a string is not a strict 64-bit integer: 'not_integer', 'out_of_range' or null."""
    c = _col(col)
    return (
        F.when(~has_integer_shape(c) | c.isNull(), F.lit("not_integer"))
        .when(c.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )


def is_blank(col: Column | str) -> Column:
    """True for an empty string or one made only of Java whitespace."""
    return ~_col(col).rlike(NOT_BLANK_PATTERN)


def not_blank(col: Column | str) -> Column:
    """True when the string holds at least one non-whitespace character."""
    return _col(col).rlike(NOT_BLANK_PATTERN)


def utc_log_time(date: Column | str, time: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' and 'HH:mm:ss,SSS' tokens as a UTC instant, or null.

    The digit counts are checked exactly, and impossible dates such as
    February 30 give null.  The text is rewritten as ISO 8601 with a 'Z'
    zone and cast, which uses Spark's hand-written timestamp parser rather
    than a pattern formatter, and does not depend on the session time zone.
    """
    d, t = _col(date), _col(time)
    iso = F.concat(d, F.lit("T"), F.translate(t, ",", "."), F.lit("Z"))
    return F.when(d.rlike(LOG_DATE_PATTERN) & t.rlike(LOG_TIME_PATTERN), iso.try_cast("timestamp"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with microsecond fractions, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def last_path_component(path: Column | str) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def parent_directory(path: Column | str) -> Column:
    """The path up to, not including, its last '/' ('' for a top-level entry)."""
    c = _col(path)
    return c.substr(F.lit(1), F.greatest(F.length(c) - F.length(last_path_component(c)) - 1, F.lit(0)))


def ancestor_directories(path: Column | str) -> Column:
    """Every proper ancestor directory of an absolute path, excluding the root.

    '/a/b/c.txt' gives ['/a', '/a/b'].  The array length is the path depth,
    so exploding it multiplies rows only by the depth of each path.
    """
    parts = F.split(_col(path), "/")
    return F.when(
        F.size(parts) > 2,
        F.transform(F.sequence(F.lit(2), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))

"""Joins of roster and exam lines: many-to-many, lookup, semi join and tagged union.

Keys are the first comma token of a line, untrimmed and compared exactly.
The many-to-many join is a shuffle join; adaptive execution splits a key
that is hot on either side into several tasks.  The lookup side is a
per-key aggregate; it is broadcast only after it has been written and its
size measured, and joined by shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.tokens import split_tokens, token
from textmill.functions.values import is_blank
from textmill.session import materialize

# Largest lookup table, in bytes of key and value text, that is broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def comma_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add ``fields``: the comma tokens of ``col`` with empty tokens dropped, and ``id``, the first."""
    fields = split_tokens(col, ",")
    return lines.withColumn("fields", fields).withColumn("id", token(F.col("fields"), 1))


# Exam lines per key above which a key is split over several join tasks.
DEFAULT_HOT_ROWS = 1_000_000


def equi_join(students: DataFrame, exams: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """``(id, line)`` for every pair of student and exam line with equal ``id``.

    ``line`` is the raw student value, a comma, then the raw exam value.
    Each side must carry ``id`` and ``value``; lines without an id never match.

    With ``hot_rows``, a key with more exam lines than that is split: its
    exam lines are spread over ``ceil(lines / hot_rows)`` slices by a hash of
    ``(path, offset)`` and its student lines are repeated once per slice, so
    no join task receives more than about ``hot_rows`` exam lines of one key.
    The hot-key table has at most ``exam lines / hot_rows`` rows and is
    broadcast only after its size is measured.
    """
    left = students.filter(F.col("id").isNotNull()).select("id", F.col("value").alias("_student"))
    right = exams.filter(F.col("id").isNotNull())
    if hot_rows is None:
        joined = left.join(right.select("id", F.col("value").alias("_exam")), "id", "inner")
        return joined.select("id", F.concat_ws(",", "_student", "_exam").alias("line"))

    per_key = right.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    hot = per_key.filter(F.col("_rows") > hot_rows).select(
        "id", F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_slices")
    )
    hot = broadcast_if_small(hot, ["id"])
    salted_right = right.join(hot, "id", "left").select(
        "id",
        F.col("value").alias("_exam"),
        F.when(F.col("_slices").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("path", "offset"), F.col("_slices")).cast("int"))
        .alias("_salt"),
    )
    salted_left = left.join(hot, "id", "left").select(
        "id",
        "_student",
        F.explode(
            F.when(F.col("_slices").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_slices") - 1))
        ).alias("_salt"),
    )
    joined = salted_left.join(salted_right, ["id", "_salt"], "inner")
    return joined.select("id", F.concat_ws(",", "_student", "_exam").alias("line"))


def latest_per_key(df: DataFrame, key: str, value: str, order_by: Sequence[str]) -> DataFrame:
    """``(key, value)`` taken from the row with the greatest ``order_by`` per key.

    ``max_by`` aggregates partially on each task, so a key repeated on many
    lines is reduced before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def roster_entries(students: DataFrame) -> DataFrame:
    """Usable roster lines ``(id, name, path, offset)``: exactly two comma tokens."""
    parsed = comma_fields(students)
    return parsed.filter(F.size("fields") == 2).select(
        "id", token(F.col("fields"), 2).alias("name"), "path", "offset"
    )


def lookup_table(students: DataFrame, order_by: Sequence[str] = ("path", "offset")) -> DataFrame:
    """The id-to-name table: the latest usable line per id wins, then blank names are dropped.

    A later blank name therefore removes an id that had a name before.
    """
    latest = latest_per_key(roster_entries(students), "id", "name", order_by)
    return latest.filter(~is_blank("name"))


def broadcast_if_small(df: DataFrame, cols: Sequence[str], max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Write ``df`` to the work area, measure it, and mark it for broadcast only if it fits.

    The measure is the UTF-8 size of the given columns plus a per-row
    overhead.  Above ``max_bytes`` the frame is returned without a hint, and
    joins with it shuffle both sides instead.
    """
    frozen = materialize(df, "lookup")
    size = frozen.agg(
        F.coalesce(F.sum(sum((F.octet_length(F.col(c)) for c in cols), F.lit(16))), F.lit(0)).alias("bytes")
    ).first()["bytes"]
    return F.broadcast(frozen) if size <= max_bytes else frozen


def lookup_join(exams: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(id, name, f1, f2, line, short)`` for exam lines whose id is in ``lookup``.

    ``exams`` must carry ``fields`` and ``id``.  ``f1`` and ``f2`` are the
    second and third tokens (later ones are dropped); ``short`` marks matched
    lines with fewer than three tokens, which belong in a quarantine.
    """
    matched = exams.filter(F.col("id").isNotNull()).join(lookup, "id", "inner")
    f1, f2 = token(F.col("fields"), 2), token(F.col("fields"), 3)
    return matched.select(
        "id",
        "name",
        f1.alias("f1"),
        f2.alias("f2"),
        F.concat_ws(",", "id", "name", f1, f2).alias("line"),
        (F.size("fields") < 3).alias("short"),
        "path",
        "offset",
        "value",
    )


def semi_join(exams: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exam rows whose ``id`` is a key of ``lookup``, each at most once."""
    keys = lookup.select("id")
    return exams.filter(F.col("id").isNotNull()).join(keys, "id", "left_semi")


def lookup_rejects(exams: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(path, offset, value, reason)`` for exam lines that give no lookup-join row.

    'no_tokens' for lines without tokens, 'unknown_id' when the id is not in
    the lookup, 'too_few_fields' when it is but the line has under 3 tokens.
    """
    keys = lookup.select("id", F.lit(True).alias("_known"))
    tagged = exams.join(keys, "id", "left")
    reason = (
        F.when(F.col("id").isNull(), F.lit("no_tokens"))
        .when(F.col("_known").isNull(), F.lit("unknown_id"))
        .when(F.size("fields") < 3, F.lit("too_few_fields"))
    )
    return tagged.select("path", "offset", "value", reason.alias("reason")).filter(F.col("reason").isNotNull())


def tagged_union(*frames: DataFrame, cols: Sequence[str] = ("path", "offset", "value")) -> DataFrame:
    """UNION ALL of the frames, each row tagged 1, 2, ... by the frame it came from."""
    tagged = [f.select(F.lit(i).cast("tinyint").alias("tag"), *cols) for i, f in enumerate(frames, start=1)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f)
    return out


def key_fanout(students: DataFrame, exams: DataFrame) -> DataFrame:
    """``(id, student_lines, exam_lines, pairs)`` per id present on both sides.

    Both sides are counted per key before joining, so the join handles one
    row per key and never materialises the pairs.
    """
    s = students.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("student_lines"))
    e = exams.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("exam_lines"))
    joined = s.join(e, "id", "inner")
    return joined.select("id", "student_lines", "exam_lines", (F.col("student_lines") * F.col("exam_lines")).alias("pairs"))

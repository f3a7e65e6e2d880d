"""Jobs over roster lines ('id,name') and exam lines ('id,course,score').

The many-to-many join, the lookup join through the latest-name table, the
semi join, the tagged union, key fan-out and per-course reports.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.tokens import split_tokens, token
from textmill.functions.values import is_blank, strict_long
from textmill.operators import fields, joins, ordering, sketches
from textmill.plans.sql_parts import BLANK, COMMA_TOKENS, INTEGER_SHAPE, ROSTER
from textmill.session import fresh_dir, materialize
from textmill.sources.sinks import check_output, read_text_output, text_sink
from textmill.sources.tables import read_lines

_KEYED = f"""
students AS (SELECT path, "offset", value, {COMMA_TOKENS} AS tk FROM student_lines),
exams AS (SELECT path, "offset", value, {COMMA_TOKENS} AS tk FROM exam_lines)
"""

STUDENT_EXAM_JOIN_SQL = f"""
WITH {_KEYED}
SELECT s.tk[1] AS id, s.value || ',' || e.value AS line FROM students s JOIN exams e ON s.tk[1] = e.tk[1]
"""

_LOOKUP_MATCHES = f"""
WITH {_KEYED}, {ROSTER}
"""

STUDENT_EXAM_LOOKUP_JOIN_SQL = f"""
{_LOOKUP_MATCHES}
SELECT l.id, l.name, e.tk[2] AS f1, e.tk[3] AS f2, concat_ws(',', l.id, l.name, e.tk[2], e.tk[3]) AS line
FROM exams e JOIN lookup l ON e.tk[1] = l.id WHERE len(e.tk) >= 3
"""

SEMI_JOIN_EXAMS_SQL = f"""
{_LOOKUP_MATCHES}
SELECT path, "offset", value FROM exams e WHERE e.tk[1] IN (SELECT id FROM lookup)
"""

LATEST_STUDENT_NAMES_SQL = f"""
WITH {ROSTER}
SELECT id, name FROM lookup
"""

STUDENT_ROSTER_UPSERT_SQL = LATEST_STUDENT_NAMES_SQL

LOOKUP_JOIN_REJECTS_SQL = f"""
{_LOOKUP_MATCHES}
SELECT path, "offset", value,
       CASE WHEN len(tk) = 0 THEN 'no_tokens'
            WHEN tk[1] NOT IN (SELECT id FROM lookup) THEN 'unknown_id'
            ELSE 'too_few_fields' END AS reason
FROM exams
WHERE len(tk) = 0 OR tk[1] NOT IN (SELECT id FROM lookup) OR len(tk) < 3
"""

TAGGED_STUDENT_EXAM_UNION_SQL = """
SELECT CAST(1 AS TINYINT) AS tag, path, "offset", value FROM student_lines
UNION ALL
SELECT CAST(2 AS TINYINT) AS tag, path, "offset", value FROM exam_lines
"""

JOIN_KEY_FANOUT_SQL = f"""
WITH {_KEYED},
s AS (SELECT tk[1] AS id, count(*) AS n FROM students WHERE len(tk) > 0 GROUP BY 1),
e AS (SELECT tk[1] AS id, count(*) AS n FROM exams WHERE len(tk) > 0 GROUP BY 1)
SELECT s.id, s.n AS student_lines, e.n AS exam_lines, s.n * e.n AS pairs FROM s JOIN e ON s.id = e.id
"""

DUPLICATE_STUDENT_IDS_SQL = f"""
WITH {ROSTER}
SELECT id, count(*) AS lines, count(DISTINCT name) AS names,
       arg_max(name, path || chr(0) || lpad(CAST("offset" AS VARCHAR), 20, '0')) AS latest_name
FROM roster GROUP BY id HAVING count(*) >= 2
"""

COURSE_RANKINGS_SQL = f"""
WITH j AS ({STUDENT_EXAM_LOOKUP_JOIN_SQL}),
best AS (
  SELECT f1 AS course, id, name, max(TRY_CAST(f2 AS BIGINT)) AS best_score
  FROM j WHERE regexp_full_match(f2, {INTEGER_SHAPE}) AND TRY_CAST(f2 AS BIGINT) IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY course ORDER BY best_score DESC) AS place FROM best
"""

STUDENT_TRANSCRIPTS_SQL = f"""
WITH {ROSTER},
results AS ({STUDENT_EXAM_LOOKUP_JOIN_SQL}),
taken AS (
  SELECT id, f1 AS course, count(*) AS attempts, max(CASE WHEN regexp_full_match(f2, {INTEGER_SHAPE}) THEN TRY_CAST(f2 AS BIGINT) END) AS best_score
  FROM results GROUP BY ALL
),
lists AS (SELECT id, list({{'course': course, 'attempts': attempts, 'best_score': best_score}} ORDER BY course) AS courses FROM taken GROUP BY id)
SELECT id, name, coalesce(courses, []) AS courses FROM lookup LEFT JOIN lists USING (id)
"""

COURSE_OVERLAPS_SQL = f"""
WITH {_KEYED},
sat AS (SELECT DISTINCT tk[1] AS id, tk[2] AS course FROM exams WHERE len(tk) >= 2)
SELECT a.course AS course_a, b.course AS course_b, count(*) AS students
FROM sat a JOIN sat b ON a.id = b.id AND a.course < b.course GROUP BY ALL
"""

MAX_SCORE_PER_COURSE_SQL = f"""
WITH {_KEYED}
SELECT tk[2] AS course, count(*) AS scored_lines, max(TRY_CAST(tk[3] AS BIGINT)) AS max_score
FROM exams
WHERE len(tk) >= 3 AND regexp_full_match(tk[3], {INTEGER_SHAPE}) AND TRY_CAST(tk[3] AS BIGINT) IS NOT NULL
GROUP BY 1
"""

DISTINCT_STUDENTS_PER_COURSE_SQL = f"""
WITH {_KEYED}
SELECT tk[2] AS course, count(DISTINCT tk[1]) AS students, count(*) AS lines FROM exams WHERE len(tk) >= 2 GROUP BY 1
"""

EXAM_SCORE_BUCKETED_SORT_SQL = f"""
WITH j AS ({STUDENT_EXAM_LOOKUP_JOIN_SQL}),
scored AS (
  SELECT line, TRY_CAST(f2 AS BIGINT) AS score FROM j WHERE regexp_full_match(f2, {INTEGER_SHAPE})
),
kept AS (
  SELECT line, score, CAST(CASE WHEN score >= 68 THEN 2 WHEN score >= 34 THEN 1 ELSE 0 END AS INTEGER) AS bucket
  FROM scored WHERE score IS NOT NULL AND score > -34
)
SELECT bucket, line, score, row_number() OVER (PARTITION BY bucket ORDER BY score DESC, line) AS pos FROM kept
"""


EXAM_SCORE_SUMMARY_SQL = f"""
WITH j AS ({STUDENT_EXAM_LOOKUP_JOIN_SQL}),
scored AS (SELECT id, name, TRY_CAST(f2 AS BIGINT) AS score FROM j WHERE regexp_full_match(f2, {INTEGER_SHAPE}))
SELECT id, name, count(*) AS exams, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
FROM scored WHERE score IS NOT NULL GROUP BY id, name
"""


COURSE_SCORE_BANDS_SQL = f"""
WITH {_KEYED},
scored AS (
  SELECT tk[2] AS course, TRY_CAST(tk[3] AS BIGINT) AS score FROM exams
  WHERE len(tk) >= 3 AND regexp_full_match(tk[3], {INTEGER_SHAPE})
)
SELECT course, CAST(floor(score / 10.0) AS BIGINT) * 10 AS band, count(*) AS lines
FROM scored WHERE score IS NOT NULL GROUP BY 1, 2
"""

EXAM_LINE_FIELDS_SQL = f"""
WITH {_KEYED}
SELECT path, "offset", tk[1] AS id, tk[2] AS course, tk[3] AS score FROM exams
"""

NON_BLANK_ROSTER_LINES_SQL = f"""
WITH {ROSTER}
SELECT path, "offset", id, name FROM roster WHERE NOT regexp_full_match(name, {BLANK})
"""


def _students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.comma_fields(read_lines(spark, tables_dir, "student_lines"))


def _exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.comma_fields(read_lines(spark, tables_dir, "exam_lines"))


def _no_token_lines(*sides: tuple[str, DataFrame]) -> DataFrame:
    """``(side, path, offset, value)`` of lines without any comma token."""
    out = None
    for name, df in sides:
        bad = df.filter(F.col("id").isNull()).select(F.lit(name).alias("side"), "path", "offset", "value")
        out = bad if out is None else out.unionByName(bad)
    return out


def write_student_exam_join(students: DataFrame, exams: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Replace ``out_dir`` with every joined 'student line,exam line'; lines without tokens are quarantined."""
    check_output(quarantine_dir, [students, exams])
    _no_token_lines(("student", students), ("exam", exams)).write.mode("overwrite").parquet(quarantine_dir)
    pairs = joins.equi_join(students, exams, hot_rows=joins.DEFAULT_HOT_ROWS)
    text_sink(pairs, out_dir, ["line"], inputs=[students, exams])


def student_exam_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster line joined with every exam line of the same id, as text read back."""
    students, exams = _students(spark, tables_dir), _exams(spark, tables_dir)
    out = fresh_dir(spark, "student_exam_join")
    write_student_exam_join(students, exams, out, out + "-quarantine")
    lines = read_text_output(spark, out)
    # The student line comes first and has a token, so the joined line's first
    # comma token is the key.
    return lines.select(token(split_tokens("value", ","), 1).alias("id"), F.col("value").alias("line"))


def checked_lookup(students: DataFrame) -> DataFrame:
    """The id-to-name table, written once and broadcast only when measured small enough."""
    return joins.broadcast_if_small(joins.lookup_table(students), ["id", "name"])


def write_lookup_join(students: DataFrame, exams: DataFrame, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Replace ``out_dir`` with 'id,name,f1,f2' lines; quarantine matched short lines and empty lines.

    Returns the lookup-join rows (``id, name, f1, f2, line``) read back from
    the written Parquet copy in the work area, which both outputs are cut from.
    """
    check_output(quarantine_dir, [students, exams])
    lookup = checked_lookup(students)
    matched = materialize(joins.lookup_join(exams, lookup), "lookup-join")
    empty = exams.filter(F.col("id").isNull()).select("path", "offset", "value", F.lit("no_tokens").alias("reason"))
    short = matched.filter("short").select("path", "offset", "value", F.lit("too_few_fields").alias("reason"))
    short.unionByName(empty).write.mode("overwrite").parquet(quarantine_dir)
    rows = matched.filter(~F.col("short")).select("id", "name", "f1", "f2", "line")
    text_sink(rows, out_dir, ["line"], inputs=[students, exams])
    return rows


def student_exam_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam lines with the current student name attached through the roster lookup table."""
    out = fresh_dir(spark, "lookup_join")
    return write_lookup_join(_students(spark, tables_dir), _exams(spark, tables_dir), out, out + "-quarantine")


def semi_join_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam lines whose id has a current, non-blank name, each at most once."""
    lookup = checked_lookup(_students(spark, tables_dir))
    return joins.semi_join(_exams(spark, tables_dir), lookup).select("path", "offset", "value")


def tagged_student_exam_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines tagged 1 and exam lines tagged 2 in one table."""
    return joins.tagged_union(read_lines(spark, tables_dir, "student_lines"), read_lines(spark, tables_dir, "exam_lines"))


def latest_student_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id-to-name lookup table: latest roster line per id, blank names removed."""
    return joins.lookup_table(read_lines(spark, tables_dir, "student_lines"))


def lookup_join_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam lines that give no lookup-join row, with the reason."""
    lookup = checked_lookup(_students(spark, tables_dir))
    return joins.lookup_rejects(_exams(spark, tables_dir), lookup)


def join_key_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id on both sides: roster lines, exam lines and the joined rows they give."""
    return joins.key_fanout(_students(spark, tables_dir), _exams(spark, tables_dir))


def duplicate_student_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids defined by two or more usable roster lines, with their distinct names and latest name."""
    entries = joins.roster_entries(read_lines(spark, tables_dir, "student_lines"))
    grouped = entries.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("name").alias("names"),
        F.max_by("name", F.struct("path", "offset")).alias("latest_name"),
    )
    return grouped.filter(F.col("lines") >= 2)


def max_score_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: number of scored lines and the highest score."""
    exams = _exams(spark, tables_dir)
    scored = exams.select(token(F.col("fields"), 2).alias("course"), strict_long(token(F.col("fields"), 3)).alias("score"))
    scored = scored.filter(F.col("score").isNotNull())
    return scored.groupBy("course").agg(F.count(F.lit(1)).alias("scored_lines"), F.max("score").alias("max_score"))


def _course_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = _exams(spark, tables_dir).filter(F.size("fields") >= 2)
    return exams.select("id", token(F.col("fields"), 2).alias("course"))


def distinct_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: distinct student ids and lines."""
    return _course_students(spark, tables_dir).groupBy("course").agg(
        F.count_distinct("id").alias("students"), F.count(F.lit(1)).alias("lines")
    )


def approx_distinct_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: estimated distinct student ids, within 2% of the exact count."""
    return sketches.approx_distinct(_course_students(spark, tables_dir), "id", by=["course"], name="students")


def lookup_join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup-join rows ``(id, name, f1, f2, line, path, offset)`` without writing any output."""
    lookup = checked_lookup(_students(spark, tables_dir))
    matched = joins.lookup_join(_exams(spark, tables_dir), lookup)
    return matched.filter(~F.col("short")).select("id", "name", "f1", "f2", "line", "path", "offset")


def exam_score_bucketed_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named exam results in three fixed score ranges, highest score first in each."""
    rows = lookup_join_rows(spark, tables_dir)
    scored = rows.select("line", strict_long("f2").alias("score"), "path", "offset").filter(F.col("score") > -34)
    return ordering.bucketed_sort(scored, "score").select("bucket", "line", "score", "pos")


def exam_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student with a current name: scored exams and the lowest, highest and mean score."""
    rows = lookup_join_rows(spark, tables_dir)
    scored = rows.select("id", "name", strict_long("f2").alias("score")).filter(F.col("score").isNotNull())
    return scored.groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("exams"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").cast("double").alias("mean_score"),
    )


def course_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored exam lines per course and ten-point band (band 90 holds 90..99; -10 holds -10..-1)."""
    exams = _exams(spark, tables_dir)
    scored = exams.select(token(F.col("fields"), 2).alias("course"), strict_long(token(F.col("fields"), 3)).alias("score"))
    banded = scored.filter(F.col("score").isNotNull()).select(
        "course", (F.floor(F.col("score") / F.lit(10)) * F.lit(10)).cast("bigint").alias("band")
    )
    return banded.groupBy("course", "band").agg(F.count(F.lit(1)).alias("lines"))


def exam_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam line with its first three comma fields by position; missing fields are null."""
    exams = read_lines(spark, tables_dir, "exam_lines")
    return fields.field_project(exams, ",", ["id", "course", "score"]).select("path", "offset", "id", "course", "score")


def non_blank_roster_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable roster lines (two comma fields) whose name is not blank, before any latest-line rule."""
    entries = joins.roster_entries(read_lines(spark, tables_dir, "student_lines"))
    return fields.non_blank_filter(entries, "name").select("path", "offset", "id", "name")


# Roster maintenance: a keyed table merged batch by batch.  The state keeps the
# winning line's (path, offset) and a deletion mark per id, so that applying a
# batch again, or an older batch late, never undoes a newer decision.

ROSTER_STATE_SCHEMA = "id string, name string, path string, offset bigint, deleted boolean"


def roster_batch_decisions(batch: DataFrame) -> DataFrame:
    """Per id in a batch of roster lines: the latest usable line and whether it deletes the id."""
    entries = joins.roster_entries(batch)
    latest = entries.groupBy("id").agg(F.max_by(F.struct("path", "offset", "name"), F.struct("path", "offset")).alias("w"))
    return latest.select("id", "w.name", "w.path", "w.offset", is_blank("w.name").alias("deleted"))


def merge_roster_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The roster state after applying one batch of lines (insert, update or delete by id).

    Per id the entry with the greatest (path, offset) wins, whether it comes
    from the state or the batch, so re-applying a batch changes nothing.
    """
    decisions = roster_batch_decisions(batch)
    combined = decisions if state is None else state.unionByName(decisions)
    merged = combined.groupBy("id").agg(
        F.max_by(F.struct("name", "path", "offset", "deleted"), F.struct("path", "offset")).alias("w")
    )
    return merged.select("id", "w.name", "w.path", "w.offset", "w.deleted")


def apply_roster_batches(batches: Iterable[DataFrame], state: DataFrame | None = None) -> DataFrame:
    """Apply batches in turn; each new state version is written to the work area.

    Returns the final state including deletion marks; ``current_roster``
    gives the live table.
    """
    for batch in batches:
        state = materialize(merge_roster_batch(state, batch), "roster-state")
    if state is None:
        raise ValueError("no batch to apply")
    return state


def current_roster(state: DataFrame) -> DataFrame:
    """The live roster table ``(id, name)``: ids whose latest decision is not a deletion."""
    return state.filter(~F.col("deleted")).select("id", "name")


def course_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named student's best score and place in each course; equal scores share a place (1, 1, 3).

    Places come from the number of students at each score, so a large course
    is never sorted in one task.
    """
    scored = lookup_join_rows(spark, tables_dir).select(F.col("f1").alias("course"), "id", "name", strict_long("f2").alias("score"))
    best = scored.filter("score is not null").groupBy("course", "id", "name").agg(F.max("score").alias("best_score"))
    best = materialize(best, "best-scores")
    better = Window.partitionBy("course").orderBy(F.desc("best_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = best.groupBy("course", "best_score").agg(F.count(F.lit(1)).alias("students"))
    places = places.select("course", "best_score", (F.coalesce(F.sum("students").over(better), F.lit(0)) + 1).alias("place"))
    return best.join(places, ["course", "best_score"]).select("course", "id", "name", "best_score", "place")


def write_transcripts(students: DataFrame, exams: DataFrame, out_dir: str) -> None:
    """Replace ``out_dir`` with a Parquet table of one transcript per named student: ``id, name, courses``.

    ``courses`` has an entry for every course with its ``attempts`` and
    ``best_score``, in order of the course's name; it is empty for students
    without results.  A course without any whole-number score has no best one.
    """
    check_output(out_dir, [students, exams])
    lookup = checked_lookup(students)
    results = joins.lookup_join(exams, lookup).filter(~F.col("short"))
    taken = results.groupBy("id", F.col("f1").alias("course")).agg(F.count(F.lit(1)).alias("attempts"), F.max(strict_long("f2")).alias("best_score"))
    lists = taken.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("course", "attempts", "best_score"))).alias("courses"))
    none = F.array().cast(lists.schema["courses"].dataType)
    transcripts = lookup.join(lists, "id", "left").select("id", "name", F.coalesce("courses", none).alias("courses"))
    transcripts.write.mode("overwrite").parquet(out_dir)


def student_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One transcript per student with a current name: every course with attempts and best score."""
    out = fresh_dir(spark, "transcripts")
    write_transcripts(_students(spark, tables_dir), _exams(spark, tables_dir), out)
    return spark.read.parquet(out)


def course_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of courses with common students, how many sat both.

    Students with the same courses are counted together before pairs are
    formed, so the pairs grow with the different course lists, not the students.
    """
    lists = _course_students(spark, tables_dir).groupBy("id").agg(F.array_sort(F.collect_set("course")).alias("courses"))
    counted = lists.filter(F.size("courses") > 1).groupBy("courses").agg(F.count(F.lit(1)).alias("n"))
    first = counted.select("courses", "n", F.posexplode("courses").alias("at", "course_a"))
    later = F.slice("courses", F.col("at") + 2, F.size("courses"))
    pairs = first.select("n", "course_a", F.explode(later).alias("course_b"))
    return pairs.groupBy("course_a", "course_b").agg(F.sum("n").alias("students"))

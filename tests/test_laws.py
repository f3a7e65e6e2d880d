"""Laws that tie the reports together, checked on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_views import data_dir
from textmill.operators import joins, logs, numbers, words
from textmill.plans import corpus, frequencies, roster
from textmill.plans import logs as log_plans
from textmill.plans import numbers as number_plans
from textmill.sources.tables import read_lines, read_table


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_dir(), "sf0.01")


def test_word_counts_sum_to_the_token_total(spark, tables):
    lines = read_lines(spark, tables, "corpus_lines")
    total = lines.agg(words.total_tokens(lines)).first()[0]
    counts = words.word_count(lines)
    assert counts.agg(F.sum("cnt")).first()[0] == total
    assert counts.filter("cnt < 1").count() == 0
    assert counts.select("word").exceptAll(words.distinct_words(lines)).count() == 0
    assert words.distinct_words(lines).exceptAll(counts.select("word")).count() == 0


def test_per_file_counts_add_up_to_the_word_count(spark, tables):
    lines = read_lines(spark, tables, "corpus_lines")
    summed = words.word_count_per_file(lines).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert summed.exceptAll(words.word_count(lines)).count() == 0


def test_results_do_not_depend_on_the_partition_count(spark, tables):
    lines = read_lines(spark, tables, "corpus_lines")
    one = words.word_count(lines.coalesce(1))
    many = words.word_count(lines.repartition(13))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_fanout_pairs_equal_join_rows(spark, tables):
    students = joins.comma_fields(read_lines(spark, tables, "student_lines"))
    exams = joins.comma_fields(read_lines(spark, tables, "exam_lines"))
    pairs = joins.key_fanout(students, exams).agg(F.sum("pairs")).first()[0]
    assert pairs == joins.equi_join(students, exams).count()


def test_lookup_join_never_multiplies_exam_lines(spark, tables):
    exams = read_lines(spark, tables, "exam_lines")
    rows = roster.student_exam_lookup_join(spark, tables)
    rejects = roster.lookup_join_rejects(spark, tables)
    assert rows.count() <= exams.count()
    # Every exam line either gives one join row or is rejected.
    assert rows.count() + rejects.count() == exams.count()


def test_records_and_quarantine_partition_the_distinct_log_lines(spark, tables):
    lines = read_table(spark, tables, "log_lines")
    distinct = lines.select("path", "offset").distinct().count()
    records = logs.log_records(lines).count()
    quarantined = logs.line_quarantine(lines).count()
    assert records + quarantined == distinct
    metrics = log_plans.job_metrics(spark, tables).first()
    assert metrics["line_count"] == distinct
    per_file = log_plans.log_file_metrics(spark, tables)
    assert per_file.filter("lines <> records + error_lines").count() == 0


def test_valid_and_quarantined_integers_cover_the_input(spark, tables):
    lines = read_lines(spark, tables, "number_lines")
    parsed = numbers.parse_integer_lines(lines)
    assert parsed.filter("n IS NOT NULL").count() + numbers.integer_quarantine(parsed).count() == lines.count()
    per_file_max = number_plans.max_value_per_file(spark, tables).agg(F.max("max_value")).first()[0]
    assert per_file_max == numbers.max_value(parsed).first()["max_value"]


def test_total_order_positions_have_no_gaps(spark, tables):
    ordered = frequencies.frequency_sort_desc(spark, tables)
    n = ordered.count()
    stats = ordered.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()
    assert tuple(stats) == (1, n, n)
    ranked = corpus.word_count_ranked(spark, tables)
    m = ranked.count()
    assert tuple(ranked.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()) == (1, m, m)

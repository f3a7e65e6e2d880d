"""Physical plans: partial aggregation, checked broadcasts, pruning and no Python in the hot path."""

from __future__ import annotations

import os

from table_views import data_dir
from textmill.operators import filesystem, joins, words
from textmill.plans import logs as log_plans
from textmill.plans import roster
from textmill.sources.tables import read_lines, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables() -> str:
    return os.path.join(data_dir(), "sf0.01")


def test_word_count_aggregates_partially_without_python(spark):
    plan = plan_of(words.word_count(read_lines(spark, tables(), "corpus_lines")))
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_lookup_join_broadcasts_the_measured_table(spark):
    students = joins.comma_fields(read_lines(spark, tables(), "student_lines"))
    exams = joins.comma_fields(read_lines(spark, tables(), "exam_lines"))
    plan = plan_of(joins.lookup_join(exams, roster.checked_lookup(students)))
    assert "BroadcastHashJoin" in plan


def test_lookup_table_over_the_limit_is_not_broadcast(spark):
    students = joins.comma_fields(read_lines(spark, tables(), "student_lines"))
    exams = joins.comma_fields(read_lines(spark, tables(), "exam_lines"))
    lookup = joins.broadcast_if_small(joins.lookup_table(students), ["id", "name"], max_bytes=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joins.lookup_join(exams, lookup)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan


def test_listing_reports_read_only_needed_columns(spark):
    plan = plan_of(filesystem.storage_by_owner(read_table(spark, tables(), "fs_listing")))
    assert "ReadSchema: struct<is_dir:boolean,length:bigint,replication:smallint,owner:string>" in plan
    assert "PushedFilters" in plan


def test_log_dedup_shuffles_only_derived_columns(spark):
    df = log_plans.log_logger_counts(spark, tables())
    plan = plan_of(df)
    assert "ReadSchema: struct<path:string,offset:bigint,value:string>" in plan


def test_day_extract_prunes_partitions(spark, tmp_path):
    lines = read_table(spark, tables(), "log_lines")
    out = str(tmp_path / "etl")
    log_plans.write_log_etl(lines, out, str(tmp_path / "bad"))
    plan = plan_of(log_plans.read_log_day(spark, out, "2025-03-14"))
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-03-14" in plan


def test_semi_join_broadcasts_and_aggregates_run_partially(spark):
    from textmill.operators import numbers

    students = joins.comma_fields(read_lines(spark, tables(), "student_lines"))
    exams = joins.comma_fields(read_lines(spark, tables(), "exam_lines"))
    assert "BroadcastHashJoin" in plan_of(joins.semi_join(exams, roster.checked_lookup(students)))
    parsed = numbers.parse_integer_lines(read_lines(spark, tables(), "number_lines"))
    assert "partial_max" in plan_of(numbers.max_value(parsed))
    distinct_plan = plan_of(words.distinct_words(read_lines(spark, tables(), "corpus_lines")))
    assert distinct_plan.count("HashAggregate") >= 2


def test_no_report_runs_python_per_row(spark):
    import inspect

    from textmill.plans import corpus, filesystem, frequencies, logs, numbers

    small = os.path.join(data_dir(), "sf0.001")
    for module in (corpus, numbers, frequencies, roster, logs, filesystem):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ != module.__name__ or name.startswith("_") or params[:2] != ["spark", "tables_dir"]:
                continue
            plan = plan_of(fn(spark, small))
            assert "PythonUDF" not in plan and "EvalPython" not in plan, name

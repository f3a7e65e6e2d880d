"""Edge cases of every job on small made-up lines, with expected results worked out by hand.

All lines below are invented for the tests.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from textmill.operators import joins, logs, numbers, ordering, sketches, words
from textmill.plans import corpus, frequencies, roster
from textmill.plans import logs as log_plans
from textmill.plans import numbers as number_plans
from textmill.sources.sinks import OutputOverlapsInput, text_sink

LINE_SCHEMA = "path string, offset bigint, value string"
LOG_SCHEMA = "path string, offset bigint, value string, host string, shipped_at timestamp"


def lines_df(spark, values, path="/in/a.txt"):
    rows, offset = [], 0
    for v in values:
        rows.append((path, offset, v))
        offset += len(v.encode("utf-8")) + 1
    return spark.createDataFrame(rows, LINE_SCHEMA)


def bag(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_words_split_only_at_space_cr_lf(spark):
    df = lines_df(spark, ["b a  b", " B a\tb ", "", "é a, a", "x\ry", "   "])
    got = dict(bag(words.word_count(df), "word", "cnt"))
    assert got == {"B": 1, "a": 2, "a\tb": 1, "a,": 1, "b": 2, "é": 1, "x": 1, "y": 1}
    assert sorted(r["word"] for r in words.distinct_words(df).collect()) == sorted(got)


def test_composed_and_decomposed_forms_are_different_words(spark):
    composed, decomposed = "caf\u00e9", "cafe\u0301"
    df = lines_df(spark, [f"{composed} {decomposed} {composed}"])
    assert dict(bag(words.word_count(df), "word", "cnt")) == {composed: 2, decomposed: 1}


def test_word_count_text_round_trip_keeps_tabs(spark):
    df = lines_df(spark, ["a\tb a\tb c", "\t1 2"])
    out = tempfile.mkdtemp(prefix="wc-") + "/out"
    corpus.write_word_count(df, out)
    back = corpus.read_word_count(spark, out)
    assert bag(back, "word", "cnt") == bag(words.word_count(df), "word", "cnt")


@pytest.mark.parametrize(
    "values,expected",
    [
        (["3", "+41", "007", "-90"], 41),
        (["9223372036854775807", "1"], 9223372036854775807),
        (["-5", "-2"], 0),
        ([], 0),
        (["1", "", " 2", "3.0", "1e3", "1,000", "١٢", "99999999999999999999"], 1),
    ],
)
def test_max_value_floors_at_zero_and_skips_bad_lines(spark, values, expected):
    parsed = numbers.parse_integer_lines(lines_df(spark, values))
    assert numbers.max_value(parsed).first()["max_value"] == expected


def test_integer_quarantine_reasons(spark):
    values = ["12", "", " 2", "2 ", "\t2", "+", "-0", "3.0", "n/a", "1,000", "١", "12\n",
              "9223372036854775808", "-9223372036854775809", "-9223372036854775808"]
    parsed = numbers.parse_integer_lines(lines_df(spark, values))
    reasons = dict(bag(numbers.integer_quarantine(parsed), "value", "reason"))
    assert reasons == {
        "": "not_integer", " 2": "not_integer", "2 ": "not_integer", "\t2": "not_integer", "+": "not_integer",
        "3.0": "not_integer", "n/a": "not_integer", "1,000": "not_integer", "١": "not_integer",
        "12\n": "not_integer", "9223372036854775808": "out_of_range", "-9223372036854775809": "out_of_range",
    }


def test_max_value_job_writes_one_line_and_a_quarantine(spark):
    root = tempfile.mkdtemp(prefix="max-")
    number_plans.write_max_value(lines_df(spark, ["5", "x", "-7"]), root + "/out", root + "/bad")
    assert [r["value"] for r in spark.read.text(root + "/out").collect()] == ["5"]
    assert bag(spark.read.parquet(root + "/bad"), "value", "reason") == [("x", "not_integer")]


@pytest.mark.parametrize("key,bucket", [(-33, 0), (-1, 0), (0, 0), (33, 0), (34, 1), (67, 1), (68, 2), (99, 2), (100, 2), (5000, 2)])
def test_range_bucket_edges(spark, key, bucket):
    df = spark.createDataFrame([(key,)], "k bigint")
    assert df.select(ordering.range_bucket("k").alias("b")).first()["b"] == bucket


SORT_LINES = ["a 0", "b 33", "c 34", "d 67", "e 68", "f 99", "g 100", "h 5000", "i -33", " j  7 ",
              "c 34", "solo", "x 1 2", "tab\t9", "", "a -34", "a x", "k +05"]


def test_bucketed_sort_positions_and_quarantine(spark):
    df = lines_df(spark, SORT_LINES)
    ranked = ordering.bucketed_sort(frequencies.valid_count_lines(df), "sort_key")
    got = {}
    for r in ranked.collect():
        got.setdefault(r["bucket"], []).append((r["pos"], r["line"]))
    order = {b: [line for _, line in sorted(v)] for b, v in got.items()}
    assert order == {
        0: ["b 33", " j  7 ", "k +05", "a 0", "i -33"],
        1: ["d 67", "c 34", "c 34"],
        2: ["h 5000", "g 100", "f 99", "e 68"],
    }
    reasons = dict(bag(frequencies.sort_quarantine(df), "value", "reason"))
    assert reasons == {"solo": "token_count", "x 1 2": "token_count", "tab\t9": "token_count", "": "token_count",
                       "a -34": "below_range", "a x": "not_integer"}


def test_bucketed_sort_files_hold_lines_in_position_order(spark):
    root = tempfile.mkdtemp(prefix="bucket-")
    df = lines_df(spark, SORT_LINES).repartition(3)
    frequencies.write_bucketed_sort(df, root + "/out", root + "/bad")
    for bucket, expected in {"0": ["b 33", " j  7 ", "k +05", "a 0", "i -33"], "1": ["d 67", "c 34", "c 34"]}.items():
        folder = os.path.join(root, "out", f"bucket={bucket}")
        text = []
        for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                text.extend(fh.read().splitlines())
        assert text == expected


def test_positions_across_many_tasks_with_ties(spark):
    rows = [(f"w{i % 37}", (i * 7919) % 101) for i in range(2000)]
    df = spark.createDataFrame(rows, "word string, cnt bigint").repartition(7)
    ranked = ordering.number_rows(df, [F.col("cnt").desc(), F.col("word").asc()])
    got = sorted((r["pos"], r["cnt"], r["word"]) for r in ranked.collect())
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(w, c) for _, c, w in got] == expected


STUDENTS = ["1,Ann", "1,Anna", "2,Bo", "3,Cy", ",4,Di", ""]
EXAMS = ["1,math,90", "1,art,75", "02,math,60", "3", "3", "4,,art,88", "9,math,10", ""]


def test_equi_join_multiplies_duplicates_and_keeps_raw_lines(spark):
    s = joins.comma_fields(lines_df(spark, STUDENTS, "/in/students"))
    e = joins.comma_fields(lines_df(spark, EXAMS, "/in/exams"))
    got = sorted(r["line"] for r in joins.equi_join(s, e).collect())
    assert got == sorted(["1,Ann,1,math,90", "1,Ann,1,art,75", "1,Anna,1,math,90", "1,Anna,1,art,75",
                          "3,Cy,3", "3,Cy,3", ",4,Di,4,,art,88"])
    fanout = {r["id"]: (r["student_lines"], r["exam_lines"], r["pairs"]) for r in joins.key_fanout(s, e).collect()}
    assert fanout == {"1": (2, 2, 4), "3": (1, 2, 2), "4": (1, 1, 1)}


ROSTER = ["1,Zoe", "1,Anna", "2,Bo", "2,\t", "3,Cy,extra", "4,,Di", "5,Ed", "5,", "", "6,Al", "6,\u3000",
          "7,Ty", "7,\u00a0"]
LOOKUP_EXAMS = ["1,math,90", "1,math,90", "1,art,75,late", "2,math,60", "3,math,70", "4,art,88", "5,art,1", "9",
                "4", "", " 1,x,1", "7,bio,5"]


def test_lookup_table_latest_wins_then_blanks_removed(spark):
    table = dict(bag(joins.lookup_table(lines_df(spark, ROSTER, "/in/roster")), "id", "name"))
    # 2 and 6 end on a blank name (tab, ideographic space); U+00A0 is not blank.
    assert table == {"1": "Anna", "4": "Di", "5": "Ed", "7": "\u00a0"}


def test_lookup_join_rows_quarantine_and_rejects(spark):
    students = joins.comma_fields(lines_df(spark, ROSTER, "/in/roster"))
    exams = joins.comma_fields(lines_df(spark, LOOKUP_EXAMS, "/in/exams"))
    root = tempfile.mkdtemp(prefix="lookup-")
    rows = roster.write_lookup_join(students, exams, root + "/out", root + "/bad")
    assert sorted(r["line"] for r in rows.collect()) == sorted(
        ["1,Anna,math,90", "1,Anna,math,90", "1,Anna,art,75", "4,Di,art,88", "5,Ed,art,1", "7,\u00a0,bio,5"]
    )
    assert sorted(r["value"] for r in spark.read.text(root + "/out").collect()) == sorted(r["line"] for r in rows.collect())
    assert bag(spark.read.parquet(root + "/bad"), "value", "reason") == [("", "no_tokens"), ("4", "too_few_fields")]
    lookup = joins.lookup_table(students)
    rejects = dict(bag(joins.lookup_rejects(exams, lookup), "value", "reason"))
    assert rejects == {"2,math,60": "unknown_id", "3,math,70": "unknown_id", "9": "unknown_id", "4": "too_few_fields",
                       "": "no_tokens", " 1,x,1": "unknown_id"}
    semi = sorted(r["value"] for r in joins.semi_join(exams, lookup).collect())
    assert semi == sorted(["1,math,90", "1,math,90", "1,art,75,late", "4,art,88", "5,art,1", "4", "7,bio,5"])


def test_roster_upsert_is_idempotent_and_ordered(spark):
    first = lines_df(spark, ["1,Ann", "2,Bo", "3,Cy"], "/in/roster-a")
    second = lines_df(spark, ["1,Anna", "2, ", "4,Di"], "/in/roster-b")
    state = roster.apply_roster_batches([first, second, second, first])
    assert bag(roster.current_roster(state), "id", "name") == [("1", "Anna"), ("3", "Cy"), ("4", "Di")]


LOG_LINES = [
    "2024-03-05 09:15:00,120 INFO app.Loader: read  \"12\" rows",
    "2024-03-05 10:00:01,000 WARN app.Pool:",
    "Connection reset by peer",
    "\tat app.Loader.run(Unknown Source)",
    "2024-3-5 09:15:00,120 INFO app.Loader: short date",
    "",
    "2024-03-05 9 INFO app.Loader: x",
    "  2024-03-05  11:00:00,000  info  a:  tab\there ",
]


def log_df(spark, values):
    base = lines_df(spark, values, "/logs/host1/app.log")
    rows = base.withColumn("host", F.lit("host1")).withColumn("shipped_at", F.to_timestamp(F.lit("2024-03-05 12:00:00")))
    return rows.unionByName(rows.limit(2))


def test_log_records_render_and_route(spark):
    df = log_df(spark, LOG_LINES)
    records = logs.log_records(df)
    rendered = sorted(r["t"] for r in records.select(logs.render_record().alias("t")).collect())
    assert rendered == sorted([
        "2024-03-05\t09:15:00,120\tINFO\tapp.Loader:\tread \"12\" rows ",
        "2024-03-05\t10:00:01,000\tWARN\tapp.Pool:\t",
        "Connection\treset\tby\tpeer\t",
        "2024-03-05\t11:00:00,000\tinfo\ta:\ttab\there ",
    ])
    routes = sorted(r["r"] for r in records.select(logs.log_route("date", "time", "level").alias("r")).collect())
    assert routes == ["2024/03/05/09/INFO", "2024/03/05/10/WARN", "2024/03/05/11/info", "Connection/re/by"]
    reasons = dict(bag(logs.line_quarantine(df), "value", "reason"))
    assert reasons == {
        "\tat app.Loader.run(Unknown Source)": "not_a_record",
        "2024-3-5 09:15:00,120 INFO app.Loader: short date": "not_a_record",
        "": "not_a_record",
        "2024-03-05 9 INFO app.Loader: x": "short_time",
    }


def test_log_etl_output_reads_back_with_string_partitions(spark):
    df = log_df(spark, LOG_LINES)
    root = tempfile.mkdtemp(prefix="etl-")
    log_plans.write_log_etl(df, root + "/out", root + "/bad")
    day = log_plans.read_log_day(spark, root + "/out", "2024-03-05")
    assert sorted(bag(day, "hour", "level", "message")) == [("09", "INFO", "read \"12\" rows"), ("10", "WARN", ""),
                                                         ("11", "info", "tab\there")]
    assert bag(spark.read.parquet(root + "/bad"), "value", "reason") == [("2024-03-05 9 INFO app.Loader: x", "short_time")]


def test_sinks_refuse_to_overwrite_their_input(spark):
    folder = tempfile.mkdtemp(prefix="guard-")
    lines_df(spark, ["a b"]).select("value").write.text(folder + "/in")
    df = spark.read.text(folder + "/in")
    with pytest.raises(OutputOverlapsInput):
        text_sink(df, folder + "/in", ["value"])
    with pytest.raises(OutputOverlapsInput):
        text_sink(df, folder, ["value"])
    text_sink(df, folder + "/other", ["value"])


def test_rendered_files_read_back_exactly(spark):
    values = ["first", "", "  spaced\ttab ", "cr\r", "last"]
    long = "/docs/" + "long/" * 60 + "b.txt"
    df = lines_df(spark, values, "/docs/x y/é.txt").unionByName(lines_df(spark, ["only"], long))
    out = tempfile.mkdtemp(prefix="files-") + "/out"
    corpus.render_files(df, out, out + "-names")
    got = dict(bag(corpus.read_rendered_files(spark, out, out + "-names"), "path", "content"))
    assert got == {"/docs/x y/é.txt": "first\n\n  spaced\ttab \ncr\r\nlast\n", long: "only\n"}
    counts = dict(bag(corpus.count_words_in_files(spark, out), "word", "cnt"))
    assert counts == {"first": 1, "spaced\ttab": 1, "cr": 1, "last": 1, "only": 1}


def test_many_small_files_are_read_by_few_tasks(spark):
    context, most = spark.sparkContext, 4 * spark.sparkContext.defaultParallelism
    # A line that comes twice, an empty one and lines without a path among them.
    texts = {f"/in/{i}.txt": [f"line {i}", f"line {i}", ""] for i in range(most + 40)} | {None: ["a"]}
    rows = [(path, at // 2, value) for path, values in texts.items() for at, value in enumerate(values)]
    out = tempfile.mkdtemp(prefix="files-") + "/out"
    corpus.render_files(spark.createDataFrame(rows, LINE_SCHEMA), out, out + "-names")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    context.setJobGroup("small-files", "reads the files")
    try:
        files = corpus.read_rendered_files(spark, out, out + "-names")
        found = {r.path: r.content for r in files.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        context.setLocalProperty("spark.jobGroup.id", None)
    assert found == {path: "".join(value + "\n" for value in values) for path, values in texts.items()}
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None) is None
    jobs = [context.statusTracker().getJobInfo(job) for job in context.statusTracker().getJobIdsForGroup("small-files")]
    stages = [context.statusTracker().getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert 1 < max(stage.numTasks for stage in stages if stage) <= most


def test_text_output_keeps_a_leading_byte_order_mark(spark):
    out = tempfile.mkdtemp(prefix="marks-") + "/out"
    corpus.write_word_count(lines_df(spark, ["\ufeffa \ufeffa"]), out)
    assert bag(corpus.read_word_count(spark, out), "word", "cnt") == [("\ufeffa", 2)]


def test_records_land_in_files_named_by_hour_and_level(spark):
    level = "é" * 100
    lines = ["2025-03-14 10:00:00,000 INFO app.Loader: read 12", "2025-03-14 10:30:00,000 INFO app.Loader: done",
             "2025-03-14 11:00:00,000 ../../up app.Loader: odd", f"Connection reset {'x' * 300} y", f"Connection reset {level} y",
             "2025-03-14 11:00:00,000 _own app.Loader: hidden", "2025-03-14 11:00:00,000 50% app.Loader:\ta\r"]
    out = tempfile.mkdtemp(prefix="routes-") + "/out"
    log_plans.write_route_layout(log_df(spark, lines), out, out + "-quarantine")
    held = "".join(p.read_text() for p in Path(out).glob("2025/03/14/10/INFO-r-*"))
    assert sorted(held.splitlines()) == ["2025-03-14\t10:00:00,000\tINFO\tapp.Loader:\tread 12 ",
                                         "2025-03-14\t10:30:00,000\tINFO\tapp.Loader:\tdone "]
    assert {p.name for p in Path(out).iterdir() if not p.name.startswith(".")} == {"2025", "Connection"}
    found = dict(bag(log_plans.read_route_layout(spark, out), "route", "line"))
    assert sorted(found) == ["2025/03/14/10/INFO", "2025/03/14/11/50%", f"Connection/re/{level}"]
    assert found["2025/03/14/11/50%"] == "2025-03-14\t11:00:00,000\t50%\tapp.Loader:\ta\r\t"
    aside = {r["route"] for r in spark.read.parquet(out + "-quarantine").collect()}
    assert aside == {"2025/03/14/11/../../up", f"Connection/re/{'x' * 300}", "2025/03/14/11/_own"}
    with pytest.raises(FileExistsError):
        log_plans.write_route_layout(log_df(spark, lines), out, out + "-quarantine")


def test_integer_quantiles_are_exact_values_beyond_double_precision(spark):
    keys = [2**60 + i for i in range(9)]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = sketches.approx_integer_quantiles(df, "k", [1 / 3, 2 / 3]).collect()
    assert [r["q"] for r in got] == [1 / 3, 2 / 3]
    assert all(abs(keys.index(r["value"]) - 9 * r["q"]) <= 1 for r in got)
    assert sketches.approx_integer_quantiles(df.limit(0), "k", [0.5]).collect() == []


def test_bucketed_word_count_files_hold_words_in_position_order(spark):
    rows = [("a", 1), ("b", 40), ("c", 40), ("d\tx", 70), ("e", 33), ("f", 100), ("g", 2)]
    counts = spark.createDataFrame(rows, "word string, cnt bigint").repartition(4)
    out = tempfile.mkdtemp(prefix="wcb-") + "/out"
    corpus.write_bucketed_word_counts(counts, out)
    expected = {"0": ["e\t33", "g\t2", "a\t1"], "1": ["b\t40", "c\t40"], "2": ["f\t100", "d\tx\t70"]}
    for bucket, lines in expected.items():
        folder = os.path.join(out, f"bucket={bucket}")
        text = []
        for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                text.extend(fh.read().splitlines())
        assert text == lines


def test_hot_keys_split_over_slices_give_the_same_pairs(spark):
    students = joins.comma_fields(lines_df(spark, ["7,Ann", "7,Bo", "8,Cy", ",9,Di"], "/in/students"))
    exam_values = [f"7,c{i},{i}" for i in range(23)] + ["8,x,1", "8,y,2", "9,z,3", "5,q,4", ""]
    exams = joins.comma_fields(lines_df(spark, exam_values, "/in/exams"))
    plain = sorted(map(tuple, joins.equi_join(students, exams).collect()))
    split = joins.equi_join(students, exams, hot_rows=4)
    assert sorted(map(tuple, split.collect())) == plain
    assert len(plain) == 2 * 23 + 2 + 1


def test_longest_gaps_cross_slice_edges(spark):
    import datetime as dt

    base = dt.datetime(2025, 3, 1, 10, 0, 0)
    times = [0, 5, 50, 170, 171, 3600 + 10]
    rows = [("h1", base + dt.timedelta(seconds=t)) for t in times] + [("h2", base), (None, base)]
    df = spark.createDataFrame(rows, "host string, event_time timestamp")
    got = {r["host"]: (r["records"], r["longest_gap_seconds"]) for r in logs.longest_gaps(df).collect()}
    assert got == {"h1": (6, 3439.0), "h2": (1, 0.0), None: (1, 0.0)}

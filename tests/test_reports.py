"""Failure groups, durations, timelines, transcripts and file audits, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from textmill.operators import events, filesystem, timings
from textmill.plans import corpus, logs, roster

START = dt.datetime(2025, 3, 1)
TIME = "2025-03-01 10:00:0{},000"


def log_lines(spark, files):
    rows = []
    for path, host, values in files:
        at = 0
        for value in values:
            rows.append((path, at, value, host, START))
            at += len(value.encode()) + 1
    return spark.createDataFrame(rows + rows[::2], "path string, offset bigint, value string, host string, shipped_at timestamp").repartition(3)


def test_failures_are_grouped_by_root_cause_and_place(spark):
    first, second, third = (TIME.format(i) for i in (1, 2, 3))
    lines = log_lines(spark, [
        ("/a", "h1", [
            f"{first} ERROR app: failed", "java.io.IOException: disk 1", "\tat app.Disk.read(Disk.java:10)",
            "Caused by: app.Full: no room", "\tat app.Disk.grow(Disk.java:99)", "\tat app.Disk.read(Disk.java:9)",
            f"{second} INFO app: not a failure", "x.Y", "\tat a.B.c(D.java:1)",
        ]),
        ("/b", "h2", [
            f"{third} fatal app: failed", "Caused by: other", "Caused by: app.Full", "\tat app.Disk.grow(Disk.java:7)",
            f"{first} ERROR app: frame at once", "\tat app.Main.run",
            f"{second} ERROR app: cause below all frames", "x.Y: z", "\tat app.Main.stop(Main.java)", "Caused by: q.R: s: t",
            f"{second} ERROR app: no frame", "x.Y: z",
        ]),
        ("/c", None, [f"{second} ERROR app: failed", "", "app.Full: again", "\tat app.Disk.grow(Native)"]),
    ])
    found = {(r.exception, r.place): (r.events, r.hosts, r.first_seen.second, r.last_seen.second) for r in events.failure_groups(lines).collect()}
    assert found == {
        ("app.Full", "app.Disk.grow"): (3, 2, 1, 3), ("", "app.Main.run"): (1, 1, 1, 1), ("q.R", "app.Main.stop"): (1, 1, 2, 2),
    }


def test_only_lines_that_come_again_are_compared(spark, tmp_path):
    # Mostly blank lines, some that come once, and one twice in the table.
    lines = [("/a", 10 * at, "" if at % 3 else f"line {at % 50}") for at in range(120)] + [("/b", 0, "line 0"), ("/b", 9, "x "), ("/b", 9, "x "), ("/b", 12, "x")]
    odd = [("/b", 20, None), ("/b", 30, None), (None, 0, "y"), (None, 10, "y"), ("/b", None, "z"), ("/b", 40, "z")]
    spark.createDataFrame(lines + odd, "path string, offset bigint, value string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    firsts, want = {}, []
    for path, offset, value in lines:
        first = firsts.setdefault((path, value), offset)
        want += [(path, offset, value, first)] * (offset > first)
    for slice_bytes in (25, 1 << 22):
        found = corpus.corpus_line_dedup_report(spark, str(tmp_path), slice_bytes)
        assert sorted(map(tuple, found.collect())) == sorted(want)
    compared = {r.value for r in spark.read.parquet(*found.inputFiles()).collect()}
    assert "" in compared and "x" not in compared


def test_durations_in_messages(spark):
    record = TIME.format(1) + " INFO {} {}"
    lines = log_lines(spark, [("/a", "h", [
        record.format("a:", "took 7 ms then 007 ms 9 ms"), record.format("a:", f"{'9' * 19} ms {'0' * 30}12 ms"),
        record.format("b:", "5 msec, x5 ms, -3 ms, 4  ms"), record.format("c:", "5 s"), record.format("7", "ms"), "1 2 ms",
    ])])
    found = {tuple(r) for r in timings.operation_times(lines).collect()}
    assert found == {("a:", 4, 7, 12, 12), ("b:", 1, 4, 4, 4)}


def test_percentiles_equal_those_of_the_sorted_values(spark):
    rng = random.Random(3)
    values = {g: [rng.choice([0, 1, 5, 2**62, rng.randrange(10**rng.randint(1, 12))]) for _ in range(n)] for g, n in {"a": 1, "b": 2, "c": 701}.items()}
    rows = spark.createDataFrame([(g, v) for g, held in values.items() for v in held], "g string, v bigint")
    for r in timings.exact_percentiles(rows, "g", "v", {"low": 1, "half": 50, "high": 99}).collect():
        held = sorted(values[r.g])
        assert (r.n, r.low, r.half, r.high) == (len(held), *(held[-(-p * len(held) // 100) - 1] for p in (1, 50, 99)))


def test_the_timeline_folder_reads_in_order_of_time(spark, tmp_path):
    files = []
    for path in ("/b", "/a"):
        values = ["early"]
        for i in random.Random(path).choices(range(10), k=40):
            values += [f"{TIME.format(i)} WARN app: {path}", "\tat more"]
        files.append((path, "h", values))
    rows = sorted(logs.write_timeline(log_lines(spark, files), str(tmp_path / "out")).collect())
    assert [r.position for r in rows] == list(range(1, 81))
    keys = [(r.logged_at, r.path, r.offset) for r in rows]
    assert keys == sorted(keys)
    written = "".join(p.read_text() for p in sorted(Path(tmp_path / "out").glob("part-*")))
    assert written == "".join(r.text + "\n" for r in rows)


def test_transcripts_hold_every_attempt(spark, tmp_path):
    table = lambda path, values: roster.joins.comma_fields(spark.createDataFrame([(path, i, v) for i, v in enumerate(values)], "path string, offset bigint, value string"))
    students = table("/s", ["1,Ann", "2,Bo", "3,Cy", "3, ", "1,Ada"])
    exams = table("/e", ["1,math,7", "1,math,absent", "1,math,+12", "1,Art,", "1,Art,absent", "1,bio", "3,math,9", "9,math,9"])
    roster.write_transcripts(students, exams, str(tmp_path / "out"))
    found = {r.id: (r.name, [tuple(c) for c in r.courses]) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert found == {"1": ("Ada", [("Art", 1, None), ("math", 3, 12)]), "2": ("Bo", [])}


def test_public_files_behind_closed_folders(spark):
    rows = [
        ("/a", True, "rwxr-x--x"), ("/a/b", True, "rwxr-xr--"), ("/a/b/c", True, "rwxrwxrwt"), ("/a/b/c/d", True, "rwx------"),
        ("/a/b/c/d/f", False, "rw-r--r--"), ("/a/bc", False, "rw-r--r--"), ("/a/b/_g", False, "rw-r--r--"), ("/a/b/h", False, "rw-r-----"), ("/i", False, "rw-r--r--"),
    ]
    listing = spark.createDataFrame([(p, d, m, "o", 0) for p, d, m in rows], "path string, is_dir boolean, permission string, owner string, length bigint")
    found = {r.path: (r.barriers, r.nearest_barrier) for r in filesystem.public_files(listing).collect()}
    assert found == {"/a/b/c/d/f": (2, "/a/b/c/d"), "/a/bc": (0, None), "/a/b/_g": (1, "/a/b"), "/i": (0, None)}

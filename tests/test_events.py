"""Whole events, escalations and incidents at the edges of slices, on lines made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from textmill.operators import events
from textmill.plans import logs

SCHEMA = "path string, offset bigint, value string, host string, shipped_at timestamp"
START = dt.datetime(2025, 3, 1, 11, 59, 0)


def table(spark, rows):
    full = [(path, offset, value, host, START) for path, offset, value, host in rows]
    return spark.createDataFrame(full + full[::3], SCHEMA).repartition(3)


def record(seconds, level="INFO", logger="app:"):
    at = START + dt.timedelta(seconds=seconds)
    return f"{at:%Y-%m-%d %H:%M:%S},{at.microsecond // 1000:03d} {level} {logger} text"


@pytest.mark.parametrize("width", [1, 50, 1 << 22])
def test_every_line_is_in_one_event_or_in_quarantine(spark, monkeypatch, tmp_path, width):
    monkeypatch.setattr(events, "FILE_SLICE", width)
    first, second = record(0, "ERROR", "a"), record(9, "warn", "b")
    # Not a time, so it starts no event although it is a record.
    lines = ["\tat early", "", first, "Connection reset by peer", "", "\tat x", second, record(9, "INFO", "c"), "Caused by: y "]
    rows, at = [], 0
    for value in lines:
        rows.append(("/l/a", at, value, "h"))
        at += len(value) + 1
    rows += [("/l/none", 0, "no record", "h"), ("/l/one", 0, second, None)]
    logs.write_log_events(table(spark, rows), str(tmp_path / "out"), str(tmp_path / "early"))
    found = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).select("path", "offset", "level", "logger", "extra_lines", "text").collect())
    offset = {value: o for _, o, value, _ in rows[:9]}
    assert found == [
        ("/l/a", offset[first], "ERROR", "a", 3, "\n".join(lines[2:6])),
        ("/l/a", offset[second], "warn", "b", 0, second),
        ("/l/a", offset[lines[7]], "INFO", "c", 1, "\n".join(lines[7:])),
        ("/l/one", 0, "warn", "b", 0, second),
    ]
    early = spark.read.parquet(str(tmp_path / "early")).collect()
    assert sorted((r.path, r.offset, r.value) for r in early) == [("/l/a", 0, "\tat early"), ("/l/a", 10, ""), ("/l/none", 0, "no record")]


@pytest.mark.parametrize("width", [1, 50, 1 << 22])
def test_failures_are_found_without_the_text_of_other_records(spark, monkeypatch, width):
    monkeypatch.setattr(events, "FILE_SLICE", width)
    fault, info, fatal = record(0, "error"), record(5), record(9, "FATAL")
    lines = ["\tat early.x(A:1)", fault, "java.Bad: no", None, "\tat a.b(C:1)", info, "java.Odd: no", "\tat a.b(C:1)", fatal, "\tat a.b(C:2)", info, info]
    rows = [("/l/a", 10 * at, value, "h") for at, value in enumerate(lines)]
    rows += [("/l/b", 0, fault, None), ("/l/b", 10, "java.Bad", None), ("/l/b", 20, "\tat a.b(D:7)", None)]
    # Lines without a place in their file belong to no event.
    lost = [("/l/b", None, fatal, "h"), (None, 0, fatal, "h"), (None, 10, "\tat lost(A:1)", "h")]
    found = events.event_starts(table(spark, rows + lost), "host", levels=("ERROR", "FATAL")).select("path", "offset", "value", "event").collect()
    assert info not in {r.value for r in found} and len(found) == len(set(found))
    for path, event, offsets in (("/l/a", 10, [10, 20, 30, 40]), ("/l/a", 80, [80, 90]), ("/l/b", 0, [0, 10, 20])):
        assert sorted(r.offset for r in found if (r.path, r.event) == (path, event)) == offsets
    groups = events.failure_groups(table(spark, rows + lost)).selectExpr("exception", "place", "events", "hosts", "unix_seconds(last_seen) - unix_seconds(first_seen)")
    assert sorted(map(tuple, groups.collect())) == [("", "a.b", 1, 1, 0), ("java.Bad", "a.b", 2, 1, 0)]


def test_warnings_escalate_within_a_minute(spark):
    rows = [
        ("/l/a", 0, record(0, "WARN"), "h"), ("/l/b", 0, record(60, "error"), "h"),  # sixty seconds, over the hour's edge
        ("/l/a", 100, record(60, "Warn"), "h"),  # the same instant as the error
        ("/l/a", 200, record(-0.001, "WARN"), "h"),  # a millisecond too early
        ("/l/a", 300, record(59, "WARN"), "h"), ("/l/a", 400, record(59.5, "FATAL"), "h"),
        ("/l/c", 0, record(0, "WARN"), "quiet"), ("/l/c", 100, record(5, "ERROR"), None), ("/l/d", 0, record(5, "ERROR"), "errors"),
    ]
    assert sorted(map(tuple, events.escalations(table(spark, rows)).collect())) == [("h", 4, 2), ("quiet", 1, 0)]


def test_incidents_are_ten_quiet_minutes_apart(spark, monkeypatch):
    monkeypatch.setattr(events, "TIME_SLICE", 700_000_000)
    rng = random.Random(7)
    rows, times = [], defaultdict(list)
    for i in range(300):
        host, seconds, logger = rng.choice(["hub", "hub", "b", None]), rng.randrange(0, 90_000, 200), rng.choice("xyz")
        level = rng.choice(["ERROR", "fatal", "INFO"])
        rows.append((f"/l/{i % 3}", i * 100, record(seconds, level, logger), host))
        if host and level != "INFO":
            times[host].append((seconds, logger))
    want = []
    for host, found in times.items():
        groups = []
        for seconds, logger in sorted(found):
            if not groups or seconds - groups[-1][-1][0] > 600:
                groups.append([])
            groups[-1].append((seconds, logger))
        want += [(host, g[0][0], g[-1][0], len(g), len({logger for _, logger in g})) for g in groups]
    found = events.incidents(table(spark, rows)).selectExpr(
        "host", f"unix_seconds(started_at) - unix_seconds(timestamp'{START}')", f"unix_seconds(ended_at) - unix_seconds(timestamp'{START}')", "records", "loggers"
    )
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 20

"""Approximate queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os

import pytest

from table_views import data_dir
from textmill.operators import logs, words
from textmill.plans import corpus, frequencies, roster
from textmill.plans import logs as log_plans
from textmill.sources.tables import read_lines, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_dir(), request.param)


def test_approx_distinct_words_within_two_percent(spark, tables):
    est = corpus.approx_distinct_words(spark, tables).first()["distinct_words"]
    exact = words.distinct_words(read_lines(spark, tables, "corpus_lines")).count()
    assert abs(est - exact) <= 0.02 * exact
    assert corpus.approx_distinct_words(spark, tables).first()["distinct_words"] == est


def test_approx_distinct_students_per_course(spark, tables):
    est = {r["course"]: r["students"] for r in roster.approx_distinct_students_per_course(spark, tables).collect()}
    exact = {r["course"]: r["students"] for r in roster.distinct_students_per_course(spark, tables).collect()}
    assert set(est) == set(exact)
    for course, n in exact.items():
        assert abs(est[course] - n) <= 0.02 * n, course


def test_approx_top_words_bounds(spark, tables):
    lines = read_lines(spark, tables, "corpus_lines")
    total = lines.agg(words.total_tokens(lines)).first()[0]
    exact = {r["word"]: r["cnt"] for r in words.word_count(lines).collect()}
    got = {r["word"]: r["est_cnt"] for r in corpus.approx_top_words(spark, tables).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got, w
    for w, e in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(e - exact[w]) <= 0.0005 * total


def _within_rank(sorted_values, value, q) -> bool:
    """True when ``value`` occurs and one of its positions lies within 1% of n from q n."""
    n = len(sorted_values)
    if value not in sorted_values:
        return False
    first = sorted_values.index(value) + 1
    last = n - sorted_values[::-1].index(value)
    return first - 0.01 * n <= q * n <= last + 0.01 * n


def test_approx_sort_key_quantiles(spark, tables):
    valid = frequencies.valid_count_lines(read_lines(spark, tables, "freq_lines"))
    keys = sorted(r["sort_key"] for r in valid.collect())
    rows = frequencies.approx_sort_key_quantiles(spark, tables).collect()
    assert sorted(r["q"] for r in rows) == [1 / 3, 2 / 3]
    for row in rows:
        assert _within_rank(keys, row["boundary"], row["q"])


def test_approx_delivery_lag_quantiles(spark, tables):
    lags = {}
    for r in logs.record_times(read_table(spark, tables, "log_lines")).collect():
        lags.setdefault(r["host"], []).append(r["lag"])
    rows = log_plans.approx_delivery_lag_quantiles(spark, tables).collect()
    assert {r["host"] for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[r["host"]])
        assert r["records"] == len(values)
        for col, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _within_rank(values, r[col], quantile), (r["host"], col)


def test_route_layout_round_trip(spark, tables):
    lines = read_table(spark, tables, "log_lines")
    got = log_plans.log_etl_route_layout(spark, tables)
    fields = logs.log_fields(lines).filter("is_record AND NOT short_time")
    expected = logs.distinct_lines(
        fields, [logs.log_route("date", "time", "level").alias("route"), logs.render_record().alias("line")]
    ).select("route", "line")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))

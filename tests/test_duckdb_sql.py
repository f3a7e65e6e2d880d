"""Every report with DuckDB SQL returns exactly the rows the SQL states.

Runs on the sf0.01 tables and on the small odd tables (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from table_views import data_dir, duck
from compare import assert_same_rows
from textmill.plans import corpus, filesystem, frequencies, logs, numbers, roster

MODULES = [corpus, numbers, frequencies, roster, logs, filesystem]

# Reports whose DuckDB SQL describes a different entry point.
SHARED_SQL = {"word_count_text_readback": "WORD_COUNT_SQL", "student_roster_upsert": None}


def _cases():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if name in SHARED_SQL or not hasattr(module, name):
                    continue
                yield pytest.param(module, name, attr, id=name)
    yield pytest.param(corpus, "word_count_text_readback", "WORD_COUNT_SQL", id="word_count_text_readback")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql_attr", list(_cases()))
def test_report_matches_duckdb_sql(spark, folder, module, name, sql_attr):
    tables = os.path.join(data_dir(), folder)
    df = getattr(module, name)(spark, tables)
    expected = duck(tables).execute(getattr(module, sql_attr)).fetchall()
    assert_same_rows(df.collect(), expected, f"{name} on {folder}")

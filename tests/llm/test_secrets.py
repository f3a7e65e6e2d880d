"""Secret scans against a plain search with Python's regular expressions.

All credentials here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from textmill.llm import secrets

PATTERNS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
OWN = "q9" + "Zk3xT7" * 5


def plain(text):
    found = []
    for k, (pattern, group, least) in enumerate(PATTERNS.values()):
        for m in re.finditer(pattern, text or ""):
            if len(m[group]) >= least:
                found.append((m.start(), k, m.end()))
    return ",".join(f"{list(PATTERNS)[k]}:{a}:{b}" for a, k, b in sorted(found))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    parts = [
        "password=", "Token : '", 'api_key"="', "secret", "abc", "x" * 7, "deadbeef" * 4, "AKIA" + "Q7" * 9, "AKIA12", "é🙂", " ", "\n", ":", "=", "0f" * 12,
    ]
    texts = [None, "", "password:token:abcdefgh", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(200))]
    texts.append("token=abcdef12 é " * 700)
    return list(enumerate(texts))


def test_base_spans_match_plain_search(rows, documents):
    found = secrets.find_secrets(documents(rows + rows[5:8]).repartition(4))
    result = found.select("doc_id", secrets.render_spans(found.base_spans).alias("base")).collect()
    assert len(result) == len(rows) + 3
    texts = dict(rows)
    for r in result:
        assert r.base == plain(texts[r.doc_id]), texts[r.doc_id]


def test_ownership_separates_examples_from_live_values(spark):
    example = "password=hunter2hunter2"
    rows = [(i, f"see {example}", f"owner{i % 7}") for i in range(40)]
    rows += [(100, f"here {OWN} and password=mine-alone", "me"), (101, f"again {OWN}", "me"), (102, None, None)]
    rows += [(200 + i, "shared " + "Ab1" * 10, f"owner{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert found[0].live_spans == [] and len(found[0].spans) == 1
    assert sorted(s.value for s in found[100].live_spans) == sorted([OWN, "mine-alone"])
    assert [(s.start, s.end) for s in found[101].spans] == [(6, 6 + len(OWN))] and found[101].base_spans == []
    assert found[200].spans == [] and found[102].spans == []


def test_copied_documents_keep_their_opaque_tokens(spark):
    rows = [(i, f"here {OWN}", f"owner{i}") for i in range(4)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(found) == 4
    for r in found:
        assert [s.value for s in r.spans] == [s.value for s in r.live_spans] == [OWN]


def test_values_in_very_many_texts_of_one_owner_are_examples(spark):
    rows = [(i, f"page {i} has password=sample-value", "big") for i in range(1000)]
    rows += [(2000 + i, "a copied page has password=mine-alone", "big") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for r in secrets.find_secrets(docs).collect():
        assert [(s.value, s.owners, s.repositories) for s in r.spans] == [("sample-value" if r.doc_id < 2000 else "mine-alone", 1, 1000)]
        assert len(r.live_spans) == (r.doc_id >= 2000)


def test_redaction_replaces_live_values_only(spark):
    rows = [(i, "say token=example-value é", f"owner{i}") for i in range(6)]
    rows += [(10, "é🙂 secret: because, as because", "me"), (11, "token='" + "0123456789abcdef" * 2 + "' end", "me"), (12, None, "me"), (13, "clean", None)]
    docs = spark.createDataFrame([(*r, r[1] and len(r[1])) for r in rows], "doc_id bigint, text string, source string, n_chars int")
    result = secrets.redact_live_secrets(docs, length_col="n_chars")
    assert result.schema == docs.schema
    found = {r.doc_id: r for r in result.collect()}
    assert found[0].text == rows[0][1]
    assert found[10].text == "é🙂 secret: [secret], as because" and found[10].n_chars == len(found[10].text)
    assert found[11].text == "token='[secret]' end"
    assert found[12].text is None and found[13].text == "clean"


def test_empty_table(documents):
    assert secrets.find_secrets(documents([])).count() == 0


def test_columns_with_any_name_are_kept(spark):
    names = ["spans", "live_spans", "base_spans", "document", "row", "holders", "tokens", "candidates", "clean", "hash", "owners", "_all"]
    rows = [(1, "web", "token = made-up-7Qx9 ends"), (2, "web", None), (2, "web", "")]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string").select("*", *[F.lit(n).alias(n) for n in names])
    clean = secrets.redact_live_secrets(table)
    assert clean.columns == table.columns
    assert {tuple(r)[3:] for r in clean.collect()} == {tuple(names)}
    assert {r.text for r in clean.collect()} == {"token = [secret] ends", None, ""}
    found = secrets.find_secrets(table)
    assert sorted(found.columns) == sorted(["doc_id", "source", *names])
    assert max(len(r.live_spans) for r in found.collect()) == 1

"""The corpus jobs over small tables made up for the test: folds, types, hashes and span texts."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from textmill.llm import queries

TEXTS = [
    None, "", "12 34 !", "Released under the MIT License. CC BY-NC 4.0", "mail a.b@c.de or +49 (30) 1234567, card 4111 1111 1111 1111",
    "password=hunter22 at 10.0.0.1", "the quick brown fox jumps over the lazy dog and runs far away from here today",
    "the quick brown fox jumps over the lazy dog and runs far away from here today", "é" * 50 + " über allen gipfeln",
    "long words " * 30_000,
]
DOCUMENTS = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate(TEXTS * 3)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCUMENTS, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i // 2 % 2) for i in range(30)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [("b1", "THE quick brown fox, jumps over the lazy dog and runs far away"), ("b2", "gipfeln"), ("b3", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows(df):
    found = {r.doc_id: r for r in df.collect()}
    assert sorted(found) == list(range(len(DOCUMENTS)))
    return found


@pytest.mark.parametrize("job, folds, held", [(queries.document_languages, 4, 2), (queries.document_quality, 5, 0), (queries.document_toxicity, 3, 1)])
def test_folds_and_scores(spark, tables, job, folds, held):
    for i, r in rows(job(spark, tables)).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % folds == held) and 0 <= r.score <= 1
    if job is queries.document_languages:
        assert all((r.lang_pred == "und") == (not TEXTS[r.doc_id % 10] or r.doc_id % 10 == 2) for r in job(spark, tables).collect())


def test_shards(spark, tables):
    found = rows(queries.document_shards(spark, tables))
    for i, r in found.items():
        data = (TEXTS[i % 10] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
    assert sorted((r.shard, r.slot) for r in found.values()) == sorted((i % 16, i // 16) for i in range(30))


def test_contamination(spark, tables):
    found = rows(queries.document_contamination(spark, tables))
    assert [(r.n_words, r.n_hit, r.n_items, r.contaminated) for r in (found[0], found[6], found[8])] == [(0, 0, 0, False), (16, 13, 1, True), (4, 1, 1, True)]
    assert found[6].items_sha256 == hashlib.sha256(b"b1").hexdigest() and found[0].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_near_duplicates(spark, tables):
    found = rows(queries.near_duplicate_documents(spark, tables))
    assert {i: found[i].component_id for i in (0, 10, 6, 7, 17, 26, 29)} == {0: 0, 10: 10, 6: 6, 7: 6, 17: 6, 26: 6, 29: 9}
    assert (found[6].n_shingles, found[9].n_shingles, found[8].n_shingles) == (12, 2, 1)


def test_spans(spark, tables):
    personal, secret = rows(queries.document_personal_data(spark, tables)), rows(queries.document_secrets(spark, tables))
    text = TEXTS[4]
    card = text.index("4111")
    base = f"email:5:13,phone:17:{text.index(', card')},card:{card}:{card + 19}"
    assert (personal[4].n_email, personal[4].n_phone, personal[4].n_card, personal[4].n_ip) == (1, 1, 1, 0)
    assert personal[4].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and set(base.split(",")) <= set(personal[4].spans.split(","))
    assert (secret[5].n_assign, secret[5].spans) == (1, "assign:0:17") and secret[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_licenses(spark, tables):
    found = rows(queries.document_licenses(spark, tables))
    r = found[3]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (10, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit")
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].labels, found[0].score) == (0, 0, None, "", 0.0)


def test_packing(spark, tables):
    places = {}
    for r in queries.packed_documents(spark, tables).collect():
        assert 0 < r.length <= 4096
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if not TEXTS[r.doc_id % 10]:
            assert (r.length, r.ids_crc32) == (1, zlib.crc32(b"\x01\0\0\0"))
    for held in places.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(held), sorted(held)[1:])) and min(held)[0] == 0


def test_phrases(spark, tables):
    found = queries.document_phrases(spark, tables).collect()
    # Three copies of "long words", in one language each; "words long" only occurs inside longer phrases.
    assert {r.lang for r in found} == {"en", "de", "und"}
    assert all(re.fullmatch(r"(long|words)( (long|words)){3}", r.phrase) and r.n >= 60_000 for r in found)

"""Passage search against a plain scan of every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from textmill.llm import contamination


def plain_search(text, items, window):
    """Every window of every item, compared at every word of the document."""
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    hit, found = set(), set()
    for item, own in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(own))
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == own[i : i + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_plain_search(spark, documents, monkeypatch):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "The", "É", "x9"])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 3, 4, 5, 9])))) for i in range(12)]
    items += [(3, "a b the a b a"), (40, None), (41, "")]
    texts = [None, "", "...", *(" ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(60))]
    texts += [f"start {items[5][1].upper()}, end", "z " * 3000]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(list(enumerate(texts))).withColumn("found", F.lit("clash"))
    for chars in (1_000_000, 40):
        monkeypatch.setattr(contamination, "PASS_CHARS", chars)
        found = contamination.find_passages(docs, benchmark, "places", window=5)
        rows = found.select("doc_id", "places.*", contamination.hit_words("places").alias("n_hit")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_words, r.n_hit, r["items"]) == plain_search(texts[r.doc_id], items, 5), texts[r.doc_id]


def test_removal_keeps_clean_documents(spark, documents):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = documents([(1, passage), (2, passage + " other" * 500), (3, "clean text"), (4, None), (4, None)])
    docs = docs.withColumn("found", F.lit(1))
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    kept = contamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4]
    assert contamination.remove_contaminated(docs, benchmark.limit(0)).count() == 5
    assert contamination.remove_contaminated(docs.limit(0), benchmark).count() == 0

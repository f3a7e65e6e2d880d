"""Held-out accuracy of the text models, and vector search against all distances.

All texts are made up for the test.
"""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from textmill.llm import language, neighbours, quality, toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ren"], "bb": ["sch", "ung", "ver", "ost", "ein"], "cc": ["eau", "que", "oi", "lle", "ment"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + rng.choice(["", "", "", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        lang, bad, toxic = rng.choice(list(SYLLABLES)), rng.random() < 0.3, rng.random() < 0.3
        words = prose(rng, lang, rng.randint(30, 120)).split()
        if toxic:
            words.insert(rng.randrange(len(words)), "blockhead")
        rows.append((i, (" %%% ~~ " if bad else " ").join(words), lang, int(not bad), int(toxic)))
    rows += [(900, None, None, None, None), (901, "", "aa", None, None), (902, "12 !?", None, 1, 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int, toxic int").cache()


def test_language(corpus):
    model = language.train(corpus.filter("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in corpus.filter("doc_id % 2 = 1 or doc_id >= 900").select("doc_id", "lang", language.identify(model).alias("p")).collect()}
    assert np.mean([r.p.lang_pred == r.lang for i, r in found.items() if i < 900]) > 0.99
    assert {found[i].p.lang_pred for i in (900, 901, 902)} == {"und"}
    rng = random.Random(1)
    names, shares, _ = model.mixture(prose(rng, "aa", 300) + " " + prose(rng, "bb", 150))
    assert names[:2] == ["aa", "bb"] and shares[0] > shares[1] > 0.2
    assert language.train(corpus.limit(0)).mixture("some text")[0] == ["und"]


def test_quality_and_toxicity(corpus):
    train, test = corpus.filter("doc_id % 2 = 0"), corpus.filter("doc_id % 2 = 1 or doc_id >= 900")
    good, toxic = quality.train(train, train), toxicity.train(train, train)
    rows = test.select("*", quality.quality(good).alias("good"), toxicity.toxicity(toxic).alias("tox")).collect()
    known = [r for r in rows if r.doc_id < 900]
    assert np.mean([(r.good >= 0.5) == r.quality for r in known]) > 0.95
    assert np.mean([(r.tox.score >= 0.5) == r.toxic for r in known]) > 0.95
    assert all(0 <= r.good <= 1 and 0 <= r.tox.score <= 1 for r in rows)
    caught = [r for r in known if r.toxic and r.tox.score >= 0.7]
    assert np.mean(["blockhead" in r.text[r.tox.start : r.tox.end] for r in caught]) > 0.9
    none = corpus.limit(0)
    assert quality.train(none, none).score("x") == 0.5 and toxicity.train(none, none).score("x y z")[0] < 0.01


def test_long_texts_teach_with_all_their_parts(spark):
    """Only the last sentence of texts of over 20,000 characters offends."""
    rng = random.Random(8)
    texts = [" ".join(prose(rng, "aa", 60) + "." for _ in range(60)) for _ in range(40)]
    assert min(map(len, texts)) > 20_000
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(100 + i, f"{t} You utter blockhead.", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string, toxic int")
    model = toxicity.train(table, table.dropDuplicates(["doc_id"]), support=0.02)
    assert model.score("You utter blockhead.")[0] > 0.8 > 0.3 > model.score(texts[0])[0]
    _, _, start, end = model.score(rows[-1][1])
    assert "blockhead" in rows[-1][1][start:end]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(c, 0.3, (150, 8)) for c in rng.normal(0, 2, (8, 8))] + [np.ones((60, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5010, [0.0] * 8), (5020, [float("nan")] * 8), (5030, [None] * 8), (5040, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").withColumn("part", F.lit(1))
    found = neighbours.nearest(table, F.col("id") % 10 == 0, k=5, part_rows=150).collect()
    hits = 0
    for q in range(0, len(vectors), 10):
        exact = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        exact[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - exact[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(len(exact)), exact))[:5]))
    assert hits >= 0.9 * 5 * len(range(0, len(vectors), 10)) and len(found) == 5 * 126
    assert neighbours.nearest(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_toxicity_learns_many_ngrams_in_little_memory(monkeypatch):
    draw = np.random.default_rng(1)
    grams = draw.integers(0, 1 << toxicity.BITS, 6_000_000).astype(np.int32)
    begins, documents = np.arange(0, len(grams), 60), np.arange(0, len(grams) // 60, 25)
    toxic = draw.random(len(documents)) < 0.3
    tracemalloc.start()
    model = toxicity._fit(grams, begins, documents, toxic, 2, 0.2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    monkeypatch.setattr(toxicity, "BLOCK_GRAMS", len(grams))
    whole = toxicity._fit(grams, begins, documents, toxic, 2, 0.2)
    assert np.array_equal(model.weights, whole.weights) and model.base == whole.base

"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from pyspark.sql import functions as F

from textmill.llm import near_duplicates
from textmill.session import materialize


def plain_classes(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[find(i)] = min(doc, low.get(find(i), doc))
    return sorted((doc, len(sets[i]), low[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("block", [512, 8])
def test_matches_comparison_of_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    rng = random.Random(block)
    word = lambda: f"w{rng.randint(0, 400)}"
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "one", "ONE", "one two", "x y z", "very long " * 3000]
    for _ in range(14):
        base = passage * rng.randint(0, 1) + [word() for _ in range(rng.randint(3, 90))]
        for _ in range(rng.choice([1, 2, 9, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: len(copy) - rng.choice([0, 0, 1, 5])]))
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts)) + [(ids[20], texts[20])]
    found = near_duplicates.near_duplicate_classes(documents(rows).repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == plain_classes(rows)


def test_without_links_or_rows(documents):
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0
    rows = near_duplicates.near_duplicate_classes(documents([(5, "a b c"), (7, None), (None, "a b c")])).collect()
    assert sorted(map(tuple, rows)) == [(5, 1, 5), (7, 0, 7)]


def test_long_words_of_the_same_letters_in_another_pattern_are_different(documents):
    # Made up for the test: b follows a where a follows b, at every scale, which sums of powers can't tell apart.
    bits = [i.bit_count() % 2 for i in range(4096)]
    rows = [(1, "".join("ab"[b] for b in bits)), (2, "".join("ba"[b] for b in bits))]
    found = near_duplicates.near_duplicate_classes(documents(rows)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 2)]


def test_only_compared_texts_are_shuffled(documents, monkeypatch):
    links, found = near_duplicates._links, []
    monkeypatch.setattr(near_duplicates, "_links", lambda *given: found.append(links(*given)) or found[0])
    # As if the places were too many to broadcast.
    monkeypatch.setattr(near_duplicates, "broadcast_if_small", lambda df, cols: materialize(df, "places") if "places" in cols else F.broadcast(df))
    rows = [(1, "a b c d e f g h i j k"), (2, "a b c d e f g h i j k l"), (3, "m n o p q r s")]
    assert sorted(map(tuple, near_duplicates.near_duplicate_classes(documents(rows)).collect())) == [(1, 7, 1), (2, 8, 1), (3, 3, 3)]
    assert "LeftSemi" in found[0]._jdf.queryExecution().optimizedPlan().toString()


def test_stored_tables_are_well_compressed(documents):
    stored = materialize(documents([(1, "a b c")]), "documents")
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())

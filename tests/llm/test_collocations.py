"""Phrase counts against a plain count of all word sequences, and filters against their round trip."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from textmill.llm import collocations
from textmill.llm.collocations import Layout, pack_filter, unpack_filter


def plain(rows, least, per_language):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in held.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        found = []
        for p, a in held.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:per_language], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("chunk", [4_000_000, 300])
def test_phrases_match_plain_counts(spark, monkeypatch, chunk):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    rng = random.Random(chunk)
    words = ["New", "york", "TIMES", "a", "the", "of", "é", " x", "İ", "\x00", "state of"]
    gaps = [" ", " ", " ", " ", "\t", "  ", ", ", "\n", "! ", "\x0b"]
    rows = [(None, "en"), ("", None), (" .. ", "fr")]
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 30)))
        rows.append((text + rng.choice(["", "New York Times the the the the"]), rng.choice(["en", "en", "de", None])))
    rows.append(("new york " * 20_000, "fr"))
    table = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    found = collocations.strongest_phrases(table, least=12, per_language=40)
    assert sorted(map(tuple, found.collect())) == plain(rows, 12, 40)


def test_without_phrases_or_rows(spark):
    for rows in ([], [("a b c", "en"), (None, None)]):
        assert collocations.strongest_phrases(spark.createDataFrame(rows, "text string, lang string")).count() == 0


@pytest.mark.parametrize("half, shard_bits", [(1, 1), (7, 3), (20, 5), (32, 0), (62, 6)])
def test_filters_lose_nothing(half, shard_bits):
    layout, rng = Layout(half, shard_bits), np.random.default_rng(half)
    numbers = np.unique(rng.integers(0, 1 << half, (3000, 2), dtype=np.uint64), axis=0)
    high, low = layout.permute(*numbers.T)
    assert len(set(zip(high.tolist(), low.tolist()))) == len(numbers)
    back = layout.permute(high, low, back=True)
    assert (np.column_stack(back) == numbers).all()
    order = layout.order(high, low)
    high, low = high[order], low[order]
    counts = rng.integers(1, 600, len(high)) ** 3
    for shard in np.unique(high >> np.uint64(layout.free_bits)):
        own = high >> np.uint64(layout.free_bits) == shard
        found = unpack_filter(pack_filter(high[own], low[own], counts[own], layout), int(shard), layout)
        for got, want in zip(found, (high[own], low[own], counts[own])):
            assert (got == want).all()

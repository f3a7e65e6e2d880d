"""Packing: exact token round trips, full coverage, gapless sequences."""

from __future__ import annotations

import os
import random
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textmill.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_length_once(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choice([rng.randint(1, 64), rng.randint(1, 9), 64]) for _ in range(3000))
    plan = packing.plan_sequences(counts, 64)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts
    total = sum(length * n for length, n in counts.items())
    assert sum(times for _, times in plan) <= -(-total // 64) + 2


def test_exact_complements_are_found():
    assert packing.plan_sequences({10: 2, 6: 1, 3: 1, 2: 1, 1: 1}, 16) == [([10, 6], 1), ([10, 3, 2, 1], 1)]
    assert packing.plan_sequences({}, 16) == []


def test_letters_changed_by_normalising_keep_their_ids():
    """Some letters become a letter and a mark, which changes where a word ends before punctuation."""
    changed = [c for c in map(chr, range(0xAA, 0x30000)) if c.isalpha() and (unicodedata.normalize("NFKD", c) != c or c.lower() != c)]
    rng = random.Random(6)
    texts = [f"x{c}{rng.choice('.!,?;')} {c}{rng.choice(['', 'y'])}{rng.choice('.!:')}" for c in changed]
    with open(VOCABULARY, encoding="utf-8") as f:
        ids, bounds = packing.WordEncoder(f.read()).encode(pa.array(texts))
    whole = Tokenizer.from_file(VOCABULARY).encode_batch_fast(texts, add_special_tokens=False)
    assert len(texts) > 10_000
    for text, want, a, b in zip(texts, whole, bounds, bounds[1:]):
        assert ids[a:b].tolist() == want.ids, text


class _CountingTokenizer:
    """Counts the words that reach a tokenizer."""

    def __init__(self, tokenizer):
        self.tokenizer, self.words = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.words += sum(len(text.split()) for text in texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def _encoder() -> packing.WordEncoder:
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    encoder.tokenizer = _CountingTokenizer(encoder.tokenizer)
    return encoder


def _made_up_words(start: int, stop: int) -> list[str]:
    return ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(start, stop)]


def test_many_words_are_tokenised_once():
    """New words beside very many known ones do not make the known ones go through the tokenizer again."""
    encoder = _encoder()
    encoder.encode(pa.array([" ".join(_made_up_words(0, 150_000))]))
    assert encoder.tokenizer.words == 150_000
    encoder.encode(pa.array([" ".join(_made_up_words(0, 260_000))]))
    assert encoder.tokenizer.words == 260_000


def test_a_full_memory_keeps_the_last_words(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 0)
    encoder = _encoder()
    whole = Tokenizer.from_file(VOCABULARY)
    for start, stop, tokenised in [(0, 50, 50), (20, 80, 80), (0, 60, 100), (0, 60, 100)]:
        text = ", ".join(_made_up_words(start, stop))
        ids, bounds = encoder.encode(pa.array([text, "", text]))
        want = whole.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want * 2 and bounds.tolist() == [0, len(want), len(want), 2 * len(want)]
        # The comma is a word too, and the empty text none.
        assert encoder.tokenizer.words == tokenised + 1
        assert len(encoder.words) <= stop - start + 2


def test_tokens_survive_packing(spark, documents):
    texts = [
        None, "", " \t\n", "One, two; three!", "Zoë's café…", "égalité ½ क़क", "a b c \x1cd",
        "<|endoftext|> <|ENDOFTEXT|> don't WE'LL", "word " * 300, "x" * 500, "日本語 テキスト 🙂", "One, two; three!",
        "a.́ b≠ c,€ d.", "İstanbul ΟΔΟΣ.",
    ]
    docs = documents(list(enumerate(texts)) + [(3, texts[3])]).withColumn("piece", F.lit("clash"))
    placed = packing.pack_documents(docs.repartition(3), VOCABULARY, capacity=64, keep_ids=True).cache()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in placed.collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        got = sorted(by_doc[i], key=lambda r: r.piece)
        copies = 2 if i == 3 else 1
        assert sorted(t for r in got for t in r.ids) == sorted(want * copies)
        if copies == 1:
            assert [t for r in got for t in r.ids] == want
            assert all(r.length == 64 for r in got[:-1]) and [r.start for r in got] == [64 * k for k in range(len(got))]
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    whole = {r.sequence_id: r.ids for r in packing.packed_sequences(placed).collect()}
    assert {k: len(v) for k, v in whole.items()} == {k: sum(r.length for r in v) for k, v in by_sequence.items()}


def test_empty_table(documents):
    assert packing.pack_documents(documents([]), VOCABULARY).count() == 0

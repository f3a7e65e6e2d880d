"""Personal data: patterns against a plain search, and what the field adds.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

from textmill.llm import pii

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            holds = (
                True,
                kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                12 <= len(digits) <= 19 and luhn(digits),
                9 <= len(digits) <= 15,
            )[kind]
            if holds:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_match_plain_search():
    rng = random.Random(5)
    parts = ["a@b.cc", "@", ".", "x_y", "10.0.0.1", "1", "255", "4111 1111 1111 1111", "-", " ", "+49 (30) 1234567", "+", "(", "é🙂", "00", "a-b.c", "%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert pii.pattern_spans(text) == plain(text), text


def test_field_adds_unclear_mentions_of_clear_ones(spark, documents):
    number = lambda i: f"+49 ({300 + i}) 555{1000 + i}"
    clear = [(i, f"call {number(i)} today, room 12 or u{i}@mail.example.com or {number(i)}") for i in range(200)]
    plain_numbers = [(300 + i, f"from {1990 + i % 30} to {2000 + i % 20} we had 12 24 36 rooms, 12 24 free") for i in range(300)]
    rows = clear + plain_numbers + [(900, "call +49 (355) 5551234 now. later 49 (355) 5551234 again"), (901, "in 1999 we had 12 rooms"), (902, None), (903, "")]
    docs = documents(rows)
    model = pii.train(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", pii.personal_data(model).alias("found")).collect()}
    assert len(found) == len(rows)
    text = dict(rows)[900]
    assert any("5551234" in text[s.start : s.end] and s.kind == 3 and s.start > 25 for s in found[900].added)
    for i in (901, 902, 903):
        assert found[i].base == [] and found[i].added == []
    assert all(not found[i].added for i in [*range(200), *range(300, 600)])


def test_a_clear_mention_speaks_for_all_others(documents):
    number = lambda i: f"+49 ({300 + i}) 555{1000 + i}"
    rows = [f"call {number(i)} today or {number(i)}" for i in range(200)]
    # Most bare numbers of this length are none for phones.
    rows += [f"order {4000000 + i} was sent" for i in range(1600)] + [f"order {4000000 + i} was sent, order {4000000 + i} came" for i in range(100)]
    model = pii.train(documents(list(enumerate(rows))))
    for times in (1, 2, 12, 3000):
        later = "or at 5551234 again " * times
        added = model.find("call +49 (355) 5551234 now. " + later)[1]
        assert len(added) == times and {kind for _, kind, _ in added} == {3}
        assert model.find(later)[1] == []


def test_no_documents(documents):
    docs = documents([])
    assert docs.select(pii.personal_data(pii.train(docs))).count() == 0


def test_many_equal_numbers_stay_cheap(documents):
    model = pii.train(documents([(1, "+49 30 1234567")]))
    base, _ = model.find("+49 30 1234567 " * 20_000)
    assert len(base) == 20_000

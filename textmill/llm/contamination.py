"""Find passages of benchmark texts in documents.

The benchmark's passages of ``window`` words are searched all at once with the
Wu-Manber method.  A table tells for every pair of words how far the next
passage can end from there, so most of a document is skipped.  Where a pair
can end a passage, the passages with that ending are looked up and compared
word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.text import free_name
from textmill.session import materialize

# ASCII letters and digits and everything beyond ASCII; A-Z are lower-cased before.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Characters of benchmark text searched for in one pass over the documents.
PASS_CHARS = 4_000_000

FOUND = "n_words bigint, runs array<int>, items array<string>"


class _Passages:
    """Skip table and endings for all passages of one length."""

    def __init__(self, length: int):
        self.length = length
        self.ends: dict[tuple, dict[tuple, set]] = {}
        self.skips: dict[tuple, int] = {}
        self.most = max(1, length - 1)

    def add(self, words: tuple[str, ...], item: str | None) -> None:
        block = min(2, self.length)
        for end in range(block, self.length + 1):
            key = words[end - block : end]
            self.skips[key] = min(self.skips.get(key, self.most), self.length - end)
        self.ends.setdefault(words[-block:], {}).setdefault(words, set()).add(item)

    def search(self, words: list[str]) -> Iterable[tuple[int, set]]:
        """Where passages begin in ``words``, with the items that hold them."""
        at, length, skips, most = self.length - 1, self.length, self.skips, self.most
        while at < len(words):
            block = (words[at - 1], words[at]) if length > 1 else (words[at],)
            skip = skips.get(block, most)
            if skip:
                at += skip
                continue
            start = at - length + 1
            items = self.ends[block].get(tuple(words[start : at + 1]))
            if items:
                yield start, items
            at += 1


class PassageIndex:
    """All passages of some benchmark items, by length."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int = 13):
        self.by_length: dict[int, _Passages] = {}
        for item, text in items:
            words = tuple(WORD.findall(text))
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                self.by_length.setdefault(length, _Passages(length)).add(words[start : start + length], item)

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, stretches of words that lie in passages, and the items found."""
        words = WORD.findall(text)
        places: list[tuple[int, int]] = []
        items: set = set()
        for passages in self.by_length.values():
            for start, found in passages.search(words):
                places.append((start, start + passages.length))
                items |= found
        return len(words), _merge(places), items


def _merge(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join stretches that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _lower(texts: pa.Array) -> list[str]:
    return pc.ascii_lower(pc.fill_null(texts, "")).to_pylist()


def _search(index: PassageIndex, text: Column, before: Column) -> Column:
    """Search one part of the benchmark and add what earlier parts have found."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        counts, runs, items = [], [], []
        for words, old in zip(_lower(texts), earlier.to_pylist()):
            n, places, found = index.find(words)
            if old:
                places = _merge(places + list(zip(old["runs"][::2], old["runs"][1::2])))
                found = found.union(old["items"])
            counts.append(n)
            runs.append([bound for place in places for bound in place])
            items.append(sorted(i for i in found if i is not None))
        arrays = [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(arrays, ["n_words", "runs", "items"])

    return search(text, before)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    found: str = "found",
    window: int = 13,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a struct ``found`` to every document: ``n_words, runs, items``.

    ``runs`` holds the first word and the end of each stretch of words that
    lies in a benchmark passage, one after the other, and ``items`` the ids of
    the items with such passages as sorted strings.  A passage is ``window``
    consecutive words; a shorter item is a passage as a whole.  Null and empty
    texts have no words.  Items without an id count but can't be named.

    A benchmark beyond ``PASS_CHARS`` characters is searched in several passes,
    so a task never holds more than one part of it; documents are stored in
    the work area between passes.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna(subset=["text"])
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(chars // PASS_CHARS + 1)
    result = docs.withColumn(found, F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        index = PassageIndex(((r.item, t) for r, t in zip(own, _lower(pa.array([r.text for r in own], pa.string())))), window)
        if part:
            result = materialize(result, "passages")
        result = result.withColumn(found, _search(index, F.col(text_col), F.col(found)))
    return result


def hit_words(found: str | Column) -> Column:
    """Number of words of a document that lie in any benchmark passage."""
    runs = (F.col(found) if isinstance(found, str) else found)["runs"]
    signed = F.transform(runs, lambda bound, i: F.when(i % 2 == 1, bound).otherwise(-bound).cast("bigint"))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, bound: total + bound)


def is_contaminated(found: str) -> Column:
    """Whether passages cover at least a twentieth of a document's words."""
    hits = hit_words(found)
    return (hits > 0) & (20 * hits >= F.col(found)["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that benchmark passages cover to a twentieth or more."""
    found = free_name(docs, "found")
    return find_passages(docs, benchmark, found).filter(~is_contaminated(found)).drop(found)

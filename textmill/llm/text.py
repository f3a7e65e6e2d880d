"""Shared parts of the text models: folds, letters, n-grams and labelled samples."""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A row's fold from 0 to ``folds - 1``, fixed by its id alone (a null id: -1)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_stream(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters of ``text`` in lower case, a space in place of each other stretch.

    Returns the characters as code points and their positions in the
    lower-cased text.  A space stands before the first and after the last
    word.  A text without letters gives two empty arrays.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[:-1] |= letter[1:] & ~keep[:-1]
    at = np.flatnonzero(keep)
    stream = np.where(letter[at], points[at], np.uint32(32))
    # Between two words both borders were kept: drop the second space.
    single = np.ones(len(at), dtype=bool)
    single[1:] = (stream[1:] != 32) | (stream[:-1] != 32)
    return stream[single], at[single] - 1


def gram_hashes(stream: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for every run of ``n`` characters."""
    count = len(stream) - n + 1
    if count <= 0:
        return np.empty(0, np.int64)
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        mixed = (mixed ^ stream[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_class: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """A bounded sample of labelled texts, and how many labelled rows each class has.

    Takes up to ``per_class`` whole documents of label 0 and of label 1, chosen
    by a hash of their id, so a rerun picks the same.  Rows with a null id, text
    or label play no part.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chance = F.xxhash64("id")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
    sample = []
    for label in sorted(sizes):
        chosen = known.filter(F.col("label") == label).orderBy(chance, "id").limit(per_class)
        found = texts.join(F.broadcast(chosen), "id").select("id", "text").limit(per_class)
        sample += [(r.text, label) for r in sorted(found.collect(), key=lambda r: (r.id, r.text))]
    return sample, sizes

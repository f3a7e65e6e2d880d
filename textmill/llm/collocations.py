"""Find word combinations that a language uses as one phrase, by exact counts over all texts.

Texts become chunks of word numbers.  A phrase of up to four frequent words is
packed into one number, and an invertible permutation spreads these numbers
evenly.  The first bits of a permuted number, its quotient, only decide its place
in a filter; the rest, its remainder, is stored in full beside a counter.  So
filters are small and lose nothing.  Every chunk fills filters of its own, one
for each range of numbers, and the sorted filters of a range are merged over all
chunks.

No phrase is more frequent than its parts.  Words below the limit therefore end
a phrase, and longer phrases are only counted where all their word pairs reach it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.operators.ordering import number_rows
from textmill.operators.words import top_k_per_group
from textmill.session import materialize

# Words that one task counts at a time.
CHUNK_WORDS = 1_000_000
# Phrases that one task merges, about, and the least number of merging tasks.
MERGED_PHRASES = 2_000_000
MERGING_TASKS = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t", "abcdefghijklmnopqrstuvwxyz "
_ENDS = r"[.,;:!?\n-\r]+"
_KEYS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Layout:
    """How phrases are numbered: two halves of ``half`` bits, of which the first ``shard_bits`` bits choose the range."""

    half: int
    shard_bits: int

    @property
    def free_bits(self) -> int:
        return self.half - self.shard_bits

    def permute(self, high: np.ndarray, low: np.ndarray, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Mix both halves one to one (a Feistel network), or undo it."""
        mask = np.uint64((1 << self.half) - 1)

        def mixed(x: np.ndarray, key: int) -> np.ndarray:
            x = (x + np.uint64(key)) * np.uint64(_KEYS[1])
            x = (x ^ (x >> np.uint64(29))) * np.uint64(_KEYS[2])
            return (x ^ (x >> np.uint64(32))) & mask

        for key in reversed(_KEYS) if back else _KEYS:
            high, low = (low ^ mixed(high, key), high) if back else (low, high ^ mixed(low, key))
        return high, low

    def order(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        if self.half <= 32:
            return np.argsort((high << np.uint64(self.half)) | low, kind="stable")
        return np.lexsort((low, high))


def _low_bytes(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _from_low_bytes(data: memoryview, size: int, bits: int) -> np.ndarray:
    whole = np.zeros((size, 8), dtype=np.uint8)
    width = -(-bits // 8)
    whole[:, :width] = np.frombuffer(data, np.uint8).reshape(size, width)
    return whole.view("<u8").ravel()


def pack_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, layout: Layout) -> bytes:
    """A counting quotient filter of sorted, distinct numbers of one range.

    One bit for every entry and one for every quotient tell how many entries
    share a quotient.  Remainders follow in whole bytes, then the counters:
    one byte each, and eight more for those of 255 and above.
    """
    size, free = len(high), layout.free_bits
    bits = min(free, size.bit_length())
    own = high & np.uint64((1 << free) - 1)
    quotient = own >> np.uint64(free - bits)
    slots = np.zeros(size + (1 << bits), dtype=bool)
    slots[quotient.astype(np.int64) + np.arange(size)] = True
    rest = own & np.uint64((1 << (free - bits)) - 1)
    return b"".join([
        np.array([size, bits], "<i8").tobytes(),
        np.packbits(slots).tobytes(),
        _low_bytes(rest, free - bits),
        _low_bytes(low, layout.half),
        np.minimum(counts, 255).astype(np.uint8).tobytes(),
        counts[counts >= 255].astype("<i8").tobytes(),
    ])


def unpack_filter(data: bytes, shard: int, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers and counts that ``pack_filter`` was given."""
    size, bits = (int(n) for n in np.frombuffer(data, "<i8", 2))
    rest_bits = layout.free_bits - bits
    at, view = 16, memoryview(data)

    def take(length: int) -> memoryview:
        nonlocal at
        at += length
        return view[at - length : at]

    slots = np.unpackbits(np.frombuffer(take(-(-(size + (1 << bits)) // 8)), np.uint8))
    quotient = (np.flatnonzero(slots) - np.arange(size)).astype(np.uint64)
    rest = _from_low_bytes(take(size * -(-rest_bits // 8)), size, rest_bits)
    low = _from_low_bytes(take(size * -(-layout.half // 8)), size, layout.half)
    counts = np.frombuffer(take(size), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(view[at:], "<i8")
    high = (np.uint64(shard) << np.uint64(layout.free_bits)) | (quotient << np.uint64(rest_bits)) | rest
    return high, low, counts


def _runs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Where each distinct number begins among sorted ones."""
    return np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))) if len(high) else np.empty(0, np.int64)


def _filters(chunk: int, high: np.ndarray, low: np.ndarray, layout: Layout) -> pa.Table:
    """Count a chunk's phrases: one filter for each range of permuted numbers."""
    high, low = layout.permute(high, low)
    order = layout.order(high, low)
    high, low = high[order], low[order]
    first = _runs(high, low)
    counts = np.diff(np.append(first, len(high)))
    high, low = high[first], low[first]
    shard = (high >> np.uint64(layout.free_bits)).astype(np.int64)
    begins = np.flatnonzero(np.append(True, np.diff(shard) != 0)) if len(shard) else np.empty(0, np.int64)
    parts = [slice(a, b) for a, b in zip(begins, np.append(begins[1:], len(shard)))]
    data = [pack_filter(high[p], low[p], counts[p], layout) for p in parts]
    return pa.table({"chunk": pa.array([chunk] * len(parts), pa.int64()), "shard": pa.array(shard[begins], pa.int32()), "data": pa.array(data, pa.binary())})


_FILTERS = "chunk bigint, shard int, data binary"


def _numbered_texts(docs: DataFrame, text_col: str, language_col: str) -> DataFrame:
    """Chunks of texts as word numbers, and each chunk's own word list with counts.

    Number 0 stands between texts and wherever punctuation or a line break ends a phrase.
    """
    text = F.regexp_replace(F.translate(F.coalesce(F.col(text_col), F.lit("")), _UPPER, _LOWER), _ENDS, " . ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        lists: dict[str, defaultdict[str, int]] = {}
        fresh, streams, held = count(1), [], 0

        def finished() -> pa.RecordBatch:
            stream = np.concatenate(streams)
            counts = np.bincount(stream)
            names = [(language, word, number) for language, own in lists.items() for word, number in own.items() if number]
            languages, words, numbers = zip(*names) if names else ((), (), ())
            columns = [
                pa.array([chunk] * (len(names) + 1), pa.int64()),
                pa.array([*languages, None], pa.string()),
                pa.array([*words, None], pa.string()),
                pa.array([*numbers, None], pa.int64()),
                pa.array([*counts[list(numbers)], None] if names else [None], pa.int64()),
                pa.array([None] * len(names) + [zstandard.compress(stream.tobytes())], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["chunk", "language", "word", "number", "occurrences", "stream"])

        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if language not in lists:
                    lists[language] = defaultdict(fresh.__next__, {".": 0})
                numbers = lists[language]
                streams.append(np.array([numbers[w] for w in value.as_py().split(" ") if w] + [0], np.uint32))
                held += len(streams[-1])
                if held >= CHUNK_WORDS:
                    yield finished()
                    chunk, lists, fresh, streams, held = chunk + 1, {}, count(1), [], 0
        if held:
            yield finished()

    schema = "chunk bigint, language string, word string, number bigint, occurrences bigint, stream binary"
    prepared = docs.select(F.coalesce(F.col(language_col), F.lit("und")).alias("language"), text.alias("text"))
    return materialize(prepared.mapInArrow(encode, schema), "numbered-texts")


def _merged(filters: DataFrame, layout: Layout, bits: int, least: int) -> DataFrame:
    """Phrases that reach ``least`` in all filters together: ``phrase`` (word ids), ``occurrences``.

    Each chunk is also told which word pairs of its own are among them:
    ``chunk``, ``pairs``.
    """
    longer = layout.half > bits

    def merge(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        parts = [unpack_filter(data.as_py(), shard, layout) for data in table["data"]]
        high, low, counts = (np.concatenate(column) for column in zip(*parts))
        chunks = np.repeat(table["chunk"].to_numpy(), [len(p[0]) for p in parts])
        order = layout.order(high, low)
        high, low = high[order], low[order]
        first = _runs(high, low)
        totals = np.add.reduceat(counts[order], first)
        frequent = totals >= least
        in_chunks = np.repeat(frequent, np.diff(np.append(first, len(high))))
        high_words, low_words = layout.permute(high[first[frequent]], low[first[frequent]], back=True)
        mask = np.uint64((1 << bits) - 1)
        columns = [high_words >> np.uint64(bits), high_words & mask, low_words >> np.uint64(bits), low_words & mask] if longer else [high_words, low_words]
        words = np.column_stack(columns).astype(np.int64)
        ends = np.append(0, np.cumsum((words > 0).sum(axis=1)))
        phrases = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[words > 0], pa.int64()))
        found = pa.table({
            "phrase": phrases, "occurrences": pa.array(totals[frequent], pa.int64()),
            "chunk": pa.nulls(len(phrases), pa.int64()), "pairs": pa.nulls(len(phrases), pa.binary()),
        })
        if longer or not len(phrases):
            return found
        owners = chunks[order][in_chunks]
        by_chunk = np.argsort(owners, kind="stable")
        left, right = layout.permute(high[in_chunks][by_chunk], low[in_chunks][by_chunk], back=True)
        owners, starts = np.unique(owners[by_chunk], return_index=True)
        pairs = [part.tobytes() for part in np.split((left << np.uint64(32)) | right, starts[1:])]
        told = pa.table({
            "phrase": pa.nulls(len(pairs), phrases.type), "occurrences": pa.nulls(len(pairs), pa.int64()),
            "chunk": pa.array(owners, pa.int64()), "pairs": pa.array(pairs, pa.binary()),
        })
        return pa.concat_tables([found, told])

    schema = "phrase array<bigint>, occurrences bigint, chunk bigint, pairs binary"
    return materialize(filters.groupBy("shard").applyInArrow(merge, schema), "merged-phrases")


def _frequent_phrases(numbered: DataFrame, vocabulary: DataFrame, least: int) -> DataFrame:
    """All phrases of two to four words that occur ``least`` times: ``phrase`` (word ids), ``occurrences``."""
    size = vocabulary.agg(F.max("id").alias("ids"), F.sum("occurrences").alias("words")).first()
    bits = int(size.ids or 1).bit_length()
    if bits > 31:
        raise ValueError("more than 2^31 words reach the limit; raise it")
    tasks = max(MERGING_TASKS, (size.words or 0) // MERGED_PHRASES)
    shard_bits = (tasks - 1).bit_length()
    for_pairs, for_longer = Layout(bits, min(shard_bits, bits)), Layout(2 * bits, min(shard_bits + 1, 2 * bits))

    def count_pairs(stream: pa.Table, names: pa.Table) -> pa.Table:
        if not stream.num_rows:
            return pa.table({"chunk": pa.nulls(0, pa.int64()), "shard": pa.nulls(0, pa.int32()), "data": pa.nulls(0, pa.binary())})
        numbers = np.frombuffer(zstandard.decompress(stream["stream"][0].as_py()), np.uint32)
        ids = np.zeros(int(numbers.max()) + 1, np.uint32)
        ids[names["number"].to_numpy()] = names["id"].to_numpy()
        words = ids[numbers]
        words = words[np.append(True, (words[1:] != 0) | (words[:-1] != 0))]
        both = (words[1:] != 0) & (words[:-1] != 0)
        chunk = stream["chunk"][0].as_py()
        filters = _filters(chunk, words[:-1][both].astype(np.uint64), words[1:][both].astype(np.uint64), for_pairs)
        kept = pa.table({"chunk": pa.array([chunk], pa.int64()), "shard": pa.nulls(1, pa.int32()), "data": pa.array([zstandard.compress(words.tobytes())], pa.binary())})
        return pa.concat_tables([kept, filters])

    def count_longer(stream: pa.Table, told: pa.Table) -> pa.Table:
        if not stream.num_rows or not told.num_rows:
            return pa.table({"chunk": pa.nulls(0, pa.int64()), "shard": pa.nulls(0, pa.int32()), "data": pa.nulls(0, pa.binary())})
        words = np.frombuffer(zstandard.decompress(stream["data"][0].as_py()), np.uint32).astype(np.uint64)
        frequent = np.sort(np.concatenate([np.frombuffer(pairs.as_py(), np.uint64) for pairs in told["pairs"]]))
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        known = frequent[np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)] == pairs
        three = np.flatnonzero(known[:-1] & known[1:])
        four = three[:-1][np.diff(three) == 1]
        shift = np.uint64(bits)
        packed = (words[:-1] << shift) | words[1:]
        high = np.concatenate([packed[three], packed[four]])
        low = np.concatenate([words[three + 2] << shift, packed[four + 2]])
        return _filters(stream["chunk"][0].as_py(), high, low, for_longer)

    words = numbered.filter("number is not null").join(vocabulary, ["language", "word"]).select(F.col("chunk").alias("owner"), "number", "id")
    streams = numbered.filter("stream is not null").select("chunk", "stream")
    counted = materialize(streams.groupBy("chunk").cogroup(words.groupBy("owner")).applyInArrow(count_pairs, _FILTERS), "word-pairs")
    pairs = _merged(counted.filter("shard is not null"), for_pairs, bits, least)
    streams, told = counted.filter("shard is null"), pairs.filter("chunk is not null").select("chunk", "pairs")
    filters = streams.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(count_longer, _FILTERS)
    longer = _merged(filters, for_longer, bits, least)
    return pairs.filter("chunk is null").union(longer).select("phrase", "occurrences")


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _score(a: str, left: str, right: str) -> Column:
    """Two million times the phrase's share in its parts' occurrences, rounded down."""
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    return F.floor(F.call_function("div", wide(a) * 2_000_000, wide(left) + wide(right))).cast("bigint")


def strongest_phrases(
    docs: DataFrame, text_col: str = "text", language_col: str = "lang", least: int = 30, per_language: int = 2000
) -> DataFrame:
    """The strongest phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to four words without punctuation or a line break between
    them and occurs ``a`` times, at least ``least``.  Cut in two, its parts
    occur ``l`` and ``r`` times.  ``score`` is 2,000,000 a / (l + r), rounded
    down, at the cut where it is lowest (of several, the first).  Phrases that
    mostly occur inside one longer phrase, in 80 of 100 cases or more, are left
    out.  ``n`` is the language's number of words.

    Texts without a language count as ``und``.  Null and empty texts have no
    words; repeated rows count each time.
    """
    numbered = _numbered_texts(docs, text_col, language_col)
    counts = numbered.filter("number is not null").groupBy("language", "word").agg(F.sum("occurrences").alias("occurrences"))
    sizes = numbered.groupBy("language").agg(F.sum("occurrences").alias("n"))
    vocabulary = number_rows(counts.filter(F.col("occurrences") >= least), [F.col("language"), F.col("word")], label="frequent-words", name="id")

    phrases = _frequent_phrases(numbered, vocabulary, least)
    single = phrases.select("phrase", "occurrences", F.posexplode("phrase").alias("at", "id"))
    named = single.join(vocabulary.select("id", "language", "word"), "id").groupBy("phrase").agg(
        F.first("language").alias("language"),
        F.first("occurrences").alias("a"),
        F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]).alias("words"),
    )
    candidates = materialize(named.select("language", "a", "words", F.array_join("words", " ").alias("phrase")), "phrases")

    known = vocabulary.select("language", F.col("word").alias("part"), "occurrences").union(candidates.select("language", "phrase", "a"))
    length = F.size("words")
    cuts = candidates.select("language", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    cuts = cuts.select("language", "phrase", "a", "cut", _joined("words", F.lit(1), F.col("cut")).alias("first"), _joined("words", F.col("cut") + 1, length).alias("rest"))
    cuts = cuts.join(known.select("language", F.col("part").alias("first"), F.col("occurrences").alias("l")), ["language", "first"])
    cuts = cuts.join(known.select("language", F.col("part").alias("rest"), F.col("occurrences").alias("r")), ["language", "rest"])
    weakest = F.min(F.struct(_score("a", "l", "r").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("language", "phrase", "a").agg(weakest)

    starts = candidates.filter(length > 2).select("language", "a", "words", F.explode(F.sequence(F.lit(1), length - 1)).alias("start"))
    # From each start, all shorter phrases of two words or more.
    ends = F.filter(F.sequence(F.lit(2), length - 1), lambda n: n <= length - F.col("start") + 1)
    inside = starts.select("language", "a", "words", "start", F.explode(ends).alias("held"))
    inside = inside.select("language", "a", _joined("words", F.col("start"), F.col("held")).alias("phrase"))
    holders = inside.groupBy("language", "phrase").agg(F.max("a").alias("longer"))
    mostly_inside = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * 80
    alone = scored.join(holders, ["language", "phrase"], "left").filter(F.col("longer").isNull() | ~mostly_inside)

    ranked = top_k_per_group(alone.withColumn("strength", F.struct("weakest.score", "a")), "language", "phrase", "strength", per_language)
    return ranked.join(sizes, "language").select(
        F.col("language").alias("lang"), "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )

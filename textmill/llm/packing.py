"""Pack tokenised documents into fixed-length training sequences.

The work is split so that nothing large meets in one place:

1. Spark tasks tokenise whole documents and cut only those longer than a
   sequence.  Each piece gets its rank among the task's pieces of its length.
2. The number of pieces of each length, at most one number per length up to
   the sequence length, goes to the driver.  ``plan_sequences`` decides there
   which lengths share a sequence.  It fills gaps exactly where it can, by one,
   two or three pieces whose lengths sum to the gap, and otherwise by the
   longest piece that fits.  Equal sequences are planned together, so the plan
   stays small however many documents there are.
3. Spark tasks look up each piece's place in the plan by its length and its
   rank among all pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import materialize

# Documents tokenised at once; bounds the memory a task needs.
ROWS_AT_ONCE = 2000
# Words and token ids that a task's Python process remembers besides those of the last texts.
REMEMBERED_BYTES = 16 << 20
# An ASCII letter, then closing punctuation that ends the word: the punctuation
# is a word of its own, so the word before it is looked up without it.  Other
# letters may become a letter and a mark, which belongs to neither.
CLOSING_PUNCTUATION = r"([A-Za-z])([!#$%&*,.:;?|]+)$"


def _id_lists(ids: list[np.ndarray]) -> pa.LargeListArray:
    bounds = np.cumsum([0, *map(len, ids)], dtype=np.int64)
    return pa.LargeListArray.from_arrays(bounds, np.concatenate([np.empty(0, np.uint32), *ids]))


class WordEncoder:
    """Token ids of whole texts, looked up word by word.

    With a vocabulary whose tokens mark word ends, white space is dropped and
    no token spans it, so the ids of a text are those of its words in order.
    Each distinct word is then tokenised once and remembered.  When the memory
    is full, only the words of the last texts stay.  Texts of any other
    vocabulary are tokenised whole.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.suffix = json.loads(spec)["model"].get("end_of_word_suffix")
        # Arrow arrays take a fraction of the memory of Python strings and lists.
        self.words = pa.array([], pa.large_string())
        self.word_ids = _id_lists([])
        if self.suffix:
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(self.suffix)]] = True

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32) for e in encoded]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Ids of each word; words of letters go through the tokenizer many at a time."""
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        plain, rest = np.flatnonzero(letters), [np.flatnonzero(~letters)]
        places, coded = [], []
        for at in range(0, len(plain), 1000):
            group = plain[at : at + 1000]
            (ids,) = self._encode_each([" ".join(words.take(pa.array(group)).to_pylist())])
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == len(group):
                places.append(group)
                coded.append(pa.LargeListArray.from_arrays(np.concatenate([[0], stops]), ids))
            else:
                rest.append(group)
        places += rest
        coded.append(_id_lists(self._encode_each(words.take(pa.array(np.concatenate(rest))).to_pylist())))
        return pa.concat_arrays(coded).take(pa.array(np.argsort(np.concatenate(places))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text begins and the last one ends."""
        if not self.suffix:
            whole = _id_lists(self._encode_each(texts.to_pylist()))
            return whole.values.to_numpy(), whole.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        distinct = words.values.dictionary_encode()
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(distinct.dictionary, CLOSING_PUNCTUATION, r"\1 \2"))
        # The remembered words come first, so they keep their places and new words follow.
        n_known = len(self.words)
        known = pa.concat_arrays([self.words, parts.values]).dictionary_encode()
        new_ids = self._encode_words(known.dictionary[n_known:])
        self.words, self.word_ids = known.dictionary, pa.concat_arrays([self.word_ids, new_ids])

        used = known.indices[n_known:]
        part_ids = self.word_ids.take(used)
        distinct_ids = pa.LargeListArray.from_arrays(part_ids.offsets.take(parts.offsets), part_ids.values)
        ids = distinct_ids.take(distinct.indices)
        if self.words.nbytes + self.word_ids.nbytes > REMEMBERED_BYTES:
            last = used.unique()
            self.words, self.word_ids = self.words.take(last), self.word_ids.take(last)
        return ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy()


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise whole texts, add ``end_id``, and cut what exceeds ``capacity`` tokens.

    One row per piece: ``id_col, piece, start, length, ids_crc32``, the number
    of the task that made it (``task``) and its rank among that task's pieces
    of equal length (``task_rank``); with ``keep_ids`` also ``ids``.  The rows
    are stored in the work area, because the ranks must not change.  A null
    text counts as empty: one piece that holds ``end_id`` alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, task_rank bigint"
    schema += ", ids array<int>" if keep_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        task = TaskContext.get().partitionId()
        ranks: Counter[int] = Counter()
        end = np.array([end_id], dtype=np.uint32)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids, bounds = encoder.encode(pc.fill_null(batch.column(1), ""))
                rows: list[tuple] = []
                for row in range(batch.num_rows):
                    own = ids[bounds[row] : bounds[row + 1]]
                    total = len(own) + 1
                    for piece, start in enumerate(range(0, total, capacity)):
                        length = min(capacity, total - start)
                        part = own[start : start + capacity]
                        if len(part) < length:
                            part = np.concatenate([part, end])
                        rows.append((row, piece, start, length, zlib.crc32(part.astype("<u4").tobytes()), task, ranks[length], part))
                        ranks[length] += 1
                columns = list(zip(*rows))
                arrays = [batch.column(0).take(pa.array(columns[0], pa.int64()))]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                arrays += [pa.array(c, k) for c, k in zip(columns[1:7], kinds)]
                if keep_ids:
                    arrays.append(pa.array([p.astype(np.int32) for p in columns[7]], pa.list_(pa.int32())))
                names = [id_col, "piece", "start", "length", "ids_crc32", "task", "task_rank", "ids"][: len(arrays)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return materialize(docs.select(id_col, text_col).mapInArrow(cut, schema), "token-pieces")


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(spec: str) -> WordEncoder:
    """The process's encoder for a vocabulary, kept between tasks with the words it knows."""
    key = zlib.crc32(spec.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(spec)
    return _ENCODERS[key]


def _exact_fill(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, longest first."""
    if counts[gap]:
        return [gap]
    available = np.flatnonzero(counts[:gap])
    if not len(available) or gap > 3 * (top := int(available[-1])):
        return None

    def pair(total: int, most: int) -> list[int] | None:
        longer = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        if not len(longer):
            return None
        fits = (counts[longer] > 0) & (counts[total - longer] > (longer * 2 == total))
        at = int(np.argmax(fits))
        return [int(longer[at]), total - int(longer[at])] if fits[at] else None

    if found := pair(gap, top):
        return found
    # The longest of three is at least a third of their sum.
    for first in available[np.searchsorted(available, -(-gap // 3)) :][::-1]:
        counts[first] -= 1
        rest = pair(gap - int(first), int(first))
        counts[first] += 1
        if rest:
            return [int(first), *rest]
    return None


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Decide which piece lengths share a sequence: ``(lengths, how many such sequences)``.

    ``counts`` holds the number of pieces of each length from 1 to
    ``capacity``.  Every piece is placed once, and no sequence exceeds
    ``capacity``.  From the longest piece down, a sequence's gap is filled
    exactly where one to three lengths allow it, else by the longest piece
    that fits, after which the rest of the gap is tried again.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                chosen = _exact_fill(left, gap)
                if chosen is None:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    chosen = [int(fitting[-1])]
                for length in chosen:
                    left[length] -= 1
                lengths += chosen
                gap -= sum(chosen)
            uses = Counter(lengths)
            more = min(int(left[length]) // n for length, n in uses.items())
            for length, n in uses.items():
                left[length] -= more * n
            plan.append((lengths, more + 1))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """The plan by piece: length, first rank, first sequence and offset, sorted by length and rank."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return tuple(table.T)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col, piece, start, length, ids_crc32,
    sequence_id, offset`` and, with ``keep_ids``, ``ids``.  Only documents
    longer than ``capacity`` are cut.  Repeated rows are packed as often as
    they occur, a null text is packed as its end token, and an empty table
    gives no rows.  Other columns of ``docs`` play no part.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, keep_ids, id_col, text_col)
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    # At most ``capacity`` rows, however many documents there are.
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    lengths, ranks, sequences, offsets = _places(plan_sequences(counts, capacity))

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Lengths are below 2^20 and ranks below 2^43, so one number orders both.
        wanted = length.to_numpy() * (1 << 43) + rank.to_numpy()
        at = np.searchsorted(lengths * (1 << 43) + ranks, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    placed = pieces.join(first, ["length", "task"]).withColumn("place", place("length", F.col("task_rank") + F.col("first_rank")))
    columns = [id_col, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *(["ids"] if keep_ids else []))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves, from placements that keep their ids: ``sequence_id, ids``.

    A group holds one sequence, so its size is bounded by the sequence length.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p.ids)).alias("ids"))

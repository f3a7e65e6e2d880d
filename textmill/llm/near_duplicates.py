"""Join texts that share most of their word n-grams, exactly and without listing all pairs.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold.  The result is each text's class: all that links connect.

* Equal sets are one node from the start.
* In a fixed order of all shingles, two linked sets share one among their first
  few, so only those are indexed.  Shingles that are common anywhere come last
  in that order, which keeps index lists short.
* Sets that share index lists, directly or through others, form a group.  Large
  groups are cut into blocks by set size, and pairs of blocks whose sizes rule
  out a link are skipped.
* In a pair of blocks each set's overlaps with the others are found, until all
  sets are in one class and nothing is left to compare.  Index lists are skipped
  to the sets of fitting size, and a set's overlaps follow from those of a linked
  set that is already answered.  A block reports a tree of links, never all pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.shingles import shingle_sets
from textmill.llm.text import free_name
from textmill.operators.joins import broadcast_if_small
from textmill.session import materialize

# Links need at least this many hundredths of common shingles.
PERCENT = 80
# Linked sets lie in the same or in neighbouring size classes of this logarithmic width.
_CLASS_WIDTH = float(-np.log(PERCENT / 100 - 1e-9))
# Sets compared in one task at a time.
BLOCK_SETS = 512
# Shingle occurrences are counted in 2^COUNTER_BITS counters: 32 MB in each task that reads them.
COUNTER_BITS = 25
_PARTS = 1024
# Counts are kept as _SCALE times their binary logarithm.
_SCALE = 10
# Index lists of shingles counted at least 1,000 times are cut into slices.
_COMMON = 100
_SLICES = 64
# Index entries that a task sends at a time, and that meet in one task, about.
SENT_SHINGLES = 1_000_000
RANGE_SHINGLES = 2_000_000


def _signature(found: np.ndarray) -> int:
    """A 64-bit number for a whole set; equal sets have equal numbers."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``id, n_shingles, signature`` of all texts, and how often shingles occur.

    Occurrences are counted over all texts in a table of fixed size, by the
    first bits of a shingle's hash, and returned on a logarithmic scale from 0
    to 255.  They only decide which shingles are indexed first, so shingles
    that share a counter cost time but no links.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.uint16)
        names = ["id", "n", "number", "counters"]
        for batch in batches:
            sets = list(shingle_sets(batch.column(1)))
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_signature(s) for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(sets), pa.binary())], names)
            for some in sets:
                np.add.at(counters, some >> np.uint64(64 - COUNTER_BITS), np.uint16(1))
            np.minimum(counters, 50_000, out=counters)
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counters, _PARTS)]
        yield pa.RecordBatch.from_arrays([pa.nulls(_PARTS, pa.int64()), pa.nulls(_PARTS, pa.int64()), pa.array(np.arange(_PARTS)), pa.array(parts, pa.binary())], names)

    def add_up(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << COUNTER_BITS) // _PARTS)
        for part in table["counters"]:
            total += np.frombuffer(zlib.decompress(part.as_py()), np.uint16)
        scaled = np.minimum(255, np.ceil(_SCALE * np.log2(total + 1))).astype(np.uint8)
        return pa.table({"number": table["number"][:1], "counters": pa.array([zlib.compress(scaled.tobytes(), 1)], pa.binary())})

    measured = materialize(docs.mapInArrow(measure, "id bigint, n bigint, number bigint, counters binary"), "shingle-sets")
    parts = measured.filter("counters is not null").groupBy("number").applyInArrow(add_up, "number bigint, counters binary")
    occurrences = np.zeros((_PARTS, (1 << COUNTER_BITS) // _PARTS), dtype=np.uint8)
    for part in parts.collect():
        occurrences[part.number] = np.frombuffer(zlib.decompress(part.counters), np.uint8)
    sets = measured.filter("counters is null").select("id", F.col("n").alias("n_shingles"), F.col("number").alias("signature"))
    return sets, occurrences.ravel()


def _planes(values: np.ndarray) -> bytes:
    """Compress whole numbers by their bytes: first all lowest ones, then all next ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel()


def _index_lists(docs: DataFrame, occurrences: np.ndarray, shingles: int) -> DataFrame:
    """The index: for each text ``signature, size_class, shingle, is_common`` of its first shingles, rare ones first.

    Two linked sets share at least ``PERCENT`` hundredths of the larger one's
    ``n`` shingles, so they meet in the first ``n - ceil(0.8 n) + 1`` of both.
    Most of these are in one text only.  So tasks first send them, compressed,
    to the ranges of shingles they belong to, and only those found twice there
    become rows.  Shingles are cut to 48 bits for that, which may tie a few
    texts more but loses none.  ``shingles`` is their number in all texts.
    """
    ranges = max(32, PERCENT * shingles // 400 // RANGE_SHINGLES)
    names = ["task", "number", "signature", "size_class", "shingle", "range", "entries", "numbers"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]

    # Python processes keep what they are sent, so it is sent small.
    packed = zstandard.compress(occurrences.tobytes())

    def rows(count: int, **given: np.ndarray | list) -> pa.RecordBatch:
        columns = [pa.array(given[n], k) if n in given else pa.nulls(count, k) for n, k in zip(names, kinds)]
        return pa.RecordBatch.from_arrays(columns, names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        occurrences = np.frombuffer(zstandard.decompress(packed), np.uint8)
        number, held, parts = 0, 0, []

        def sent() -> pa.RecordBatch:
            found, owners = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(found, kind="stable")
            found, owners = found[order], owners[order]
            places = (found * ranges) >> 48
            begins = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
            cut = list(zip(begins, np.append(begins[1:], len(found))))
            return rows(
                len(cut), task=[task] * len(cut), range=places[begins],
                entries=[_planes(np.diff(found[a:b], prepend=0)) for a, b in cut], numbers=[_planes(owners[a:b]) for a, b in cut],
            )

        for batch in batches:
            signatures, sizes, common = [], [], [(np.empty(0, np.int64), np.empty(0, np.int64))]
            first_number = number
            for found in shingle_sets(batch.column(0)):
                if not len(found):
                    continue
                often = occurrences[found >> np.uint64(64 - COUNTER_BITS)]
                order = np.argsort((often.astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8)), kind="stable")
                first = order[: len(found) - -(-PERCENT * len(found) // 100) + 1]
                short = (found[first] >> np.uint64(16)).astype(np.int64)
                often = often[first] >= _COMMON
                common.append((short[often], np.full(often.sum(), len(signatures))))
                parts.append((short[~often], np.full((~often).sum(), number, np.int32)))
                signatures.append(_signature(found))
                sizes.append(int(np.log(len(found)) / _CLASS_WIDTH))
                number, held = number + 1, held + len(parts[-1][0])
                if held >= SENT_SHINGLES:
                    yield sent()
                    held, parts = 0, []
            count = len(signatures)
            yield rows(count, task=[task] * count, number=np.arange(first_number, number), signature=signatures, size_class=sizes)
            shingle, owner = (np.concatenate(c) for c in zip(*common))
            yield rows(len(shingle), signature=np.array(signatures, np.int64)[owner], size_class=np.array(sizes, np.int32)[owner], shingle=shingle)
        if held:
            yield sent()

    def meet(table: pa.Table) -> pa.Table:
        found = [np.cumsum(_from_planes(e.as_py(), np.int64)) for e in table["entries"]]
        tasks = np.repeat(table["task"].to_numpy(), [len(f) for f in found])
        owners = np.concatenate([_from_planes(n.as_py(), np.int32) for n in table["numbers"]])
        found = np.concatenate(found)
        order = np.argsort(found, kind="stable")
        found = found[order]
        equal = found[1:] == found[:-1]
        shared = np.append(equal, False) | np.append(False, equal)
        return pa.table({"task": tasks[order][shared], "number": owners[order][shared], "shingle": found[shared]})

    schema = "task bigint, number int, signature bigint, size_class int, shingle bigint, range bigint, entries binary, numbers binary"
    sent_rows = materialize(docs.select("text").mapInArrow(index, schema), "index-ranges")
    shared = sent_rows.filter("range is not null").select("range", "task", "entries", "numbers").groupBy("range").applyInArrow(meet, "task bigint, number int, shingle bigint")
    owners = sent_rows.filter("number is not null").select("task", "number", "signature", "size_class")
    rare = shared.join(owners, ["task", "number"]).select("signature", "size_class", "shingle", F.lit(False).alias("is_common"))
    common = sent_rows.filter("shingle is not null").select("signature", "size_class", "shingle", F.lit(True).alias("is_common"))
    return rare.union(common)


def _list_edges(lists: DataFrame) -> DataFrame:
    """Tie sets that share an index list and may be linked by their sizes, as ``a, b``.

    A list is read by size.  Where a size class is missing, no set before the
    gap can be linked to one after it, so a new run begins; every set is tied
    to the first of its run.  Lists of common shingles may hold any share of
    all sets, so they are cut into slices, whose first sets are then tied
    together.
    """
    part = F.when(F.col("is_common"), F.pmod("signature", F.lit(_SLICES))).otherwise(0)
    # A column of its own, so that both windows use one shuffle.
    lists = lists.withColumn("part", part)
    own = Window.partitionBy("shingle", "part").orderBy("size_class", "signature")
    gap = F.col("size_class") - F.coalesce(F.lag("size_class").over(own), F.lit(-2)) > 1
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tied = lists.withColumn("start", F.when(gap, F.col("signature"))).withColumn("first", F.last("start", ignorenulls=True).over(so_far))
    shared = materialize(tied.filter(F.col("is_common") | (F.col("first") != F.col("signature"))), "index-lists")
    heads = shared.filter("is_common").select("shingle", "first").distinct()
    heads = heads.select(F.col("first").alias("a"), F.min("first").over(Window.partitionBy("shingle")).alias("b"))
    return shared.select(F.col("signature").alias("a"), F.col("first").alias("b")).union(heads).filter("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Classes of a graph: every ``node`` of the edges ``a, b`` with its class's smallest node as ``root``.

    Each round takes the smallest root among a node's neighbours and then the
    root of that root, so long chains shorten quickly.
    """
    both = materialize(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))), "edges")
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("low"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "low").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        new = materialize(lower.join(above, "root").select("node", "old", F.least("root", "top").alias("root")), "roots")
        roots = new.select("node", "root")
        if new.filter("old != root").isEmpty():
            return roots


def _blocks(groups: DataFrame) -> DataFrame:
    """Where each set is compared: ``signature, task, side``.

    Small groups share tasks.  A large group is cut into blocks of similar set
    size; a block meets itself and those of its own and the next size class.
    """
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    total = groups.count()
    known = groups.join(sizes, "root")
    small = known.filter(F.col("members") <= BLOCK_SETS)
    alone = small.select("signature", F.concat_ws("/", F.pmod(F.xxhash64("root"), F.lit(total // BLOCK_SETS + 1))).alias("task"), F.lit(0).alias("side"))
    # Linked sets differ in size by the threshold at most, that is by one class.
    level = F.floor(F.log(F.col("n_shingles")) / _CLASS_WIDTH).cast("int")
    large = known.filter(F.col("members") > BLOCK_SETS).withColumn("level", level)
    counts = large.groupBy("root", "level").agg(F.count(F.lit(1)).alias("held"))
    cuts = counts.select("root", "level", F.ceil(F.col("held") / BLOCK_SETS).cast("int").alias("cuts"))
    blocks = cuts.select("root", "level", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("cut"))
    other = blocks.select("root", F.col("level").alias("level2"), F.col("cut").alias("cut2"))
    meets = (F.col("level2") == F.col("level") + 1) | ((F.col("level2") == F.col("level")) & (F.col("cut2") >= F.col("cut")))
    pairs = blocks.join(other, "root").filter(meets)
    task = F.concat_ws("/", "root", "level", "cut", "level2", "cut2").alias("task")
    same = (F.col("level") == F.col("level2")) & (F.col("cut") == F.col("cut2"))
    sides = pairs.select("root", "level", "cut", task, F.lit(0).alias("side")).union(
        pairs.filter(~same).select("root", F.col("level2"), F.col("cut2"), task, F.lit(1).alias("side"))
    )
    placed = large.join(cuts, ["root", "level"]).withColumn("cut", F.pmod(F.xxhash64("signature"), F.col("cuts")).cast("int"))
    return alone.union(placed.join(sides, ["root", "level", "cut"]).select("signature", "task", "side"))


def link_tree(sets: list[np.ndarray], sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all linked sets into classes, at most one fewer than there are sets.

    If there are sets of side 1, only links between the sides are looked for.

    Index lists hold the sets by size, so of each list only the stretch of
    fitting sizes is read and the rest is skipped.  A set that is linked to an
    answered one takes over its overlaps: only the lists of the shingles in
    which the two differ are read.
    """
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    ordered, sides = [sets[i] for i in by_size], sides[by_size]
    count = len(sets)
    lengths = np.array([len(s) for s in ordered])
    shingles, lists = np.unique(np.concatenate([np.empty(0, np.uint64), *ordered]), return_inverse=True)
    at = np.cumsum(lengths) - lengths
    # One sorted array of all lists: the list's number, then the set's.
    entries = np.sort(lists * count + np.repeat(np.arange(count), lengths))

    def overlaps(own: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of some lists each set is in, for sets from ``low`` to before ``high``."""
        begins, ends = np.searchsorted(entries, own * count + low), np.searchsorted(entries, own * count + high)
        held = ends - begins
        places = np.repeat(begins - (np.cumsum(held) - held), held) + np.arange(held.sum())
        return np.bincount(entries[places] % count, minlength=count)

    def fitting(size: int, percent: int) -> tuple[int, int]:
        low = np.searchsorted(100 * lengths, percent * size)
        return int(low), int(np.searchsorted(percent * lengths, 100 * size, side="right"))

    classes, answered = np.arange(count), np.zeros(count, dtype=bool)
    between = bool(sides.any())
    tree: list[tuple[int, int]] = []
    waiting = [(own, -1, np.empty(0), (0, 0)) for own in range(count - 1, -1, -1) if not (between and sides[own])]
    while waiting and not (classes == classes[0]).all():
        own, like, common, read = waiting.pop()
        if answered[own]:
            continue
        answered[own] = True
        mine, (low, high) = lists[at[own] : at[own] + lengths[own]], fitting(lengths[own], PERCENT)
        if like >= 0 and read[0] <= low and high <= read[1]:
            other = lists[at[like] : at[like] + lengths[like]]
            common = common + overlaps(np.setdiff1d(mine, other, True), *read) - overlaps(np.setdiff1d(other, mine, True), *read)
        else:
            # Wide enough for the sets that are linked to this one.
            read = fitting(lengths[own], PERCENT * PERCENT // 100)
            common = overlaps(mine, *read)
        linked = (100 * common >= PERCENT * (lengths[own] + lengths - common)) & (common > 0)
        linked[own] = False
        for other in np.flatnonzero(linked & (sides == 1) if between else linked):
            if classes[other] != classes[own]:
                classes[classes == classes[other]] = classes[own]
                tree.append((int(by_size[own]), int(by_size[other])))
        waiting += [(int(o), own, common, read) for o in np.flatnonzero(linked & ~answered) if not (between and sides[o])]
    return tree


def _links(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact links ``a, b`` between signatures, enough to connect each class."""
    chosen = sets.groupBy("signature").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    members = materialize(groups.withColumnRenamed("node", "signature").join(chosen, "signature"), "grouped-sets")
    # Known before a text is read, so that its shingles are only shuffled to where they are compared.
    place = F.concat_ws(":", "task", "side")
    places = members.select("id", "signature").join(_blocks(members), "signature").groupBy("id").agg(F.array_join(F.collect_set(place), ",").alias("places"))
    # Most texts are in no group.  Ids alone stay small enough to send long after
    # the places don't, so only texts that are compared are ever shuffled.
    grouped = docs.join(broadcast_if_small(members.select("id").distinct(), ["id"]), "id", "left_semi")
    texts = grouped.join(broadcast_if_small(places, ["id", "places"]), "id")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(0)))
            packed = [_planes(np.diff(s, prepend=np.uint64(0))) if len(s) else None for s in found]
            arrays = [pa.array([_signature(s) for s in found], pa.int64()), pa.array(packed, pa.binary()), batch.column(1)]
            yield pa.RecordBatch.from_arrays(arrays, ["signature", "shingles", "places"])

    arrays = texts.select("text", "places").mapInArrow(shingle, "signature bigint, shingles binary, places string").filter("shingles is not null")

    def compare(table: pa.Table) -> pa.Table:
        # An id that stands for several texts brings a set more than once.
        seen: dict[tuple[int, int], int] = {}
        signatures, sides = table["signature"].to_pylist(), table["side"].to_pylist()
        for i, key in enumerate(zip(signatures, sides)):
            seen.setdefault(key, i)
        rows = list(seen.values())
        held = [np.cumsum(_from_planes(table["shingles"][i].as_py(), np.uint64)) for i in rows]
        tree = link_tree(held, np.array([sides[i] for i in rows]))
        ends = [[signatures[rows[pair[k]]] for pair in tree] for k in (0, 1)]
        return pa.table({"a": pa.array(ends[0], pa.int64()), "b": pa.array(ends[1], pa.int64())})

    placed = arrays.select("signature", "shingles", F.explode(F.split("places", ",")).alias("place"))
    task, side = F.substring_index("place", ":", 1).alias("task"), F.substring_index("place", ":", -1).cast("int").alias("side")
    placed = placed.select("signature", "shingles", task, side)
    return placed.groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every text: ``id_col, n_shingles, component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Texts without words have no shingles and are a class of their
    own.  Rows without an id are left out, as no result could name them;
    repeated rows are kept.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter(F.col("id").isNotNull())
    sets, occurrences = _sets(texts)
    lists = _index_lists(texts, occurrences, sets.agg(F.sum("n_shingles")).first()[0] or 0)
    groups = connected(_list_edges(lists))
    roots = connected(_links(texts, sets.filter("n_shingles > 0"), groups))
    root: Column = F.coalesce("root", "signature")
    known = sets.join(roots.withColumnRenamed("node", "signature"), "signature", "left").select("id", "n_shingles", root.alias("root"))
    smallest = known.filter("n_shingles > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    named = known.join(smallest, "root", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id"))
    return named.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))


def remove_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the first row of every class of near duplicates, and all rows without words.

    Rows are told apart by their place in the stored table, so null and repeated ids do no harm.
    """
    row = free_name(docs, "_row")
    stored = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicate_classes(stored, row, text_col)
    copies = broadcast_if_small(classes.filter(F.col(row) != F.col("component_id")).select(row), [row])
    return stored.join(copies, row, "left_anti").drop(row)

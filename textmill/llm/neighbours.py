"""Approximate nearest neighbours with learned partitions.

On a bounded sample, a graph of nearest neighbours is cut into parts of equal
size that keep most neighbours together.  A small neural network learns to
tell a vector's part.  It then assigns every vector to its likeliest part, and
sends each query to the few parts that probably hold its neighbours, where all
distances are computed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import materialize

# Vectors, and queries, compared in one task at a time.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that gives the probability of every part."""

    shift: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        return _softmax(_with_one(np.maximum(_with_one((vectors - self.shift) / self.scale) @ self.hidden, 0)) @ self.output)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, up to rounding."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """For every vector the numbers of its ``k`` nearest others."""
    found = []
    for at in range(0, len(vectors), 512):
        distances = _squares(vectors[at : at + 512], vectors)
        distances[np.arange(len(distances)), np.arange(at, at + len(distances))] = np.inf
        found.append(np.argpartition(distances, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into ``parts`` of nearly equal size with few neighbours apart.

    Starts from halving the vectors again and again along their main direction;
    then nodes move to the part of most of their neighbours while it has room.
    """
    part = np.zeros(len(vectors), dtype=np.int64)

    def halve(rows: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            part[rows] = first
            return
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ main, kind="stable")]
        cut = len(rows) * (count // 2) // count
        halve(order[:cut], first, count // 2)
        halve(order[cut:], first + count // 2, count - count // 2)

    halve(np.arange(len(vectors)), 0, parts)
    room = int(np.ceil(1.1 * len(vectors) / parts))
    sizes = np.bincount(part, minlength=parts)
    links = np.zeros((len(vectors), parts))
    for _ in range(rounds):
        links[:] = 0
        for column in graph.T:
            links[np.arange(len(vectors)), part[column]] += 1
            np.add.at(links, (column, part), 1)
        gain = links.max(axis=1) - links[np.arange(len(vectors)), part]
        wish = links.argmax(axis=1)
        moved = 0
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[wish[node]] < room:
                sizes[part[node]] -= 1
                sizes[wish[node]] += 1
                part[node] = wish[node]
                moved += 1
        if moved <= len(vectors) // 1000:
            break
    return part


def fit(vectors: np.ndarray, parts: int, k: int = 10, width: int = 128, epochs: int = 60, seed: int = 1) -> Router:
    """Partition a sample's neighbour graph and train the network to predict the parts.

    A vector's target is how its neighbours and itself spread over the parts,
    so the network learns where neighbours are, not only where the vector is.
    """
    rng = np.random.default_rng(seed)
    shift = vectors.mean(axis=0) if len(vectors) else np.zeros(vectors.shape[1])
    scale = float(vectors.std()) or 1.0 if len(vectors) else 1.0
    hidden = rng.normal(0, np.sqrt(2 / (vectors.shape[1] + 1)), (vectors.shape[1] + 1, width))
    output = np.zeros((width + 1, parts))
    if parts == 1:
        return Router(shift, scale, hidden, output)
    graph = neighbour_graph(vectors, min(k, len(vectors) - 1))
    part = balanced_parts(vectors, graph, parts)
    target = np.eye(parts)[part]
    target = (target + target[graph].sum(axis=1)) / (graph.shape[1] + 1)
    x = _with_one((vectors - shift) / scale)
    weights, steps = [hidden, output], 0
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows, steps = order[at : at + 256], steps + 1
            inner = np.maximum(x[rows] @ weights[0], 0)
            off = (_softmax(_with_one(inner) @ weights[1]) - target[rows]) / len(rows)
            back = (off @ weights[1][:-1].T) * (inner > 0)
            for i, gradient in enumerate((x[rows].T @ back, _with_one(inner).T @ off)):
                gradient = gradient + 1e-5 * weights[i]
                mean[i] = 0.9 * mean[i] + 0.1 * gradient
                square[i] = 0.999 * square[i] + 0.001 * gradient**2
                rate = 3e-3 * (1 - epoch / epochs)
                weights[i] = weights[i] - rate * (mean[i] / (1 - 0.9**steps)) / (np.sqrt(square[i] / (1 - 0.999**steps)) + 1e-8)
    return Router(shift, scale, *weights)


def _matrix(arrays: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    chunks = arrays.chunks if isinstance(arrays, pa.ChunkedArray) else [arrays]
    return np.concatenate([np.empty((0, size)), *(c.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) for c in chunks)])


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows that can be compared, as ``id`` and ``vector`` in double precision.

    Leaves out null ids and vectors that are null or empty, hold a null or
    non-finite component, or are zero throughout.
    """
    table = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample: int = 8192,
    part_rows: int = 2000,
    certainty: float = 0.97,
) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` selects by ``id``.

    Returns ``query_id, rank, vec_id, score``: the Euclidean distance, nearest
    first, ties to the smaller id.  The router is trained on at most ``sample``
    vectors; every vector is indexed.  A query visits parts, likeliest first,
    until they hold its neighbours with probability ``certainty`` and more
    than ``k`` vectors.  Vectors of another length than most take no part.
    """
    table = usable_vectors(vectors, id_col, vector_col)
    lengths = table.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").limit(1).collect()
    size, rows = lengths[0] if lengths else (1, 0)
    table = table.filter(F.size("vector") == size)
    chosen = _matrix(pa.array([r.vector for r in table.orderBy(F.xxhash64("id"), "id").limit(sample).collect()], pa.list_(pa.float64())), size)
    router = fit(chosen, int(max(1, min(rows // part_rows, len(chosen) // 32))), k)

    @F.arrow_udf("array<int>")
    def likeliest(values: pa.Array) -> pa.Array:
        chances = router.chances(_matrix(values, size))
        order = np.argsort(-chances, axis=1, kind="stable")
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    @F.arrow_udf("array<double>")
    def reached(values: pa.Array) -> pa.Array:
        chances = -np.sort(-router.chances(_matrix(values, size)), axis=1)
        return pa.array(list(np.cumsum(chances, axis=1) - chances), pa.list_(pa.float64()))

    own = table.select("id", "vector", likeliest("vector")[0].alias("part"), F.monotonically_increasing_id().alias("row"))
    indexed = materialize(own, "vector-index")
    routes = indexed.filter(is_query).select("id", "vector", "row", likeliest("vector").alias("order"), reached("vector").alias("before"))
    # One number per part, and there are at most sample / 32 parts.
    held = dict(indexed.groupBy("part").agg(F.count(F.lit(1))).collect())
    sizes = F.array(*[F.lit(held.get(p, 0)).cast("bigint") for p in range(router.output.shape[1])])
    in_front = F.transform("order", lambda p, i: F.aggregate(F.slice("order", 1, i), F.lit(0).cast("bigint"), lambda n, q: n + sizes[q]))
    stops = F.arrays_zip(F.col("order").alias("part"), F.col("before").alias("before"), in_front.alias("rows"))
    visits = routes.select("id", "vector", "row", F.explode(F.filter(stops, lambda s: (s["before"] < certainty) | (s["rows"] <= k))).alias("stop"))
    visits = visits.select("id", "vector", "row", F.col("stop.part").alias("part"))
    asked = dict(visits.groupBy("part").agg(F.count(F.lit(1))).collect())

    def blocks(counts: dict[int, int]) -> Column:
        return F.array(*[F.lit(-(-counts.get(p, 0) // BLOCK_ROWS) or 1) for p in range(router.output.shape[1])])[F.col("part")]

    # A part's vectors and its queries are cut into blocks; each pair of blocks meets once.
    left = indexed.withColumn("block", F.pmod("row", blocks(held))).withColumn("turn", F.explode(F.sequence(F.lit(0), blocks(asked) - 1)))
    right = visits.withColumn("turn", F.pmod("row", blocks(asked))).withColumn("block", F.explode(F.sequence(F.lit(0), blocks(held) - 1)))
    keys = [F.col("part"), F.col("block").cast("bigint").alias("block"), F.col("turn").cast("bigint").alias("turn")]
    left, right = left.select("id", "vector", *keys), right.select("id", "vector", *keys)

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return _compare(candidates, queries, size, k)

    groups = ("part", "block", "turn")
    near = left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _compare(candidates: pa.Table, queries: pa.Table, size: int, k: int) -> pa.Table:
    """The ``k`` nearest of one block of candidates for each query of one block."""
    ids, vectors = candidates["id"].to_numpy(), _matrix(candidates["vector"], size)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    asking, wanted = queries["id"].to_numpy(), _matrix(queries["vector"], size)
    for at in range(0, len(asking) if len(ids) else 0, 256):
        rough = _squares(wanted[at : at + 256], vectors)
        for query, vector, squares in zip(asking[at : at + 256], wanted[at : at + 256], rough):
            squares[ids == query] = np.inf
            limit = np.partition(squares, k - 1)[k - 1] if len(squares) > k else np.inf
            # The quick distances are rounded, so the last place is decided by exact ones.
            close = np.flatnonzero((squares <= limit + 1e-9 * (1 + vector @ vector + limit)) & (ids != query))
            exact = np.sqrt(((vectors[close] - vector) ** 2).sum(axis=1))
            first = np.lexsort((ids[close], exact))[:k]
            found.append((np.full(len(first), query), ids[close][first], exact[first]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

"""A reproducible shuffle into equal shards, with places that can be computed.

Rows are numbered in a fixed order.  A keyed Feistel network permutes the
numbers 0 to n-1: it works on the next larger power of four, and a number that
lands at n or above is sent through again until it falls below n (cycle
walking), which keeps the mapping one to one.  The permuted number gives both
the shard (its remainder) and the slot in the shard (its quotient), so a row's
place, and the row at a place, follow from a formula instead of a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.operators.ordering import number_rows

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Permutation:
    """A seeded one-to-one shuffle of the numbers 0 to ``size - 1``."""

    size: int
    seed: int = 0

    def _keys(self) -> list[int]:
        return [(self.seed * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % (1 << 64) for i in range(1, ROUNDS + 1)]

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        half = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half) - np.uint64(1)
        left, right = x >> half, x & mask
        for key in reversed(self._keys()) if back else self._keys():
            if back:
                left, right = right ^ (_mix(left, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key) & mask)
        return (left << half) | right

    def _walk(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        x = self._once(np.asarray(numbers).astype(np.uint64), back)
        while (outside := x >= np.uint64(self.size)).any():
            x[outside] = self._once(x[outside], back)
        return x.astype(np.int64)

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        """Shuffled places of row numbers."""
        return self._walk(numbers, back=False)

    def inverse(self, places: np.ndarray) -> np.ndarray:
        """Row numbers at shuffled places."""
        return self._walk(places, back=True)


def shuffle_into_shards(rows: DataFrame, order_by: Sequence[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  The result depends only on the
    rows, ``order_by`` and ``seed``, not on how the rows are spread over tasks;
    rows that tie on all ``order_by`` columns share their places in any order.
    Nulls are ordered first.  An empty table gives no rows.  Columns that ``rows``
    has under the two names are replaced.
    """
    # All columns in one, as theirs could have the names that numbering uses.
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    ties = [F.col(f"row.`{c}`").asc() for c in order_by] + [F.monotonically_increasing_id().asc()]
    numbered = number_rows(whole, ties, label="shard-rows", name="number")
    size = numbered.count()
    permutation = Permutation(max(size, 1), seed)

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.forward(numbers.to_numpy() - 1))

    return numbered.withColumn("place", place("number")).select(
        *[F.col(f"row.`{c}`").alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")],
        (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=<n>`` for each shard, its rows in slot order within each file."""
    sharded.hint("rebalance", "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

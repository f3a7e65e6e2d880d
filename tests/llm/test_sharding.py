"""Sharding: a one-to-one shuffle, equal shards, the same result from any partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from textmill.llm.sharding import Permutation, shuffle_into_shards, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_one_to_one_and_invertible(size):
    numbers = np.arange(size)
    places = Permutation(size, seed=7).forward(numbers)
    assert sorted(places) == list(range(size))
    assert (Permutation(size, seed=7).inverse(places) == numbers).all()
    if size > 100:
        assert (places != Permutation(size, seed=8).forward(numbers)).mean() > 0.9
        assert abs(np.corrcoef(numbers, places)[0, 1]) < 0.1


def test_shards_are_equal_gapless_and_reproducible(spark, tmp_path):
    rows = [(i, f"t{i}") for i in range(100)] + [(None, None)] * 7 + [(5, "t5")] * 30
    table = spark.createDataFrame(rows, "id bigint, text string").withColumn("_number", F.lit(1))
    first = shuffle_into_shards(table.repartition(5), ["id", "text"], 16, seed=3).cache()
    again = shuffle_into_shards(table.repartition(3, "text"), ["id", "text"], 16, seed=3)
    key = lambda r: str(tuple(r))
    assert sorted(first.collect(), key=key) == sorted(again.collect(), key=key)
    by_shard = {}
    for r in first.collect():
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert len(by_shard) == 16
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert {len(s) for s in by_shard.values()} <= {137 // 16, 137 // 16 + 1}
    write_shards(first, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 137


def test_empty_table(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "id bigint"), ["id"]).count() == 0


def test_columns_with_any_name_are_kept(spark):
    names = ["_task", "_index", "_before", "_skip", "number", "place", "row"]
    table = spark.range(40).select("id", *[F.lit(n).alias(n) for n in names], F.lit("old").alias("shard"), F.lit("old").alias("Slot"))
    sharded = shuffle_into_shards(table, ["id"], 4)
    assert sharded.columns == ["id", *names, "shard", "slot"]
    assert {tuple(r)[1:-2] for r in sharded.collect()} == {tuple(names)}
    assert {(r.shard, r.slot) for r in sharded.collect()} == {(i, j) for i in range(4) for j in range(10)}

"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog sketches, quantiles Greenwald-Khanna summaries
and quantiles of large integers KLL sketches; all merge partial results from
every task, so no group is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size: 2^16 registers give a relative standard error of
# about 0.4%, so a 2% error bound sits about five standard errors away.  The
# sketch is a compact binary buffer per group and task.
DISTINCT_LG_K = 16

# Accuracy of the quantile summaries: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Size of the integer quantile sketches: a rank error of about 0.1%.
INTEGER_QUANTILE_K = 4000


def approx_distinct(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "estimate") -> DataFrame:
    """Estimated number of distinct ``col`` values, optionally per group, as a double."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(col, DISTINCT_LG_K)).cast("double").alias(name)
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_quantiles(
    df: DataFrame, col: str, quantiles: Sequence[float], by: Sequence[str] = (), names: Sequence[str] | None = None
) -> DataFrame:
    """Quantiles of ``col`` (values that occur in the data), optionally per group.

    With ``names`` each quantile becomes its own column; otherwise one row per
    quantile with columns ``q`` and ``value``.
    """
    summary = F.percentile_approx(col, list(quantiles), QUANTILE_ACCURACY)
    if names is not None:
        grouped = df.groupBy(*by).agg(F.count(F.lit(1)).alias("records"), summary.alias("_q"))
        return grouped.select(*by, "records", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    agg = df.groupBy(*by).agg(summary.alias("_q")) if by else df.agg(summary.alias("_q"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(*by, F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_q").alias("value"))).alias("_i", "_z")).select(
        *by, F.col("_z.q").alias("q"), F.col("_z.value").alias("value")
    )


def approx_integer_quantiles(df: DataFrame, col: str, quantiles: Sequence[float]) -> DataFrame:
    """``q, value``: quantiles of a 64-bit integer column, each a value that occurs in it.

    The sketch keeps whole integers, also those beyond 2^53, which a double
    can't tell apart.  It samples at random, so two runs may differ within the
    rank error.  Without values there are no rows.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = df.agg(F.kll_sketch_agg_bigint(col, INTEGER_QUANTILE_K).alias("_sketch"))
    values = F.when(F.kll_sketch_get_n_bigint("_sketch") > 0, F.kll_sketch_get_quantile_bigint("_sketch", qs))
    return sketch.select(F.explode(F.arrays_zip(qs.alias("q"), values.alias("value"))).alias("_z")).select("_z.q", "_z.value")


def heavy_hitters(counts: DataFrame, total: int, share: float, key: str = "word", cnt: str = "cnt") -> DataFrame:
    """Keys holding at least ``share`` of ``total``, from exact partially aggregated counts.

    The counts are exact, which meets any error bound; the filter keeps only
    the heavy keys, so the result is bounded by ``1 / share`` rows.
    """
    threshold = share * total
    return counts.filter(F.col(cnt) >= F.lit(threshold)).select(key, F.col(cnt).alias("est_cnt"))

"""Approximate distinct counting with mergeable HyperLogLog sketches.

Spark's DataSketches HLL keeps an exact list of hashed values while a set is
small and switches to a fixed-size register array once it grows, so small
counts are practically exact and memory per group stays bounded.  Sketches
are plain binary values that can be stored and merged later, which lets
per-batch sketches be combined into the estimate over all batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: log2 of the register count: 4096 registers, about 1.6% relative error.
LG_K = 12


def distinct_sketch(c: Column | str, lg_k: int = LG_K) -> Column:
    """Aggregate: a mergeable sketch of the distinct non-null values of ``c``."""
    return F.hll_sketch_agg(c, lg_k)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate: the union of several sketches."""
    return F.hll_union_agg(sketch, True)


def estimate(sketch: Column) -> Column:
    """Distinct-count estimate of a sketch; 0 for an empty or null sketch."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0).cast("long"))


def approx_distinct(c: Column | str, lg_k: int = LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values of ``c``."""
    return estimate(distinct_sketch(c, lg_k))

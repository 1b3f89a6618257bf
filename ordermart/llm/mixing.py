"""Mix sources to target weights by Poisson replication, in DataFrame operations only."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

OTHERS = "*"
LARGEST_PART = 32.0


def poisson_table(rate: float) -> list[float]:
    """Probability of at most 0, 1, 2, ... events, until it no longer grows."""
    steps = range(1, int(rate + 12 * math.sqrt(rate) + 30))
    single = itertools.accumulate(steps, lambda p, k: p * rate / k, initial=math.exp(-rate))
    return list(itertools.accumulate(single))


def poisson_copies(rate: float, seed: int, *keys: str) -> Column:
    """A Poisson number with mean ``rate``, drawn by inverting the distribution at a hash of the keys.

    A large rate is a sum of equal parts of at most LARGEST_PART, each with its own hash.
    """
    if rate <= 0:
        return F.lit(0)
    parts = math.ceil(rate / LARGEST_PART)
    table = F.array(*map(F.lit, poisson_table(rate / parts)))

    def draw(part: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), part, *keys), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.size(F.filter(table, lambda p: p < uniform))

    return F.aggregate(F.sequence(F.lit(1), F.lit(parts)), F.lit(0), lambda n, part: n + draw(part))


def mix_sources(docs: DataFrame, weights: Mapping[str, float], epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that each source has its weight in the result, in random order.

    ``weights`` gives the wanted share of documents by source; the shares of the
    sources present are scaled to sum to 1.  ``"*"`` stands for all sources not
    named, null included; without it those are left out.  The result has about
    ``epochs`` times as many rows as ``docs``.  Each document is repeated by a
    Poisson number whose mean is its source's target repetition rate, drawn from
    a hash of the seed and ``doc_id``: equal seeds give equal results, and rows
    that share an id share the number.  Adds ``copy`` (from 0), replacing a column
    of that name.
    """
    named = [name for name in weights if name != OTHERS]
    group = F.when(F.col("source").isin(named), F.col("source")).otherwise(F.lit(OTHERS))
    sizes = {r["name"]: r["n"] for r in docs.groupBy(group.alias("name")).agg(F.count("*").alias("n")).collect()}
    present = {name: w for name, w in weights.items() if name in sizes and w > 0}
    wanted = epochs * sum(sizes.values()) / (sum(present.values()) or 1)

    times = F.lit(0)
    for name, weight in present.items():
        rate = wanted * weight / sizes[name]
        times = F.when(group == name, poisson_copies(rate, seed, "doc_id")).otherwise(times)
    repeated = (docs.withColumn("__times", times).where("__times > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("__times") - 1))).drop("__times"))
    # Each row goes to a random partition and to a random place in it.
    return (repeated.withColumn("__place", F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
            .repartition("__place").sortWithinPartitions("__place").drop("__place"))

"""Near-duplicate detection on word shingles with bottom-k sketches from one hash function.

1. Every text becomes the set of its distinct shingle hashes; the ``SKETCH``
   smallest are its sketch.  Equal sets are one node from here on.
2. Inverted lists of retained values: two similar sets share most of their sketch,
   so it is enough to list each set under its rarest shared values.  Passages that
   very many texts share are common values and rarely list anything.
3. In each list, every set is compared with the list's most typical one: first by
   the sketch of the union, then exactly on the full sets.  A group of copies of
   any size thus costs one comparison per member and list.
4. Where the sets compared with one typical set are still in several groups, their
   full sets are compared in blocks of bounded size.  Only the groups found leave a
   task, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.texts import map_texts, window_hashes, word_hashes

SKETCH = 32
MISSED = 1e-5       # chance that two sets just similar enough share fewer sketch values than asked
BLOCK_SETS = 500    # full sets are compared in tasks that hold two blocks of about this many
BLOCK_COLUMNS = 4096


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles, A-Z in lower case."""
    return np.unique(window_hashes(word_hashes((text or b"").lower()), words).view(np.int64))


def least_shared(similarity: float) -> int:
    """How many of SKETCH union values two sets of this similarity share, but for a chance of MISSED."""
    total = 0.0
    for k in range(SKETCH + 1):
        total += math.comb(SKETCH, k) * similarity ** k * (1 - similarity) ** (SKETCH - k)
        if total > MISSED:
            return max(1, k)
    return SKETCH


def _sketch_lists(nodes: DataFrame, least: int) -> DataFrame:
    """``value``, ``node`` and ``typical``: each node under the rarest values that a similar one must share."""
    values = nodes.select("node", F.least("n", F.lit(SKETCH)).alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    held = (values.join(shared, "value").groupBy("node", "size")
            .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("held"), F.sum("df").alias("typical")))
    asked = F.greatest(F.lit(1), F.floor(F.col("size") * least / SKETCH)).cast("int")
    return (held.where(F.size("held") >= asked)
            .select("node", "typical", F.explode(F.slice("held", F.lit(1), F.size("held") - asked + 1)).alias("h"))
            .select("h.value", "node", "typical"))


def _similar(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, least: int) -> DataFrame:
    """The pairs (a, b) that pass the union-sketch estimate and then the exact comparison."""
    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    near = both(pairs, nodes, "sketch").where(common * SKETCH >= F.size(union) * least).select("a", "b")
    inside = F.size(F.array_intersect("shingles_a", "shingles_b"))
    outside = F.size("shingles_a") + F.size("shingles_b") - inside
    return both(near, sets, "shingles").where(100 * inside >= percent * outside).select("a", "b")


def _group_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compare all sets of two blocks exactly; links each node to the first one of its group."""
    nodes, component = rows["node"].to_numpy(), rows["component"].to_numpy()
    n, sizes = len(rows), rows["shingles"].map(len).to_numpy()
    if (component == component[0]).all():
        return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
    _, shingle, held = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True, return_counts=True)
    shared = held[shingle] > 1
    owner, column = np.repeat(np.arange(n), sizes)[shared], (np.cumsum(held > 1) - 1)[shingle[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + BLOCK_COLUMNS)))
        holds = np.zeros((n, BLOCK_COLUMNS), np.float32)
        holds[owner[part], column[part] - first] = 1
        common += holds @ holds.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    linked |= component[:, None] == component
    group = np.arange(n)
    while True:
        least = np.where(linked, group, n).min(axis=1)
        if (least == group).all():
            return pd.DataFrame({"a": nodes, "b": nodes[group]}).query("a != b")
        group = least


def _remaining_links(compared: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between members of different components that were compared with the same typical set."""
    members = (compared.select("a", "b").unionAll(compared.select("b", "b")).distinct().toDF("node", "typical")
               .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    several = (members.groupBy("typical").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                              F.count("*").alias("members"))
               .where("least < most").select("typical", F.ceil(F.col("members") / BLOCK_SETS).alias("blocks")))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = (members.join(several, "typical").withColumn("own", own).withColumn("other", other)
              .select("typical", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "node", "component"))
    node_type = members.schema["node"].dataType.simpleString()
    return (blocks.join(sets, "node").groupBy("typical", "low", "high")
            .applyInPandas(lambda rows: _group_block(rows, percent), f"a {node_type}, b {node_type}"))


def find_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; a shorter text is one shingle.  The component
    is the smallest ``doc_id`` reachable by links, and that document is kept.  Null
    and empty texts have no shingles and no links.  Rows that share a ``doc_id``
    count as one document; rows without one are kept and linked with nothing.

    No link is made wrongly, but one between texts that are only just similar enough is
    missed with a chance of about MISSED, if no other text leads from one to the other.
    """
    least = least_shared(percent / 100)

    def describe(text: bytes | None) -> tuple[int, bytes, np.ndarray]:
        shingles = shingle_set(text, words)
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), shingles[:SKETCH]

    sketched = map_texts(docs, "n_shingles long, set_key binary, sketch array<long>", describe).checkpoint()
    nodes = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
             .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
             .checkpoint())

    lists = _sketch_lists(nodes, least).checkpoint()
    listed = lists.select(F.col("node").alias("doc_id")).distinct()
    sets = map_texts(docs.select("doc_id", "text").join(listed, "doc_id", "left_semi"), "shingles array<long>",
                     lambda text: (shingle_set(text, words),)).withColumnRenamed("doc_id", "node").checkpoint()

    typical = lists.groupBy("value").agg(F.max_by("node", F.struct("typical", "node")).alias("b"))
    pairs = lists.join(typical, "value").select(F.col("node").alias("a"), "b").where("a <> b").distinct().checkpoint()
    links = _similar(pairs, nodes, sets, percent, least).checkpoint()
    more = _remaining_links(pairs, sets, connected_components(links), percent)
    components = connected_components(links.unionAll(more))

    found = (sketched.join(nodes.select("set_key", "node"), "set_key", "left").join(components, "node", "left")
             .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

"""A Merkle manifest of a dataset: one root digest, and for every document the proof that leads to it.

Documents are the leaves of a tree per source, in runs of sixteen; the sources' roots form
one more tree.  Proofs come from pointer jumping: each node starts with its siblings and
a pointer to its parent, and every self-join doubles the distance that it knows.  Only the
nodes above the leaves jump; a document's proof is put together where its run is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ordermart.operators.keys import number_rows

WIDTH = 16
FEW_TREES = 100_000    # so many rows of four numbers and a name are broadcast at most
JOINED_ROWS = 4_096    # nodes that meet one copy of their ancestor in a join
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of a document's fields, each as its length and value, so that no two rows read alike."""
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[field(v.cast("string")) for v in values]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _around(digests: Column, at: Column) -> list[Column]:
    """The digests before and after place ``at`` (from 0), each side as one string."""
    return [_joined(F.slice(digests, F.lit(1), at)), _joined(F.slice(digests, at + 2, F.lit(WIDTH)))]


def _leaves(docs: DataFrame, presented: Column) -> tuple[DataFrame, int, int]:
    """Every document's digests and its place in its source's tree; the number of trees and the largest one's size."""
    fields = [F.col(c) for c in FIELDS]
    changed = F.when(~presented.eqNullSafe(fields[-1]), leaf_digest([*fields[:-1], presented]))
    digests = docs.select(
        "doc_id", leaf_digest(fields).alias("leaf"), changed.alias("changed"),
        # Sources without a name come first, the others follow by their bytes.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"))
    placed = number_rows(digests, ["name", "doc_id", "leaf"], 0, "place")
    trees = placed.groupBy("name").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = number_rows(trees, ["name"], -1, "tree").checkpoint()
    count, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = placed.join(F.broadcast(trees) if count <= FEW_TREES else trees, "name")
    return leaves.withColumn("at", F.col("place") - F.col("first")), count, largest


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """Join each run of sibling nodes under a parent, which keeps them as ``members``."""
    runs = nodes.groupBy("tree", F.floor(F.col("at") / WIDTH).alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "node"))).alias("members"), F.max("size").alias("size"))
    return runs.select("tree", "at", F.ceil(F.col("size") / WIDTH).alias("size"), "members",
                       F.sha2(_joined(F.col("members.digest")), 256).alias("digest"),
                       F.struct(F.lit(level).alias("level"), "tree", "at").alias("node")).checkpoint()


def _links(parents: DataFrame, final: bool, below_top: bool) -> DataFrame:
    """Each member with its siblings and a pointer to its parent; no pointer if the parent is the root."""
    digests = F.col("members.digest")
    rows = parents.select("node", digests.alias("digests"), F.posexplode("members").alias("k", "member"))
    return rows.select(
        F.col("member.node").alias("node"), (F.lit(None) if final else F.col("node")).alias("up"),
        F.array(F.struct(*[s.alias(n) for s, n in zip(_around(F.col("digests"), F.col("k")), ("left", "right"))]))
        .alias("siblings"), (F.col("member.digest") if below_top else F.lit(None)).alias("subroot"))


def _jump(paths: DataFrame, depth: int, nodes: int) -> DataFrame:
    """Extend every node's siblings to the root, doubling the known distance in each self-join."""
    distance = 1
    while distance < depth:
        # Up to 16^distance nodes share an ancestor, so that it is copied; few nodes lie so high.
        copies = min(WIDTH ** distance, nodes) // JOINED_ROWS + 1
        far = (paths.where(F.col("node.level") > distance)
               .select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("siblings").alias("more"),
                       F.col("subroot").alias("top"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")))
        going = paths.where(F.col("up").isNotNull()).withColumn("copy", F.pmod(F.hash("node"), F.lit(copies)))
        further = going.join(far, ["up", "copy"]).select(
            "node", F.col("next").alias("up"), F.concat("siblings", "more").alias("siblings"),
            F.coalesce("subroot", "top").alias("subroot"))
        paths = paths.where(F.col("up").isNull()).unionByName(further).checkpoint()
        distance *= 2
    return paths


def build_manifest(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """Digest, proof and proof check of every document.

    A leaf is the SHA-256 of ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.  The
    proofs are checked against the text itself, or against ``presented``, a column of ``docs``
    with the texts that someone claims to have from it.
    Returns ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``, ``proof_sha256`` (of all
    siblings from the leaf to the root), ``folded_root`` and ``verified``.

    Null fields differ from empty ones; rows without a source form a tree of their own;
    repeated rows are leaves of their own, rows with equal ids going by their digest;
    other columns are ignored; an empty table gives an empty result.
    """
    leaves, n_trees, largest = _leaves(docs, F.col("text") if presented is None else presented)
    members = F.sort_array(F.collect_list(F.struct("at", "leaf", "doc_id", "changed")))
    bottom = (leaves.groupBy("tree", F.floor(F.col("at") / WIDTH).alias("at"))
              .agg(members.alias("members"), F.max("size").alias("leaves"))
              .withColumn("lone", F.col("leaves") == 1)  # a single leaf is its tree's root as it is
              .select("tree", "at", F.ceil(F.col("leaves") / WIDTH).alias("size"), "members", "lone",
                      F.when(F.col("lone"), F.col("members")[0]["leaf"])
                      .otherwise(F.sha2(_joined(F.col("members.leaf")), 256)).alias("digest"),
                      F.struct(F.lit(1).alias("level"), "tree", "at").alias("node")).checkpoint())

    level, depth, links, tops = bottom, 1, [], []
    nodes = -(-largest // WIDTH)
    most = nodes
    while most > 1:
        tops.append(level.where("size = 1"))
        level, depth, most = _parents(level.where("size > 1"), depth + 1), depth + 1, -(-most // WIDTH)
        links.append(_links(level, final=n_trees == 1 and most == 1, below_top=False))
    tops = reduce(DataFrame.unionByName, [t.select("tree", "digest", "node") for t in [*tops, level]])

    # The sources' roots are the lowest level of the last tree.
    level = tops.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("at"),
                        F.lit(n_trees).cast("long").alias("size"), "digest", "node")
    most, first = n_trees, True
    while most > 1:
        level, depth, most = _parents(level, depth + 1), depth + 1, -(-most // WIDTH)
        links.append(_links(level, final=most == 1, below_top=first))
        first = False
    top = level.select("node", "digest").first()
    root = F.lit(top.digest if top else None).cast("string")
    if n_trees <= 1:  # the source's root is the root, and has no siblings
        links.append(level.select("node", F.lit(None).alias("up"), F.array().alias("siblings"),
                                  F.col("digest").alias("subroot")))
    kinds = "struct<level:int,tree:bigint,at:bigint>", "array<struct<left:string,right:string>>"
    paths = reduce(DataFrame.unionByName, [x.select(
        F.col("node").cast(kinds[0]), F.col("up").cast(kinds[0]).alias("up"),
        F.col("siblings").cast(kinds[1]).alias("siblings"), F.col("subroot").cast("string").alias("subroot"))
        for x in links]).checkpoint()
    paths = _jump(paths, depth - 1, nodes * n_trees).withColumn(
        "subroot", F.coalesce("subroot", root))  # paths of a single source end at its root

    rows = (bottom.select(F.col("node").cast(kinds[0]), "lone", "members").join(paths, "node")
            .select("siblings", "subroot", "lone", F.col("members.leaf").alias("leaves"),
                    F.posexplode("members").alias("k", "member")))
    left, right = _around(F.col("leaves"), F.col("k"))
    changed = F.coalesce("member.changed", "member.leaf")
    start = F.when(F.col("lone"), changed).otherwise(F.sha2(F.concat("left", changed, "right"), 256))
    beside = F.transform("siblings", lambda s: F.concat(s["left"], s["right"]))
    return rows.withColumns({"left": left, "right": right}).select(
        F.col("member.doc_id").alias("doc_id"), F.col("member.leaf").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(F.concat("left", "right", _joined(beside)), 256).alias("proof_sha256"),
        F.aggregate("siblings", start, lambda x, s: F.sha2(F.concat(s["left"], x, s["right"]), 256)).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

"""The manifest against a tree built in one process."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ordermart.llm import manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, tree string, at int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]):
    """The root, and each node's siblings (before, after) level by level."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[a:a + 16], under[a:a + 16]) for a in range(0, len(nodes), 16)]
        for run, members in runs:
            for k, below in enumerate(members):
                for i in below:
                    paths[i].append((run[:k], run[k + 1:]))
        nodes, under = [digest(*run) for run, _ in runs], [sum(members, []) for _, members in runs]
    return nodes[0], paths


def expected(rows, presented):
    sources = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        sources.setdefault(r.source, []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r, r.text) for r in sources[s]]) for s in names]
    root, above = tree([t[0] for t in trees])
    found = {}
    for name, (subroot, paths), top in zip(names, trees, above):
        for r, path in zip(sources[name], paths):
            node = leaf(r, presented(r))
            for before, after in path + top:
                node = digest(*before, node, *after)
            proof = digest(*[d for before, after in path + top for d in before + after])
            found[r.doc_id] = (leaf(r, r.text), subroot, root, proof, node, node == root)
    return found


@pytest.mark.parametrize("count, sources", [(1, 1), (16, 1), (17, 1), (300, 1), (40, 40), (700, 21)])
def test_proofs_lead_to_the_root(spark, count, sources):
    """Made-up rows with nulls; two thirds are of one source."""
    rows = [(k, None if k % 7 == 0 else f"Text é {k}", None if sources > 1 and k % 50 == 3 else
             f"s{k % sources if k % 3 == 0 or sources == count else 0}", None, k, "x", 1) for k in range(count)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    presented = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = {r[0]: tuple(r)[1:] for r in manifest.build_manifest(docs, presented).collect()}
    assert found == expected(docs.collect(), lambda r: r.text.lower() if r.text and r.doc_id % 5 == 0 else r.text)


def test_without_changes_all_is_verified(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en", 1, "x", 1)] * 3 + [(None, None, None, None, None, "x", 1)], SCHEMA)
    found = manifest.build_manifest(docs)
    assert found.where("verified").count() == 4
    assert manifest.build_manifest(docs.limit(0)).count() == 0

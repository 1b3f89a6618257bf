"""Quality classifier: histogram gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents, kept as flat
arrays, and applied to every document with vectorised numpy traversal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ordermart.llm.statistics import FEATURES, document_statistics, labelled_sample

KEEP_FROM = 0.3


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth; children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray    # [tree, inner node]
    threshold: np.ndarray  # [tree, inner node]; larger values go right
    value: np.ndarray      # [tree, leaf]
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.15, least_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Boost trees on the logistic loss; splits are searched on quantile histograms.

    Without rows, or with one label only, every score is the smoothed share of label 1.
    """
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    start, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if n == 0 or y.min() == y.max():
        trees = 0
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else [] for j in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)])
    total = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, wide = 2 ** level - 1, 2 ** level
            best = np.full(wide, 1e-6)
            for j in range(width):
                slot = (node - first) * bins + binned[:, j]
                g, h = (np.cumsum(np.bincount(slot, w, wide * bins).reshape(wide, bins), axis=1)
                        for w in (gradient, hessian))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g ** 2 / (h + ridge) + rest_g ** 2 / (rest_h + ridge)
                        - g[:, -1:] ** 2 / (h[:, -1:] + ridge))
                gain[(h < least_weight) | (rest_h < least_weight)] = 0
                gain = gain[:, :len(edges[j])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                for k in np.flatnonzero(gain[np.arange(wide), at] > best):
                    best[k] = gain[k, at[k]]
                    feature[t, first + k], threshold[t, first + k] = j, edges[j][at[k]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, hessian))
        value[t] = rate * g / (h + ridge)
        total += value[t][leaf]
    return Trees(feature, threshold, value, start)


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row of ``docs``.

    ``labels`` (doc_id, quality 0 or 1) are the documents to learn from; at most
    ``max_labelled`` of them are used.  Only the text is scored: null and empty
    texts get the score of a text without words.
    """
    statistics = document_statistics(docs).select("doc_id", *FEATURES).checkpoint()
    sample = labelled_sample(statistics, labels, max_labelled)
    model = fit_trees(sample[FEATURES].to_numpy(float), sample["quality"].to_numpy(float))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "score": model.score(frame[FEATURES].to_numpy(float))})

    scored = statistics.mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))

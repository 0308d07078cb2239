"""Main text of web pages: boosted trees over the blocks of a page.

Gradient-boosted trees give every node of a page's block tree the odds that it
holds main text, from its density, attributes, depth and siblings. The nodes are
then decided together: one stays only if its parent does, and the set of nodes
that stay has the best odds of all such sets. So no paragraph outlives the
comment section around it, and no container is dropped above a good article.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.page_layouts import MARK, layout
from chorus.llm.page_nodes import PageNodes, node_features
from chorus.llm.scratch import python_workers


@dataclass(frozen=True)
class BoostedTrees:
    """Fitted trees as arrays: nodes of all trees in one table, leaves point at themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log-odds that each row is of class 1."""
        rows, total = np.arange(len(features)), np.zeros(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                node = np.where(features[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 2 * total


def _tree_table(model) -> BoostedTrees:
    nodes, roots = [], []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2], nodes[at][3] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._call_java("rootNode"), weight))
    feature, threshold, left, right, value = (np.array(x) for x in zip(*nodes))
    return BoostedTrees(np.array(roots), feature, threshold, left, right, value, max(t.depth for t in model.trees))


def example_nodes(spark: SparkSession, pages: int, first: int = 0) -> DataFrame:
    """Nodes of made-up pages: features, and label 1 for those that hold main text."""
    python_workers(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column("id").to_pylist():
                page = PageNodes(layout(seed))
                holds = np.array([bool(t and MARK in t) for t in page.texts], float)
                for i in range(len(holds) - 1, 0, -1):
                    holds[page.parents[i]] = max(holds[page.parents[i]], holds[i])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(node_features(page)), pa.list_(pa.float64())), pa.array(holds)], ["features", "label"])

    return spark.range(first, first + pages, 1, 4).mapInArrow(read, "features array<double>, label double")


def train_extractor(spark: SparkSession, pages: int = 2500, trees: int = 25, depth: int = 5) -> BoostedTrees:
    """Fit the trees on the nodes of ``pages`` made-up layouts."""
    examples = example_nodes(spark, pages).select(array_to_vector("features").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.6, seed=1).fit(examples)
    examples.unpersist()
    return _tree_table(model)


def kept_nodes(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """The best set of nodes in which every node's parent is kept, too.

    A node is worth its own log-odds and whatever its children add. Parents
    stand before their children; the first node always stays.
    """
    worth = log_odds.tolist()
    for i in range(len(worth) - 1, 0, -1):
        if worth[i] > 0:
            worth[parents[i]] += worth[i]
    kept = [True] * len(worth)
    for i in range(1, len(worth)):
        kept[i] = kept[parents[i]] and worth[i] > 0
    return kept


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Add text and n_chars to ``pages`` (html), columns of these names are replaced.

    The text has one line per block, with character references decoded and white
    space as single spaces. It is empty for null and empty pages and those
    without main text. Rows are independent, so repeated rows give equal results.
    """
    python_workers(pages.sparkSession)
    others = [c for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [PageNodes(html or "") for html in batch.column("html").to_pylist()]
            odds = trees.log_odds(np.concatenate([node_features(p) for p in read])) if read else []
            texts, at = [], 0
            for page in read:
                kept = kept_nodes(page.parents, odds[at:at + len(page.parents)])
                at += len(page.parents)
                texts.append("\n".join(t for t, k in zip(page.texts, kept) if k and t))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*others, "text", "n_chars"])

    schema = pages.select(others).withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return pages.select(*others, "html").mapInArrow(extracted, schema)

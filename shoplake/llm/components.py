"""Connected components of large graphs, by alternating star operations.

Each step relinks every node to the smallest node it can see: first larger neighbours, then
smaller ones. The links stay as many as the nodes at most, need no node's neighbours in one place,
and end as stars around the smallest node of each component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or a leaf with one link."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionAll(
        links.select("b", F.lit(0), F.lit(1))
    )
    per_node = ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    return per_node.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: node, component.

    ``edges`` has two comparable columns a and b in any order, repeats allowed. Links of a node
    to itself and links with NULL are ignored; nodes without any other link are not returned.
    """
    links = cut_lineage(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _are_stars(links):
        both = links.unionAll(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a")
        links = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(smaller.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select("b", "b").distinct()
    )


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what ``a`` and ``b`` join: each node with its component's first."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(before, label):
            break
    leaf = label != np.arange(len(nodes))
    return nodes[leaf], nodes[label[leaf]]

"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one partition: links each node to the smallest it hangs together with."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while node != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [n for n in parent if root(n) != n]
    yield pd.DataFrame({"a": nodes, "b": [root(n) for n in nodes]}, dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between long ids: ``node`` and ``component``, the smallest id of its component.

    Each partition first joins its own links by union-find. The forests that are
    left are then joined by alternating stars: every node passes its smallest
    neighbour to its larger ones, then to its smaller ones, until nothing changes.
    That takes a number of turns logarithmic in the longest path. Smallest
    neighbours are found by aggregates that combine before the shuffle, so a node
    with very many neighbours is no bottleneck. Nodes without a link aren't returned.
    """
    links = stored(links.where("a <> b").select("a", "b").mapInPandas(_forest, "a long, b long"))  # b < a throughout
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = stored(small.union(least).distinct())

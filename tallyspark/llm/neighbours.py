"""Approximate nearest neighbours by inverted lists and an adaptive scan over dimensions.

Vectors are rotated at random, which spreads distance evenly over dimensions, and
dealt to the list of their nearest centre. A query reads the lists nearest to it
in blocks of dimensions. After each block, a hypothesis test on the partial
distance drops the candidates that are almost surely too far away. Distances of
those that remain are computed exactly on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors the centres are fitted on, at most. All vectors are indexed.
SAMPLE = 20_000
#: Dimensions per block, and how many standard errors beyond the limit a partial distance must lie.
BLOCK = 16
ERRORS = 2.1
#: Vectors of a list, and queries, that one task compares at a time.
SHARD = 2_000


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    own = F.col(vector)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(own, bad) & F.exists(own, lambda x: x != 0), F.lit(False))


@dataclass
class Index:
    """A rotation and the centres of the lists, in rotated space."""

    rotation: np.ndarray
    centres: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to each centre, up to a constant per vector."""
        return (self.centres**2).sum(1) - 2 * (vectors @ self.rotation) @ self.centres.T


def fit(vectors: DataFrame, lists: int, seed: int = 7) -> Index:
    """Find the centres by k-means on at most SAMPLE rows of ``id``, ``vector``, picked by hash."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = np.stack(rows.tolist()).astype(np.float64)
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    turned = np.unique(sample @ rotation, axis=0)
    index = Index(rotation, turned[rng.permutation(len(turned))[:lists]])
    for _ in range(12):
        near = np.argmin((index.centres**2).sum(1) - 2 * turned @ index.centres.T, 1)
        size = np.bincount(near, minlength=len(index.centres))
        sums = np.zeros_like(index.centres)
        np.add.at(sums, near, turned)
        index.centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], index.centres)
    return index


def scan(query: np.ndarray, turned: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turned_query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the k nearest vectors that the adaptive scan finds, and their exact distances.

    The limit is the k-th smallest exact distance among the candidates that look
    nearest in the first block of dimensions.
    """
    size = turned.shape[1]
    rows = np.arange(len(turned))
    partial = ((turned[:, :BLOCK] - turned_query[:BLOCK]) ** 2).sum(1)
    if len(rows) > 2 * k:
        first = np.argpartition(partial, 2 * k)[: 2 * k]
        limit = np.partition(((turned[first] - turned_query) ** 2).sum(1), k - 1)[k - 1]
        for seen in range(BLOCK, size, BLOCK):
            near = partial * (size / seen) <= limit * (1 + ERRORS / seen**0.5) ** 2 + 1e-9
            rows, partial = rows[near], partial[near]
            block = slice(seen, seen + BLOCK)
            partial = partial + ((turned[rows, block] - turned_query[block]) ** 2).sum(1)
    exact = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
    order = np.lexsort((ids[rows], exact))[:k]
    return rows[order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", probe: float = 0.7) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance.

    Both frames have ``key`` and ``vector``. Returns ``query_id``, ``rank`` from 1,
    the neighbour's key and ``score``, its exact distance; ties go to the smaller
    key. A query doesn't find rows with its own key. Vectors that are null, zero,
    not finite or of another length than most take no part, nor do null keys. A key
    that several queries share counts as one query. If fewer than k candidates
    exist, all are returned.

    There are half as many lists as the square root of the number of vectors, at
    most 4,096. A query reads the share ``probe`` of them, and more until k
    candidates are in reach. The default finds over 90 % of the true neighbours of
    vectors that hardly cluster; clustered ones need far less.
    """
    name = vectors.schema[key].dataType.simpleString()
    clean = lambda df: df.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    result = f"query_id {name}, {key} {name}, score double"
    base = clean(vectors)
    sizes = base.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {name}, rank int, {key} {name}, score double")
    base = base.where(F.size("vector") == sizes["size"])
    asked = clean(queries).where(F.size("vector") == sizes["size"]).groupBy("id").agg(F.min("vector").alias("vector"))
    index = fit(base, int(min(4096, max(1, sizes["n"] ** 0.5 / 2))))
    lists = len(index.centres)

    @F.pandas_udf("int")
    def home(column: pd.Series) -> pd.Series:
        return pd.Series(np.argmin(index.distances(np.stack(column.tolist())), 1)) if len(column) else pd.Series([], dtype="int32")

    base = base.withColumn("list", home("vector"))
    held = np.zeros(lists, np.int64)
    for row in base.groupBy("list").count().collect():  # one row per list
        held[row["list"]] = row["count"]
    shards = np.maximum(1, -(-held // SHARD))

    @F.pandas_udf("array<int>")
    def reach(column: pd.Series) -> pd.Series:
        order = np.argsort(index.distances(np.stack(column.tolist())), 1) if len(column) else np.zeros((0, lists), int)
        enough = (np.cumsum(held[order], 1) <= k).sum(1) + 1
        return pd.Series([own[: max(int(np.ceil(probe * lists)), n)] for own, n in zip(order, enough)])

    n_asked = asked.count()
    blocks = max(1, -(-n_asked // SHARD))
    per_list = F.element_at(F.array(*[F.lit(int(n)) for n in shards]), F.col("list") + 1)
    base = base.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), per_list).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("list", F.explode(reach("vector"))).withColumn("shard", F.explode(F.sequence(F.lit(0), per_list - 1)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(wanted):
            table, ids = np.stack(own["vector"].tolist()), own["id"].to_numpy()
            turned, points = table @ index.rotation, np.stack(wanted["vector"].tolist())
            for name, point, turned_point in zip(wanted["id"], points, points @ index.rotation):
                others = ids != name
                if others.all():
                    rows, scores = scan(point, turned, table, ids, turned_point, k)
                    found.append(pd.DataFrame({"query_id": name, key: ids[rows], "score": scores}))
                elif others.any():
                    rows, scores = scan(point, turned[others], table[others], ids[others], turned_point, k)
                    found.append(pd.DataFrame({"query_id": name, key: ids[others][rows], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], key: [], "score": []}).astype({"query_id": own["id"].dtype, key: own["id"].dtype})

    parts = ["list", "shard", "block"]
    hits = base.groupBy(*parts).cogroup(asked.groupBy(*parts)).applyInPandas(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")

"""Compression of vectors to short codes by one codebook per part.

Vectors are scaled to whole numbers and cut into parts. Each part is replaced by
the number of the nearest entry in its codebook. Codebooks are fitted by k-means
in whole numbers, so results don't depend on how rows are spread over tasks.

The nearest entry is found by memoised grid cells. A part's coarse cell is looked
up in a table that holds, for each cell met so far, the entries that can be nearest
to a point of it: those whose least distance to the cell's box doesn't exceed the
smallest of all greatest distances. Only they are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Scaled components lie within these bounds, so that squared distances fit in 64 bits.
BOUND = 1 << 27
#: Cells that a task remembers for each codebook before it starts afresh.
CELLS = 100_000


class Codebook:
    """The entries of one part, and the candidates for each grid cell met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # A cell is about half as wide as the entries' spread.
        self.shift = max(0, int(entries.std()).bit_length() - 2) if len(entries) else 0
        self.cells: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries may be nearest to one of its points."""
        low = (cells << self.shift)[:, None]
        high = low + (1 << self.shift) - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(abs(low - self.entries), abs(high - self.entries))
        return (nearest**2).sum(2) <= (farthest**2).sum(2).min(1, keepdims=True)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each point, the first of equally near ones, and its squared distance."""
        cells = np.ascontiguousarray(points >> self.shift)
        keys, first, own = np.unique(cells.view(f"V{cells.strides[0]}").ravel(), return_index=True, return_inverse=True)
        keys = [k.tobytes() for k in keys]
        if len(self.cells) > CELLS:
            self.cells.clear()
        new = [i for i, k in enumerate(keys) if k not in self.cells]
        self.cells.update(zip([keys[i] for i in new], self._candidates(cells[first[new]])))
        row, entry = np.nonzero(np.stack([self.cells[k] for k in keys])[own])
        distances = np.full((len(points), len(self.entries)), np.iinfo(np.int64).max)
        distances[row, entry] = ((points[row] - self.entries[entry]) ** 2).sum(1)
        return distances.argmin(1), distances.min(1)


def scaled(vector: str) -> Column:
    """A vector in whole numbers; null if it is null or has null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(BOUND))), F.lit(float(-BOUND)))).cast("int")
    return F.when(finite, F.transform(vector, whole))


def _blocks(batches: Iterator[pa.RecordBatch], column: str, edges: list[int]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with the parts of their vectors."""
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            some = batch.slice(at, 5000)
            points = some[column].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(some.num_rows, -1)
            yield some, [points[:, a:b] for a, b in zip(edges, edges[1:])]


def _sums(vectors: DataFrame, entries: list[np.ndarray], edges: list[int]) -> dict[tuple[int, int], list[int]]:
    """For each part and entry, how many points are nearest to it and the sums of their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in entries]
        sums = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in entries]
        for _, parts in _blocks(batches, "point", edges):
            for book, points, total in zip(books, parts, sums):
                np.add.at(total, book.nearest(points)[0], np.insert(points, 0, 1, axis=1))
        rows = [(p, e, i, int(v)) for p, total in enumerate(sums) for (e, i), v in np.ndenumerate(total)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["part", "entry", "place", "total"])

    parts = vectors.select("point").mapInArrow(run, "part long, entry long, place long, total long")
    found: dict[tuple[int, int], list[int]] = {}
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    for row in parts.groupBy("part", "entry", "place").agg(total).orderBy("part", "entry", "place").collect():  # one row per number in the codebooks
        found.setdefault((row["part"], row["entry"]), []).append(int(row["total"]))
    return found


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Fit codebooks to all vectors and encode each vector by them.

    Returns the rows of ``vectors`` without the vector but with ``code``, two hex
    digits for each part, and ``error``, the squared distance to the decoded vector;
    and the codebooks, one array of entries per part.

    The ``size`` rows with the smallest keys are the first entries, and each round
    moves every entry to the mean of the points nearest to it. Rows that share a key
    count in the order of their vectors, null keys last. With fewer rows there are
    fewer entries. Vectors that are null, empty, not finite or of another length than
    most are left out. If the parts can't be equally long, some have one component
    more. Components beyond +-32,768 count as that.
    """
    names = {c: f"own_{i}" for i, c in enumerate(vectors.columns)}
    whole = vectors.toDF(*names.values()).withColumn("point", scaled(names[vector])).drop(names[vector])
    whole = stored(whole.where(F.size("point") > 0))
    others = [F.col(n).alias(c) for c, n in names.items() if c != vector]
    most = whole.groupBy(F.size("point").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    if most is None:
        return whole.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    whole = whole.where(F.size("point") == most["length"])
    edges = [most["length"] * i // parts for i in range(parts + 1)]
    first = whole.orderBy(F.col(names[key]).asc_nulls_last(), "point").limit(size).select("point").collect()
    first = np.array([row["point"] for row in first], np.int64)
    entries = [first[:, a:b] for a, b in zip(edges, edges[1:])]
    for _ in range(rounds):
        entries = [e.copy() for e in entries]
        for (part, entry), (count, *sums) in _sums(whole, entries, edges).items():
            if count:
                entries[part][entry] = [s // count for s in sums]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in entries]
        for batch, points in _blocks(batches, "point", edges):
            found = [book.nearest(own) for book, own in zip(books, points)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            made = [pa.array([row.tobytes().hex() for row in codes]), pa.array(sum(distance for _, distance in found))]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + made, kept + ["code", "error"])

    kept = [n for c, n in names.items() if c != vector]
    schema = whole.select(*kept, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return whole.mapInArrow(encode, schema).select(*others, "code", "error"), entries


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas."""
    return sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()

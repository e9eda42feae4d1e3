"""Vector compression against k-means on all pairs, in Python's own numbers."""

import math
import os
from collections import defaultdict
from hashlib import sha256

import pytest

from tallyspark.llm import compression, queries


def brute(rows, parts=8, size=16, rounds=6):
    kept = [(k, [math.floor(4096 * x) for x in v], label) for k, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    step = len(kept[0][1]) // parts
    cut = [[v[i * step : (i + 1) * step] for i in range(parts)] for _, v, _ in kept]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))[:size]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for v in cut:
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(own[i]) for c in zip(*own[i])] if own[i] else entry for i, entry in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors, labels = [sum(d for d, _ in f) for f in found], defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        labels[label] += error
    digest = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(k, "".join(f"{i:02x}" for _, i in f), e, labels[label], digest) for (k, _, label), f, e in zip(kept, found, errors)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_codes_equal_brute_force(spark, folder):
    folder = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got = [tuple(r) for r in queries.compressed_embeddings(spark, folder).collect()]
    assert sorted(got) == sorted(brute(rows))


def test_few_odd_and_clashing_rows(spark):
    """Fewer rows than entries, repeated rows, a null key, bad vectors, very large numbers and names used inside."""
    nan, inf = float("nan"), float("inf")
    vectors = [(3, [1.0, -2.0, 0.5]), (3, [1.0, -2.0, 0.5]), (None, [0.0, 0.0, 0.0]), (1, [1e30, 0.0, 0.0]), (2, None), (2, []), (2, [nan, 1.0, 1.0]), (2, [1.0, inf, 1.0]), (2, [1.0, None, 1.0]), (2, [1.0])]
    table = spark.createDataFrame([(k, v, i, "x") for i, (k, v) in enumerate(vectors)], "vec_id long, embedding array<float>, point long, own_0 string")
    coded, books = compression.compress(table, parts=2, size=3)
    rows = sorted(map(tuple, coded.collect()), key=lambda r: r[1])
    assert coded.columns == ["vec_id", "point", "own_0", "code", "error"]
    assert rows == [(3, 0, "x", "0201", 0), (3, 1, "x", "0201", 0), (None, 2, "x", "0100", 0), (1, 3, "x", "0000", 0)]
    assert [b.shape for b in books] == [(3, 1), (3, 2)] and books[0].max() == compression.BOUND
    assert compression.compress(table.limit(0))[0].count() == 0

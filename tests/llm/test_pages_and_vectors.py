"""URL filter and nearest neighbours."""

import os
from collections import Counter
from zlib import crc32

import numpy as np

from tallyspark.llm import neighbours, queries, url_filter


def test_url_rules(spark):
    urls = {
        "http://EXAMPLE.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.example.org/en/2#t": ("a.example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://b.com/fr/é": ("b.com", "/fr/é", "com/fr/", "allow"),
        "http://b.com/de/\n1": ("b.com", "/de/\n1", "com/de/", "block"),
        "http://example.org": ("example.org", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, note string")
    for r in url_filter.judge(pages, queries.URL_RULES).collect():
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
    assert url_filter.judge(pages.limit(0), queries.URL_RULES).count() == 0


def test_url_models_tell_kinds_apart(spark):
    rng = np.random.default_rng(3)
    urls = [(f"http://{kind}{n}.net/{n}", kind == "garden") for kind in ("garden", "casino") for n in rng.integers(0, 10**6, 300).tolist()]
    model = url_filter.train(spark.createDataFrame(urls, "url string, accepted boolean"))
    scores = model.scores(["http://garden5.net/77", "http://casino5.net/77", ""])
    assert scores[0] > model.threshold > scores[1] and scores[2] == 0


def test_url_scores_rest_on_exact_counts(spark):
    """However many distinct runs the URLs have, none is counted for another."""
    rng = np.random.default_rng(5)
    letters = rng.integers(ord("a"), ord("z") + 1, (20_000, 24), np.uint8)
    urls = [(row.tobytes().decode(), i % 3 == 0) for i, row in enumerate(letters)]
    counts = {True: Counter(), False: Counter()}

    def runs(url):
        data = b"\0" * 5 + url.encode()
        return [[(data[i - k : i + 1], (k, data[i - k : i])) for k in range(5)] for i in range(5, len(data))]

    for url, accepted in urls:
        if crc32(url.encode()) % 5:
            counts[accepted].update(part for place in runs(url) for pair in place for part in pair)
    assert len(counts[True] | counts[False]) > 1 << 18

    def log_chance(url, seen):
        total = 0
        for place in runs(url):
            chance = 1 / 256
            for run, context in place:
                chance = (seen[run] + 4 * chance) / (seen[context] + 4)
            total += np.log(chance)
        return total / len(url.encode())

    some = [urls[0][0], urls[1][0], "http://example.org/é", "0123456789"]
    want = [log_chance(u, counts[True]) - log_chance(u, counts[False]) for u in some]
    model = url_filter.train(spark.createDataFrame(urls, "url string, accepted boolean"))
    assert np.allclose(model.scores(some), want, atol=1e-9)


def test_recall_and_exact_distances(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/embeddings.parquet")
    rows = table.toPandas()
    points, ids = np.stack(rows["embedding"].tolist()).astype(float), rows["vec_id"].to_numpy()
    found = neighbours.nearest(table, table.where("vec_id % 40 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((points - points[ids == query][0]) ** 2).sum(1))
        distance[ids == query] = np.inf
        hits += len(set(own["vec_id"]) & set(ids[np.lexsort((ids, distance))[:10]]))
        assert np.allclose(own["score"], [distance[ids == v][0] for v in own["vec_id"]], atol=1e-12)
    assert hits >= 0.9 * len(found) and len(found) == 10 * found["query_id"].nunique()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, None), (7, [None, 1.0]), (8, [0.0, 2.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.where("vec_id in (0, 3)"), k=5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 8, 5**0.5)]
    assert neighbours.nearest(table.limit(0), table).count() == 0

"""Similarity join against comparing all pairs."""

import os

import numpy as np
import pytest

from tallyspark.llm import jaccard_join, queries
from tests.llm.test_texts import ODD, SCHEMA, brute_groups


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_similar_sets_share_a_signature(percent):
    rng, close = np.random.default_rng(11), 0
    for size in [4, 5, 6, 7, 8, 11, 12, 13, 25, 60, 143, 700] * 12:
        own = np.unique(rng.integers(0, 2**64, size, np.uint64))
        frequent = np.unique(rng.choice(own, size // 2))
        drop, add = rng.integers(0, size * (100 - percent) // 100 + 1, 2)
        other = np.unique(np.concatenate([rng.permutation(own)[drop:], rng.integers(0, 2**64, add, np.uint64)]))
        shared = len(np.intersect1d(own, other))
        if 100 * shared >= percent * (len(own) + len(other) - shared) and shared < max(len(own), len(other)):
            found = [jaccard_join.signatures(s, frequent, percent)[0] for s in (own, other)]
            assert np.intersect1d(*found).size
            close += 1
    assert close > 20


def test_groups_equal_all_pairs(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.linked_documents(spark, folder).collect()}
    assert got == brute_groups(rows, 5)


def test_odd_rows_and_chains(spark):
    """Odd rows, and made-up texts in which each is linked to the next one only."""
    assert jaccard_join.linked_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    got = sorted(map(tuple, jaccard_join.linked_groups(spark.createDataFrame(ODD, SCHEMA)).collect()), key=repr)
    assert got == sorted([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (None, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 8), (9, 1, 4)], key=repr)
    words = [f"w{i}" for i in range(200)]
    chain = [(50 - i, " ".join(words[4 * i : 4 * i + 60])) for i in range(30)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked_groups(spark.createDataFrame(chain, "doc_id long, text string")).collect()}
    assert got == brute_groups(chain, 5) and {c for _, c in got.values()} == {21}


def test_many_edited_copies(spark, monkeypatch):
    """Made-up copies of one text with words replaced: most pairs lie near the threshold, on either side."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 30)
    rng, rows = np.random.default_rng(5), []
    for i in range(150):
        words = [f"w{k}" for k in range(240)]
        for k in rng.integers(0, 240, 1 + i % 9):
            words[k] = f"new{i}-{k}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_groups(rows, 5) and 1 < len({c for _, c in got.values()}) < 150

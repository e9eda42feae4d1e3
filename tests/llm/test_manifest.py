"""Merkle manifest against a tree built row by row."""

import os
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import manifest, queries


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """Root of the nodes, and each one's path: its place in the run and the run, level by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append((i - run[0], [nodes[j] for j in run]))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def folded(leaf, path):
    for place, run in path:
        leaf = digest(*run[:place], leaf, *run[place + 1 :])
    return leaf


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {}
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[name] = own, *climb([leaf_of(r) for r in own])
    root, above = climb([trees[n][1] for n in names])
    for name, tail in zip(names, above):
        own, subroot, paths = trees[name]
        for row, path in zip(own, paths):
            path = path + tail
            beside = digest(*[h for place, run in path for h in run[:place] + run[place + 1 :]])
            changed = list(row)
            if row[0] is not None and crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                changed[3] += 1
            end = folded(leaf_of(changed), path)
            yield row[0], leaf_of(row), subroot, root, beside, end, end == root


COLUMNS = "doc_id", "source", "lang", "n_chars", "text"


def compare(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in queries.document_manifest(spark, str(tmp_path)).collect()]
    want = list(expected([tuple(r) for r in docs.select(*COLUMNS).collect()]))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tree_equals_row_by_row_build(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/documents.parquet")
    assert {r[-1] for r in compare(spark, docs, tmp_path)} == {True, False}


def test_sweeps_over_several_blocks(spark, tmp_path, monkeypatch):
    """Small blocks, one large group, lone leaves, repeated and null ids, and values of odd lengths."""
    monkeypatch.setattr(manifest, "LEVELS", 2)
    rows = [(i, "web", "en", i, "é" * (i % 3)) for i in range(77)] + [(7, "web", "en", 7, "é")] * 3
    rows += [(None, None, None, None, None)] * 2 + [(2**60 + 1, "", "xx", -1, ""), (None, "a", "en", 1, "b"), (5, "a", "日本", 2, "x" * 100_000)]
    compare(spark, spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string"), tmp_path)


def test_other_columns_stay_and_no_rows_give_none(spark):
    leaves = spark.createDataFrame([(1, "a", "x", 0.5, [1]), (2, "a", "y", None, None)], "n long, tree string, digest string, place double, root array<int>")
    got = manifest.prove(leaves.withColumnRenamed("root", "own_0"), "tree", "n", "digest").orderBy("n").collect()
    assert [tuple(r)[:5] for r in got] == [tuple(r) for r in leaves.orderBy("n").collect()]
    assert got[0].root == digest("x", "y") and got[0].proof == [">y"] and got[1].proof == ["<x"]
    assert manifest.prove(leaves.drop("root").limit(0), "tree", "n", "digest").count() == 0

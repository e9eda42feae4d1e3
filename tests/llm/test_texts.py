"""Operators on texts, against brute-force versions and public tokenizer libraries."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import encoding, exact_dedup, near_dedup, packing, quality, queries, secrets, token_counts
from tallyspark.sources.tables import TableStore

SCHEMA = "doc_id long, text string, component string"  # `component` clashes with a name used inside
# Made-up texts: null, empty, blank, repeated rows, odd white space, special tokens and a very long word.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "Same text here", "b"), (4, "Same text here", "b"), (None, "SAME text here", "c"),
    (6, "it's we'll  two   spaces \n end ", "d"), (7, "<|endoftext|>a<|endoftext|>", "e"), (8, "x" * 5000 + " ñandú 日本 😀", "f"), (9, "same text HERE", "g"),
]


@pytest.fixture(scope="module")
def docs(spark, request):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]


def brute_groups(rows, width):
    """Smallest id and set size of each text, comparing all pairs."""
    sets = {}
    for key, text in rows:
        own = words(text)
        sets[key] = {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()
    parent = {k: k for k in sets}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    holders = defaultdict(list)
    for key, own in sets.items():
        shared = defaultdict(int)
        for shingle in own:
            for other in holders[shingle]:
                shared[other] += 1
            holders[shingle].append(key)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(sets[other]) - n):
                a, b = sorted((top(key), top(other)))
                parent[b] = a
    return {k: (len(own), top(k)) for k, own in sets.items()}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, width):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, width=width).collect()}
    assert got == brute_groups([(r.doc_id, r.text) for r in docs.collect()], width)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = near_dedup.near_duplicates(odd_docs).collect()
    assert len(got) == len(ODD)
    assert sorted((r.component_id, r.kept) for r in got if r.doc_id in (4, 9)) == [(4, False), (4, True), (4, True)]
    assert {r.n_shingles for r in got if r.doc_id in (1, 2, 3)} == {0}
    assert near_dedup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_near_duplicates_without_ids(spark):
    """Rows without an id link to edited copies, and don't cut the links of rows with equal text."""
    first, second, third = (" ".join(f"{kind}{n}" for n in range(60)) for kind in "abc")
    big = 2**60 + 1  # would be rounded as a float
    rows = [
        (None, first), (big, first), (big + 1, f"{first} x"), (None, second), (None, second), (7, f"{second} x"),
        (None, third), (None, f"{third} x"), (9, "on its own"),
    ]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = Counter((r.doc_id, r.component_id, r.kept) for r in got)
    assert found == {
        (None, big, False): 1, (big, big, True): 1, (big + 1, big, False): 1, (None, 7, False): 2, (7, 7, True): 1,
        (None, None, True): 1, (None, None, False): 1, (9, 9, True): 1,
    }


def test_dropping_near_duplicates_spares_other_texts_of_an_id(spark):
    first, second = (" ".join(f"{kind}{n}" for n in range(60)) for kind in "ab")
    rows = [(1, first), (None, f"{first} x"), (None, "clean"), (None, None), (5, second), (5, f"{first} y"), (None, f"{second} z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.drop_near_duplicates(docs)
    assert {tuple(r) for r in kept.collect()} == {(1, first), (None, "clean"), (None, None), (5, second)}


def test_pairs_at_the_threshold_without_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "RARE", 0)
    monkeypatch.setattr(near_dedup, "SMALL_BAND", 0)
    members = spark.createDataFrame([(1, 2, 10, 4), (1, 2, 11, 5)], "band long, n long, set_id long, n_shingles long")
    sets = spark.createDataFrame([(10, [1, 2, 3, 4]), (11, [1, 2, 3, 4, 5])], "set_id long, elements array<long>")
    groups = spark.createDataFrame([], "node long, component long")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert [tuple(r) for r in near_dedup._across_groups(members, groups, sets, 80).collect()] == [(11, 10)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_exact_duplicates(docs, odd_docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")].append(r.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {tuple(r)[:4] for r in exact_dedup.duplicate_groups(docs).collect()} == expected
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}

    got = exact_dedup.duplicate_groups(odd_docs, hash_all=True).collect()
    assert len(got) == len(ODD) and sorted((r.doc_id or 0) for r in got if r.kept) == [2, 3, 6, 7, 8, 9]
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(odd_docs).collect()) == [2, 3, 6, 7, 8, 9]
    assert exact_dedup.duplicate_groups(odd_docs.limit(0)).count() == 0


def test_tokens_match_the_library(docs, odd_docs):
    path = queries.tokenizer()
    library = Tokenizer.from_file(path)
    for table in (docs, odd_docs):
        table = table.select("text")
        both = encoding.with_token_ids(token_counts.with_token_count(table, path), path)
        for r in encoding.with_decoded_text(both, path).collect():
            ids = library.encode(r.text or "", add_special_tokens=False).ids
            assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
            assert r.decoded == library.decode(ids, skip_special_tokens=False) == (r.text or "")


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_sequences_are_full_and_whole(docs, odd_docs, capacity):
    for table in (docs, odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])):
        pieces = packing.pack(table, queries.tokenizer(), capacity).toPandas().sort_values(["sequence_id", "offset"])
        before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        assert (pieces["offset"] == before).all() and pieces.groupby("sequence_id")["length"].sum().max() <= capacity
        pieces = pieces.sort_values(["doc_id", "start"])
        assert (pieces["start"] == pieces.groupby("doc_id")["length"].cumsum() - pieces["length"]).all()
        assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()
        assert pieces["doc_id"].nunique() == table.count()
    assert packing.pack(docs.limit(0), queries.tokenizer(), capacity).count() == 0


def test_packed_ids_are_those_of_the_library(spark, docs, odd_docs):
    """Also for texts with very many blanks, and for null, repeated and very large ids."""
    known, capacity = Tokenizer.from_file(queries.tokenizer()), 2048
    extra = [(2**60 + 1, "a" + " " * 2_000_000 + "b"), (None, "\n" * 1_200_000), (2**60 + 1, "other text"), (None, None)]
    table = docs.select("doc_id", "text").union(odd_docs.select("doc_id", "text")).union(spark.createDataFrame(extra, "doc_id long, text string"))
    want = Counter()
    for doc_id, text in table.collect():
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 1]
        want[(doc_id, len(ids), crc32(np.array(ids[:capacity], "<u4").tobytes()) if len(ids) <= capacity // 4 else None)] += 1
    got = Counter()
    pieces = packing.pack(table, queries.tokenizer(), capacity).collect()
    for r in pieces:
        if r.start == 0:
            got[(r.doc_id, r.doc_tokens, r.ids_crc32 if r.length == r.doc_tokens <= capacity // 4 else None)] += 1
    assert got == want
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in pieces:
        if r.doc_id in texts and r.doc_id > 10 and r.doc_tokens > capacity // 4:
            ids = [*known.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
            assert r.ids_crc32 == crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())


def test_plan_fills_sequences():
    counts = {7: 3, 5: 10, 3: 10, 1: 4}
    plan = packing.plan(counts, 10)
    used = defaultdict(int)
    for chosen, times in plan:
        assert sum(n * c for n, c in chosen.items()) <= 10
        for n, c in chosen.items():
            used[n] += c * times
    assert used == counts and sum(times for _, times in plan) == 11


def python_spans(text):
    found = []
    pattern = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for k, (rule, part, least) in enumerate([(pattern, 1, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]):
        found += [(m.start(), k, m.end()) for m in re.finditer(rule, text or "") if len(m[part]) >= least]
    return sorted(found)


def test_secrets_and_ledger(spark, docs):
    # Made-up credentials; the first short one uses up the keyword of the next.
    made = ["secret=token:abcdefgh token=key1", "é😀 API_KEY: 'abc123' AKIA" + "A1" * 9, "AKIA123 " + "0f" * 12, None, "password=hunter22"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(made)], "doc_id long, text string"))
    first = table.where("doc_id % 2 = 0")
    ledger = secrets.scan_blobs(first)
    fresh = secrets.scan_blobs(table, ledger)
    assert fresh.join(ledger, "blob").count() == 0 and fresh.count() + ledger.count() == table.select(F.coalesce("text", F.lit(""))).distinct().count()
    got = secrets.find_secrets(table, ledger).withColumn("masked", secrets.redacted(F.col("text"), F.col("secret_spans"))).collect()
    assert len(got) == table.count()
    for r in got:
        assert [tuple(s) for s in r.secret_spans] == python_spans(r.text)
    assert {r.masked for r in got if r.doc_id == -5} == {"[secret]"}


def test_second_run_scans_only_what_is_new(spark):
    # Made-up credentials.
    rows = [(1, "password=hunter22"), (2, "nothing"), (3, None), (4, "password=hunter22"), (None, "token: abcdefgh")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = TableStore(spark)
    sizes = []
    for docs, rules in ((table.limit(0), secrets.RULES), (table.where("doc_id < 3"), secrets.RULES), (table, secrets.RULES), (table, secrets.RULES), (table, secrets.RULES[:2])):
        got = secrets.find_new_secrets(docs, rules=rules, name="ledger_of_test").collect()
        assert len(got) == docs.count() and all([tuple(s) for s in r.secret_spans] == python_spans(r.text) for r in got)
        sizes.append(ledger.read("ledger_of_test").count())
    assert sizes == [0, 2, 4, 4, 8]
    ledger.append("ledger_of_test", ledger.read("ledger_of_test"))  # as after a repeated run
    assert secrets.find_new_secrets(table, name="ledger_of_test").count() == 5


def test_known_texts_are_left_out_however_many(spark, monkeypatch):
    texts = spark.range(10).selectExpr("cast(id % 5 as string) blob", "id text")
    for most in (secrets.SLOTS, 0):
        monkeypatch.setattr(secrets, "SLOTS", most)
        for known in (1, 4):
            left = secrets._not_in(texts, spark.range(known).selectExpr("cast(id as string) blob"))
            assert sorted(r.text for r in left.collect()) == [i for i in range(10) if i % 5 >= known]


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # Made-up credentials: several of one kind, and kinds in another order than that of the rules.
    made = ["token=abcdef password=hunter22", "0f" * 12 + " secret: abcdefgh AKIA" + "A1" * 8, "AKIA" + "B2" * 8, "token='" + "0f" * 12 + "'", "token=short", None]
    spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_secrets(spark, str(tmp_path)).collect()}
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex) for i in range(len(made))] == [(2, 0, 0), (1, 1, 1), (0, 1, 0), (1, 0, 1), (0, 0, 0), (0, 0, 0)]
    for i, text in enumerate(made):
        spans = ",".join(f"{secrets.RULES[rule].kind}:{start}:{end}" for start, rule, end in python_spans(text))
        assert got[i].spans == spans and got[i].base_sha256 == sha256(spans.encode()).hexdigest()


def test_quality_without_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    for known, own in ((docs, labels), (docs.limit(0), labels), (docs, labels.limit(0))):
        model = quality.fit(known, own)
        assert [r.score for r in quality.with_quality(docs, model).collect()] == pytest.approx([1, 1])
        assert quality.with_quality(docs.limit(0), model).count() == 0


def test_quality_takes_one_text_per_key(spark, docs):
    """A labelled key with very many rows counts once."""
    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/labels.parquet")
    some = docs.select("doc_id", "text")
    again = some.join(labels, "doc_id").select("doc_id", "text").limit(1).crossJoin(spark.range(3000).select()).union(some)
    one, other = (quality.with_quality(some, quality.fit(d, labels)).orderBy("doc_id").toPandas()["score"] for d in (some, again))
    assert np.allclose(one, other, atol=0.02)


def test_quality_on_held_out_labels(spark, docs):
    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/labels.parquet")
    model = quality.fit(docs, labels.where(~queries.held_out()))
    scored = quality.with_quality(docs, model).join(labels.where(queries.held_out()), "doc_id").toPandas()
    assert ((scored["score"] >= 0.7) == (scored["quality"] == 1)).mean() > 0.93
    empty = quality.with_quality(spark.createDataFrame(ODD, SCHEMA), model).collect()
    assert all(0 <= r.score <= 1 for r in empty)

"""Operators keep other columns, whatever their names."""

from tallyspark.llm import exact_dedup, near_dedup, queries, secrets, url_filter

NAMES = ["_hash", "_held", "_of", "_key", "_rows", "_gone", "_gone_text", "_blob", "_url", "_rule", "_score", "own_0", "blob", "rules", "band"]


def test_clashing_names(spark):
    texts = ["one two three four five six", "ONE two three four five six", "password = made-up-for-the-test", None, ""]
    rows = [(i, text, f"http://a{i}.net/") + tuple(range(len(NAMES))) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string, " + ", ".join(f"{n} int" for n in NAMES))
    whole = {r.doc_id: tuple(r) for r in docs.collect()}
    for kept, ids in ((exact_dedup.drop_duplicates(docs), {1, 2, 4}), (near_dedup.drop_near_duplicates(docs), {0, 2, 3, 4})):
        assert kept.columns == docs.columns and {r.doc_id: tuple(r) for r in kept.collect()} == {i: whole[i] for i in ids}
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.duplicate_groups(docs).collect()} == {(0, 1), (1, 1), (2, 2), (3, 4), (4, 4)}
    found = secrets.find_secrets(docs)
    assert {r.doc_id: tuple(r)[:-1] for r in found.collect()} == whole and found.where("size(secret_spans) > 0").count() == 1
    judged = url_filter.judge(docs, queries.URL_RULES)
    assert {r.doc_id: tuple(r)[:-5] for r in judged.collect()} == whole

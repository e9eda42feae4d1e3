"""Ready-made jobs over a folder with the tables documents, pages, labels and embeddings.

Each takes the session and the folder and applies one operator to a whole table.
Digest columns such as hashes of token ids let two runs be compared cheaply.
Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import compression, encoding, exact_dedup, jaccard_join, licenses, manifest, near_dedup, neighbours, packing, quality, secrets, token_counts, url_filter
from tallyspark.llm.storage import stored

URL_RULES = (
    url_filter.Rule("org/", allow=True),
    url_filter.Rule("example.org/es/", allow=False),
    url_filter.Rule("example.org/en/1", allow=False),
    url_filter.Rule("com/fr/", allow=True),
    url_filter.Rule("com/de/", allow=False),
)
#: Texts of more tokens than this are over the limit.
TOKEN_LIMIT = 512
#: Scores from here on count as good.
GOOD = 0.7


def tokenizer() -> str:
    """Path of the byte-level BPE tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of two-word shingles are at least 80 % similar."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def held_out() -> Column:
    """Marks the quarter of documents whose labels are for testing only."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, having learned from the labels that aren't held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~held_out()))
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document."""
    counted = token_counts.with_token_count(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer())
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Name the licences in every document, with the sentences that show them."""
    return licenses.with_licenses(_table(spark, folder, "documents")).select("doc_id", "licenses", "license_sentences")


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and give hashes of both."""
    encoded = encoding.with_token_ids(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer())
    decoded = encoding.with_decoded_text(encoded.select("doc_id", "token_ids"), tokenizer())
    return decoded.select(
        "doc_id", encoding.token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document; texts that an earlier run scanned aren't scanned again."""
    found = secrets.find_new_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    counts = [secrets.count_of(spans, number).alias(f"n_{rule.kind}") for number, rule in enumerate(secrets.RULES)]
    return found.select("doc_id", *counts, F.sha2(secrets.describe(spans), 256).alias("base_sha256"), secrets.describe(spans).alias("spans"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Say for every document which of its exact copies stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"), hash_all=True)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of every hundredth embedding among all."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer())


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove that every document belongs to the dataset, and that a changed ``n_chars`` would show.

    One document in seven, picked by its id, is checked with ``n_chars`` raised by 1.
    """
    docs, columns = _table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.try_add("n_chars", F.lit(1)) if c == "n_chars" else c for c in columns]
    checked = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, manifest.row_digest(*changed))
    leaves = docs.select("doc_id", "lang", manifest.row_digest(*columns).alias("leaf"), checked.alias("changed_leaf"))
    folded = manifest.fold(F.coalesce("changed_leaf", "leaf"))
    proven = manifest.prove(leaves).select("doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), folded.alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every embedding to eight codes, with its error and that of all embeddings with its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compression.compress(vectors)
    coded = stored(coded)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(compression.digest(codebooks)).alias("codebooks_sha256")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by links between those whose sets of five-word shingles are at least 80 % similar."""
    return jaccard_join.linked_groups(_table(spark, folder, "documents"))

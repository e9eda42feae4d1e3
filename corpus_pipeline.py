"""Turn raw documents into packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a frame that is written as
Parquet and read back as the next stage's documents. Documents of low quality,
exact copies and near copies are dropped, secrets are masked, and what remains is
packed. ``folder`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import exact_dedup, near_dedup, packing, quality, secrets
from tallyspark.llm.queries import tokenizer
from tallyspark.llm.storage import stored

#: Documents are rejected below this quality score.
REJECT_BELOW = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all labels, rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.with_quality(docs, model, to="_quality").where(F.col("_quality") >= REJECT_BELOW).drop("_quality")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark. No document is dropped, and texts scanned by an earlier run aren't scanned again."""
    found = secrets.find_new_secrets(docs)
    masked = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secret_spans")))
    size = F.when(F.size("secret_spans") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", size.cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs

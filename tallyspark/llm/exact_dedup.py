"""Exact duplicates found by progressive refinement: length, then prefix hash, then full hash.

The first pass looks at lengths and short prefixes only. A text is hashed in
full only if another one has the same length and prefix. All steps are DataFrame
functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import in_slots, safe_names, slots_of, stored

#: Characters in a prefix hash.
PREFIX = 64


def normalised(text: str) -> Column:
    """A text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)


def _suspects(docs: DataFrame, text: str) -> DataFrame:
    """Slots of the (length, prefix hash) groups that more than one row is in."""
    own = F.coalesce(F.col(text), F.lit(""))
    prefix = F.xxhash64(F.translate(F.substring(own, 1, PREFIX), ascii_uppercase, ascii_lowercase))
    groups = docs.groupBy(F.octet_length(own).alias("length"), prefix.alias("prefix")).agg(F.count("*").alias("n"))
    lengths = groups.groupBy("length").agg(F.sum("n").alias("n")).where("n > 1").select("length")
    return stored(slots_of(groups.where("n > 1").join(lengths, "length", "left_semi"), "length", "prefix"))


def _divide(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose text must be hashed in full, with that hash as ``_hash``, and rows that surely have no copy."""
    own = F.coalesce(F.col(text), F.lit(""))
    keys = F.octet_length(own), F.xxhash64(F.translate(F.substring(own, 1, PREFIX), ascii_uppercase, ascii_lowercase))
    slots = _suspects(docs, text)
    return in_slots(docs, slots, *keys).withColumn("_hash", F.sha2(normalised(text), 256)), in_slots(docs, slots, *keys, how="left_anti")


def _rank(hashed: DataFrame, key: str) -> DataFrame:
    """For each text and key: how many rows hold it (``_rows``), and the text's ``keep_id`` and ``group_size``."""
    rows = stored(hashed.groupBy("_hash", F.col(key).alias("_key")).agg(F.count("*").alias("_rows")))
    groups = stored(rows.groupBy("_hash").agg(F.max("_key").alias("keep_id"), F.sum("_rows").alias("group_size")))
    return rows.join(groups, "_hash")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", hash_all: bool = False) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal if they are the same once A-Z are in lower case; null equals
    empty. Returns one row per row of ``docs``: the key, ``keep_id`` (the largest
    key of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. That hash is null for texts that needed no full hash, unless
    ``hash_all`` asks for it. If rows repeat both key and text, one of them is kept.
    """
    docs, name = docs.select(F.col(key).alias("own_key"), F.col(text).alias("own_text")), key
    key, text = "own_key", "own_text"
    hashed, alone = _divide(docs, text)
    copies = _rank(hashed.select(key, "_hash"), key).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))))
    kept = (F.col("_row") == 1) & F.col("_key").eqNullSafe(F.col("keep_id"))
    whole = F.sha2(normalised(text), 256) if hash_all else F.lit(None).cast("string")
    return copies.select(F.col("_key").alias(name), "keep_id", "group_size", kept.alias("kept"), F.col("_hash").alias("text_sha256")).union(
        alone.select(key, F.col(key).alias("keep_id"), F.lit(1).cast("long"), F.lit(True), whole)
    )


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts: the one with the largest key. All columns stay.

    Only rows that may have a copy are shuffled. If rows repeat both key and
    text, any one of them stays.
    """
    columns = docs.columns
    docs, names = safe_names(docs)
    key, text = names[key], names[text]
    hashed, alone = _divide(docs, text)
    chosen = stored(_rank(hashed.select(key, "_hash"), key).where(F.col("_key").eqNullSafe(F.col("keep_id"))))
    chosen = chosen.select(F.col("_hash").alias("_of"), "_key", "_rows")
    same = (F.col("_hash") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_key"))
    once = hashed.join(chosen.where("_rows = 1"), same, "left_semi")
    again = hashed.join(chosen.where("_rows > 1"), same, "left_semi").dropDuplicates(["_hash"])
    return once.union(again).drop("_hash").union(alone).toDF(*columns)

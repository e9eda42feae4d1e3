"""Packing tokenized documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The
pieces are packed by minimum bin slack: a dynamic programme over sums, held as one
bitset, picks the set of remaining lengths that fills a sequence closest to
capacity. It works on the number of pieces of each length, not on pieces, and one
choice is repeated as often as those numbers allow. Its input has at most one row
per length and so doesn't grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tallyspark.llm import vocabulary
from tallyspark.llm.batches import slices
from tallyspark.llm.encoding import encoder
from tallyspark.llm.storage import partitions, stored

#: The fast tokenizer fails on about a million white-space characters in a row, so texts with this many go another way.
BLANKS = 100_000
_BLANKS = re.compile(rf"\s{{{BLANKS}}}")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE file. Gives the ids that the ``tokenizers`` library gives, faster."""
    vocab = vocabulary.load(path)
    special = set(vocab.special.values())
    ranks = {text: i for i, text in enumerate(vocab.token_bytes) if text and i not in special}
    return tiktoken.Encoding(path, pat_str=vocabulary.WORDS, mergeable_ranks=ranks, special_tokens=vocab.special)


def cut(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text", end: int = 1) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``capacity`` tokens.

    Each document's ids are followed by the id ``end``, so an empty or null text
    has one token. What is left after full sequences is cut once more, at a multiple
    of a quarter of the capacity: quarters always fit together, even where very many
    documents have the same awkward length. Returns per piece: the key, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (packed little-endian unsigned 32-bit integers)
    and ``doc_tokens``.
    """

    quarter = max(1, capacity // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizer(tokenizer)
        for batch in batches:
            row = 0
            for some in slices(batch["text"].to_pylist()):
                pieces = []
                for own in some:
                    if len(own) > BLANKS and _BLANKS.search(own):
                        ids = np.frombuffer(encoder(tokenizer).encode([own])[0], "<u4")
                    else:
                        ids = known.encode_to_numpy(own, allowed_special="all")
                    ids = np.append(ids, end).astype("<u4")
                    edges = sorted({*range(0, len(ids), capacity), len(ids) // quarter * quarter, len(ids)})
                    pieces += [(row, a, b - a, ids[a:b].tobytes(), len(ids)) for a, b in zip(edges, edges[1:])]
                    row += 1
                rows, *made = zip(*pieces)
                # Keys stay in Arrow: by way of pandas, whole numbers beside nulls would become floats.
                made = [pa.array(column, kind) for column, kind in zip(made, (pa.int64(), pa.int64(), pa.binary(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(rows)), *made], schema.names)

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType)]).add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long")
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def _fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``room``: copies by length."""
    whole = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... copies at once give every number of copies
            some = min(some, left)
            steps.append((length, some, reached))
            reached |= reached << (length * some) & whole
            left, some = left - some, 2 * some
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + some
            total -= length * some
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill sequences from the given number of pieces of each length.

    Returns patterns (copies by length) and how many sequences each one fills.
    Every sequence takes the longest piece left and the best filling for the rest.
    """
    counts, patterns = dict(counts), []
    while counts:
        longest = max(counts)
        others = counts | {longest: counts[longest] - 1}
        chosen = _fill({n: c for n, c in others.items() if c}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[n] // c for n, c in chosen.items())
        patterns.append((chosen, times))
        for n, c in chosen.items():
            counts[n] -= c * times
            if not counts[n]:
                del counts[n]
    return patterns


def assign(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``start`` and ``length``.

    Pieces lie in a sequence one after another from offset 0. Those of one length
    are numbered across many partitions, so a very common length is no bottleneck.
    """
    spark = pieces.sparkSession
    salt = F.pmod(F.xxhash64(key, "start"), F.lit(partitions(spark)))
    salted = pieces.withColumn("_salt", salt)
    groups = stored(salted.groupBy("length", "_salt").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows

    rows, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for chosen, times in plan(counts, capacity):
        offset = 0
        for length, copies in chosen.items():
            rows.append((length, used[length], used[length] + copies * times, copies, sequence, offset))
            used[length] += copies * times
            offset += length * copies
        sequence += times
    places = spark.createDataFrame(rows, "_length long, _from long, _to long, _copies long, _sequence long, _offset long")

    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(key, "start")) - 1
    numbered = salted.withColumn("_within", within).join(groups, ["length", "_salt"]).withColumn("_number", F.col("_before") + F.col("_within"))
    # A few patterns use each length, so this table is bounded by the capacity too.
    here = (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to"))
    turn = F.col("_number") - F.col("_from")
    return numbered.join(F.broadcast(places), here).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(turn / F.col("_copies"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + turn % F.col("_copies") * F.col("length")).cast("long").alias("offset"),
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", end: int = 1) -> DataFrame:
    """Pack whole documents into sequences of ``capacity`` tokens.

    Returns the pieces of :func:`cut` with a CRC-32 of their ids, ``ids_crc32``, in
    place of the ids, and with ``sequence_id`` and ``offset``.
    """
    pieces = cut(docs, tokenizer, capacity, key, text, end)
    return assign(stored(pieces.select(key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")), capacity, key)

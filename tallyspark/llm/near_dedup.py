"""Groups of near-duplicate texts by SuperMinHash signatures, banding, verification and union-find.

Texts are compared as sets of word shingles. Two are linked if their Jaccard
similarity reaches the threshold; a group is a connected component of links.

1. Each text gets a SuperMinHash signature. Every shingle ranks all registers by
   a permutation of its own; a register keeps the least (rank, random) pair. Ranks
   are correlated within a shingle, which lowers the variance, and drawing stops as
   soon as no later rank can change a register.
2. Texts with equal sets form one class, so copies cost nothing further.
3. Signatures are cut into bands. Classes that share a band are candidates. Each is
   first compared with one class of the band only, not with all others: the one that
   meets most classes over all its bands, as the original of many edited copies does.
4. Every candidate link is confirmed on the full sets.
5. Confirmed links are grouped. What then still shares a band across two groups is
   compared too, so that no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.storage import in_slots, safe_names, slots_of, stored

#: Registers, and rows per band. At a similarity of 0.8, 64 bands of 8 rows miss 1 pair in 100,000.
REGISTERS = 512
ROWS = 8
#: A shingle is rare if at most this many of the compared sets have it. Changes the work, not the result.
RARE = 128
#: Bands of at most this many sets are compared without further ado.
SMALL_BAND = 8


#: Types that :func:`per_text` can make.
KINDS = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<array<long>>": pa.list_(pa.list_(pa.int64()))}


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if it has fewer.

    A-Z count as a-z. Words end at spaces, tabs and line breaks (ASCII).
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    size = len(words) - width + 1
    runs = np.full(size, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + each[k : k + size]
    runs = np.sort(mix(runs))
    return runs[np.append(True, runs[1:] != runs[:-1])]


def signature(elements: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash of a set of 64-bit elements; ``registers`` is a power of two.

    Element x gives register (start + stride * rank) mod registers the value
    (rank, random), with an odd stride, so that it reaches each register once.
    """
    least = np.full(registers, np.iinfo(np.uint64).max, np.uint64)
    start, stride = elements & np.uint64(0xFFFFFFFF), (elements >> np.uint64(32)) | np.uint64(1)
    done, step = 0, max(1, 4 * registers // len(elements))
    while done < registers:
        rank = np.arange(done, min(done + step, registers), dtype=np.uint64)[:, None]
        place = (start + stride * rank) & np.uint64(registers - 1)
        drawn = mix(elements + rank * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        np.minimum.at(least, place.ravel().astype(np.int64), (rank << np.uint64(32) | drawn).ravel())
        done += len(rank)
        if least.max() < np.uint64(done << 32):
            break
    return least


def bands(elements: np.ndarray) -> np.ndarray:
    """One hash per band of the signature; bands at different places never match."""
    rows = signature(elements).reshape(-1, ROWS)
    out = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return out


def per_text(docs: DataFrame, width: int, schema: str, make) -> DataFrame:
    """Apply make(shingles) to each ``text``. The other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                rows = [make(shingles(text or "", width, hashes)) for text in some["text"].to_pylist()]
                made = [pa.array([r[k] for r in rows], KINDS[kind]) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([some[c] for c in kept] + made, kept + names)
                if len(hashes) > 500_000:
                    hashes.clear()

    names, kinds = zip(*(part.split() for part in schema.split(", ")))
    names, kept = list(names), [c for c in docs.columns if c != "text"]
    return docs.mapInArrow(run, ", ".join([f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept] + [schema]))


def identity(elements: np.ndarray) -> int:
    """64-bit identity of a set."""
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def _describe(elements: np.ndarray) -> tuple[int, int | None, np.ndarray | None]:
    if not len(elements):
        return 0, None, None
    return len(elements), identity(elements), bands(elements).view(np.int64)


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of classes whose full sets are similar enough."""
    a, b = (sets.select(F.col("set_id").alias(side), F.col("elements").alias(f"of_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles are at least ``percent`` % similar.

    Returns one row per row of ``docs``: the key, ``n_shingles`` (distinct ones),
    ``component_id`` (the smallest key of its group) and ``kept`` (whether the row
    has that key and, of texts that share it, the one that stays). Null, empty and
    blank texts have no shingles and stay alone. Rows that share a key are grouped by
    their texts like any others; null keys count only in a group that has no other.
    Rows equal in both key and text are treated alike. Other columns are ignored.
    """
    return _grouped(docs, key, text, width, percent).select(F.col("key").alias(key), "n_shingles", "component_id", "kept")


def text_hash(text: str) -> Column:
    return F.xxhash64(F.col(text))


def _grouped(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """``near_duplicates`` with a hash of each text, which tells rows apart that share a key or have none."""
    named = docs.select(F.col(key).alias("key"), text_hash(text).alias("text_hash"), F.col(text).alias("text"))
    described = stored(per_text(named, width, "n_shingles long, set_id long, bands array<long>", _describe))
    classes = stored(
        described.where("set_id is not null").groupBy("set_id")
        .agg(F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash", "n_shingles", "bands")).alias("first"))
        .select("set_id", "first.key", "first.text_hash", "first.n_shingles", "first.bands")
    )
    members = classes.select("set_id", "n_shingles", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = stored(members.join(shared, "band"))
    meets = members.groupBy("set_id").agg(F.sum("n").alias("meets"))
    hubs = stored(members.join(meets, "set_id").groupBy("band").agg(F.max_by("set_id", F.struct("meets", "set_id")).alias("hub")))
    pairs = members.join(hubs, "band").where("set_id <> hub")
    tested = stored(pairs.select(F.greatest("set_id", "hub").alias("a"), F.least("set_id", "hub").alias("b")).distinct())

    involved = stored(classes.join(members.select("set_id").distinct(), "set_id", "left_semi").select("key", "text_hash", "set_id"))
    sets = read_sets(named, involved, width)

    links = stored(similar(tested, sets, percent))
    groups = stored(components(links))
    rest = stored(_across_groups(members, groups, sets, percent).join(tested, ["a", "b"], "left_anti"))
    more = stored(similar(rest, sets, percent))
    if not more.isEmpty():
        groups = stored(components(links.union(more)))

    return labelled(described, classes, groups)


def read_sets(named: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Full sets, ``set_id`` and ``elements``, of the texts that ``wanted`` names by ``key`` and ``text_hash``."""
    own, named_ones, others = ["key", "text_hash"], wanted.where("key is not null"), wanted.where("key is null")
    texts = in_slots(named.where("key is not null"), slots_of(named_ones, *own), *own).join(named_ones, own, "left_semi").select("text")
    # Texts without a key are found by their hashes alone, so copies are dropped first.
    unnamed = in_slots(named.where("key is null"), slots_of(others, "text_hash"), "text_hash").dropDuplicates(["text_hash"])
    texts = texts.union(unnamed.join(others, "text_hash", "left_semi").select("text"))
    sets = per_text(texts, width, "set_id long, elements array<long>", lambda x: (identity(x), x.view(np.int64)))
    return stored(sets.dropDuplicates(["set_id"]))


def labelled(described: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Say for every described text which group its set is in, and which text of the group stays."""
    grouped = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "key", "text_hash", F.coalesce("component", "set_id").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash")).alias("first"))
    labels = stored(grouped.join(least, "component").select("set_id", F.col("first.key").alias("component_id"), F.col("first.text_hash").alias("kept_text")))
    kept = F.col("key").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("kept_text"))
    alone = described.where("set_id is null").select("key", "text_hash", "n_shingles", F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    return described.join(labels, "set_id").select("key", "text_hash", "n_shingles", "component_id", kept.alias("kept")).union(alone)


def _across_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs a > b that share a band but no group, and that may still be similar enough.

    Members of small bands simply meet. In a larger one, those outside its largest
    group meet all members of other groups, but most pairs are ruled out at once:
    two sets share at most the shingles that are common among these sets, plus the
    rare ones that they really share. That tells apart copies that were edited too
    much to have a link.
    """
    placed = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "band", "n", "set_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
    placed = stored(placed.join(mixed.where("groups > 1").select("band", "largest"), "band"))

    large = placed.where(F.col("n") > SMALL_BAND)
    shingle = sets.join(large.select("set_id").distinct(), "set_id", "left_semi").select("set_id", F.explode("elements").alias("shingle"))
    seen = shingle.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    rare = shingle.join(seen, "shingle").groupBy("set_id").agg(
        F.count("*").alias("n_rare"), F.array_compact(F.collect_list(F.when(F.col("n") > 1, F.col("shingle")))).alias("rare")
    )
    large = large.join(rare, "set_id", "left").withColumn("common", F.col("n_shingles") - F.coalesce("n_rare", F.lit(0))).drop("n_rare")

    total = F.col("n_shingles") + F.col("other_n_shingles")
    shared = F.least("common", "other_common") + F.size(F.coalesce(F.array_intersect("rare", "other_rare"), F.array().cast("array<bigint>")))
    fits = 100 * F.least("n_shingles", "other_n_shingles") >= percent * F.greatest("n_shingles", "other_n_shingles")
    pairs = meet(placed.where(F.col("n") <= SMALL_BAND), fits).union(meet(stored(large), fits & (100 * shared >= percent * (total - shared))))
    return pairs.distinct()


def meet(placed: DataFrame, fits: Column) -> DataFrame:
    """Pairs of a band's members that lie in different groups and fit."""
    few = placed.where("component <> largest")
    few = few.select("band", *(F.col(c).alias(f"other_{c}") for c in few.columns if c != "band"))
    pairs = placed.join(few, "band").where((F.col("component") != F.col("other_component")) & fits)
    return pairs.select(F.greatest("set_id", "other_set_id").alias("a"), F.least("set_id", "other_set_id").alias("b"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest key of each group of near-duplicates. All columns stay.

    Rows go by key and text, so others that share the key, or have none either, stay.
    """
    columns = docs.columns
    docs, names = safe_names(docs)
    key, text = names[key], names[text]
    gone = _grouped(docs, key, text, width, percent).where(~F.col("kept"))
    gone = stored(gone.select(F.col("key").alias("_gone"), F.col("text_hash").alias("_gone_text")))
    slots, own = slots_of(gone, "_gone", "_gone_text"), (F.col(key), text_hash(text))
    same = own[0].eqNullSafe(F.col("_gone")) & (own[1] == F.col("_gone_text"))
    rest = in_slots(docs, slots, *own).join(gone, same, "left_anti")
    return in_slots(docs, slots, *own, how="left_anti").union(rest).toDF(*columns)

"""Similarity join of texts on word shingles by PartEnum signatures.

Two sets whose Jaccard similarity reaches the threshold differ in few features: in
at most k, if neither has more than u. PartEnum cuts the domain of features into
partitions and gives a set signatures made from subsets of them, such that
sufficiently similar sets have one in common. No link is missed.

- Sets are dealt to bands by size. A set that may be linked to larger ones of the next
  band gets signatures for that too. All sets of a band share its u and k.
- The domain is cut into 2 (k + 1) partitions. Similar sets agree on at least k + 2
  of them, so it is enough that each set enumerates k + 1, provided that all sets
  prefer the same ones. They prefer what few others have: a partition in which the
  set holds many features that aren't frequent. That keeps shared passages and empty
  partitions out of the signatures.
- Sets that share a signature are compared by short sketches, which rule out nearly all
  that aren't similar. The others are compared in full, and links are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.near_dedup import WordHashes, identity, labelled, mix, per_text, read_sets, shingles, similar, text_hash
from tallyspark.llm.storage import stored

#: A shingle is frequent if one in so many texts has it. Changes the work, not the result.
FREQUENT = 1000
#: Sets that a task compares with as many others at a time.
BLOCK = 4000
#: Bits of the filter for signatures that several sets share. It is sent to all tasks, so this bounds its size: 16 MB.
BITS = 1 << 27


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """For each size band in which a set of ``size`` can be linked: its largest size and k."""
    top, tops = 1, []
    while not tops or tops[-1] < size * 100 // percent:
        if top >= size:
            tops.append(top)
        top += max(1, top // 2)
    return [(top, 2 * top * (100 - percent) // (100 + percent)) for top in tops]


def projections(elements: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each size band of a set: its largest size, k, each element's partition and each partition's hash."""
    spread = mix(elements)
    for top, k in bands(len(elements), percent):
        partition = (spread % np.uint64(2 * k + 2)).astype(np.int64)
        held = np.zeros(2 * k + 2, np.uint64)
        np.add.at(held, partition, mix(spread))
        yield top, k, partition, mix(held + np.arange(len(held), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(top))


def signatures(elements: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The PartEnum signatures of a set of 64-bit elements, and a sketch for each size band.

    ``frequent`` is sorted. A sketch is the band's largest size and about twice as many
    bits: each tells whether an odd number of elements fall on it. Sets differ in at
    least as many elements as their sketches in bits, and in few more if they are similar.
    """
    found, sketches = [np.zeros(0, np.uint64)], []
    at = np.minimum(np.searchsorted(frequent, elements), max(len(frequent) - 1, 0))
    rare = frequent[at] != elements if len(frequent) else np.ones(len(elements), bool)
    worth = 1 + rare * float(1 << 20)  # features that aren't frequent count first, then all
    for top, k, partition, held in projections(elements, percent) if len(elements) else ():
        if k:  # else only equal sets are similar
            found.append(held[np.lexsort((held, -np.bincount(partition, worth, len(held))))[: k + 1]])
        odd = np.bincount((mix(elements + np.uint64(top)) % np.uint64(64 * -(-top // 32))).astype(np.int64), minlength=64 * -(-top // 32)) & 1
        sketches.append(np.append(top, np.packbits(odd.astype(np.uint8)).view(np.int64)))
    return np.concatenate(found), sketches


def _allowed(percent: int) -> Column:
    """In how many elements two sets of ``n_a`` and ``n_b`` may differ and still be linked."""
    return F.floor((F.col("n_a") + F.col("n_b")) * (100 - percent) / (100 + percent))


def _differing(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)


def _close(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that may be linked as far as their sketches tell: all similar ones and few others."""
    a, b = (classes.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketches").alias(f"of_{side}")) for side in "ab")
    larger = F.when(F.col("n_a") >= F.col("n_b"), F.col("of_a")).otherwise(F.col("of_b"))[0]
    smaller = F.when(F.col("n_a") >= F.col("n_b"), F.col("of_b")).otherwise(F.col("of_a"))
    smaller = F.get(F.filter(smaller, lambda s: s[0] == larger[0]), F.lit(0))  # null if too small
    return pairs.join(a, "a").join(b, "b").where(_differing(larger, smaller) <= _allowed(percent)).select("a", "b")


def _frequent(texts: DataFrame, width: int) -> np.ndarray:
    """Sorted shingles that at least one in FREQUENT texts has: at most FREQUENT times those of an average text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                own = [shingles(text or "", width, hashes) for text in batch["text"].slice(at, 2000).to_pylist()]
                found = np.sort(np.concatenate(own))
                first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
                count = np.diff(first, append=len(found))
                often = count > max(1, len(own) // FREQUENT)
                yield pa.RecordBatch.from_arrays([pa.array(found[first[often]].view(np.int64)), pa.array(count[often])], ["shingle", "n"])
                hashes.clear()

    counts = texts.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= max(3, texts.count() // FREQUENT)).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _having(described: DataFrame, many: DataFrame) -> DataFrame:
    """``set_id`` and ``band`` of all signatures in ``many``, and of few others, found without a shuffle.

    The filter has a bit for each remainder by BITS that one of these signatures has.
    """
    bit = F.pmod("band", F.lit(BITS)) + 1
    rows = many.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    packed = np.zeros((BITS >> 15, 4096), np.uint8)
    for row in rows.toLocalIterator():
        packed[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    held = packed.ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["signatures"].flatten().to_numpy(zero_copy_only=False)
            names = np.repeat(batch["set_id"].to_numpy(zero_copy_only=False), pc.list_value_length(batch["signatures"]).to_numpy())
            bit = own & (BITS - 1)
            found = (held[bit >> 3] >> (bit & 7) & 1).astype(bool)
            yield pa.RecordBatch.from_arrays([pa.array(names[found]), pa.array(own[found])], ["set_id", "band"])

    return described.where("set_id is not null").select("set_id", "signatures").mapInArrow(run, "set_id long, band long")


def linked_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Link all texts whose sets of ``width``-word shingles are at least ``percent`` % similar, and group them.

    Returns one row per row of ``docs``: the key, ``n_shingles`` (distinct ones) and
    ``component_id``, the smallest key reachable by links. Null, empty and blank texts
    have no shingles and no links. Texts with fewer words than ``width`` count as one
    shingle. Rows that share a key are grouped by their texts; null keys count only in
    a group that has no other. Other columns are ignored.
    """
    named = docs.select(F.col(key).alias("key"), text_hash(text).alias("text_hash"), F.col(text).alias("text"))
    frequent = _frequent(named.select("text"), width)

    def describe(x: np.ndarray) -> tuple:
        own, sketches = signatures(x, frequent, percent)
        return len(x), identity(x) if len(x) else None, sketches, own.view(np.int64)

    described = stored(per_text(named, width, "n_shingles long, set_id long, sketches array<array<long>>, signatures array<long>", describe))
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash", "n_shingles", "sketches"))
    classes = described.where("set_id is not null").groupBy("set_id").agg(first.alias("first"))
    classes = stored(classes.select("set_id", "first.key", "first.text_hash", "first.n_shingles", "first.sketches"))

    shared = described.select("set_id", F.explode("signatures").alias("band")).groupBy("band")
    shared = stored(shared.agg(F.count("*").alias("n"), F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high"))
    # Where only two rows share a signature, their sets are known. Others are looked up.
    many = shared.where("n > 2").select("band")
    crowd = stored(_having(described, many).distinct().join(many, "band"))

    # First one set of each crowd is compared with the others, then what is still apart. It is
    # the set that meets most others, as the original of many edited copies does.
    sizes = crowd.groupBy("band").agg(F.count("*").alias("n"))
    meets = crowd.join(sizes, "band").groupBy("set_id").agg(F.sum("n").alias("meets"))
    hubs = crowd.join(meets, "set_id").groupBy("band").agg(F.max_by("set_id", F.struct("meets", "set_id")).alias("hub"))
    pairs = crowd.join(hubs, "band").where("set_id <> hub").select(F.greatest("hub", "set_id").alias("a"), F.least("hub", "set_id").alias("b"))
    pairs = pairs.union(shared.where("n = 2").select("high", "low")).distinct()
    tested = stored(_close(pairs, classes, percent))
    links, groups = _confirmed(tested, named, classes, width, percent)
    apart = stored(_apart(crowd, groups, classes, percent).join(tested, ["a", "b"], "left_anti"))
    more, _ = _confirmed(apart, named, classes, width, percent)
    if not more.isEmpty():
        groups = stored(components(links.union(more)))
    return labelled(described, classes, groups).select(F.col("key").alias(key), "n_shingles", "component_id")


def _confirmed(pairs: DataFrame, named: DataFrame, classes: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The pairs that are similar, by their full sets, and the groups they form."""
    involved = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = stored(classes.join(involved, "set_id", "left_semi").select("key", "text_hash", "set_id"))
    links = stored(similar(pairs, read_sets(named, wanted, width), percent))
    return links, stored(components(links))


def _apart(crowd: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a signature but no group, and that may be linked as far as their sketches tell.

    Only such pairs are put out. Sets that share a signature with many others are
    compared in blocks of BLOCK, so no task holds more of them than two blocks.
    """
    placed = crowd.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("groups"))
    placed = placed.join(mixed.where("groups > 1").drop("groups"), "band").withColumn("other", F.col("component") != F.col("largest"))
    placed = stored(placed.select("band", "n", F.col("set_id").alias("a"), F.col("component").alias("in_a"), "other"))

    few = placed.where("n <= 32")
    others = few.where("other").select("band", F.col("a").alias("b"), F.col("in_a").alias("in_b"))
    few = few.join(others, "band").where("in_a <> in_b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    few = _close(few, classes, percent)

    many = placed.where("n > 32").join(classes.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("n_a"), "sketches"), "a")
    # All sets with a signature have a sketch for the band of the largest.
    tops = many.groupBy("band").agg(F.max(F.col("sketches")[0][0]).alias("top"))
    many = many.join(tops, "band").withColumn("of_a", F.filter("sketches", lambda s: s[0] == F.col("top"))[0]).drop("sketches", "top")
    many = stored(many.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own, each = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sides = many.withColumn("i", own).withColumn("j", each), many.where("other").withColumn("j", own).withColumn("i", each)
    names = [["band", "i", "j", x, f"in_{x}", f"n_{x}", f"of_{x}"] for x in "ab"]
    sides = [side.select(names[0]).toDF(*own).groupBy(own[:3]) for side, own in zip(sides, names)]

    def compare(all_sets: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), np.int64)]
        if all_sets.num_rows and others.num_rows:
            (a, in_a, n_a, bits_a), (b, in_b, n_b, bits_b) = (
                (*[t[c].to_numpy() for c in own[3:6]], t[own[6]].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t, own in zip((all_sets, others), names)
            )
            for k in range(len(b)):
                differing = np.bitwise_count(bits_a ^ bits_b[k]).sum(1, dtype=np.int64)
                near = (differing * (100 + percent) <= (n_a + n_b[k]) * (100 - percent)) & (in_a != in_b[k])
                found.append(np.stack([a[near], np.full(near.sum(), b[k])], 1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    many = sides[0].cogroup(sides[1]).applyInArrow(compare, "a long, b long")
    return few.union(many).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

"""Secret scan over every version of every document, with a ledger of what has been scanned.

Each text is addressed by its SHA-256, so equal versions are one blob. The ledger
has a row for each blob and rule version scanned so far, with the spans found.
A run scans only the pairs the ledger lacks, then joins all findings back to the
documents. Everything is built from DataFrame functions. :func:`find_new_secrets`
keeps the ledger as a stored table; :func:`find_secrets` leaves that to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import SLOTS, in_slots, safe_names, slots_of, stored
from tallyspark.sources.tables import TableStore

#: Table of the warehouse in which the ledger is kept.
LEDGER = "secret_scan_ledger"
SPANS = "array<struct<start: int, rule: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a regular expression, and how long its group ``part`` must be.

    Matches are taken from the left and don't overlap. Those that are too short are
    dropped afterwards; they still use up their text.
    """

    kind: str
    pattern: str
    part: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", part=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def version(rules: tuple[Rule, ...]) -> str:
    """Changes whenever a rule does."""
    return sha256(repr(rules).encode()).hexdigest()[:16]


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Spans of one rule in characters, end exclusive.

    A text is what lies between the matches and the matches in turn, so their
    lengths give the positions.
    """
    between, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.part))
    sizes = F.arrays_zip(
        F.transform(between, F.char_length).alias("gap"), F.transform(found, F.char_length).alias("size"), F.transform(parts, F.char_length).alias("part")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(so_far: Column, one: Column) -> Column:
        begin = so_far["at"] + one["gap"]
        end = begin + F.coalesce(one["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(one["part"] >= rule.least, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, start, add, lambda done: done["spans"])).otherwise(F.array().cast(SPANS))


def scan_blobs(docs: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the blobs that the ledger lacks, and return their ledger rows.

    A row has ``blob`` (SHA-256 of the text), ``rules`` (their version) and
    ``spans``, sorted by start, then rule. Append the rows to the ledger to have
    later runs skip these blobs. A null text counts as empty.
    """
    own = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    if ledger is not None:
        own = _not_in(own, ledger.where(F.col("rules") == version(rules)).select("blob").distinct())
    found = reduce(F.concat, [_matches(F.col("text"), number, rule) for number, rule in enumerate(rules)])
    # Texts are scanned where they lie, and copies are dropped by their findings: moving whole texts costs more than scanning a copy.
    return stored(own.select("blob", F.lit(version(rules)).alias("rules"), F.array_sort(found).alias("spans")).dropDuplicates(["blob"]))


def _not_in(own: DataFrame, done: DataFrame) -> DataFrame:
    """Texts whose blob isn't in ``done``.

    Hashes alone are compared with the ledger. The texts then need only the new or the
    known hashes, whichever are fewer, and stay where they are unless both are many.
    """
    here = stored(own.select("blob").distinct().join(done.withColumn("known", F.lit(True)), "blob", "left"))
    new, known = here.where("known is null").select("blob"), here.where("known").select("blob")
    n_new, n_known = new.count(), known.count()
    if min(n_new, n_known) > SLOTS:
        return in_slots(own, slots_of(new, "blob"), "blob").join(new, "blob", "left_semi")
    return own.join(F.broadcast(new), "blob", "left_semi") if n_new < n_known else own.join(F.broadcast(known), "blob", "left_anti")


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the column ``secret_spans`` to every row: where its text holds secrets.

    Blobs in ``ledger`` aren't scanned again. Spans are structs of ``start``, ``rule``
    (its number) and ``end`` in characters, end exclusive; texts without secrets
    have an empty array. All rows and other columns stay.
    """
    known = scan_blobs(docs, ledger, text, rules)
    return with_findings(docs, known if ledger is None else known.unionByName(ledger.select(known.columns)), text, rules)


def find_new_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, name: str = LEDGER) -> DataFrame:
    """:func:`find_secrets` with the warehouse table ``name`` as its ledger.

    Blobs that an earlier run scanned by the same rules aren't scanned again. New
    findings are appended before they are used. Should a run fail and be repeated, or
    two run at once, a blob may be listed twice, which changes no result.
    """
    store = TableStore(docs.sparkSession)
    fresh = scan_blobs(docs, store.read(name) if store.exists(name) else None, text, rules)
    if not store.exists(name) or not fresh.isEmpty():
        store.append(name, fresh)
    return with_findings(docs, store.read(name), text, rules)


def with_findings(docs: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the column ``secret_spans`` from a ledger that has every blob of ``docs``."""
    columns = [c for c in docs.columns if c != "secret_spans"]
    docs, names = safe_names(docs.select(columns))
    blob = F.sha2(F.coalesce(F.col(names[text]), F.lit("")), 256)
    found = ledger.where((F.col("rules") == version(rules)) & (F.size("spans") > 0)).dropDuplicates(["blob"])
    hits = found.select(F.col("blob").alias("_blob"), F.col("spans").alias("secret_spans"))
    slots = slots_of(hits, "_blob")
    clean = in_slots(docs, slots, blob, how="left_anti").withColumn("secret_spans", F.array().cast(SPANS))
    # Few rows reach this join, as most texts hold no secret.
    joined = in_slots(docs, slots, blob).join(hits, blob == F.col("_blob"), "left").drop("_blob")
    return joined.withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(SPANS))).unionByName(clean).toDF(*columns, "secret_spans")


def count_of(spans: Column, number: int) -> Column:
    """How many spans the rule ``number`` found."""
    return F.size(F.filter(spans, lambda s: s["rule"] == number)).cast("long")


def describe(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by a mark; spans that overlap are replaced as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(so_far: Column, span: Column) -> Column:
        new = span["start"] >= so_far["at"]
        kept = F.when(new, F.concat(F.substr(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), F.concat(so_far["text"], kept).alias("text"))

    whole = F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)

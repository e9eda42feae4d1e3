"""URL filter: host and path rules first, a character language-model ratio for the rest.

Two smoothed variable-order Markov models read URLs character by character, one
trained on accepted URLs, one on rejected ones. A URL's score is the difference of
their log-likelihoods per character. The threshold is calibrated on labelled URLs
that the models haven't seen.

All labelled URLs take part. Their runs of characters are counted exactly, in a table
with a row per distinct run that grows with the URLs and never leaves the cluster. To
score URLs, each block of them fetches the counts of its own runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import partitions, safe_names, stored

#: Longest run of bytes that is counted. Up to 5 fit into a key of 64 bits with their number.
ORDER = 5
#: URLs that are counted or scored at once.
BLOCK = 2000


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path, such as ``example.org/en/``. It fits subdomains too."""

    site: str
    allow: bool


def host_and_path(url: str) -> tuple[Column, Column]:
    """What lies between ``://`` and the path, A-Z in lower case, and the path up to ``?`` or ``#``.

    Both are empty if the URL is null or has no ``://``.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``site`` and ``allow``; null if none does."""
    found = F.lit(None).cast("struct<site: string, allow: boolean>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        own_host, slash, own_path = rule.site.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _runs(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character, the keys of the runs that end with it and of their contexts; and its URL.

    The first ORDER rows are the last k characters, the others the k - 1 before it,
    for each k from 1 to ORDER. Different runs have different keys. A URL starts with blanks.
    """
    data = [b"\0" * ORDER + u.encode() for u in urls]
    text = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    sizes = np.array([len(d) for d in data])
    at = np.flatnonzero(np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= ORDER)
    runs, before, context = [], [], np.zeros(len(at), np.int64)
    for k in range(1, ORDER + 1):
        before.append(context | 2 * k << 40)
        runs.append(context << 8 | text[at] | 2 * k + 1 << 40)
        context = context | text[at - k] << 8 * (k - 1)
    return np.array(runs + before), np.repeat(np.arange(len(urls)), sizes)[at]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often accepted and rejected URLs have each run, summed over a block of URLs."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            some = batch.iloc[start : start + BLOCK]
            runs, owner = _runs(some["url"].tolist())
            keys, at = np.unique(runs.ravel(), return_inverse=True)
            n = np.bincount(at, minlength=len(keys))
            yes = np.bincount(at, np.tile(some["accepted"].to_numpy(bool)[owner], len(runs)), len(keys)).astype(np.int64)
            yield pd.DataFrame({"run": keys, "yes": yes, "no": n - yes})


def _wanted(block: pd.DataFrame) -> pd.DataFrame:
    """The distinct runs of a block of URLs."""
    return pd.DataFrame({"run": np.unique(_runs(block["url"].tolist())[0])}).assign(block=block["block"].iloc[0])


def _score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Score a block of URLs by the counts of its runs; those without a row were never seen."""
    runs, owner = _runs(block["url"].tolist())
    counts = counts.sort_values("run")
    keys = np.append(counts["run"].to_numpy(np.int64), np.iinfo(np.int64).max)
    at = np.searchsorted(keys, runs)
    at[keys[at] != runs] = len(counts)
    logs = []
    for kind in ("yes", "no"):
        seen = np.append(counts[kind].to_numpy(np.int64), 0)[at]
        chance = np.full(len(owner), 1 / 256)
        for run, context in zip(seen[:ORDER], seen[ORDER:]):  # each order falls back on the one below
            chance = (run + 4 * chance) / (context + 4)
        logs.append(np.log(chance))
    return pd.DataFrame({"_url": block["url"], "_score": np.bincount(owner, logs[0] - logs[1], len(block)) / np.bincount(owner, minlength=len(block))})


@dataclass
class Model:
    """Counts of character runs in accepted and rejected URLs, and the least score of an accepted URL."""

    counts: DataFrame
    threshold: float = 0.0

    def scores(self, urls: list[str]) -> np.ndarray:
        """Scores of a few URLs, as ``with_score`` gives them."""
        rows = self.counts.sparkSession.createDataFrame(list(enumerate(urls)), "place long, url string")
        return np.array([r.score for r in with_score(rows, self).orderBy("place").collect()])


def train(labelled: DataFrame, url: str = "url", accepted: str = "accepted") -> Model:
    """Fit the models on every labelled URL; one in five is set aside to calibrate the threshold.

    The threshold is the score at which the shares of accepted URLs above it and
    of rejected URLs below it add up to most.
    """
    known = labelled.where(F.col(url).isNotNull() & F.col(accepted).isNotNull()).select(F.col(url).alias("url"), F.col(accepted).alias("accepted"))
    aside = F.crc32("url") % 5 == 0
    parts = known.where(~aside).mapInPandas(_count, "run long, yes long, no long")
    model = Model(stored(parts.groupBy("run").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))))
    steps = with_score(known.where(aside), model).groupBy(F.round("score", 2).alias("score")).agg(
        F.sum(F.col("accepted").cast("long")).alias("yes"), F.sum((~F.col("accepted")).cast("long")).alias("no")
    )
    found = steps.orderBy("score").toPandas()  # one row for each hundredth between the least and the greatest score
    if len(found) and found["yes"].sum() and found["no"].sum():
        yes_below, no_below = (found[c].cumsum().shift(fill_value=0) / found[c].sum() for c in ("yes", "no"))
        model.threshold = float(found["score"][(no_below - yes_below).idxmax()]) - 0.005
    return model


def with_score(urls: DataFrame, model: Model, url: str = "url") -> DataFrame:
    """Add each URL's log-likelihood ratio per character as ``score``.

    It is above 0 if a URL looks accepted, and 0 for null and empty URLs.
    """
    each = stored(urls.select(F.col(url).alias("url")).where("url <> ''").distinct())
    blocks = max(partitions(urls.sparkSession), each.count() // BLOCK)
    each = each.withColumn("block", F.pmod(F.xxhash64("url"), F.lit(blocks)))
    counts = each.groupBy("block").applyInPandas(_wanted, "run long, block long").join(model.counts, "run")
    scores = stored(each.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(_score, "_url string, _score double"))
    scored = urls.join(scores, F.col(url) == F.col("_url"), "left")
    return scored.withColumn("score", F.coalesce("_score", F.lit(0.0))).drop("_url", "_score")


def judge(urls: DataFrame, rules: tuple[Rule, ...], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to every row.

    The longest rule that fits decides. URLs without a rule are decided by the
    models, trained on all URLs that do have one; so are URLs without a host.
    Columns of these names are replaced; all other columns and all rows stay.
    """
    added = ["host", "path", "rule", "score", "verdict"]
    columns = [c for c in urls.columns if c not in added]
    urls, names = safe_names(urls.select(columns))
    url = names[url]
    host, path = host_and_path(url)
    named = urls.withColumns({"host": host, "path": path}).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    model = train(named.select(F.col(url).alias("url"), F.col("_rule.allow").alias("accepted")))
    judged = with_score(named, model, url)
    allow = F.coalesce(F.col("_rule.allow"), F.col("score") >= model.threshold)
    judged = judged.withColumns({"rule": F.col("_rule.site"), "verdict": F.when(allow, "allow").otherwise("block")})
    return judged.select(*[F.col(n).alias(c) for c, n in names.items()], *added)

"""Compute expensive expressions once per row.

Catalyst inlines a projected alias into every expression that uses it and
pushes filters below projections, so an expensive expression referenced
several times (a regular expression, a text clean-up) can be evaluated
several times per row.  :func:`stage` computes columns through a one-row
``inline`` generator: everything after it refers to plain attributes, and
filters on those attributes cannot be pushed below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stage(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given named columns, each evaluated exactly once per row."""
    struct = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(struct)))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input has splits for a quarter of them at most.

    Parsing takes far longer than moving the text, so that pays where most
    cores would idle, as with a single file. Other inputs aren't shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    return df

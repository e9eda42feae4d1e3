"""Repair of rejected lines that an unquoted comma has split into one field too many.

Two neighbouring fields are joined again. That gives 21 possible readings of a line. One
fits if its amounts can be read and its fields with few possible values, such as the
region, hold values that loaded lines have in the same place. A line is repaired only
if exactly one reading fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ingest import BAD_NUMBER, LOADED, N_FIELDS, field, typed_rows, with_amounts, with_order_dates
from tallyspark.schemas import FACT_COLUMNS, RAW_FIELDS

#: Fields whose values must be known from loaded lines.
KNOWN_FIELDS = ("ship_mode", "segment", "country", "region", "category", "sub_category")


def readings(lines: DataFrame) -> DataFrame:
    """Each distinct ``line`` with its readings: ``joined``, the first of the joined fields, and 21 ``fields``."""
    own = lines.select("line", "fields").dropDuplicates(["line"]).withColumnRenamed("fields", "_all")
    own = own.select("line", "_all", F.explode(F.sequence(F.lit(0), F.lit(N_FIELDS - 1))).alias("joined"))
    at, every = F.col("joined"), F.col("_all")
    whole = F.concat_ws(",", F.get(every, at), F.get(every, at + 1))
    fields = F.concat(F.slice(every, 1, at), F.array(whole), F.slice(every, at + 3, N_FIELDS))
    return own.select("line", "joined", fields.alias("fields"))


def repaired_lines(classified: DataFrame) -> DataFrame:
    """Typed fact rows of the lines that can be repaired, one per distinct ``line``."""
    places = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), field(RAW_FIELDS.index(name)).alias("value")) for name in KNOWN_FIELDS])).alias("own")
    known = classified.filter(F.col("status") == LOADED).select(places).select("own.*").distinct()
    broken = classified.filter((F.col("status") == BAD_NUMBER) & (F.size("fields") == N_FIELDS + 1))
    read = with_amounts(readings(broken)).filter("amounts_ok")
    fits = read.select("line", "joined", places).select("line", "joined", "own.*").join(known, ["name", "value"], "left_semi")
    fits = fits.groupBy("line", "joined").agg(F.count("*").alias("n")).filter(F.col("n") == len(KNOWN_FIELDS))
    single = fits.groupBy("line").agg(F.count("*").alias("n"), F.min("joined").alias("joined")).filter("n = 1")
    fitting = with_order_dates(read.join(single.select("line", "joined"), ["line", "joined"], "left_semi"))
    return typed_rows(fitting.withColumnsRenamed({"order_date": "Order_Date", "ship_date": "Ship_Date"}), "line")


def with_repairs(quarantined: DataFrame, repaired: DataFrame) -> DataFrame:
    """Quarantined lines with ``is_repaired`` and the fact columns of the repaired ones. Repeated lines are each repaired."""
    found = repaired.withColumnRenamed("line", "_line").withColumn("is_repaired", F.lit(True))
    both = quarantined.join(found, (F.col("line") == F.col("_line")) & (F.col("reject_reason") == BAD_NUMBER), "left").drop("_line")
    return both.select(*quarantined.columns, F.coalesce("is_repaired", F.lit(False)).alias("is_repaired"), *FACT_COLUMNS)

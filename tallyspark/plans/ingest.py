"""Jobs over landed export lines: the daily ingest and its diagnostics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import customers, facts, ingest, layouts, profiles, repair, upkeep
from tallyspark.plans.reports import FACT_TABLE, load_facts
from tallyspark.schemas import EXPORT_LINES, FACT_COLUMNS, FACT_TABLE as FACT_TABLE_SCHEMA
from tallyspark.sources.exports import read_export_files
from tallyspark.sources.tables import TableStore, read_source

EXPORT_SOURCE = "export_lines"
QUARANTINE_TABLE = "export_quarantine"
REJECT_COUNTS_TABLE = "ingest_reject_counts"
#: Rows of the last file ingest, with the file and line they came from.
LANDED_ROWS_TABLE = "landed_rows"
#: Parsed lines of the last ingest by file layouts, with every reading of their dates, and its rows.
LAYOUT_READINGS_TABLE, LAYOUT_ROWS_TABLE = "layout_readings", "layout_rows"
#: Every export line with its status, and the rejected ones with their repairs, of the last repair run.
CLASSIFIED_TABLE, REPAIR_TABLE = "classified_lines", "line_repairs"
#: Period totals that merges keep up to date, and the rows that the last such merge took away and added.
TOTALS_TABLE, CHANGES_TABLE = "period_totals", "merge_changes"
#: The rows that the last upsert merged.
UPSERT_TABLE = "upsert_rows"


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed export lines of ``data_dir``."""
    return read_source(spark, data_dir, EXPORT_SOURCE, EXPORT_LINES)


def split_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.split_export_lines(load_export_lines(spark, data_dir))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_amounts(load_export_lines(spark, data_dir))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalize_dates(load_export_lines(spark, data_dir))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reject_report(load_export_lines(spark, data_dir))


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.file_load_summary(load_export_lines(spark, data_dir))


def date_pattern_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.date_pattern_usage(load_export_lines(spark, data_dir))


def late_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.late_export_rows(load_export_lines(spark, data_dir))


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.duplicate_export_files(load_export_lines(spark, data_dir))


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.category_profit(load_export_lines(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customer_profile(load_export_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dropped line to the quarantine table, apart from the facts."""
    bad = ingest.quarantine_lines(load_export_lines(spark, data_dir))
    return TableStore(spark).replace(QUARANTINE_TABLE, bad)


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rejected lines that can be repaired; all others stay in the quarantine table.

    Returns one row per rejected line. ``data_dir``'s export lines are parsed once, into
    a table that the known values and the rejected lines are then read from.
    """
    store, run_time = TableStore(spark), datetime.now()
    classified = store.replace(CLASSIFIED_TABLE, ingest.classify_lines(load_export_lines(spark, data_dir)))
    rejected = classified.filter(F.col("status").isin(*ingest.REJECT_REASONS)).withColumnRenamed("status", "reject_reason")
    rejected = rejected.select("file_name", "line_no", "line", "reject_reason", "landed_at")
    judged = store.replace(REPAIR_TABLE, repair.with_repairs(rejected, repair.repaired_lines(classified)))
    store.replace(QUARANTINE_TABLE, judged.filter("not is_repaired").select(rejected.columns))
    store.append(FACT_TABLE, judged.filter("is_repaired").withColumn("loaded_at", F.lit(run_time)), FACT_TABLE_SCHEMA)
    return judged.select("file_name", "line_no", "reject_reason", "is_repaired", *FACT_COLUMNS)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention(load_export_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Product pairs of at least ``min_orders`` orders. The orders' products are stored once, as they are read often."""
    baskets = TableStore(spark).replace("order_products", customers.order_products(load_export_lines(spark, data_dir)))
    return customers.products_bought_together(baskets, min_orders)


def _classify_and_count(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Classified lines, and their rejects by reason, counted while the lines are written."""
    observation = Observation("ingest_rejects")
    counts = [F.count_if(F.col("status") == reason).alias(reason) for reason in ingest.REJECT_REASONS]
    return ingest.classify_lines(lines).observe(observation, *counts), observation


def _record_rejects(store: TableStore, observation: Observation, run_time: datetime, load: str | None = None) -> None:
    counts = observation.get
    rows = [(reason, int(counts[reason]), run_time) for reason in ingest.REJECT_REASONS if counts.get(reason, 0)]
    schema = "reject_reason string, n_lines bigint, counted_at timestamp_ntz"
    store.append(REJECT_COUNTS_TABLE, store.spark.createDataFrame(rows, schema), load=load)


def ingest_lines(spark: SparkSession, lines: DataFrame, store: TableStore,
                 mode: str = "append", load: str | None = None) -> DataFrame:
    """Load export lines into the fact table; return the rows this run added.

    One pass: the lines are parsed, the loaded rows are appended (or, with
    ``mode="overwrite"``, replace the table so a reload of the same files
    does not double rows), and the dropped lines are counted by reason while
    the rows stream through, with Spark's ``Observation`` (metrics of
    successful tasks only), so nothing is cached and nothing is parsed
    twice.  The counts are appended to the reject-count table.  The fact
    table is created with the fixed fact schema (the eight typed columns
    plus ``loaded_at``) when missing.  A ``load`` id makes the append
    repeatable: a second attempt replaces the rows and counts of the first.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    # The load time is fixed on the driver so every task of the run, and
    # any recomputed partition, writes the same value.
    run_time = datetime.now()
    classified, observation = _classify_and_count(lines)
    rows = ingest.fact_rows(classified).withColumn("loaded_at", F.lit(run_time))
    rows = rows.select(*FACT_TABLE_SCHEMA.fieldNames())
    if mode == "append":
        store.append(FACT_TABLE, rows, FACT_TABLE_SCHEMA, load)
    else:
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_TABLE_SCHEMA.fields]
        store.replace(FACT_TABLE, rows.select(*typed))
    _record_rejects(store, observation, run_time, load)
    added = store.read(FACT_TABLE).filter(F.col("loaded_at") == F.lit(run_time))
    return added.select(*FACT_COLUMNS)


def ingest_export_lines(spark: SparkSession, data_dir: str, mode: str = "append") -> DataFrame:
    """The daily ingest: append ``data_dir``'s export lines to the fact table.

    Returns the rows this run appended.  ``mode="overwrite"`` replaces the
    table instead, for a repeatable reload of the same files.
    """
    store = TableStore(spark)
    return ingest_lines(spark, load_export_lines(spark, data_dir), store, mode=mode)


def ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append the rows of all raw CSV files in ``folder`` to the fact table.

    Returns the loaded rows with the file, line and landing time they came from.
    They are parsed once, into a table of their own that the fact rows are taken from.
    """
    store, run_time = TableStore(spark), datetime.now()
    classified, observation = _classify_and_count(read_export_files(spark, folder))
    rows = store.replace(LANDED_ROWS_TABLE, ingest.fact_rows(classified, "file_name", "line_no", "landed_at"))
    store.append(FACT_TABLE, rows.withColumn("loaded_at", F.lit(run_time)), FACT_TABLE_SCHEMA)
    _record_rejects(store, observation, run_time)
    return rows


def ingest_with_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ``data_dir``'s export lines to the fact table, with one date layout per file.

    Returns the loaded rows with their file, line and its layout. The lines are parsed
    once, into a table that the layouts are then chosen from. :func:`ingest_export_lines`
    reads every date by itself instead.
    """
    store, run_time = TableStore(spark), datetime.now()
    classified, observation = _classify_and_count(load_export_lines(spark, data_dir))
    loaded = classified.filter(F.col("status") == ingest.LOADED)
    parsed = layouts.with_readings(loaded).select("file_name", "line_no", "landed_at", "fields", "sales", "quantity", "profit", "order_dates", "ship_dates")
    dated = layouts.with_file_dates(store.replace(LAYOUT_READINGS_TABLE, parsed))
    rows = store.replace(LAYOUT_ROWS_TABLE, ingest.typed_rows(dated, "file_name", "line_no", "date_layout"))
    store.append(FACT_TABLE, rows.withColumn("loaded_at", F.lit(run_time)), FACT_TABLE_SCHEMA)
    _record_rejects(store, observation, run_time)
    return rows


def upsert_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``data_dir``'s export rows into its fact rows by ``Row_ID`` and
    write the result as the warehouse fact table.

    Merging the same exports again leaves the table unchanged; use
    :func:`upsert_into` to merge into the stored table itself.
    """
    store = TableStore(spark)
    return upsert_into(store, load_facts(spark, data_dir), load_export_lines(spark, data_dir))


def upsert_into(store: TableStore, fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge export ``lines`` into ``fact`` and replace the fact table with the result."""
    classified = ingest.classify_lines(lines)
    incoming = ingest.fact_rows(classified, "file_name", "line_no", "landed_at").withColumnRenamed(
        "landed_at", "loaded_at"
    )
    winners = store.replace(UPSERT_TABLE, facts.latest_incoming(incoming))
    return store.replace(FACT_TABLE, facts.merge_rows(fact, winners))


def merge_with_summaries(store: TableStore, lines: DataFrame) -> DataFrame:
    """Merge export ``lines`` into the stored fact table and correct the summaries by the changed rows.

    The merge puts the rows it takes away and those it adds into a table of changes.
    Only these are read to bring the period totals up to date, from which
    ``monthly_sales`` and ``yearly_sales`` follow. Returns the rows of both.
    """
    before = store.read(FACT_TABLE, FACT_TABLE_SCHEMA)
    upsert_into(store, before, lines)
    winners = store.read(UPSERT_TABLE)
    removed = before.join(winners.select("Row_ID"), "Row_ID", "left_semi").select(*FACT_COLUMNS, F.lit(-1).alias("sign"))
    changes = store.replace(CHANGES_TABLE, removed.unionByName(winners.select(*FACT_COLUMNS, F.lit(1).alias("sign"))))

    totals = upkeep.merged_totals(store.read(TOTALS_TABLE).drop("n_removed", "n_added"), upkeep.period_totals(changes, F.col("sign")))
    totals = store.replace(TOTALS_TABLE, totals)
    monthly, yearly = upkeep.summary(totals, "year", "month"), upkeep.summary(totals, "year")
    store.replace("monthly_sales", monthly.drop("n_removed", "n_added"))
    store.replace("yearly_sales", yearly.drop("n_removed", "n_added"))
    yearly = yearly.withColumn("month", F.lit(None).cast("long"))
    both = monthly.withColumn("grain", F.lit("month")).unionByName(yearly.withColumn("grain", F.lit("year")))
    return both.select("grain", *monthly.columns)


def summaries_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ``data_dir``'s facts, then merge its exports and correct the summaries by the changed rows."""
    store = TableStore(spark)
    fact = store.replace(FACT_TABLE, load_facts(spark, data_dir))
    store.replace(TOTALS_TABLE, upkeep.period_totals(fact))
    return merge_with_summaries(store, load_export_lines(spark, data_dir))

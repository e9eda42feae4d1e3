"""Fact upkeep: merges, approximate figures and partitioned copies."""

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import ingest, summaries
from tallyspark.plans import ingest as ingest_jobs
from tallyspark.plans import reports
from tallyspark.schemas import FACT_COLUMNS
from tallyspark.sources.tables import TableStore


def test_approx_distinct_within_bounds(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/fact_lines.parquet")
    approx = {(r.year, r.month): r.n_orders_approx for r in summaries.approx_distinct_orders_monthly(fact).collect()}
    exact = {(r.year, r.month): r.n_orders for r in summaries.monthly_order_counts(fact).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        tol = 1 if n < 20 else 0.05 * n
        assert abs(approx[k] - n) <= tol, (k, approx[k], n)


def test_quantiles_are_actual_values_near_exact_rank(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/fact_lines.parquet")
    got = summaries.monthly_sales_quantiles(fact).collect()
    pdf = fact.select(F.year("Order_Date").alias("y"), F.month("Order_Date").alias("m"), "Sales").toPandas()
    for r in got:
        sel = pdf[(pdf.y.isna() if r.year is None else pdf.y == r.year) &
                  (pdf.m.isna() if r.month is None else pdf.m == r.month)]
        values = sorted(sel.Sales)
        n = len(values)
        assert n == r.n_rows
        for q, v in ((0.5, r.p50_sales), (0.9, r.p90_sales), (0.99, r.p99_sales)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_replace_twice_and_append_twice(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    fact = spark.read.parquet(f"{sf001}/fact_lines.parquet")
    monthly = summaries.monthly_sales(fact)
    store.replace("m", monthly)
    store.replace("m", monthly)
    assert store.read("m").count() == monthly.count()
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    first = ingest_jobs.ingest_lines(spark, lines, store).count()
    second = ingest_jobs.ingest_lines(spark, lines, store).count()
    assert first == second > 0
    assert store.read("sales_data").count() == 2 * first
    ingest_jobs.ingest_lines(spark, lines, store, mode="overwrite")
    assert store.read("sales_data").count() == first


def test_partitioned_copy_keeps_null_dates(spark, odd):
    copy = reports.partitioned_copy(spark, odd)
    fact = spark.read.parquet(f"{odd}/fact_lines.parquet")
    assert copy.columns == fact.columns
    assert copy.filter(F.col("Order_Date").isNull()).count() == fact.filter(F.col("Order_Date").isNull()).count()
    assert copy.exceptAll(fact).count() == 0 and fact.exceptAll(copy).count() == 0


def test_ingest_counts_rejects_in_one_pass(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh2"))
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    ingest_jobs.ingest_lines(spark, lines, store)
    logged = {r.reject_reason: r.n_lines for r in store.read(ingest_jobs.REJECT_COUNTS_TABLE).collect()}
    expected = {r.reject_reason: r.n_lines for r in ingest.reject_report(lines).collect()}
    assert logged == expected

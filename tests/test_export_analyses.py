"""Repair of rejected lines, returning customers and joint purchases, against versions in plain Python."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import customers, ingest, profiles, repair
from tallyspark.plans import ingest as jobs
from tallyspark.plans.reports import FACT_TABLE
from tallyspark.schemas import FACT_COLUMNS, RAW_FIELDS
from tallyspark.sources.tables import TableStore


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_repairs(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    store = TableStore(spark)
    facts = store.read(FACT_TABLE).count() if store.exists(FACT_TABLE) else 0
    got = jobs.repair_rejected_lines(spark, folder)
    lines = ingest.classify_lines(jobs.load_export_lines(spark, folder)).collect()
    places = [RAW_FIELDS.index(name) for name in repair.KNOWN_FIELDS]
    known = {p: {r.fields[p] for r in lines if r.status == "loaded"} for p in places}
    want, texts = [], {}
    for r in lines:
        if r.status not in ingest.REJECT_REASONS:
            continue
        fits = []
        if r.status == "bad_number" and len(r.fields) == 22:
            for i in range(21):
                fields = r.fields[:i] + [f"{r.fields[i]},{r.fields[i + 1]}"] + r.fields[i + 2 :]
                if all(fields[p] in known[p] for p in places):
                    fits.append(fields)
        texts[(r.file_name, r.line_no, r.status)] = fits
        want.append((r.file_name, r.line_no, r.status))
    rows = got.collect()
    assert sorted(want) == sorted((r.file_name, r.line_no, r.reject_reason) for r in rows)
    # What each candidate's amounts read as is left to the ingest itself, given the joined field in quotes.
    candidates = [(*key, i, ",".join('"' + f.replace('"', '""') + '"' for f in fields)) for key, fits in texts.items() for i, fields in enumerate(fits)]
    fitting = defaultdict(list)
    if candidates:
        table = spark.createDataFrame(candidates, "file_name string, key long, reason string, i int, line string").withColumn("line_no", F.lit(2))
        for r in ingest.fact_rows(ingest.classify_lines(table), "file_name", "key").collect():
            fitting[r.file_name, r.key].append(tuple(r)[2:])
    for r in rows:
        fits = fitting[r.file_name, r.line_no] if r.reject_reason == "bad_number" else []
        distinct = set(map(repr, fits))
        assert r.is_repaired == (len(texts[r.file_name, r.line_no, r.reject_reason]) >= 1 and len(distinct) == 1 and len(fits) == 1)
        assert repr(tuple(r[c] for c in FACT_COLUMNS)) == (repr(fits[0]) if r.is_repaired else repr((None,) * 8))
    repaired = sum(r.is_repaired for r in rows)
    assert repaired and store.read(jobs.QUARANTINE_TABLE).count() == len(rows) - repaired
    assert store.read(FACT_TABLE).count() == facts + repaired


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_retention(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    months = defaultdict(set)
    for r in profiles.latest_rows(jobs.load_export_lines(spark, folder), "customer_id").collect():
        if r.customer_id and r.Order_Date:
            months[r.customer_id].add(12 * r.Order_Date.year + r.Order_Date.month - 1)
    want = defaultdict(int)
    for own in months.values():
        for month in own:
            want[min(own), month - min(own)] += 1
    got = jobs.customer_retention(spark, folder).collect()
    assert {(12 * r.cohort_month.year + r.cohort_month.month - 1, r.months_since): r.n_active for r in got} == want
    for r in got:
        assert r.n_customers == want[12 * r.cohort_month.year + r.cohort_month.month - 1, 0] and r.retention == r.n_active / r.n_customers


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_products_together(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    orders = defaultdict(set)
    for r in profiles.latest_rows(jobs.load_export_lines(spark, folder), "product_id").collect():
        if r.Order_ID and r.product_id:
            orders[r.Order_ID].add(r.product_id)
    check_pairs(jobs.products_bought_together(spark, folder).collect(), orders)


def test_products_of_large_orders(spark):
    """Made-up orders that share many products with the largest one."""
    orders = {"a": {f"p{i}" for i in range(40)}, "b": {f"p{i}" for i in range(20)}, "c": {"p1", "p3", "z"}, "d": {"z", "p1"}, "e": {"z"}}
    rows = [(order, product) for order, products in orders.items() for product in products]
    check_pairs(customers.products_bought_together(spark.createDataFrame(rows, "Order_ID string, product_id string")).collect(), orders)


def check_pairs(got, orders):
    single, pairs = defaultdict(int), defaultdict(int)
    for products in orders.values():
        for p in products:
            single[p] += 1
        for pair in combinations(sorted(products), 2):
            pairs[pair] += 1
    want = {pair: (n, single[pair[0]], single[pair[1]]) for pair, n in pairs.items() if n >= 2}
    assert {(r.product_a, r.product_b): (r.n_orders, r.n_orders_a, r.n_orders_b) for r in got} == want
    assert all(abs(r.lift - r.n_orders * len(orders) / (r.n_orders_a * r.n_orders_b)) < 1e-9 for r in got)

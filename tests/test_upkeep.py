"""Summaries corrected by changed rows, against a full rebuild."""

import math

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import summaries
from tallyspark.plans import ingest as jobs
from tallyspark.plans.reports import FACT_TABLE, load_facts
from tallyspark.sources.tables import TableStore

MEASURES = ["total_sales", "total_profit", "total_quantity", "avg_profit_margin"]


def same(a, b, places):
    return a == b or (math.isnan(a) and math.isnan(b)) or abs(a - b) < 1.01 * 10**-places


def compare(got, rebuilt, period):
    got, want = ({tuple(r[c] for c in period): r for r in rows} for rows in (got, rebuilt))
    assert set(got) == set(want)
    for key, row in want.items():
        assert all(same(got[key][m], row[m], places) for m, places in zip(MEASURES, (2, 2, 9, 4))), (key, got[key], row)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_summaries_equal_rebuild_after_merge(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = jobs.summaries_after_merge(spark, folder).collect()
    merged = TableStore(spark).read(FACT_TABLE)
    for grain, build, period in (("month", summaries.monthly_sales, ["year", "month"]), ("year", summaries.yearly_sales, ["year"])):
        own = [r for r in got if r.grain == grain]
        compare(own, build(merged).collect(), period)
        compare(TableStore(spark).read(f"{grain}ly_sales").collect(), own, period)
        exports = TableStore(spark).read(jobs.UPSERT_TABLE)
        assert sum(r.n_added for r in own) == exports.count()
        gone = load_facts(spark, folder).join(exports, "Row_ID", "left_semi")
        assert sum(r.n_removed for r in own) == gone.count()

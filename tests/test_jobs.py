"""Jobs that write tables: the daily refresh, the stored model, incremental months."""

import math

import pytest
from pyspark.sql import functions as F
from tallyspark.plans import forecasting, reports
from tallyspark.sources.tables import TableStore
from tests.conftest import DATA_ROOT

SMALL = f"{DATA_ROOT}/sf0.001"


def _export(sales, row_id="new-1"):
    """A made-up export line of 1 March 2019."""
    return f"{row_id},NE-1,3/1/2019,3/2/2019,Air,C,N,S,US,X,Y,1,E,P,Office,Paper,Pen,{sales},1,0,5"


def test_stored_model_forecasts_the_same(spark):
    summary = forecasting.fit_forecast_model(spark, SMALL).collect()[0]
    assert summary.status == "ok" and summary.n_obs >= 3
    first = forecasting.forecast_results(spark, SMALL).collect()
    again = forecasting.forecast_sales(TableStore(spark)).orderBy("step").collect()
    assert first == again and len(first) == 6
    months = [r.month for r in first]
    assert months == sorted(months) and months[0] > summary.last_month
    se = [r.standard_error for r in first]
    assert all(b >= a for a, b in zip(se, se[1:]))


def test_incremental_refresh_touches_only_new_months(spark):
    fact = spark.read.parquet(f"{SMALL}/fact_lines.parquet")
    late = F.col("loaded_at") >= F.lit(reports.DEFAULT_CUTOFF)
    # Marks the stored rows, so that one that was computed again would show.
    old = reports.summaries.monthly_sales(fact.filter(~late)).withColumn("total_sales", F.lit(-1.0))
    refreshed = reports.refresh_months(fact, fact.filter(late))
    touched = {(r.year, r.month) for r in refreshed.collect()}
    assert touched == {tuple(r) for r in fact.filter(late).select(F.year("Order_Date"), F.month("Order_Date")).distinct().collect()}
    rows = reports.with_refreshed(old, refreshed).collect()
    periods = [(r.year, r.month) for r in rows]
    assert len(set(periods)) == len(periods) and {(r.year, r.month) for r in old.collect()} | touched == set(periods)
    assert {(r.year, r.month) for r in rows if r.total_sales == -1} == set(periods) - touched != set()


def test_earlier_refresh_result_stays_readable(spark):
    first = reports.incremental_monthly_refresh(spark, SMALL)
    rows = first.count()
    reports.incremental_monthly_refresh(spark, SMALL)
    assert first.count() == rows and len(first.collect()) == rows

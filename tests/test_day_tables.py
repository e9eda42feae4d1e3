"""Rolling figures from day summaries, and the copy clustered by day and order, against the fact rows."""

import math

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators import sketches
from tallyspark.plans import reports
from tallyspark.sources.tables import TableStore


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_rolling_figures(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    fact = pd.read_parquet(f"{folder}/fact_lines.parquet").dropna(subset="Order_Date")
    fact["day"] = pd.to_datetime(fact["Order_Date"])
    fact = fact.sort_values("day")
    got = reports.rolling_30_day_kpis(spark, folder).toPandas()
    assert len(got) == fact["day"].nunique()
    for row in got.itertuples():
        day = pd.Timestamp(row.day)
        low, high = fact["day"].searchsorted(day - pd.Timedelta(days=29)), fact["day"].searchsorted(day, side="right")
        own = fact.iloc[low:high]
        sales = np.sort(own["Sales"][np.isfinite(own["Sales"])].to_numpy())
        orders = own["Order_ID"].nunique()
        assert row.n_rows == len(own) and abs(row.n_orders_approx - orders) <= (1 if orders < 20 else 0.05 * orders)
        assert math.isclose(row.total_sales, math.fsum(sales), abs_tol=1e-6)
        for q, value in ((0.5, row.p50_sales), (0.9, row.p90_sales)):
            ranks = np.searchsorted(sales, value) + 1, np.searchsorted(sales, value, side="right")
            assert ranks[0] <= ranks[1]  # the value occurs
            want = math.ceil(q * len(sales))
            assert ranks[0] - 0.01 * len(sales) <= want <= ranks[1] + 0.01 * len(sales)


def test_days_without_finite_sales(spark):
    rows = [("2019-01-01", "", float("nan")), ("2019-01-01", "a", float("inf")), ("2019-03-01", "a", 2.0), (None, "b", 1.0)]
    fact = spark.createDataFrame(rows, "day string, Order_ID string, Sales double").selectExpr("cast(day as date) Order_Date", "Order_ID", "Sales")
    got = sketches.rolling_figures(sketches.day_summaries(fact)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 0.0, 2, None, None), (1, 2.0, 1, 2.0, 2.0)]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_clustered_copy(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    files = reports.clustered_copy(spark, folder).toPandas()
    fact = spark.read.parquet(f"{folder}/fact_lines.parquet")
    copy = TableStore(spark).read(reports.CLUSTERED_FACT_TABLE).select(fact.columns)
    assert copy.exceptAll(fact).isEmpty() and copy.count() == fact.count()
    assert len(files) == 64 and files["n_rows"].max() <= files["n_rows"].mean() + 1
    for column, low, high in (("Order_Date", "min_order_date", "max_order_date"), ("Order_ID", "min_order_id", "max_order_id")):
        values = [r[0] for r in fact.select(column).distinct().collect() if r[0] is not None]
        ranges = [(a, b) for a, b in zip(files[low], files[high]) if a is not None]
        assert np.mean([sum(a <= v <= b for a, b in ranges) for v in values]) <= 16

"""Category and customer reports on made-up export lines, and the forecast checks that build on stored models."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyspark.operators import profiles, series
from tallyspark.plans import forecasting
from tallyspark.schemas import RAW_FIELDS


def line(row, order, day, sales, profit, **other):
    values = dict.fromkeys(RAW_FIELDS, "x") | other
    cells = [values[name] for name in RAW_FIELDS]
    cells[0], cells[1], cells[2], cells[3] = row, order, day, day
    cells[17], cells[18], cells[20] = sales, "1", profit
    return ",".join(cells)


def exports(spark):
    ann = {"customer_id": "A", "customer_name": "Ann", "segment": "Home", "category": "Toys", "sub_category": "Kites", "region": "East"}
    bob = {"customer_id": "", "customer_name": "Bob", "segment": "Shop", "category": "Toys", "sub_category": "Balls", "region": "East"}
    first = ["header", line("1", "o1", "2020-01-05", "10", "-1", **ann), line("2", "o1", "2020-01-05", "nan", "1", **ann),
             line("3", "o2", "2020-03-01", "7.25", "2", **bob)]
    resent = ["header", line("1", "o1", "2020-01-06", "12.5", "3", **(ann | {"customer_name": "Anne"})), "short,row"]
    rows = [(name, n, text, datetime(2020, 5, day)) for name, day, texts in (("a", 1, first), ("b", 2, resent)) for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp_ntz")


def test_category_profit(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in profiles.category_profit(exports(spark)).collect()}
    assert got == {
        ("Toys", "Kites", "East"): (2, 1, 12.5, 3.0, 0), ("Toys", "Kites", None): (2, 1, 12.5, 3.0, 0),
        ("Toys", "Balls", "East"): (1, 0, 7.25, 2.0, 0), ("Toys", "Balls", None): (1, 0, 7.25, 2.0, 0),
        ("Toys", None, None): (3, 1, 19.75, 5.0, 0), (None, None, None): (3, 1, 19.75, 5.0, 0),
    }


def test_customer_profile(spark):
    got = {tuple(r) for r in profiles.customer_profile(exports(spark)).collect()}
    assert got == {
        ("A", "Anne", "Home", date(2020, 1, 5), date(2020, 1, 6), 1, 2, 12.5, 3.0),
        ("", "Bob", "Shop", date(2020, 3, 1), date(2020, 3, 1), 1, 1, 7.25, 2.0),
    }


def test_reloaded_model_gives_the_same_forecast(spark, sf001):
    got = forecasting.forecast_model_reload(spark, sf001).collect()
    assert sorted(r.step for r in got) == [1, 2, 3, 4, 5, 6] and all(r.is_identical for r in got)


def test_accuracy_summary_adds_up(spark, sf001):
    got = forecasting.forecast_accuracy_summary(spark, sf001).collect()
    (total,) = [r for r in got if r.p is None]
    filled = series.fill_series_gaps(forecasting.load_series(spark, sf001))
    assert total.n_series == filled.groupBy("series_id").count().where(F.col("count") >= 18).count()
    assert total.n_series == sum(r.n_series for r in got if r.p is not None)
    assert all(r.mean_mape >= 0 and 0 <= r.mean_coverage <= 1 for r in got)

"""Physical plans: pushed filters, pruned columns, no Python in the ingest, pruned day folders."""

import contextlib
import io
from datetime import date

from tallyspark.operators import ingest, summaries
from tallyspark.plans import reports


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_high_value_filter_reaches_the_scan(spark, sf001):
    text = plan(summaries.high_value_orders(spark.read.parquet(f"{sf001}/fact_lines.parquet")))
    assert "GreaterThan(Sales,200.0)" in text
    assert "Row_ID" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_monthly_sales_reads_only_its_columns(spark, sf001):
    text = plan(summaries.monthly_sales(spark.read.parquet(f"{sf001}/fact_lines.parquet")))
    schema = text.split("ReadSchema:")[1].splitlines()[0]
    assert "Row_ID" not in schema and "loaded_at" not in schema and "Order_Date" in schema
    assert "partial_sum" in text


def test_ingest_has_no_python(spark, sf001):
    text = plan(ingest.ingest_rows(spark.read.parquet(f"{sf001}/export_lines.parquet")))
    assert "Python" not in text and "ArrowEval" not in text


def test_date_range_reaches_the_scan(spark, sf001):
    text = plan(reports.lines_in_date_range(spark, sf001, date(2017, 11, 1), date(2017, 11, 3)))
    assert "GreaterThanOrEqual(Order_Date,2017-11-01)" in text

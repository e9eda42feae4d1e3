"""Property tests: known values are written out as export text and must be read back."""

import csv
import io
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions import amounts
from tallyspark.functions.csvfields import split_fields
from tallyspark.functions.dates import with_dates

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
FIELD = st.text(st.sampled_from(list('ab ,"\t') + ["é", "€", " ", "\x85"]), max_size=8)

AMOUNT_STYLES = (
    lambda cents: f"{cents / 100:.2f}",
    lambda cents: f"{cents / 100:.4f}",
    lambda cents: f"  {cents / 100:.2f}\t",
    lambda cents: f'"{cents / 100:,.2f}"',
    lambda cents: f"${cents / 100:,.2f}",
)
# Days after the 12th can't be taken for months, so each text has one reading.
DATE_STYLES = (
    lambda d: f"{d.month}-{d.day}-{d.year}",
    lambda d: f"{d.day:02}-{d.month:02}-{d.year}",
    lambda d: f"{d.year}-{d.month:02}-{d.day:02}",
    lambda d: f"{d.month}/{d.day}/{d.year}",
    lambda d: f"{d.day}/{d.month}/{d.year}",
    lambda d: f' "{d.year}/{d.month}/{d.day}" ',
    lambda d: f"{d.month}-{d.day}-{d.year % 100:02}",
    lambda d: f"{d.day}-{d.month}-{d.year % 100:02}",
)


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=2, max_size=6), min_size=50, max_size=120))
def test_written_fields_are_read_back(spark, rows):
    lines = []
    for fields in rows:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append(out.getvalue())
    df = spark.createDataFrame(list(enumerate(lines)), "i long, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    assert [got[i] for i in range(len(rows))] == rows


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.sampled_from(AMOUNT_STYLES)), min_size=50, max_size=120))
def test_written_amounts_are_read_back(spark, values):
    df = spark.createDataFrame([(i, style(cents)) for i, (cents, style) in enumerate(values)], "i long, v string")
    staged = df.withColumn("c", amounts.clean_amount_text(F.col("v")))
    got = {r.i: r.a for r in staged.select("i", amounts.amount_from_clean(F.col("c")).alias("a")).collect()}
    assert [got[i] for i in range(len(values))] == [cents / 100 for cents, _ in values]


@SETTINGS
@given(st.lists(st.tuples(
    st.builds(date, st.integers(1970, 2067), st.integers(1, 12), st.integers(13, 28)), st.sampled_from(DATE_STYLES),
), min_size=50, max_size=150))
def test_written_dates_are_read_back(spark, values):
    # Two-digit years stand for 1969 to 2068.
    df = spark.createDataFrame([(i, style(d)) for i, (d, style) in enumerate(values)], "i long, v string")
    got = {r.i: r.d for r in with_dates(df, d=F.col("v")).select("i", "d").collect()}
    assert [got[i] for i in range(len(values))] == [d for d, _ in values]

"""Date layouts chosen per file, against a version in plain Python."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.dates import LAYOUTS
from tallyspark.operators import ingest, layouts
from tallyspark.plans import ingest as jobs


def read(text, layout):
    pattern = re.escape(layout).replace("YYYY", "(?P<Y>[0-9]{4})").replace("YY", "(?P<Z>[0-9]{2})").replace("M", "(?P<M>[0-9]{1,2})").replace("D", "(?P<D>[0-9]{1,2})")
    found = re.fullmatch(pattern, (text or "").strip().replace('"', ""))
    if not found:
        return None
    part = {k: int(v) for k, v in found.groupdict().items()}
    try:
        return date(part["Y"] if "Y" in part else part["Z"] + (1900 if part["Z"] >= 69 else 2000), part["M"], part["D"])
    except ValueError:
        return None


def choose(lines):
    def score(layout):
        sensible = known = 0
        for order, ship, landed in lines:
            order, ship = read(order, layout), read(ship, layout)
            known += order is not None
            sensible += order is not None and ship is not None and order <= landed.date() and timedelta(0) <= ship - order <= timedelta(30)
        return sensible, known, -LAYOUTS.index(layout)

    return max(LAYOUTS, key=score)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_layouts_equal_plain_version(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    lines = jobs.load_export_lines(spark, folder)
    loaded = ingest.classify_lines(lines).filter(F.col("status") == "loaded")
    texts = loaded.select("file_name", "line_no", "landed_at", ingest.field(2).alias("order"), ingest.field(3).alias("ship")).collect()
    files = defaultdict(list)
    for r in texts:
        files[r.file_name].append((r.order, r.ship, r.landed_at))
    chosen = {name: choose(own) for name, own in files.items()}
    want = sorted(((r.file_name, r.line_no, chosen[r.file_name], read(r.order, chosen[r.file_name]), read(r.ship, chosen[r.file_name])) for r in texts), key=repr)
    got = jobs.ingest_with_file_layouts(spark, folder)
    assert sorted(map(tuple, got.select("file_name", "line_no", "date_layout", "Order_Date", "Ship_Date").collect()), key=repr) == want
    others = ["Row_ID", "Order_ID", "Sales", "Quantity", "Profit", "Profit_Margin"]
    plain = ingest.ingest_rows(lines).select(others).collect()
    assert sorted(map(repr, got.select(others).collect())) == sorted(map(repr, plain))


def test_day_first_file_with_small_days(spark):
    """A made-up file whose days are all 12 or less: only the landing date and the ship dates give it away."""
    filler = ",".join(["x"] * 13)
    lines = [f"{i},O,{day:02}-03-2017,{day + 1:02}-03-2017,{filler},10,1,0,1" for i, day in enumerate(range(1, 12))]
    rows = [("a.csv", i + 2, line, datetime(2017, 3, 20)) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp_ntz")
    loaded = layouts.with_readings(ingest.classify_lines(table))
    got = layouts.with_file_dates(loaded).orderBy("line_no").collect()
    assert {r.date_layout for r in got} == {"D-M-YYYY"} and [r.Order_Date for r in got] == [date(2017, 3, d) for d in range(1, 12)]

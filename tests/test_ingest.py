"""Ingest of hand-made export files with known results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import ingest

# A made-up dirty export file: 13 filler fields with a quoted comma and a
# doubled quote stand between the dates and the amounts.
FILLER = 'Standard,C-1,Ann Lee,Consumer,US,Austin,Texas,73301,Central,P-1,Furniture,Chairs,"Chair, 18"" seat"'
DIRTY = [
    "Row ID,Order ID,Order Date,Ship Date,<M>,Sales,Quantity,Discount,Profit",
    "1,O-1,1/5/2017,1/9/2017,<M>,250.00,2,0,50.00",
    '2,O-1,01-05-2017,2017-01-09,<M>,"$1,000.00",3.9,0.2,-100.00',
    "3,O-2,13/01/2017,2017/01/15,<M>,200,1,0,0",
    "4,O-3,03-04-17,13-04-17,<M>, 50 ,4,0,",
    "5,O-4,15-03-2017,,<M>,,,0,10",
    "6,O-5,3/4/17,soon,<M>,400,1,0,100",
    "7,O-6,12-31-69,01-02-68,<M>,100,-2.7,0,25,extra",
    "8,,2018-2-1,2018-2-3,<M>,200.01,1,x,-200.01",
    " ROW_ID ,Order ID,Order Date,Ship Date,<M>,Sales,Quantity,Discount,Profit",
    ",O-7,1/5/2017,1/9/2017,<M>,10,1,0,1",
    "9,O-8,1/5/2017,1/9/2017,<M>,10,1,0",
    "",
    "10,O-9,1/5/2017,1/9/2017,<M>,(12.50),1,0,1",
    "11,O-10,1/5/2017,1/9/2017,<M>,10,nan,0,1",
    "12,O-11,1/5/2017,1/9/2017,<M>,12d,1,0,1",
]


@pytest.fixture
def dirty_lines(spark):
    rows = [("made_up/dirty.csv", i + 1, line.replace("<M>", FILLER), datetime(2018, 3, 1))
            for i, line in enumerate(DIRTY)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp_ntz")


def test_dirty_file_rows(spark, dirty_lines):
    got = ingest.ingest_rows(dirty_lines).orderBy(F.col("Row_ID").cast("int")).collect()
    d = date
    expected = [
        ("1", "O-1", d(2017, 1, 5), d(2017, 1, 9), 250.0, 2, 50.0, 0.2),
        ("2", "O-1", d(2017, 1, 5), d(2017, 1, 9), 1000.0, 3, -100.0, -0.1),
        ("3", "O-2", d(2017, 1, 13), d(2017, 1, 15), 200.0, 1, 0.0, 0.0),
        ("4", "O-3", d(2017, 3, 4), d(2017, 4, 13), 50.0, 4, 0.0, 0.0),
        ("5", "O-4", d(2017, 3, 15), None, 0.0, 0, 10.0, 0.0),
        ("6", "O-5", None, None, 400.0, 1, 100.0, 0.25),
        ("7", "O-6", d(1969, 12, 31), d(2068, 1, 2), 100.0, -2, 25.0, 0.25),
        ("8", "", d(2018, 2, 1), d(2018, 2, 3), 200.01, 1, -200.01, -1.0),
    ]
    assert [tuple(r) for r in got] == expected


def test_dirty_file_rejects(spark, dirty_lines):
    counts = {r.reject_reason: r.n_lines for r in ingest.reject_report(dirty_lines).collect()}
    assert counts == {"header_or_blank_id": 2, "short_row": 1, "bad_number": 3}
    summary = ingest.file_load_summary(dirty_lines).collect()[0]
    assert (summary.n_lines, summary.n_skipped, summary.n_loaded) == (16, 2, 8)
    assert summary.n_lines == (summary.n_skipped + summary.n_loaded + summary.n_short_row
                               + summary.n_header_or_blank_id + summary.n_bad_number)
    assert summary.n_null_order_date == 1


def test_quarantine_keeps_text(spark, dirty_lines):
    bad = ingest.quarantine_lines(dirty_lines).orderBy("line_no").collect()
    assert [r.line_no for r in bad] == [10, 11, 12, 14, 15, 16]
    assert bad[0].line.startswith(" ROW_ID ")


def export_line(row_id, sales="1", quantity="1", profit="1", name="Desk", ordered="2017-01-05"):
    return f"{row_id},O,{ordered},2017-01-06,S,C,N,Seg,US,City,St,1,R,P,Cat,Sub,{name},{sales},{quantity},0,{profit}"


def export_file(spark, lines, name="made_up/file.csv", landed=datetime(2018, 1, 1)):
    rows = [(name, i + 1, line, landed) for i, line in enumerate(["header", *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp_ntz")


def test_odd_amounts(spark):
    # Made-up amounts at the edges of what counts as a number.
    good = {"1": ("1_000.5", "３", "2"), "2": (".5", "5.", "+1E-3"), "3": ("-nan", "3.9", ""), "4": ("1e999", "-2.7", "-inf")}
    bad = {"5": ("5", "1e30", "0"), "6": ("0x1p3", "1", "0"), "7": ("5%", "1", "0"), "8": ("1", "nan", "0"), "9": ("1", "1", "(12.50)")}
    lines = export_file(spark, [export_line(i, *own) for i, own in (good | bad).items()])
    got = {r.Row_ID: (r.Sales, r.Quantity, r.Profit) for r in ingest.ingest_rows(lines).collect()}
    assert math.isnan(got.pop("3")[0])
    assert got == {"1": (1000.5, 3, 2.0), "2": (0.5, 5, 0.001), "4": (math.inf, -2, -math.inf)}
    assert [(r.reject_reason, r.n_lines) for r in ingest.reject_report(lines).collect()] == [("bad_number", 5)]


def test_text_around_quotes(spark):
    ids = {'"a"b': "ab", '"a"b\u2028c': "ab\u2028c", 'a"b': 'a"b', '"a""b"': 'a"b', '"a,b"': "a,b"}
    lines = export_file(spark, [export_line(text) for text in ids] + [export_line("cr") + "\r"])
    assert {r.Row_ID for r in ingest.ingest_rows(lines).collect()} == {*ids.values(), "cr"}


@pytest.mark.parametrize("text", ["", "soon", "31/02/2017", "3/4/17", "1/5/2017 10:00", "2017-13-13", "0000-01-01"])
def test_unreadable_dates_keep_the_row(spark, text):
    assert [r.Order_Date for r in ingest.ingest_rows(export_file(spark, [export_line(1, ordered=text)])).collect()] == [None]


def test_duplicate_files_exact(spark):
    t0, t1, t2 = datetime(2018, 1, 1), datetime(2018, 1, 2), datetime(2018, 1, 3)
    # Made-up files: b resends a; c holds a's lines in another order; d resends a
    # and lands at the same time as b.
    files = {"a": (t0, ["h", "1,x", "2,y"]), "b": (t1, ["h", "1,x", "2,y"]),
             "c": (t1, ["h", "2,y", "1,x"]), "d": (t1, ["h", "1,x", "2,y"]), "e": (t2, ["h"])}
    rows = [(name, i + 1, line, ts) for name, (ts, lines) in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp_ntz")
    got = sorted((r.file_name, r.original, r.n_lines) for r in ingest.duplicate_export_files(df).collect())
    assert got == [("b", "a", 3), ("d", "a", 3)]


def test_duplicate_files_match_sql(spark):
    from tests.conftest import DATA_ROOT
    from tests.oracle import assert_same, duck

    data_dir = f"{DATA_ROOT}/sf0.1"
    lines = spark.read.parquet(f"{data_dir}/export_lines.parquet")
    got = ingest.duplicate_export_files(lines).toPandas()
    expected = duck(ingest.DUPLICATE_EXPORT_FILES_SQL, data_dir)
    assert len(expected) >= 1
    assert_same(got, expected, keys=["file_name"])


def test_date_pattern_usage(spark):
    # 5 January or 1 May: month-first wins, but the date is ambiguous unless both readings agree.
    ordered = ["1/5/2017", "2/2/2017", "1/25/2017", "25/1/2017", "2017-01-05", "never"]
    lines = export_file(spark, [export_line(i, ordered=d) for i, d in enumerate(ordered)])
    got = {r.pattern: (r.n_lines, r.n_ambiguous) for r in ingest.date_pattern_usage(lines).collect()}
    assert got == {"M/D/YYYY": (3, 1), "D/M/YYYY": (1, 0), "YYYY-M-D": (1, 0), "none": (1, 0)}


def test_late_rows(spark):
    ordered = {"on_time": "2017-12-02", "late": "2017-12-01", "later": "12/13/2016", "undated": ""}
    lines = export_file(spark, [export_line(i, ordered=d) for i, d in ordered.items()])
    got = {r.Row_ID: r.days_late for r in ingest.late_export_rows(lines).collect()}
    assert got == {"late": 31, "later": 384}

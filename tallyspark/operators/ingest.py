"""Ingest of landed export lines: split, clean, classify, and typed fact rows.

Input is a DataFrame of export lines ``(file_name, line_no, line, landed_at)``,
one row per physical line of a landed CSV file (see
:func:`tallyspark.sources.exports.read_export_files` for reading raw files).

Every line gets exactly one status:

* ``skipped``: line 1 of its file, whatever it holds, or an empty line;
* ``short_row``: fewer than 21 fields;
* ``header_or_blank_id``: first field, stripped and lower-cased, is
  ``row id``, ``row_id`` or empty (repeated headers, blank ids);
* ``bad_number``: Sales, Quantity or Profit text is unreadable;
* ``loaded``: becomes one fact row.

Parsing is a single narrow stage of JVM expressions: no shuffle and no
Python worker, so it scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import amounts, dates
from tallyspark.functions.csvfields import split_fields, strip_line_end
from tallyspark.functions.staging import spread, stage
from tallyspark.functions.text import py_strip
from tallyspark.schemas import FACT_COLUMNS, RAW_FIELDS

SKIPPED, LOADED = "skipped", "loaded"
SHORT_ROW, HEADER_OR_BLANK_ID, BAD_NUMBER = "short_row", "header_or_blank_id", "bad_number"
REJECT_REASONS = (SHORT_ROW, HEADER_OR_BLANK_ID, BAD_NUMBER)
# First-field values, after strip and lower-case, that mark a header or blank id.
HEADER_IDS = ("row id", "row_id", "")
N_FIELDS = len(RAW_FIELDS)


def field(i: int) -> Column:
    """The ``i``-th (0-based) field of the split line; null when the line is shorter."""
    return F.get(F.col("fields"), F.lit(i))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``status`` and the parsed amounts to each line.

    Parsing runs in stages (:func:`~tallyspark.functions.staging.stage`):
    split, clean the texts, read them, so each regular expression runs once
    per line.  Dates don't affect the status: :func:`with_order_dates` reads
    them for the lines that need them.
    """
    df = stage(spread(lines), fields=split_fields(F.col("line")))
    df = with_amounts(stage(df, _first=py_strip(F.coalesce(field(0), F.lit("")))))
    empty = strip_line_end(F.coalesce(F.col("line"), F.lit(""))) == ""
    status = (
        F.when((F.col("line_no") == 1) | empty, SKIPPED)
        .when(F.size("fields") < N_FIELDS, SHORT_ROW)
        .when(F.lower(F.col("_first")).isin(*HEADER_IDS), HEADER_OR_BLANK_ID)
        .when(~F.col("amounts_ok"), BAD_NUMBER)
        .otherwise(LOADED)
    )
    return df.select(
        *lines.columns,
        "fields",
        status.alias("status"),
        "amounts_ok", "sales", "quantity", "profit",
    )


def with_amounts(df: DataFrame) -> DataFrame:
    """Read ``sales``, ``quantity`` and ``profit`` from ``fields``; all are null unless all can be read (``amounts_ok``)."""
    places = {"_sales": 17, "_quantity": 18, "_profit": 20}
    read = stage(df, **{f"{name}_text": amounts.clean_amount_text(field(i)) for name, i in places.items()})
    read = stage(read, **{name: amounts.amount_from_clean(F.col(f"{name}_text")) for name in places})
    quantity = amounts.quantity_from_value(F.col("_quantity"))
    amounts_ok = F.col("_sales").isNotNull() & quantity.isNotNull() & F.col("_profit").isNotNull()
    return read.select(
        *df.columns,
        amounts_ok.alias("amounts_ok"),
        F.when(amounts_ok, F.col("_sales")).alias("sales"),
        F.when(amounts_ok, quantity).alias("quantity"),
        F.when(amounts_ok, F.col("_profit")).alias("profit"),
    )


def with_order_dates(classified: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``ship_date``; null where no date layout reads the text."""
    return dates.with_dates(classified, order_date=field(2), ship_date=field(3))


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Lines the ingest accepts as data rows (before the amount check)."""
    return classified.filter(F.col("status").isin(LOADED, BAD_NUMBER))


def split_export_lines(lines: DataFrame) -> DataFrame:
    """The 21 raw text fields of every accepted data line, untrimmed."""
    kept = accepted_lines(classify_lines(lines))
    return kept.select(
        "file_name", "line_no",
        *[field(i).alias(name) for i, name in enumerate(RAW_FIELDS)],
    )


def clean_amounts(lines: DataFrame) -> DataFrame:
    """Sales, quantity and profit of every accepted line, and whether they read."""
    kept = accepted_lines(classify_lines(lines))
    return kept.select(
        "file_name", "line_no", "sales", "quantity", "profit",
        F.when(F.col("amounts_ok"), amounts.profit_margin(F.col("profit"), F.col("sales")))
        .alias("profit_margin"),
        "amounts_ok",
    )


def normalize_dates(lines: DataFrame) -> DataFrame:
    """Order and ship dates of every accepted line; unreadable dates are null."""
    kept = with_order_dates(accepted_lines(classify_lines(lines)))
    return kept.select("file_name", "line_no", "order_date", "ship_date")


def fact_rows(classified: DataFrame, *keep: str) -> DataFrame:
    """Typed fact rows of the loaded lines, plus any ``keep`` columns."""
    loaded = with_order_dates(classified.filter(F.col("status") == LOADED))
    return typed_rows(loaded.withColumnsRenamed({"order_date": "Order_Date", "ship_date": "Ship_Date"}), *keep)


def typed_rows(loaded: DataFrame, *keep: str) -> DataFrame:
    """Typed fact rows of loaded lines whose ``Order_Date`` and ``Ship_Date`` are known, plus any ``keep`` columns."""
    return loaded.select(
        *keep,
        field(0).alias("Row_ID"),
        field(1).alias("Order_ID"),
        "Order_Date",
        "Ship_Date",
        F.col("sales").alias("Sales"),
        F.col("quantity").alias("Quantity"),
        F.col("profit").alias("Profit"),
        amounts.profit_margin(F.col("profit"), F.col("sales")).alias("Profit_Margin"),
    )


def ingest_rows(lines: DataFrame) -> DataFrame:
    """The eight typed fact columns of every line the ingest loads."""
    return fact_rows(classify_lines(lines)).select(*FACT_COLUMNS)


def reject_report(lines: DataFrame) -> DataFrame:
    """Number of dropped lines per reason; reasons that never occur have no row."""
    classified = classify_lines(lines).filter(F.col("status").isin(*REJECT_REASONS))
    return (
        classified.groupBy(F.col("status").alias("reject_reason"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every dropped line with its reason and original text, for correction."""
    classified = classify_lines(lines).filter(F.col("status").isin(*REJECT_REASONS))
    return classified.select(
        "file_name", "line_no", "line", F.col("status").alias("reject_reason"), "landed_at",
    )


def file_load_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, skipped lines, loaded rows and drops by reason.

    For every file ``n_lines = n_skipped + n_loaded + n_short_row +
    n_header_or_blank_id + n_bad_number``.
    """
    classified = dates.with_dates(classify_lines(lines), order_date=field(2))
    status = F.col("status")

    def count_if(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    return classified.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        count_if(status == SKIPPED).alias("n_skipped"),
        count_if(status == LOADED).alias("n_loaded"),
        count_if(status == SHORT_ROW).alias("n_short_row"),
        count_if(status == HEADER_OR_BLANK_ID).alias("n_header_or_blank_id"),
        count_if(status == BAD_NUMBER).alias("n_bad_number"),
        count_if((status == LOADED) & F.col("order_date").isNull()).alias("n_null_order_date"),
    )


def date_pattern_usage(lines: DataFrame) -> DataFrame:
    """Per file and date layout: loaded lines whose order date it read.

    ``pattern`` names the first layout that reads the order date text, or
    ``none``.  A line is ambiguous when a later layout also reads the text
    as a different date, as happens to day-first files read month-first.
    """
    loaded = classify_lines(lines).filter(F.col("status") == LOADED)
    read = stage(loaded, _text=dates.clean_date_text(field(2)))
    read = stage(read, _numbers=dates.date_numbers(F.col("_text")))
    read = stage(read, _by_month=dates.month_first(F.col("_numbers")), _by_day=dates.day_first(F.col("_numbers")))
    by_month, by_day = F.col("_by_month"), F.col("_by_day")
    name = dates.layout_name(F.col("_text"), F.col("_numbers"), by_month.isNotNull())
    pattern = F.when(by_month.isNull() & by_day.isNull(), "none").otherwise(name)
    return read.groupBy("file_name", pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(by_month != by_day).cast("long").alias("n_ambiguous"),
    )


def late_export_rows(lines: DataFrame, min_days_late: int = 30) -> DataFrame:
    """Loaded rows whose file landed more than ``min_days_late`` days after the order."""
    rows = fact_rows(classify_lines(lines), "file_name", "line_no", "landed_at")
    days_late = F.datediff(F.to_date("landed_at"), F.col("Order_Date"))
    return rows.filter(F.col("Order_Date").isNotNull() & (days_late > min_days_late)).select(
        "file_name", "line_no", "Row_ID", "Order_ID", "Order_Date", "landed_at",
        days_late.cast("int").alias("days_late"),
    )


def duplicate_export_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier landed file (resends).

    Two files have the same content when they have the same lines at every
    line number.  Each file is first reduced to a fingerprint: its line count
    and order-independent sums of three per-line hashes of (line number,
    text), so no file's lines are gathered in one place.  Files sharing a
    fingerprint are candidates; the original of a group is the earliest
    landed, ties going to the smallest name.  Each candidate is then
    confirmed exactly by joining its lines with the original's on the line
    number and requiring every text to match, so a hash collision can never
    report a false resend.
    """
    per_line = lines.select(
        "file_name", "landed_at",
        F.xxhash64("line_no", "line").cast("decimal(38,0)").alias("h1"),
        F.hash("line", "line_no").cast("decimal(38,0)").alias("h2"),
        F.conv(F.substring(F.md5(F.concat_ws("\u0001", F.col("line_no").cast("string"), "line")), 1, 15),
               16, 10).cast("decimal(38,0)").alias("h3"),
    )
    files = per_line.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("h1").alias("h1"), F.sum("h2").alias("h2"), F.sum("h3").alias("h3"),
    )
    key = ["n_lines", "h1", "h2", "h3"]
    groups = files.groupBy(*key).agg(
        F.min(F.struct("landed_at", "file_name")).alias("_orig"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 1)
    candidates = (
        files.join(groups, key)
        .filter(F.col("file_name") != F.col("_orig.file_name"))
        .select("file_name", F.col("_orig.file_name").alias("original"), "landed_at", "n_lines")
    )
    mine = lines.select("file_name", "line_no", "line")
    theirs = lines.select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("o_line"))
    matched = (
        candidates.select("file_name", "original").join(mine, "file_name")
        .join(theirs, ["original", "line_no"])
        .filter(F.col("line").eqNullSafe(F.col("o_line")))
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_matched"))
    )
    return candidates.join(matched, "file_name").filter(
        F.col("n_matched") == F.col("n_lines")
    ).select("file_name", "original", "landed_at", "n_lines")


# DuckDB statement of the resend report over an ``export_lines`` view: whole
# file contents compared as text.
DUPLICATE_EXPORT_FILES_SQL = """
WITH f AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS content
  FROM export_lines GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY content ORDER BY landed_at, file_name) AS rn FROM f)
SELECT r.file_name, o.file_name AS original, r.landed_at, r.n_lines
FROM r JOIN r o ON o.content = r.content AND o.rn = 1 WHERE r.rn > 1
"""

"""Read export date text by the ingest's eight date layouts.

The text has surrounding white space removed and every ``"`` deleted, then
the first layout that matches the whole text and gives a real calendar date
with year 1 or later wins.  M and D have one or two digits, YYYY four and
YY two; YY from 69 to 99 means 19YY, otherwise 20YY.  Month-first layouts
come first, so ``03-04-2017`` is 4 March.  Anything else gives null.

Where the year stands and which separator is used leave a text at most two
layouts: one with the month first and one with the day first.  So a text is
matched once, split at its separators, and cast to a date at most twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.staging import stage
from tallyspark.functions.text import py_strip

#: The layouts in the order in which they are tried.
LAYOUTS = ("M-D-YYYY", "D-M-YYYY", "YYYY-M-D", "M/D/YYYY", "D/M/YYYY", "YYYY/M/D", "M-D-YY", "D-M-YY")

# Year last with four digits, year first with four digits, or (with dashes only) year last with two.
_SHAPE = r"^(?:[0-9]{1,2}([-/])[0-9]{1,2}\1[0-9]{4}|[0-9]{4}([-/])[0-9]{1,2}\2[0-9]{1,2}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{2})\z"


def clean_date_text(col: Column) -> Column:
    """Strip surrounding white space, then delete every double quote."""
    return F.translate(py_strip(F.coalesce(col, F.lit(""))), '"', "")


def date_numbers(clean: Column) -> Column:
    """The three numbers of cleaned date text, as an array of texts; null if no layout has its shape."""
    return F.when(clean.rlike(_SHAPE), F.split(F.translate(clean, "/", "-"), "-"))


def _date(year: Column, month: Column, day: Column) -> Column:
    """The date, or null if the calendar has none."""
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def month_first(numbers: Column) -> Column:
    """The date by the layout that has the month before the day; null if it doesn't read the text."""
    a, b, c = (numbers[i] for i in range(3))
    return F.when(F.length(a) == 4, _date(a, b, c)).otherwise(_date(_full_year(c), a, b))


def day_first(numbers: Column) -> Column:
    """The date by the layout that has the day before the month; null if it doesn't read the text."""
    a, b, c = (numbers[i] for i in range(3))
    return F.when(F.length(a) < 4, _date(_full_year(c), b, a))


def _full_year(year: Column) -> Column:
    century = F.when(F.length(year) == 4, "").when(year >= "69", "19").otherwise("20")
    return F.concat(century, year)


def layout_name(clean: Column, numbers: Column, by_month: Column) -> Column:
    """Name of the layout that reads a text, such as ``M-D-YYYY``, given whether it has the month first."""
    year = F.when(F.length(numbers[2]) == 4, "YYYY").otherwise("YY")
    name = (
        F.when(F.length(numbers[0]) == 4, "YYYY-M-D")
        .when(by_month, F.concat(F.lit("M-D-"), year))
        .otherwise(F.concat(F.lit("D-M-"), year))
    )
    return F.when(clean.contains("/"), F.translate(name, "-", "/")).otherwise(name)


def with_dates(df: DataFrame, **texts: Column) -> DataFrame:
    """``df`` plus one date column per named text column, read by the layouts."""
    df = stage(df, **{f"_numbers_{name}": date_numbers(clean_date_text(text)) for name, text in texts.items()})
    numbers = {name: F.col(f"_numbers_{name}") for name in texts}
    dates = [F.coalesce(month_first(n), day_first(n)).alias(name) for name, n in numbers.items()]
    return df.select("*", *dates).drop(*[f"_numbers_{name}" for name in texts])

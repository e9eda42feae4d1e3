"""One date layout per export file, chosen from the evidence of all its lines.

Read line by line, ``03-04-2017`` is always 4 March. A file of a day-first shop then
gets wrong dates without notice. But a file has one layout throughout, and a wrong one
gives itself away: orders from after the file landed, and ship dates before the order
or long after it. So each file gets the layout under which most of its lines make sense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import dates
from tallyspark.functions.staging import stage
from tallyspark.operators.ingest import field

#: A shipment leaves at most so many days after its order, in a line that makes sense.
MAX_SHIP_DAYS = 30
_READINGS = [f"_{side}_{kind}" for side in ("order", "ship") for kind in ("text", "numbers", "by_month", "by_day")]


def with_readings(loaded: DataFrame) -> DataFrame:
    """Add to loaded lines how each layout that fits reads their two dates.

    A text fits at most two layouts. ``order_dates`` and ``ship_dates`` hold a name and
    a date for both, with a null date where the calendar has none.
    """
    texts = {"order": field(2), "ship": field(3)}
    df = stage(loaded, **{f"_{side}_text": dates.clean_date_text(text) for side, text in texts.items()})
    df = stage(df, **{f"_{side}_numbers": dates.date_numbers(F.col(f"_{side}_text")) for side in texts})

    def readings(side: str) -> Column:
        text, numbers = F.col(f"_{side}_text"), F.col(f"_{side}_numbers")
        ways = (True, dates.month_first(numbers)), (False, dates.day_first(numbers))
        return F.array(*[F.struct(dates.layout_name(text, numbers, F.lit(first)).alias("layout"), date.alias("date")) for first, date in ways])

    return stage(df, order_dates=readings("order"), ship_dates=readings("ship")).drop(*_READINGS)


def read_by(readings: str, layout: Column) -> Column:
    """The date that one layout reads; null where it doesn't fit."""
    both = F.col(readings)
    return F.coalesce(*[F.when(both[i]["layout"] == layout, both[i]["date"]) for i in range(2)])


def file_layouts(read: DataFrame) -> DataFrame:
    """The layout of each file: ``file_name`` and ``date_layout``.

    It is the one by which most lines have an order date no later than the file's
    landing and a ship date up to 30 days after that. Equal ones are told apart by the
    number of order dates they read, then by their order in ``dates.LAYOUTS``.
    """
    counts = []
    for place, name in enumerate(dates.LAYOUTS):
        order, ship = (read_by(f"{side}_dates", F.lit(name)) for side in ("order", "ship"))
        sensible = (order <= F.to_date("landed_at")) & F.datediff(ship, order).between(0, MAX_SHIP_DAYS)
        counts.append(F.struct(F.count_if(sensible).alias("sensible"), F.count(order).alias("read"), F.lit(-place).alias("place"), F.lit(name).alias("name")))
    return read.groupBy("file_name").agg(F.array_max(F.array(*counts))["name"].alias("date_layout"))


def with_file_dates(read: DataFrame) -> DataFrame:
    """Add ``date_layout`` of each line's file, and ``Order_Date`` and ``Ship_Date`` as it reads them."""
    chosen = read.join(file_layouts(read), "file_name")
    layout = F.col("date_layout")
    return chosen.select("*", read_by("order_dates", layout).alias("Order_Date"), read_by("ship_dates", layout).alias("Ship_Date")).drop("order_dates", "ship_dates")

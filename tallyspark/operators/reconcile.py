"""Store forecasts and the company's forecast, adjusted so that the stores add up to the total.

Each is first forecast by itself. What then is missing or too much at a step is dealt
out by error variance: the less certain a forecast, the more it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import forecast

#: Stands for the company while all histories are forecast together.
TOTAL = -(2**63)


def histories(filled: DataFrame, min_months: int = 3) -> DataFrame:
    """The histories of all stores that still report, and their total per month as series TOTAL."""
    spans = filled.groupBy("series_id").agg(F.count("*").alias("n"), F.max("month").alias("last"))
    latest = spans.agg(F.max("last").alias("last"))  # one row
    current = filled.join(spans.join(F.broadcast(latest), "last").filter(F.col("n") >= min_months), "series_id", "left_semi")
    total = current.groupBy("month").agg(F.sum("total_sales").alias("total_sales"), F.every("is_filled").alias("is_filled"))
    return current.unionByName(total.withColumn("series_id", F.lit(TOTAL).cast("long")))


def reconciled(base: DataFrame) -> DataFrame:
    """Adjust the forecasts of :func:`histories`, to the cent. The total gets a null ``series_id``."""
    value, weight = F.col("forecast_value"), F.col("standard_error") ** 2
    is_total = F.col("series_id") == TOTAL
    gaps = base.groupBy("step").agg(F.sum(F.when(is_total, value).otherwise(-value)).alias("gap"), F.sum(weight).alias("weights"))
    share = F.when(F.col("weights") > 0, F.col("gap") * weight / F.col("weights")).otherwise(0.0)
    columns = ["series_id", "step", "month", value.alias("base_forecast"), "standard_error"]
    adjusted = F.round(value + share, 2)
    stores = base.filter(~is_total).join(F.broadcast(gaps), "step").select(*columns, adjusted.alias("forecast_value"))  # one row per step
    sums = stores.groupBy("step").agg(F.sum(F.col("forecast_value").cast("decimal(38,2)")).cast("double").alias("sum"))
    total = base.filter(is_total).join(sums, "step").select(*columns, F.col("sum").alias("forecast_value"))
    return stores.unionByName(total.withColumn("series_id", F.lit(None).cast("long")))


def base_forecasts(histories: DataFrame) -> DataFrame:
    """Six forecasts for every history, from a model of that history alone."""
    return forecast.forecast_from_models(forecast.fit_models(histories))

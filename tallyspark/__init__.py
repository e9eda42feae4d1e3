"""tallyspark: retail sales analytics on Apache Spark.

Turns landed point-of-sale CSV exports into a typed, append-only fact table,
reports the lines it rejects, derives the monthly, yearly, profitability,
high-value and dashboard tables from the facts, and forecasts monthly sales
with prediction intervals, one series or thousands in parallel.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame API, so Catalyst plans it and the work runs on the executors.
Jobs that read and write tables live in :mod:`tallyspark.plans`; continuous
versions live in :mod:`tallyspark.streaming`.
"""

__version__ = "0.1.0"

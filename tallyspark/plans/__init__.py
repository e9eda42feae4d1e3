"""Jobs: read source tables, run operators, write the tables they own.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the source
tables as ``<name>.parquet`` (``export_lines``, ``fact_lines``,
``monthly_series``), and returns the job's result as a DataFrame.  Tables a
job writes go to the session's :class:`~tallyspark.sources.tables.TableStore`.
"""

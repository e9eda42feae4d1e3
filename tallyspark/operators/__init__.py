"""DataFrame -> DataFrame operators: ingest, summaries, fact upkeep, series, forecasts."""

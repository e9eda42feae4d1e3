"""Continuous versions of the ingest and the summaries, on Structured Streaming.

Every job reads a folder where new files land, keeps its progress in a
checkpoint next to its output tables, and writes its results so
that a restart neither loses nor repeats rows: either through Spark's file
sink (whose commit log makes appends exactly-once) or through
``foreachBatch`` writes keyed by the micro-batch id, which a replayed batch
simply overwrites.
"""

"""Runnable jobs: each takes a SparkSession and the folder holding the logs.

The folder holds ``train_events`` (labelled log), ``test_events`` (log to
score) and ``event_kinds`` as Parquet tables.  Every job reads whole tables
and returns a lazy DataFrame; jobs that must persist something (typed tables,
conversion rates, models, prediction files) write it under the session's
checkpoint folder.
"""

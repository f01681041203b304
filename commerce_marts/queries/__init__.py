"""Entry points that run each report and job against a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input is never modified.
Any output is written to a new warehouse under ``spark.checkpoint.dir``; published tables and views
are registered in the session's current database. For a persistent warehouse, use
``commerce_marts.plans``, ``commerce_marts.streaming`` or the command line.
"""

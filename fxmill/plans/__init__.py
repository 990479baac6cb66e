"""Batch jobs.

Each job provides a reusable DataFrame transformation and a ``(spark, data_dir)`` entry point
that runs it on the input tables in a directory.
"""

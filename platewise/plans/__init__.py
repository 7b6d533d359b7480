"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that reads the input tables in ``data_dir`` and
returns a DataFrame. Jobs that write tables also take ``out_dir``. If it is omitted, they write to a
new scratch directory, which is kept until the Spark application ends.
"""

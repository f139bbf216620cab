"""Structured Streaming jobs.

A ``start_*`` function takes a streaming DataFrame and returns the running query. A ``stream_*``
job takes ``(spark, data_dir, output_dir)``, processes all data that has arrived since its last run
with that output directory, and returns the stored result.

No job sets a watermark. Corrections arrive months late and some rows are dated a year ahead, so any
watermark would either drop late rows or advance past valid ones. Job state is instead stored in
tables sorted by ID, so each micro-batch reads only the key ranges around its own IDs.
"""

"""Fraud analytics for card payments on Spark.

``functions``  column expressions: date parts, amount features, metrics, CSV fields
``operators``  DataFrame transformations: cleaning, splitting, curves, the star schema
``sources``    readers and writers: Parquet and CSV tables, exports, versioned folders, upserts
``models``     fitted artifacts: feature statistics, preprocessing, classifiers, saved bundles
``plans``      batch jobs with the signature ``job(spark, data_dir, ...) -> DataFrame``
``streaming``  Structured Streaming jobs with the same signature

Each subpackage depends only on those listed above it.
"""

__version__ = "0.1.0"

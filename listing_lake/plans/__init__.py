"""Ingestion pipeline stages, from saved pages to the property table, plus table maintenance.

Each module has three kinds of function: DataFrame transformations, jobs that write to a
:class:`~listing_lake.sources.lake.Lake`, and queries that take ``(spark, data_dir)``, run these on
a dataset in a scratch lake and return the result.
"""

"""Retail analytics on Spark for small shops.

The package turns a shop's sales export into typed invoice and product-line
tables, enriches invoices with merchant details and map coordinates, ingests
queue wait-time polls with Structured Streaming, and answers the dashboard's
questions (best customers, revenue over time, popular and trending products,
sales by location, average waits) as plain DataFrame transformations.

Layout:

* ``functions``: column expressions (parsing, calendar buckets, geohash, ...).
* ``sources``: declared-schema readers and table writers.
* ``operators``: DataFrame -> DataFrame building blocks.
* ``plans``: the jobs and reports, each callable as ``(spark, tables_dir)``.
* ``streaming``: the wait-time stream and its live average.
"""

__version__ = "0.1.0"

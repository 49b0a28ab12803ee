"""farelake: a Spark-native warehouse for city taxi and for-hire trip records.

The library loads monthly trip files (CSV or Parquet), cleans and stages them,
stores them as plain, date-partitioned or clustered tables, builds a star
schema with a monthly zone revenue mart, checks data quality and answers
analytical questions.  Everything is a function from DataFrames to a
DataFrame, so Catalyst plans each job end to end.

Modules:

* ``functions``  column expressions (casts, timestamps, keys, code decoding)
* ``operators``  DataFrame transforms (filters, dedup, joins, top-k, quality)
* ``sources`` / ``sinks``  CSV, Parquet and JDBC reading and writing
* ``tables``     catalog work: external tables, views, layouts, metadata
* ``plans``      the models, analytics, pipelines and their job entry points
* ``streaming``  Structured Streaming variants of ingest and the mart
"""

__version__ = "0.1.0"

"""ledgerloom: curation of raw customer and order feeds with Spark DataFrames.

The package turns delivered customer snapshots, order lines and landed CSV files into
clean, deduplicated, keyed and historised tables, and publishes spend aggregates.
Every transformation is a DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst and adaptive execution plan the work on any cluster size.

Subpackages
-----------
functions  column expressions (null tokens, blank text, title case, strict dates, CSV fields)
sources    readers: tables by name, CSV files, landed CSV lines, source checks
operators  cleaning, validation, dedup, joins, keyed upsert, type 2 history, spend
sinks      Parquet, partition overwrite, CSV, reject logs, catalog registration
plans      the batch jobs and the named queries over a folder of tables
streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

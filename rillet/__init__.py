"""rillet: message-stream analytics on Spark.

The package turns topic records, keyed table writes, lake table metadata and
ingested files into DataFrames, and keeps them current with Structured
Streaming.  Every operator is a function from DataFrame to DataFrame, so the
same code serves batch reads and micro-batches.

Subpackages:

* ``functions``  column expressions (JSON payloads, white space, Avro varints,
  keyword sentiment, emotion labels, epoch times, schema specs)
* ``sources``    readers for topic frames, source files, tables and JDBC
* ``operators``  DataFrame transformations grouped by flow
* ``streaming``  long-running jobs with checkpoints and idempotent sinks
* ``plans``      named queries that read a folder of tables
"""

__version__ = "0.1.0"

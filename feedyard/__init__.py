"""feedyard: turn messy delimited feeds and event streams into clean tables and reports.

Everything runs as Spark DataFrame, Spark SQL or Structured Streaming jobs:

* ``feedyard.functions``  column expressions (splitting, parsing, labels, messages)
* ``feedyard.sources``    readers for Parquet tables, text lines, CSV, JDBC, broker topics, streams
* ``feedyard.sinks``      writers for text, CSV, JSON, Parquet, catalog tables and JDBC
* ``feedyard.operators``  reusable DataFrame-in, DataFrame-out steps (feed cleansing, audits, ...)
* ``feedyard.plans``      the batch jobs, one function per report taking ``(spark, folder)``
* ``feedyard.streaming``  the streaming jobs and their exactly-once delivery helpers
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]

"""shelfline: keep a catalog of priced items current and checked, on Spark.

Batch and streaming jobs share one set of DataFrame -> DataFrame building blocks:

* ``functions``  column expressions (JSON codec, number parsing, narrowing, field splitting)
* ``operators``  table operators (message decoding, request validation, catalog mutations,
                 ordered request replay, data-quality rules, topic and catalog reports)
* ``sources``    readers for topics, keyed serving tables, JSON and text file streams, JDBC
* ``sinks``      writers for keyed upserts, topics, JDBC tables and per-partition row writers
* ``streaming``  Structured Streaming jobs (running sums and counts, taps, file streams)
* ``plans``      end-to-end jobs (topic to serving table, request ingest, validation runs)
* ``queries``    one ``(spark, data_dir) -> DataFrame`` job per named query over a folder of tables
"""

__all__ = ["schema", "tables", "session"]

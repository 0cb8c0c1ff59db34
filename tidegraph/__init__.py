"""tidegraph: batch, stream and graph analytics jobs written on Spark's DataFrame API.

Sub-packages:

* ``functions``  column expressions (text decoding, tokenizing, parsing, time, JSON)
* ``sources``    readers and writers (tables, text, message logs, JDBC, catalog)
* ``operators``  DataFrame-to-DataFrame operators (relational, windows, temporal
                 joins, ordered scans, alerts, enrichment, user functions)
* ``graph``      vertex/edge DataFrames, frontier iterations and ownership analyses
* ``streaming``  Structured Streaming forms: replays, ingest, stateful processors
* ``plans``      the named jobs, each a function ``(spark, table_dir) -> DataFrame``
"""

__all__ = ["functions", "sources", "operators", "graph", "streaming", "plans"]

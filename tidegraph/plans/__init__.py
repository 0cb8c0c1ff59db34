"""The named jobs. Each is a function ``(spark, table_dir) -> DataFrame`` that reads
the tables it needs from ``table_dir`` and returns its result lazily.

Where a job's result can be stated in plain SQL, a constant ``<JOB>_SQL`` beside it
gives that SQL (DuckDB dialect, tables as views under their names); the tests
compare the two.
"""

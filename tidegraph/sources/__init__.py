"""Readers and writers: Parquet tables, text files, message logs, JDBC and the catalog."""

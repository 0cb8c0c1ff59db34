"""Catalog tables: register a folder as a table, scan a table by name, append a
query result into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _ident(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def use_database(spark: SparkSession, database: str, location: str | None = None, catalog: str | None = None) -> None:
    """Select the catalog and database, creating the database (at ``location``) when missing."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{loc}")
    spark.catalog.setCurrentDatabase(database)


def register_parquet(spark: SparkSession, table: str, path: str) -> None:
    """Register existing Parquet files as an external table (no data is copied).

    An earlier registration under the same name is replaced; dropping an
    external table removes only its catalog entry, never the files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_ident(table)}")
    spark.sql(f"CREATE TABLE {_ident(table)} USING parquet LOCATION '{path}'")


def scan(spark: SparkSession, table: str) -> DataFrame:
    """All columns of a table, looked up by name in the current catalog and database."""
    return spark.table(table)


def as_retract_stream(df: DataFrame) -> DataFrame:
    """An insert-only result as add/withdraw messages: every row is an addition."""
    return df.select(F.lit(True).alias("is_add"), *df.columns)


def append_into(df: DataFrame, table: str) -> None:
    """Append ``df`` into a catalog table (column order must match the table)."""
    df.write.insertInto(table, overwrite=False)

"""Reading the named Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def from_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Literal rows as a DataFrame (a small fixed data set or a test fixture)."""
    return spark.createDataFrame(rows, schema)


def sequence(spark: SparkSession, n: int, copies: int = 1, partitions: int | None = None) -> DataFrame:
    """A rising counter 0..n-1, generated in parallel; with ``copies`` each value appears once per copy."""
    from pyspark.sql import functions as F
    df = spark.range(0, n, 1, partitions)
    if copies > 1:
        df = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    return df


def preview(df: DataFrame, n: int = 20, label: str | None = None) -> list:
    """Fetch at most ``n`` rows to the caller (printed with an optional label)."""
    rows = df.limit(n).collect()
    for r in rows:
        print(f"{label}> {r}" if label else r)
    return rows

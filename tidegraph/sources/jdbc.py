"""Relational databases over JDBC: partitioned reads and batched plain inserts.

Connection details are always arguments. A read is split into ``partitions``
ranges of a numeric column, one connection per task; a write uses one
connection per task and batched INSERT statements (no upsert), so a retried
task can insert its rows again: the write is at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
               partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table once, in ``partitions`` parallel ranges of ``partition_column``."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def bounds(spark: SparkSession, url: str, table: str, column: str,
           properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, asked of the database itself."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row["LO"] if "LO" in row else row["lo"]), int(row["HI"] if "HI" in row else row["hi"])


def insert_rows(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict[str, str] | None = None) -> None:
    """Append rows with batched plain INSERTs, one connection per task."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def copy_with_suffix(spark: SparkSession, url: str, table: str, id_column: str, suffix: str,
                     partition_column: str, lower: int, upper: int, partitions: int, checkpointed,
                     properties: dict[str, str] | None = None) -> None:
    """Read a table, append ``suffix`` to every id and insert the copies into the same table.

    ``checkpointed`` materialises the read (e.g. ``tidegraph.session.cut_lineage``)
    so it completes before any insert and copies are never copied again.
    """
    from pyspark.sql import functions as F
    src = read_table(spark, url, table, partition_column, lower, upper, partitions, properties)
    copies = checkpointed(src.withColumn(id_column, F.concat(F.col(id_column), F.lit(suffix))))
    insert_rows(copies, url, table, properties=properties)

"""Line-oriented text files: one row per line in, one line per row out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the file or folder of files; empty lines are kept."""
    return spark.read.text(path)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A watched folder of text files as an unbounded stream of lines; new files are picked up as they land."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def write_lines(df: DataFrame, path: str, value_col: str = "value") -> None:
    """Write one line per row into ``path``, replacing what was there."""
    df.select(value_col).write.mode("overwrite").text(path)

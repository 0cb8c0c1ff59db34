"""Words of raw text, and the Arrow plumbing the text operators share.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Those six are exactly what ``bytes.split()`` splits on, so
texts travel as UTF-8 bytes and are never decoded unless an operator needs it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegraph.session import ship_package

WHITE_SPACE = " \t\n\v\f\r"


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema string; to be called outside tasks."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(df: DataFrame, columns: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Run ``columns`` on each Arrow batch inside Spark's tasks.

    ``columns`` returns a dict of equally long arrays, one for each field of
    ``schema``; the number of rows may differ from the batch's.
    """
    return map_stream(df, lambda batches: map(columns, batches), schema)


def map_stream(df: DataFrame, blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str) -> DataFrame:
    """Like :func:`map_batches` for functions that carry state from batch to batch of a task."""
    ship_package(df.sparkSession)
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v, type=f.type, from_pandas=False)
                 for v, f in ((block[f.name], f) for f in target)], schema=target)

    return df.mapInArrow(run, schema)


def word_ids(words: list[bytes]) -> np.ndarray:
    """An integer below ``len(words)`` for each word, equal for equal words only."""
    last = dict(zip(words, range(len(words))))
    return np.fromiter(map(last.__getitem__, words), np.int64, len(words))

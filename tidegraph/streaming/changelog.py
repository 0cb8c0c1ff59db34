"""An updating streaming aggregate delivered as add and withdraw messages.

Spark's update mode gives only the new value of a changed row. The changed rows of each
batch are written down, and a second query follows them with the last row of every key
in its state: a changed row yields a withdraw of the old one and an add of the new one.
So a batch reads and writes only the keys it changes, however many there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..session import ship_package
from .runner import cores, run_available, run_batches
from .stateful import STATE_STORE

# Rows are kept as text; times to the microsecond.
AS_TEXT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class LastRow(StatefulProcessor):
    """Replaces the row kept for a key; a batch that comes again changes nothing."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "batch_id long, row string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, out = tuple(self.last.get()) if self.last.exists() else None, []
        for new in sorted({(int(b), r) for part in rows for b, r in zip(part["batch_id"], part["row"])}):
            if last is None or new[0] > last[0]:
                out += [(new[0], False, last[1])] if last else []
                out.append((new[0], True, new[1]))
                last = new
        if out:
            self.last.update(last)
            yield pd.DataFrame(out, columns=["batch_id", "is_add", "row"])

    def close(self) -> None:
        pass


def retract_changelog(updating: DataFrame, keys: Sequence[str], folder: str, checkpoint: str) -> str:
    """Run ``updating`` (an aggregate stream) and write its add/withdraw messages under ``folder``.

    Returns the changelog path; rows are ``batch_id``, ``is_add`` and the result columns.
    Null is a key like any other.
    """
    from pyspark import cloudpickle
    spark, updates = updating.sparkSession, f"{folder}/updates"
    ship_package(spark)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Spark's driver unpickles the processor where the package isn't seen
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def note(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.to_json(F.struct(*keys), AS_TEXT).alias("key"), F.to_json(F.struct(*batch.columns), AS_TEXT).alias("row"))
        rows.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    run_batches(updating, note, checkpoint, "update", cores(spark))
    changed = spark.readStream.schema("key string, row string, batch_id long").parquet(updates)
    messages = changed.groupBy("key").transformWithStateInPandas(LastRow(), "batch_id long, is_add boolean, row string", "append", "none")
    told = messages.select("batch_id", "is_add", F.from_json("row", updating.schema, AS_TEXT).alias("row")).select("batch_id", "is_add", "row.*")
    run_available(told, f"{folder}/changelog", f"{checkpoint}-messages", partitions=cores(spark))
    return f"{folder}/changelog"

"""Concurrent lookups: time limit, order of release, one lookup for each distinct key."""

import concurrent.futures as cf
import os
import threading
import time

import pyarrow as pa
import pytest
from pyspark import SparkContext, SparkFiles

from tidegraph.operators.enrich import async_lookup, finished_lookups, read_side_file, ship_side_file
from tidegraph.plans import joins


@pytest.mark.parametrize("seconds", [0.3, 2.0])  # too slow, and hanging as seen from the limit
def test_slow_lookups_fail_in_time(seconds):
    pool = cf.ThreadPoolExecutor(2)
    begun = time.monotonic()
    with pytest.raises(TimeoutError):
        list(finished_lookups(pool, lambda k: time.sleep(seconds if k == "b" else 0), ["a", "b", "c"], 2, 0.2))
    assert time.monotonic() - begun < 1
    pool.shutdown(wait=False)


def test_finished_lookups_do_not_wait_for_others():
    release = threading.Event()
    with cf.ThreadPoolExecutor(2) as pool:
        found = finished_lookups(pool, lambda k: release.wait(5) if k == "slow" else k, ["slow", "x", "y"], 2, 5)
        first = [next(found), next(found)]
        release.set()
        assert first == [{1: "x"}, {2: "y"}] and list(found) == [{0: True}]


@pytest.mark.parametrize("ordered", [True, False])
def test_rows_keep_their_answers(spark, ordered):
    rows = [(1, "b"), (2, None), (3, "a"), (4, "b")]
    df = spark.createDataFrame(rows, "n long, k string").coalesce(1)
    out = [tuple(r) for r in async_lookup(df, lambda k: f"<{k}>", "k", "found", "string", ordered=ordered).collect()]
    assert (out if ordered else sorted(out)) == [(n, k, f"<{k}>") for n, k in rows]


@pytest.mark.parametrize("rows", [[("a", 1.5), ("b", None)], []])
def test_side_files_are_single_files(spark, rows):
    # Clusters don't ship folders.
    name = ship_side_file(spark, spark.createDataFrame(rows, "id string, level double"), "levels")
    assert os.path.isfile(SparkFiles.get(name))
    table = read_side_file(name, pa.schema([("id", pa.string()), ("level", pa.float64())]))
    assert [tuple(r.values()) for r in table.to_pylist()] == rows


@pytest.mark.parametrize("job,want", [
    (joins.reading_site_lookup_ordered, [(1, "a", 5, ["north"]), (2, "x", 6, [])]),
    (joins.reading_site_lookup_unordered, [(1, "a", 5, ["north"]), (2, "x", 6, [])]),
    (joins.side_file_alarm_enrich, [(1, "a", 21.5, 20.0, True), (2, "x", 1.0, None, None)]),
])
def test_jobs_ship_no_folders(spark, tmp_path, monkeypatch, job, want):
    add_file = SparkContext.addFile

    def as_on_a_cluster(context, path, recursive=False):
        assert not os.path.isdir(path.removeprefix("file:"))
        add_file(context, path, recursive)

    monkeypatch.setattr(SparkContext, "addFile", as_on_a_cluster)
    spark.createDataFrame([("a", "north", 20.0)], "sensor_id string, site string, alarm_c double").write.parquet(f"{tmp_path}/sensor_sites.parquet")
    spark.createDataFrame([(1, "a", 5, 21.5), (2, "x", 6, 1.0)], "seq long, sensor_id string, reading_ms long, temperature double") \
        .write.parquet(f"{tmp_path}/sensor_readings.parquet")
    assert sorted(map(tuple, job(spark, str(tmp_path)).collect())) == want

"""Jobs without a SQL statement, checked against direct Python implementations of
their definitions over the same tables."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from tidegraph.plans import alerts, text_jobs

from .compare import assert_same, norm


def table(which, name):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], which, f"{name}.parquet")).to_pylist()


def rise_alerts_by_hand(rows, hold=1000):
    by_key = {}
    for r in rows:
        t = r["temperature"]
        if t is None or math.isnan(t):
            continue
        by_key.setdefault(r["sensor_id"], []).append((r["reading_ms"], r["seq"], t))
    out = []
    for key, seq in by_key.items():
        seq.sort(key=lambda x: (x[0], x[1]))
        prev, deadline, rise = None, None, None
        for t, _, v in seq:
            if deadline is not None and t > deadline:
                out.append((key, deadline, rise))
                deadline = None
            if prev is None or v < prev:
                deadline = None
            elif v > prev and deadline is None:
                deadline, rise = t + hold, t
            prev = v
        if deadline is not None:
            out.append((key, deadline, rise))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_temperature_rise_alert(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = [tuple(norm(x) for x in r) for r in alerts.temperature_rise_alert(spark, d).collect()]
    want = [tuple(norm(x) for x in r) for r in rise_alerts_by_hand(table(which, "sensor_readings"))]
    assert_same(got, want, "temperature_rise_alert")


def _reject_constant(name):
    raise ValueError(name)


def decode_by_hand(value: bytes):
    nulls = dict(valid=False, sensor=None, ts=None, temp=None, unit=None, tags=None, fw=None, note=None)
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return nulls
    if not isinstance(obj, dict):
        return nulls

    def is_int(x):
        return isinstance(x, int) and not isinstance(x, bool)

    def s(x):
        return x if isinstance(x, str) else None

    tags = obj.get("tags")
    tags = tags if isinstance(tags, list) and all(e is None or isinstance(e, str) for e in tags) else None
    fw = obj.get("fw")
    if isinstance(fw, dict):
        b = fw.get("build")
        fw = (s(fw.get("ver")), b if is_int(b) and -2**31 <= b < 2**31 else None)
    else:
        fw = None
    temp = obj.get("temp")
    return dict(valid=True, sensor=s(obj.get("sensor")), ts=obj.get("ts") if is_int(obj.get("ts")) else None,
                temp=float(temp) if (is_int(temp) or isinstance(temp, float)) else None, unit=s(obj.get("unit")),
                tags=tags, fw=fw, note=s(obj.get("note")))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_json_decode_readings(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = [tuple(norm(x) for x in r) for r in text_jobs.json_decode_readings(spark, d).collect()]
    want = []
    for r in table(which, "feed_messages"):
        if r["topic"] != "reading_json" or r["value"] is None:
            continue
        x = decode_by_hand(r["value"])
        want.append(tuple(norm(v) for v in (r["kafka_partition"], r["kafka_offset"], x["valid"], x["sensor"], x["ts"],
                                            x["temp"], x["unit"], x["tags"], x["fw"], x["note"])))
    assert_same(got, want, "json_decode_readings")


def test_json_encode_round_trip(spark, sf001):
    from pyspark.sql import functions as F
    enc = text_jobs.json_encode_readings(spark, sf001)
    schema = "seq bigint, sensor_id string, reading_ms bigint, temperature double"
    back = enc.select(F.from_json(F.col("value").cast("string"), schema).alias("r")).select("r.*")
    orig = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")).select(
        "seq", "sensor_id", "reading_ms", "temperature")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def parse_feed_by_hand(rows):
    import re
    good = []
    seen = set()
    integer = re.compile(r"[+-]?[0-9]{1,18}")
    decimal = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    for r in rows:
        pos = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if r["topic"] not in ("temperature_csv", "reading_json") or r["value"] is None or pos in seen:
            continue
        seen.add(pos)
        try:
            text = r["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        if r["topic"] == "temperature_csv":
            parts = text.split(",")
            while len(parts) > 1 and parts[-1] == "":
                parts.pop()
            if text != "" and all(p == "" for p in parts):
                parts = []
            parts = [p.strip(" \t\n\x0b\f\r") for p in parts]
            if len(parts) == 3 and parts[0] and integer.fullmatch(parts[1]) and decimal.fullmatch(parts[2]):
                good.append(pos + (parts[0], int(parts[1]) * 1000, float(parts[2])))
        else:
            x = decode_by_hand(r["value"])
            try:
                obj = json.loads(text, parse_constant=_reject_constant)
            except ValueError:
                continue
            if not x["valid"] or x["sensor"] is None or x["ts"] is None or x["temp"] is None:
                continue
            if obj.get("unit") not in (None, "C"):
                continue
            good.append(pos + (x["sensor"], x["ts"], x["temp"]))
    return good


def test_apply_scalar_product_key(spark, sf001):
    import unicodedata
    from tidegraph.plans import udf_jobs
    got = {(r.order_id, r.product_key) for r in udf_jobs.apply_scalar(spark, sf001).collect()}
    want = set()
    for r in table("sf0.01", "order_events"):
        p = r["product"]
        if p is not None:
            t = unicodedata.normalize("NFKD", p.replace(" ", " "))
            p = " ".join("".join(c for c in t if not unicodedata.combining(c)).casefold().split())
        want.add((r["order_id"], p))
    assert got == want

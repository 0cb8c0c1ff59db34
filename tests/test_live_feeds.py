"""Live jobs over several batches against direct computations over the whole input."""

import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidegraph.functions.time import parse_epoch_ms
from tidegraph.sources.streams import folder_stream
from tidegraph.streaming import coverage, spend, words
from tidegraph.streaming.runner import run_available
from tidegraph.streaming.visits import visits

from .compare import assert_same, duck, rows_of_duck, rows_of_spark

FAR = 4_102_444_800_000  # 2100-01-01: one made-up row that late ends every open window
DAY = 86_400_000


def land(table: pa.Table, folder: str, order: str, cuts: int, end: dict):
    """Write the rows in the order of arrival, a file at a time, and the row that ends the replay; yield after each."""
    os.makedirs(folder)
    table = table.sort_by(order)
    step = -(-table.num_rows // cuts)
    last = {**table.slice(0, 1).to_pylist()[0], **end}
    for k, part in enumerate([*(table.slice(i * step, step) for i in range(cuts)), pa.Table.from_pylist([last], schema=table.schema)]):
        pq.write_table(part, os.path.join(folder, f"part-{k}.parquet"))
        yield k


def spend_by_hand(log):
    days, bad = defaultdict(list), set()
    for r in {(r["broker_ts"], r["kafka_partition"], r["kafka_offset"], r["value"]) for r in log if r["topic"] == "spend_csv" and r["value"] is not None}:
        try:
            user, amount = (part.strip(" \t\n\r\f\v") for part in r[3].decode().split(","))
            assert user.isascii() and user.isdigit() and int(user) < 2 ** 63
            assert amount.isascii() and amount.removeprefix("-").replace(".", "0", 1).isdigit() and amount[-1] != "." and amount.removeprefix("-")[0] != "."
        except (ValueError, AssertionError):
            bad.add(r[1:3])
            continue
        ms = int(r[0].timestamp() * 1000)
        days[int(user), ms - ms % DAY].append((*r[:3], float(amount)))
    rows = {}
    for (user, day), found in days.items():
        total = 0.0
        for n, r in enumerate(sorted(found), 1):
            total += r[3]
            if n % 11 == 0:
                rows[user, day, n, False] = total
        rows[user, day, n, True] = total
    return rows, bad


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_spend(spark, tmp_path, which):
    log = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], which, "feed_messages.parquet"))
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], which, "feed_messages.parquet")).schema
    unit = log.schema.field("broker_ts").type
    end = dict(topic="spend_csv", kafka_partition=-1, kafka_offset=0, value=b"0,0", broker_ts=pa.scalar(FAR, pa.timestamp("ms")).cast(pa.timestamp(unit.unit, unit.tz)).as_py())
    for _ in land(log, str(tmp_path / "in"), "broker_ts", 3, end):
        results, bad = spend.follow_spend(folder_stream(spark, str(tmp_path / "in"), schema), str(tmp_path / "out"))
    got = results.select("user_id", F.unix_millis("window_start"), "n", "is_final", "total", "avg_spend").collect()
    want, want_bad = spend_by_hand(pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], which, "feed_messages.parquet")).to_pylist())
    assert {tuple(r[:4]): r[4] for r in got} == pytest.approx(want) and len(got) == len(want)
    assert all(r[5] == pytest.approx(r[4] / r[2]) for r in got)
    assert {(r["kafka_partition"], r["kafka_offset"]) for r in bad.collect()} == want_bad


def coverage_by_hand(trades, quotes):
    kept = {}
    for side, rows in (("trade", trades), ("quote", quotes)):
        largest, kept[side] = 0, set()
        for seq, code, ms in sorted(rows, key=lambda r: r[0]):
            if ms is not None and ms > 0:
                if largest - ms <= 3_600_000:
                    kept[side].add((seq, code, ms))
                largest = max(largest, ms)
    near = {side: {(code, ms // 3000) for _, code, ms in rows} for side, rows in kept.items()}
    hours = defaultdict(lambda: [0, 0, 0, 0])
    for k, (side, other) in enumerate((("trade", "quote"), ("quote", "trade"))):
        for _, code, ms in kept[side]:
            hour = hours[code, ms - ms % 3_600_000]
            hour[2 * k] += 1
            hour[2 * k + 1] += (code, ms // 3000) not in near[other]
    return {key: tuple(v) for key, v in hours.items()}


@pytest.mark.parametrize("which,cuts", [("sf0.01", 3), ("odd", 1)])
def test_coverage_of_trades_and_quotes(spark, tmp_path, which, cuts):
    tables = {n: os.path.join(os.environ["TEST_DATA_DIR"], which, f"{n}_ticks.parquet") for n in ("trade", "quote")}
    end = dict(seq=2 ** 62, time_ms=str(FAR), code="end")
    for _ in zip(*(land(pq.read_table(path), str(tmp_path / n), "seq", cuts, end) for n, path in tables.items())):
        streams = [folder_stream(spark, str(tmp_path / n), spark.read.parquet(path).schema).select(
            "code", "seq", parse_epoch_ms(F.col("time_ms")).alias("ms")) for n, path in tables.items()]
        hours = coverage.follow_coverage(*streams, str(tmp_path / "out"))
    got = [tuple(r) for r in hours.withColumn("window_start", F.unix_millis("window_start")).collect()]
    parsed = [[tuple(r) for r in spark.read.parquet(path).select("seq", "code", parse_epoch_ms(F.col("time_ms"))).collect()] for path in tables.values()]
    want = coverage_by_hand(*parsed)
    assert {r[:2]: r[2:] for r in got} == want and len(got) == len(want)


def test_counts_are_written_when_windows_close(spark, sf001, tmp_path):
    path = os.path.join(sf001, "feed_messages.parquet")
    log, schema = pq.read_table(path), spark.read.parquet(path).schema
    unit = log.schema.field("broker_ts").type
    end = dict(topic="word_feed", value=b"end", broker_ts=pa.scalar(FAR, pa.timestamp("ms")).cast(pa.timestamp(unit.unit, unit.tz)).as_py())
    seen = []
    for _ in land(log, str(tmp_path / "in"), "broker_ts", 3, end):
        stream = folder_stream(spark, str(tmp_path / "in"), schema)
        counts = words.follow_word_counts(stream, str(tmp_path / "words"))
        values = words.follow_value_counts(stream, str(tmp_path / "values"))
        seen.append(counts.count())
    assert 0 < seen[0] < seen[1] < seen[2] <= seen[3]
    con = duck(sf001)
    assert_same(rows_of_spark(counts), rows_of_duck(con, words.WORD_COUNTS_SQL), "words")
    assert_same(rows_of_spark(values), rows_of_duck(con, words.VALUE_COUNTS_SQL), "values")


def test_user_functions_with_timers(spark, sf001, tmp_path):
    path = os.path.join(sf001, "order_events.parquet")
    orders, schema = pq.read_table(path), spark.read.parquet(path).schema
    for _ in land(orders, str(tmp_path / "in"), "order_id", 3, dict(user_id=-1, event_ms=FAR)):
        run_available(visits(folder_stream(spark, str(tmp_path / "in"), schema)), str(tmp_path / "out"), str(tmp_path / "ck"))
    by_user, want = defaultdict(set), set()
    for r in orders.to_pylist():
        if r["event_ms"] > 0:  # the stream's watermark starts at 0
            by_user[r["user_id"]].add((r["event_ms"], r["order_id"], r["amount"] or 0))
    for user, rows in by_user.items():
        visit = []
        for row in [*sorted(rows), None]:
            if visit and (row is None or row[0] > visit[-1][0] + 600_000):
                want.add((user, visit[0][0], len(visit), sum(r[2] for r in visit), visit[-1][0] + 600_000))
                visit = []
            visit.append(row)
    got = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert set(got) == want and len(got) == len(want)

"""Operators on small hand-built inputs, including boundary cases (rows exactly on
a window end, a session gap or a deadline)."""

from pyspark.sql import functions as F

from tidegraph.graph import Graph
from tidegraph.graph import iterate as it
from tidegraph.operators import alerts as al
from tidegraph.operators import relational as rel
from tidegraph.operators import windows as win


def test_running_max_moves_stragglers_forward(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 8), (4, 6)], "seq long, t long")
    out = win.running_max_in_arrival(df, "seq", "t", "m", width=2)
    assert [r.m for r in out.orderBy("seq").collect()] == [5, 5, 8, 8]


def test_tumbling_window_edges(spark):
    df = spark.createDataFrame([(100_000,), (119_000,), (120_000,)], "t long")
    got = {r._ws: r.n for r in win.tumbling(df, "t", 20_000).groupBy("_ws").agg(F.count("*").alias("n")).collect()}
    assert got == {100_000: 2, 120_000: 1}


def test_hopping_window_with_gaps(spark):
    df = spark.createDataFrame([(t * 1000,) for t in (100, 104, 105, 109, 110)], "t long")
    starts = df.select(win.hop_start(F.col("t"), 5_000, 10_000).alias("s")).where("s is not null")
    got = {r.s: r.n for r in starts.groupBy("s").agg(F.count("*").alias("n")).collect()}
    assert got == {100_000: 2, 110_000: 1}


def test_session_gap_is_inclusive(spark):
    df = spark.createDataFrame([("k", t * 1000) for t in (100, 110, 121)], "k string, t long")
    s = win.sessions(df, ["k"], "t", 10_000, width=5_000)
    got = {r.session_start_ms: (r.n, r.last + 10_000) for r in
           s.groupBy("session_start_ms").agg(F.count("*").alias("n"), F.max("t").alias("last")).collect()}
    assert got == {100_000: (2, 120_000), 121_000: (1, 131_000)}


def test_late_rows_behind_the_watermark(spark):
    rows = [(1, 101_000), (2, 125_000), (3, 102_000), (4, 131_000), (5, 103_000)]
    df = spark.createDataFrame(rows, "seq long, t long")
    m = win.tumbling(win.arrival_watermark(df, "seq", "t", 10_000, width=2), "t", 20_000)
    late = [r.t for r in m.where(win.is_late(F.col("_ws"), 20_000, F.col("watermark_ms"))).collect()]
    assert late == [103_000]


def test_count_batches_release_pairs_then_rest(spark):
    counts = spark.createDataFrame([("w", 5)], "word string, n long")
    got = [(r.batch_no, r.size) for r in al.count_batches(counts, "n", 2).orderBy("batch_no").collect()]
    assert got == [(1, 2), (2, 2), (3, 1)]


def test_early_results_every_eleventh_row_and_final(spark):
    df = spark.createDataFrame([("k", i, 1) for i in range(23)], "k string, seq long, v long")
    got = sorted((r.rows_seen, r.running_total, r.is_final) for r in al.early_results(df, ["k"], "seq", "v", 11, width=5).collect())
    assert got == [(11, 11, False), (22, 22, False), (23, 23, True)]


def test_delta_evict_keeps_rows_above_and_near_the_last(spark):
    df = spark.createDataFrame([("q", i, p) for i, p in enumerate([5.0, 10.0, 11.0, 40.0, 20.0])],
                               "code string, seq long, price double")
    kept = sorted(r.price for r in al.delta_evict(df, ["code"], "seq", "price", 10.0).collect())
    assert kept == [11.0, 20.0, 40.0]


def test_threshold_alerts_need_not_be_consecutive(spark):
    a = [50, 80, 400, 100, 200, 200]
    b = [100, 200, 200, 500, 600, 700]
    rows = [("a", i, v) for i, v in enumerate(a)] + [("b", 10 + i, v) for i, v in enumerate(b)]
    df = spark.createDataFrame(rows, "k string, seq long, v long").where("v >= 100")
    got = sorted((r.k, r.alert_no, list(r.v)) for r in al.gather_alerts(df, ["k"], "seq", ["v"], 3, width=4).collect())
    assert got == [("a", 1, [400, 100, 200]), ("b", 1, [100, 200, 200]), ("b", 2, [500, 600, 700])]


def test_rise_alert_cancelled_by_fall(spark):
    rows = [("s", 100, 1, 5.0), ("s", 101, 2, 6.0), ("s", 105, 3, 6.0), ("s", 112, 4, 7.0), ("s", 115, 5, 4.0)]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v double")
    got = [(r.alert_ms, r.rise_ms) for r in al.rise_alerts(df, "k", "t", "seq", "v", 10, width=4).collect()]
    assert got == [(111, 101)]


def test_rise_alert_row_on_the_deadline_is_handled_first(spark):
    rows = [("s", 0, 1, 1.0), ("s", 5, 2, 2.0), ("s", 15, 3, 1.0), ("s", 20, 4, 3.0)]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v double")
    got = sorted((r.alert_ms, r.rise_ms) for r in al.rise_alerts(df, "k", "t", "seq", "v", 10, width=7).collect())
    assert got == [(30, 20)]


def test_inactivity_counts_never_reset(spark):
    df = spark.createDataFrame([("u", t, i) for i, t in enumerate([100, 130, 300])], "k string, t long, id long")
    got = sorted((r.emit_ms, r["count"]) for r in al.inactivity_counts(df, "k", "t", "id", 60, width=50).collect())
    assert got == [(190, 2), (360, 3)]


def test_routes_match_exactly(spark):
    df = spark.createDataFrame([("web",), ("mobile",), ("cs",), ("Web",), (None,)], "terminal string")
    got = sorted((r.terminal or "", r.route) for r in rel.route(df, "terminal", ("web", "mobile", "cs")).collect())
    assert got == [("", "main"), ("Web", "main"), ("cs", "cs"), ("mobile", "mobile"), ("web", "web")]


def test_group_first_and_top_n(spark):
    # A tie for second place, a null amount, a repeated row, a key with one row and a null key.
    rows = [("north", 11, 40.0), ("north", 12, 75.5), ("north", 13, 40.0), ("north", 14, None), ("south", 21, 8.0),
            ("south", 21, 8.0), ("south", 22, 9.0), ("west", 31, None), (None, 41, 1.0)]
    df = spark.createDataFrame(rows, "region string, sale int, amount double")
    first = sorted(r.sale for r in rel.group_first_n(df, ["region"], 2, [F.col("sale")]).collect())
    assert first == [11, 12, 21, 21, 31, 41]
    top = rel.group_top_n(df, ["region"], 2, [F.col("amount").desc_nulls_last(), F.col("sale")]).orderBy("region", "rank")
    assert [(r.region, r.rank, r.sale) for r in top.collect()] == [
        (None, 1, 41), ("north", 1, 12), ("north", 2, 11), ("south", 1, 22), ("south", 2, 21), ("west", 1, 31)]


def small_graph(spark):
    v = spark.createDataFrame([(2,), (3,), (5,), (7,)], "id long")
    e = spark.createDataFrame([(3, 7, 5.0), (5, 3, 3.0), (2, 5, 10.0), (5, 7, 2.0)], "src long, dst long, value double")
    return Graph(v, e)


def test_graph_basics(spark):
    g = small_graph(spark)
    assert {r.id: r.in_degree for r in g.in_degrees().collect()} == {2: 0, 3: 1, 5: 1, 7: 2}
    deg = g.in_degrees().select(F.col("id").alias("key"), F.col("in_degree").alias("input"))
    j = g.map_vertices(F.col("id")).join_vertices(deg, "key", lambda old, n: old + n)
    assert {r.id: r.value for r in j.vertices.collect()} == {2: 2, 3: 4, 5: 6, 7: 9}
    assert sorted((r.src, r.dst) for r in g.reverse().edges.collect()) == [(3, 5), (5, 2), (7, 3), (7, 5)]
    assert g.undirected().edges.count() == 8
    assert g.reverse().reverse().edges.exceptAll(g.edges).count() == 0
    added = g.add_vertices(spark.createDataFrame([(1,), (2,)], "id long"))
    assert sorted(r.id for r in added.vertices.collect()) == [1, 2, 3, 5, 7]
    weights = g.map_edges((F.col("src") + F.col("dst")).cast("double"))
    mins = {r.id: r.reduced for r in weights.reduce_on_edges(F.col("value"), F.min, "out").collect()}
    assert mins == {2: 7.0, 3: 10.0, 5: 8.0}


def test_round_aggregate_single_round(spark):
    g = small_graph(spark).map_vertices(F.col("id"))
    res = it.vertex_centric(Graph(g.vertices, g.edges), lambda o, m: o, lambda o, m: F.lit(False),
                            lambda d, w: F.lit(None).cast("long"), F.min, 10, round_aggregate=F.sum)
    assert res.rounds == 1 and [r.aggregate for r in res.aggregate_table().collect()] == [17]


def test_next_round_reads_the_last_rounds_aggregate(spark):
    v = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "id long, value long")
    e = spark.createDataFrame([(1, 2, 0), (2, 3, 0)], "src long, dst long, value long")
    res = it.vertex_centric(Graph(v, e), lambda o, m: m + F.coalesce(it.LAST_AGGREGATE, F.lit(0)), lambda o, m: F.lit(True),
                            lambda d, w: d, F.max, 10, initially_active=v.where("id = 1"), round_aggregate=F.sum)
    # The third vertex gets 1 from the second, and adds the first round's sum.
    assert {r.id: r.value for r in res.vertices.collect()} == {1: 1, 2: 1, 3: 2}
    assert [(r.round, r.aggregate) for r in res.aggregate_table().orderBy("round").collect()] == [(1, 1), (2, 2), (3, 4)]


def test_vertices_read_single_messages_without_a_combiner(spark):
    v = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, 0)], "id long, value long")
    e = spark.createDataFrame([(k, 4, 0) for k in (1, 2, 3)], "src long, dst long, value long")
    how_often_largest = lambda o, m: F.size(F.filter(m, lambda x: x == F.array_max(m))).cast("long")
    res = it.vertex_centric(Graph(v, e), how_often_largest, lambda o, m: F.size(m) > 0, lambda d, w: d, None, 10)
    assert res.converged and {r.id: r.value for r in res.vertices.collect()} == {1: 5, 2: 7, 3: 7, 4: 2}


def test_sources_sequence_and_rows(spark):
    from tidegraph.sources import tables
    s = tables.sequence(spark, 5, copies=2, partitions=2)
    assert sorted(r.id for r in s.collect()) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert tables.from_rows(spark, [(1, "a")], "n int, s string").count() == 1
    assert len(tables.preview(s, 3)) == 3


def test_map_groups_carries_keys_across_batches(spark):
    import pandas as pd
    from tidegraph.operators import udfs
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        rows = [(k, v) for k in range(6) for v in range(7)] + [(None, 5), (None, 6)]
        df = spark.createDataFrame(rows, "k int, v int")
        out = udfs.map_groups(df, ["k"], lambda g: pd.DataFrame({"k": [g["k"].iloc[0]], "n": [len(g)], "s": [int(g["v"].sum())]}),
                              "k int, n long, s long")
        got = sorted(((r.k if r.k is not None else -1), r.n, r.s) for r in out.collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == [(-1, 2, 11)] + [(k, 7, 21) for k in range(6)]


class CountingResource:
    """Opens with a fresh token and marks itself closed on exit."""

    def __enter__(self):
        import uuid
        self.token, self.closed = uuid.uuid4().hex, False
        return self

    def __exit__(self, *exc):
        self.closed = True
        return False


def test_one_resource_per_partition(spark):
    df = spark.range(0, 100, 1, 5).withColumnRenamed("id", "n")

    def tag(resource, pdf):
        assert not resource.closed
        return pdf.assign(token=resource.token)

    out = rel.per_partition(df, CountingResource, tag, "n long, token string", partitions=5)
    rows = out.collect()
    assert sorted(r.n for r in rows) == list(range(100))
    assert len({r.token for r in rows}) == 5

"""Small hand-built cases: recorded and derived fixtures, edge cases and odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import readings_df
from tidewater.functions.text import register_string_hash, split_tokens, string_hash32, utf16_length
from tidewater.operators import changelog, eventtime, joins, ranking, routing, sharding, timers, windows, words
from tidewater.operators.dedupe import keep_first_arrival


def java_hash(s: str) -> int:
    """The 32-bit string hash computed in plain Python, to check the Spark forms."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_split_tokens_edges(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("a\tb c",), (None,)], "s string")
    got = [r[0] for r in df.select(split_tokens(F.col("s"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"], None]


def test_utf16_length(spark):
    # Emoji outside the 16-bit range count two units; a decomposed accent counts separately.
    df = spark.createDataFrame([("\U0001F600",), ("é",), ("",), ("abc",)], "s string")
    assert [r[0] for r in df.select(utf16_length(F.col("s"))).collect()] == [2, 2, 0, 3]


def test_string_hash_matches_python(spark):
    values = ["1", "2", "3", "hello", "", "\U0001F600", "polygenelubricants", "ws7", "WS7", " 1", "é" * 150, None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    name = register_string_hash(spark)
    rows = df.select(string_hash32(F.col("s")), F.call_function(name, F.col("s")), F.expr(f"{name}(s)")).collect()
    for v, (a, b, c) in zip(values, rows):
        expected = None if v is None else java_hash(v)
        assert a == b == c == expected
    assert [java_hash(x) for x in ["hello", "", "\U0001F600", "polygenelubricants"]] == [99162322, 0, 1772899, -2147483648]


def test_routing_fixtures(spark):
    base = readings_df(spark, [(1, "1", 1, 1), (2, "2", 2, 2), (3, "3", 3, 3), (4, None, 4, None)])
    assert [r.sensor_id for r in routing.map_project(base).orderBy("seq").collect()] == ["1", "2", "3", None]
    assert [r.seq for r in routing.filter_rows(base).orderBy("seq").collect()] == [2, 3, 4]
    assert sorted(r.word for r in routing.flat_map_words(base).collect()) == ["one", "two", "two"]
    nums = readings_df(spark, [(i, "x", i, v) for i, v in enumerate([-3, -2, 1, 2, None])])
    branches = routing.split_by_filter(nums)
    assert sorted(r.vc for r in branches["odd"].collect()) == [1]
    assert sorted(r.vc for r in branches["even"].collect()) == [-2, 2]
    routed = {r.vc: r.route for r in routing.route_side_output(nums).collect()}
    assert routed == {-3: "side", -2: "side", 1: "main", 2: "side", None: "side"}
    flags = {r.vc: r.warn for r in routing.threshold_alerts(readings_df(spark, [(1, "a", 1, 10), (2, "a", 2, 11), (3, "a", 3, None)])).collect()}
    assert flags == {10: False, 11: True, None: False}


def test_key_by_places_keys_together(spark):
    base = readings_df(spark, [(i, s, i, i) for i, s in enumerate(["1", "2", "3", "1", "2", "3", None])])
    keyed = routing.key_by(base, routing.one_or_other(), "key", 4)
    placed = keyed.select("key", F.spark_partition_id().alias("p")).distinct().collect()
    assert len({r.key for r in placed}) == len(placed) == 2


def test_union_and_connect(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "value int")
    b = spark.createDataFrame([(4,), (5,), (6,)], "value int")
    c = spark.createDataFrame([(7,), (8,), (9,)], "value int")
    assert sorted(r.value for r in routing.union_all(a, b, c).collect()) == list(range(1, 10))
    s = spark.createDataFrame([("4",), ("5",), ("6",)], "v string")
    merged = routing.connect_co_map(a, s, "value", "v", "ints", "strings")
    assert sorted(r.value for r in merged.collect()) == ["1", "2", "3", "4", "5", "6"]


def test_sharding(spark):
    df = spark.range(1000).withColumnRenamed("id", "seq").withColumn("sensor_id", F.col("seq").cast("string"))
    even = sharding.shard_even(df, 8).collect()
    assert len(even) == 1000 and {r.shard for r in even} <= set(range(8))
    r1 = {r.seq: r.shard for r in sharding.shard_random(df, 8, 7).collect()}
    r2 = {r.seq: r.shard for r in sharding.shard_random(df, 8, 7).collect()}
    assert r1 == r2 and set(r1.values()) == set(range(8))
    placed = sharding.shard_random(df, 8, 7).select("shard", F.spark_partition_id().alias("p")).distinct().collect()
    assert all(r.shard == r.p for r in placed)
    assert sharding.shard_replicate(df, 3).count() == 3000
    ids = spark.createDataFrame([(1, "0123"), (2, "-3"), (3, " 12"), (4, "ws7"), (5, None), (6, "4")], "seq long, sensor_id string")
    placed, rejects = sharding.shard_custom(ids, 2)
    assert {r.seq: r.shard for r in placed.collect()} == {1: 1, 2: 1, 6: 0}
    assert sorted(r.seq for r in rejects.collect()) == [3, 4, 5]


def test_window_and_interval_join_fixtures(spark):
    left = spark.createDataFrame([(i, k, s) for i, (k, s) in enumerate([("a", 1), ("a", 2), ("c", 3), ("c", 4), ("d", 5), ("d", 6)])], "seq long, key string, sec int")
    right = spark.createDataFrame(
        [(i, k, s, 1) for i, (k, s) in enumerate([("a", 1), ("a", 12), ("c", 3), ("c", 14), ("d", 5), ("d", 16)])], "seq long, key string, sec int, payload int"
    )
    expected = sorted([("a", 1, 1), ("a", 2, 1), ("c", 3, 3), ("c", 4, 3), ("d", 5, 5), ("d", 6, 5)])
    got_w = sorted((r.key, r.left_sec, r.right_sec) for r in joins.window_join(left, right).collect())
    got_i = sorted((r.key, r.left_sec, r.right_sec) for r in joins.interval_join(left, right).collect())
    assert got_w == expected and got_i == expected
    l2 = spark.createDataFrame([(1, "k", 1), (2, "k", 2), (3, None, 2)], "seq long, key string, sec int")
    r2 = spark.createDataFrame([(1, "k", 1, 0), (2, "k", 4, 0), (3, "k", 12, 0), (4, None, 2, 0)], "seq long, key string, sec int, payload int")
    assert sorted((r.left_sec, r.right_sec) for r in joins.window_join(l2, r2).collect()) == [(1, 1), (1, 4), (2, 1), (2, 4)]
    assert sorted((r.left_sec, r.right_sec) for r in joins.interval_join(l2, r2).collect()) == [(1, 1), (2, 1), (2, 4)]


def test_interval_join_brute_force(spark):
    import random

    rnd = random.Random(3)
    lrows = [(i, rnd.choice(["a", "b", None]), rnd.randint(-20, 40)) for i in range(120)]
    rrows = [(i, rnd.choice(["a", "b", None]), rnd.randint(-20, 40), i) for i in range(120)]
    left = spark.createDataFrame(lrows, "seq long, key string, sec int")
    right = spark.createDataFrame(rrows, "seq long, key string, sec int, payload int")
    want = sorted((l[0], r[0]) for l in lrows for r in rrows if l[1] is not None and l[1] == r[1] and l[2] - 3 <= r[2] <= l[2] + 5)
    got = sorted((r.left_seq, r.right_seq) for r in joins.interval_join(left, right, lower=-3, upper=5).collect())
    assert got == want


def test_word_count_and_lateral(spark):
    lines = spark.createDataFrame([(1, "hello world"), (2, "hello java"), (3, "hello sensor"), (4, "  "), (5, "")], "line_id long, value string")
    counts = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert counts == {"hello": 3, "world": 1, "java": 1, "sensor": 1, "": 1}
    running = sorted((r.line_id, r["count"]) for r in words.running_word_count(lines, rows_per_block=2).where("word = 'hello'").collect())
    assert running == [(1, 1), (2, 2), (3, 3)]
    lat = joins.join_lateral(lines).collect()
    assert len(lat) == 7 and {r.word: r.length for r in lat if r.word} == {"hello": 5, "world": 5, "java": 4, "sensor": 6}
    left = joins.join_lateral_left(lines).collect()
    blank = [r for r in left if r.line_id == 4]
    assert len(blank) == 1 and blank[0].pos is None and blank[0].word is None


def test_top_k_ranked(spark):
    def run(values):
        df = spark.createDataFrame([(v,) for v in values], "vc int")
        return [(r.value, r.rank) for r in ranking.top_k_ranked(df, "vc", 2).orderBy("rank").collect()]

    assert run([3, 6, 12, 5, 8, 9, 4]) == [(12, 1), (9, 2)]
    assert run([5, 5, 1]) == [(5, 1), (5, 2)]
    assert run([-4, -2]) == [(-2, 1), (-4, 2)]
    assert run([None, 7]) == [(7, 1)]


def test_weighted_average_and_changelog(spark):
    scores = spark.createDataFrame([(1, 80.0, 1), (2, 90.0, 2), (3, 100.0, 3)], "seq long, score double, weight int")
    assert abs(changelog.weighted_average(scores).first().avg - 560 / 6) < 1e-9
    zero = spark.createDataFrame([(1, 80.0, 0), (2, None, 3)], "seq long, score double, weight int")
    assert changelog.weighted_average(zero).first().avg is None
    feed = [(r.seq, r.op, round(r.avg, 6)) for r in changelog.weighted_average_changelog(scores, rows_per_block=1).orderBy("seq", F.desc("op")).collect()]
    assert feed == [(1, "+I", 80.0), (2, "-U", 80.0), (2, "+U", round(260 / 3, 6)), (3, "-U", round(260 / 3, 6)), (3, "+U", round(560 / 6, 6))]
    name = changelog.register_weighted_avg(spark)
    scores.createOrReplaceTempView("fixture_scores")
    assert abs(spark.sql(f"SELECT {name}(score, weight) AS a FROM fixture_scores").first().a - 560 / 6) < 1e-9


def test_timers_event_fixture(spark):
    df = readings_df(spark, [(1, "k", 1000, 1), (2, "k", 2000, 1), (3, "k", 20000, 1)])
    assert sorted(r.fire_ts for r in timers.event_time_timers(df).collect()) == [6000, 7000]


def test_late_rows_fixture(spark):
    times = [1, 12, 2, 13, 3, 4, 23]
    df = readings_df(spark, [(i, "k", t * 1000, 1) for i, t in enumerate(times)])
    late = sorted(r.ts // 1000 for r in eventtime.late_rows(df, rows_per_block=2).collect())
    assert late == [3, 4]


def test_window_top_n_fixture(spark):
    # Value and event time (seconds) both 1 1 2 3 3 3, no delay needed.
    df = readings_df(spark, [(i, "k", v * 1000, v) for i, v in enumerate([1, 1, 2, 3, 3, 3])])
    got = windows.window_top_n(df, delay_ms=3000).collect()
    by_window = {}
    for r in got:
        by_window.setdefault(r.window_start, []).append((r.rank, r.vc, r["count"]))
    epoch = dt.datetime(1970, 1, 1)
    assert sorted(by_window[epoch - dt.timedelta(seconds=5)]) == [(1, 3, 3), (2, 1, 2)]
    assert sorted(by_window[epoch]) == [(1, 3, 3), (2, 1, 2)]


def test_dedupe_keeps_first_arrival(spark):
    df = readings_df(spark, [(5, "a", 1, 1), (3, "a", 1, 1), (4, None, 2, None), (9, None, 2, None), (7, "a", 1, 2)])
    assert sorted(r.seq for r in keep_first_arrival(df).collect()) == [3, 4, 7]

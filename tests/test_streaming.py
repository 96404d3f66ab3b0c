"""Streaming jobs agree with batch jobs over several micro-batches and across restarts."""

from __future__ import annotations

import os
import random
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_multiset, readings_df
from tidewater.operators import running, words
from tidewater.operators.dedupe import keep_first_arrival
from tidewater.sinks import files as file_sinks
from tidewater.sources import topics
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import carried, jobs
from tidewater.streaming.runner import run_batches, run_to_files


def _random_readings(n=300, seed=11):
    rnd = random.Random(seed)
    return [(i * 10, rnd.choice(["1", "1", "2", None, "x"]), 1000 * i, rnd.choice([None, -5, 0, 12, 30, rnd.randint(-20, 110)])) for i in range(n)]


def _deliver(spark, rows, folder, parts):
    """Append the rows as ``parts`` files in seq order, one write per file."""
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            readings_df(spark, chunk).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMAS["readings"]).option("maxFilesPerTrigger", 1).parquet(folder)


def _restarted(spark, rows, job, stops=(0.4, 1.0), parts=2):
    """Run ``job(stream, out, checkpoint)`` each time some more of the rows have arrived."""
    root = tempfile.mkdtemp(prefix="restarted-")
    done = 0
    for stop in stops:
        upto = round(stop * len(rows))
        _deliver(spark, rows[done:upto], f"{root}/in", parts)
        job(_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/ckpt")
        done = upto
    return f"{root}/out"


def test_jump_alerts_stream_equals_batch_across_restart(spark):
    rows = _random_readings()
    out = _restarted(spark, rows, carried.run_jump_alerts)
    got = carried.read_batches(spark, out, carried.JUMP_ALERTS).collect()
    assert as_multiset(got) == as_multiset(running.jump_alerts(readings_df(spark, rows)).collect())


def test_running_count_per_shard_stream_resumes(spark):
    rows = [(i * 3, *row[1:]) for i, row in enumerate(_random_readings(200))]
    out = _restarted(spark, rows, carried.run_shard_counts)
    want, per_shard = {}, {}
    for seq, *_ in rows:
        per_shard[seq % 4] = per_shard.get(seq % 4, 0) + 1
        want[seq] = (seq % 4, per_shard[seq % 4])
    assert {r.seq: (r.shard, r["count"]) for r in carried.read_batches(spark, out, carried.SHARD_COUNTS).collect()} == want


def test_ranking_stream_writes_each_change_across_restart(spark):
    levels = [None, 3, 6, 12, 5, None, 12, 12, -4, 40]
    rows = [(i, "a" if i % 3 else None, i, v) for i, v in enumerate(levels)]
    out = _restarted(spark, rows, carried.run_top_k_ranked)
    got = sorted(tuple(r) for r in carried.read_batches(spark, out, carried.RANKING_CHANGES).collect())
    assert got == [(1, 1, 3), (2, 1, 6), (2, 2, 3), (3, 1, 12), (3, 2, 6), (6, 1, 12), (6, 2, 12), (9, 1, 40), (9, 2, 12)]


def test_average_change_feed_goes_on_after_restart(spark):
    scores = [(80.0, 1), (None, 2), (80.0, 2), (90.0, 1), (7.5, 0), (82.5, 3), (0.1, -7), (5.0, None), (60.0, 4)]
    root = tempfile.mkdtemp(prefix="averages-")
    schema = "seq bigint, score double, weight int"
    for at in range(0, len(scores), 3):
        part = [(at + i, *row) for i, row in enumerate(scores[at : at + 3])]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        carried.run_weighted_average_changes(spark.readStream.schema(schema).parquet(f"{root}/in"), f"{root}/out", f"{root}/ckpt")
    want, total, weights, before, started = [], Fraction(0), 0, None, False
    for seq, (score, weight) in enumerate(scores):
        if score is None or weight is None:
            continue
        total, weights = total + Fraction(str(score)) * weight, weights + weight
        now = total / weights if weights else None
        if not started:
            want.append((seq, "+I", now))
        elif now != before:
            want += [(seq, "-U", before), (seq, "+U", now)]
        before, started = now, True
    rounded = lambda v: None if v is None else round(float(v), 9)
    got = carried.read_batches(spark, f"{root}/out", carried.AVERAGE_CHANGES).collect()
    assert {(r.seq, r.op): rounded(r.avg) for r in got} == {(seq, op): rounded(v) for seq, op, v in want}
    assert len(got) == len(want) > 4


def test_event_timers_fire_once_the_watermark_reaches_them(spark):
    # Event times in seconds; each list arrives as one micro-batch.
    batches = [[("a", 10), ("a", 10), ("b", 30)], [(None, 5), ("a", 10)], [("b", 60)], []]
    root = tempfile.mkdtemp(prefix="timers-")
    seq, high, pending, want = 0, 0, set(), []
    for number, batch in enumerate(batches):
        rows = [(seq + i, key, t * 1000, 1, 100 * number) for i, (key, t) in enumerate(batch)]
        seq += len(rows)
        if rows:
            readings_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/in")
        carried.run_event_timers(_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/ckpt")
        high = max([high, *(t * 1000 for _, t in batch)])
        pending |= {(key, t * 1000 + 5000) for key, t in batch}
        fired = {timer for timer in pending if timer[1] <= high - 3001}
        pending -= fired
        want += [(*timer, 100 * number) for timer in fired]
    got = [(r.sensor_id, r.fire_ts, int(r.at)) for r in carried.read_batches(spark, f"{root}/out", carried.TIMER_FIRINGS).withColumn("at", F.unix_timestamp("fired_at")).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(want) == 4


def _rows_read(spark, stream, column, job, root):
    """How many rows the jobs of ``job`` read from a stream, all its micro-batches together."""
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    count = F.udf(counted, stream.schema[column].dataType).asNondeterministic()
    job(stream.withColumn(column, count(column)), f"{root}/out", f"{root}/ckpt")
    return read.value


def test_event_timers_read_a_micro_batch_three_times_at_most(spark):
    root = tempfile.mkdtemp(prefix="timers-read-")
    rows = [(i, [None, "a", "b"][i % 3], None if i % 10 == 9 else 1000 * (i // 2), 1) for i in range(60)]
    _deliver(spark, rows + rows[-1:], f"{root}/in", 2)
    assert _rows_read(spark, _stream(spark, f"{root}/in"), "ts", carried.run_event_timers, root) <= 3 * 61
    fired = [(r.sensor_id, r.fire_ts) for r in carried.read_batches(spark, f"{root}/out", carried.TIMER_FIRINGS).collect()]
    high = max(ts for _, _, ts, _ in rows if ts is not None)
    assert set(fired) == {(key, ts + 5000) for _, key, ts, _ in rows if ts is not None and ts + 5000 <= high - 3001}


def test_ranking_stream_reads_a_micro_batch_once_unless_its_ranking_changes(spark):
    root = tempfile.mkdtemp(prefix="ranking-read-")
    levels = [4, 9, 9, None, 9, 1, 9, 9, None, 3, 9, 12]
    rows = [(i, None if i % 2 else "a", i, v) for i, v in enumerate(levels)]
    _deliver(spark, rows, f"{root}/in", 3)
    assert _rows_read(spark, _stream(spark, f"{root}/in"), "vc", carried.run_top_k_ranked, root) <= 2 * 4 + 4 + 2 * 4
    got = sorted(tuple(r) for r in carried.read_batches(spark, f"{root}/out", carried.RANKING_CHANGES).collect())
    assert got == [(0, 1, 4), (1, 1, 9), (1, 2, 4), (2, 1, 9), (2, 2, 9), (11, 1, 12), (11, 2, 9)]


def test_ranking_stream_with_repeated_readings_and_empty_levels(spark):
    # Each list arrives as one micro-batch; a reading that comes twice counts twice.
    batches = [[(0, None), (1, None)], [(2, -7)], [(3, 5), (3, 5), (4, None)], [(5, 5), (6, 4)], [(7, 6), (7, 6)]]
    root = tempfile.mkdtemp(prefix="ranking-repeats-")
    for batch in batches:
        readings_df(spark, [(seq, "a", seq, level) for seq, level in batch]).coalesce(1).write.mode("append").parquet(f"{root}/in")
        carried.run_top_k_ranked(_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/ckpt")
    got = sorted(tuple(r) for r in carried.read_batches(spark, f"{root}/out", carried.RANKING_CHANGES).collect())
    assert got == [(2, 1, -7), (3, 1, 5), (3, 1, 5), (3, 2, -7), (3, 2, 5), (7, 1, 6), (7, 1, 6), (7, 2, 5), (7, 2, 6)]


def test_topics_of_a_log_stay_apart_and_in_order(spark):
    root = tempfile.mkdtemp(prefix="topics-")
    schema = "line_id bigint, key binary, value binary"
    sent = {"one": [], "two": []}
    for part in range(3):
        for topic, rows in sent.items():
            new = [(i, None if i % 4 == 0 else f"k{i % 3}".encode(), f"{topic}{i}".encode()) for i in range(part * 20, part * 20 + 20)]
            rows += new
            spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(f"{root}/{topic}-in")
            stream = spark.readStream.schema(schema).parquet(f"{root}/{topic}-in")
            carried.publish_to_log(stream, "line_id", f"{root}/log", topic, f"{root}/{topic}-ckpt")
    for topic, rows in sent.items():
        records = carried.read_topic_log(spark, f"{root}/log", topic).collect()
        assert sorted(bytes(r.value) for r in records) == sorted(value for *_, value in rows)
        places = {value: line_id for line_id, _, value in rows}
        of_key = {}
        for partition in {r.partition for r in records}:
            held = sorted((r for r in records if r.partition == partition), key=lambda r: r.offset)
            assert [r.offset for r in held] == list(range(len(held)))
            lines = [places[bytes(r.value)] for r in held]
            assert lines == sorted(lines)
            for r in held:
                if r.key is not None:
                    of_key.setdefault(bytes(r.key), set()).add(partition)
        assert all(len(partitions) == 1 for partitions in of_key.values())
    with pytest.raises(ValueError):
        carried.read_topic_log(spark, f"{root}/log", "../elsewhere")


def test_alerts_reach_the_topic_and_bad_lines_the_rejects(spark):
    # Made-up sensor lines for the test, two of them deliberately broken.
    lines = ["s,1,5", "s,2,30", "s,+3,31", "broken", "t,4,-11", "s,5,x", "s,6,0", ",7,50"]
    root = tempfile.mkdtemp(prefix="alerts-")
    schema = "line_id bigint, value string"
    for at in (0, 3, 6):
        spark.createDataFrame(list(enumerate(lines))[at : at + 3], schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schema).parquet(f"{root}/in")
        carried.run_alerts_to_topic(stream, f"{root}/log", "alerts", f"{root}/rejects", f"{root}/ckpt")
    alerts = {(bytes(r.key).decode(), bytes(r.value).decode()) for r in carried.read_topic_log(spark, f"{root}/log", "alerts").collect()}
    assert alerts == {("s", "s,2,30,5"), ("t", "t,4,-11,0"), ("s", "s,6,0,31"), ("", ",7,50,0")}
    assert sorted((r.line_id, r.value) for r in carried.read_batches(spark, f"{root}/rejects", schema).collect()) == [(3, "broken"), (5, "s,5,x")]


def test_interval_join_stream_finds_every_pair_that_is_not_late(spark):
    rnd = random.Random(3)
    schemas = {"left": "seq bigint, key string, sec int", "right": "seq bigint, key string, sec int, payload int"}
    sides = {side: [(i, rnd.choice(["hot", "hot", "hot", "x", None]), 5 * i // 2 + rnd.choice([0, 1, -1, -40, -900])) for i in range(400)] for side in schemas}
    root = tempfile.mkdtemp(prefix="intervals-")
    for at in range(0, 400, 100):
        for side, schema in schemas.items():
            rows = [row if side == "left" else (*row, row[0]) for row in sides[side][at : at + 100]]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{side}")
        streams = [spark.readStream.schema(schemas[side]).parquet(f"{root}/{side}") for side in schemas]
        run_to_files(jobs.interval_join_query(*streams), f"{root}/out", f"{root}/ckpt")
    found = [(r.left_seq, r.right_seq) for r in spark.read.parquet(f"{root}/out").collect()]

    def in_time(rows):
        high = -1000
        for seq, key, sec in rows:
            if sec > high - 600:
                yield seq
            high = max(high, sec)

    allowed = {(a, b) for a, key, sec in sides["left"] for b, other, at in sides["right"] if key is not None and key == other and abs(sec - at) <= 2}
    left, right = (set(in_time(sides[side])) for side in ("left", "right"))
    needed = {(a, b) for a, b in allowed if a in left and b in right}
    assert len(needed) > 100 and needed <= set(found) <= allowed and len(found) == len(set(found))


def test_interval_join_stream_compares_seconds_and_drops_old_rows(spark):
    schemas = {"left": "seq bigint, key string, sec int", "right": "seq bigint, key string, sec int, payload int"}
    root = tempfile.mkdtemp(prefix="interval-state-")
    for start in (1000, 4000, 7000):
        for side, schema in schemas.items():
            rows = [(start + i, "a" if i % 5 else None, None if i % 7 == 0 else start + i) for i in range(100)]
            spark.createDataFrame(rows if side == "left" else [(*row, 1) for row in rows], schema).coalesce(1).write.mode("append").parquet(f"{root}/{side}")
        joined = jobs.interval_join_query(*[spark.readStream.schema(schemas[side]).parquet(f"{root}/{side}") for side in schemas])
        progress = run_to_files(joined, f"{root}/out", f"{root}/ckpt").lastProgress
    assert "INTERVAL" not in joined._jdf.queryExecution().analyzed().toString()
    assert progress.stateOperators[0].numRowsTotal < 250  # the last 200 rows, some of them in two buckets
    have = [start + i for start in (1000, 4000, 7000) for i in range(100) if i % 5 and i % 7]
    found = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    assert found == [("a", a, b, a, b, 1) for a in have for b in have if abs(a - b) <= 2]


def test_word_count_stream_resumes_without_repeats(spark):
    # Made-up text lines for the test, with blank and repeated lines.
    lines = ["a b a", "  ", "", "b  c", "a b a", "\tx", "c c c"]
    root = tempfile.mkdtemp(prefix="words-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    for stop in ([lines[:3]], [lines[3:5], lines[5:]]):
        for chunk in stop:
            spark.createDataFrame([(v,) for v in chunk], "value string").coalesce(1).write.mode("append").option("lineSep", "\n").text(src)
        stream = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", 1).text(src)
        jobs.run_word_count(stream, out, ckpt)
    got = {r.word: r["count"] for r in jobs.read_word_counts(spark, out).collect()}
    want = {r.word: r["count"] for r in words.word_count(spark.createDataFrame([(v,) for v in lines], "value string")).collect()}
    assert got == want


def test_late_rows_stream_uses_previous_batches(spark):
    # Event times in seconds, one micro-batch each: 1 12 2 13 3 4 23.
    times = [1, 12, 2, 13, 3, 4, 23]
    root = tempfile.mkdtemp(prefix="late-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    for i, t in enumerate(times):
        readings_df(spark, [(i, "k", t * 1000, 1)]).coalesce(1).write.mode("append").parquet(src)
    jobs.run_late_rows(_stream(spark, src), out, ckpt)
    late = sorted(r.ts // 1000 for r in jobs.read_late_rows(spark, out).collect())
    assert late == [3, 4]


def test_hourly_files_bound_and_round_trip(spark):
    import datetime as dt

    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(minutes=7 * i), ("x" * (i % 50)) + ("\r" if i % 9 == 0 else "")) for i in range(60)]
    df = spark.createDataFrame(rows, "line_id long, received timestamp, value string")
    root = tempfile.mkdtemp(prefix="hourly-")
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    src = f"{root}/in"
    df.coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(SCHEMAS["sensor_lines"]).parquet(src)
    run_batches(stream, lambda b, i: file_sinks.write_hourly_batch(b, i, out, max_bytes=120), ckpt)
    got = sorted((r.bucket, r.value) for r in file_sinks.read_hourly_files(spark, out).collect())
    want = sorted((r.received.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H"), r.value) for r in df.collect())
    assert got == want
    for folder, _dirs, names in os.walk(out):
        for name in names:
            if name.startswith("part-"):
                assert os.path.getsize(os.path.join(folder, name)) <= 120


def test_files_are_nearly_full_whatever_the_longest_line(spark):
    rows = [(i, "h", "x" * (i * 37 % 60)) for i in range(3000)] + [(5000, "h", "y" * 5000), (5001, "h", "z" * 20_000)]
    numbered = file_sinks.file_numbers(spark.createDataFrame(rows, "line_id bigint, hour string, value string"), "hour", "line_id", max_bytes=10_000)
    sizes = {r.file: (r.bytes, r.lines) for r in numbered.groupBy("file").agg(F.sum(F.length("value") + 1).alias("bytes"), F.count("*").alias("lines")).collect()}
    full = [size for file, (size, _) in sizes.items() if file > 0]
    assert all(size <= 10_000 or lines == 1 for size, lines in sizes.values())
    assert sorted(full)[1] > 9_000 and sum(size for size, _ in sizes.values()) == sum(len(v) + 1 for *_, v in rows)


def test_relay_exactly_once_across_restarts(spark):
    # Made-up topic records for the test, with a retry copy and transactional states.
    records = [
        ("water-levels", 0, 0, b"1", b"1,10,5", None),
        ("water-levels", 0, 1, b"1", b"1,10,5", None),
        ("water-levels", 0, 2, b"2", b"2,11,\xff", "committed"),
        ("water-levels", 0, 3, None, b"3,12,1", "aborted"),
        ("water-levels", 1, 0, b"4", None, None),
        ("pump-status", 0, 0, b"9", b"9,1,on", None),
        ("water-levels", 1, 1, b"5", b"5,13,7", "open"),
    ]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, txn_state string"
    import datetime as dt

    rows = [(t, p, o, dt.datetime(2026, 5, 4), k, v, s) for t, p, o, k, v, s in records]
    root = tempfile.mkdtemp(prefix="relay-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        visible = topics.committed_only(topics.topic_records(stream, "water-levels"))
        run_to_files(topics.relay_records(visible), out, ckpt)
        run_to_files(topics.relay_records(visible), out, ckpt)
    got = sorted((r.source_partition, r.source_offset, r.key, r.value) for r in spark.read.parquet(out).collect())
    assert got == [(0, 0, b"1", b"1,10,5"), (0, 1, b"1", b"1,10,5"), (0, 2, b"2", b"2,11,\xff"), (1, 0, b"4", None)]


def test_decode_utf8_replaces_invalid_bytes(spark):
    # Deliberately corrupted byte strings, made up for the test.
    values = [b"abc", b"a\xffb", b"\xe2\x82", b"ok\xc3\xa9", None]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r[0] for r in df.select(topics.decode_utf8(F.col("value"))).collect()]
    assert got[0] == "abc" and got[3] == "oké" and got[4] is None
    assert got[1] == "a�b" and "�" in got[2]


def test_read_topic_matches_python_decoding(spark, data_root):
    import pyarrow.parquet as pq

    from tidewater.plans import streams

    data_dir = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(data_dir, "topic_records.parquet")).to_pylist()
    want = {}
    want_committed = {}
    for r in table:
        if r["topic"] != "water-levels":
            continue
        value = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        want[(r["partition"], r["offset"])] = want.get((r["partition"], r["offset"]), []) + [value]
        if r["txn_state"] in (None, "committed"):
            want_committed[(r["partition"], r["offset"])] = want_committed.get((r["partition"], r["offset"]), []) + [value]
    for job, expected in ((streams.read_topic, want), (streams.read_topic_committed, want_committed)):
        got = {}
        for r in job(spark, data_dir).collect():
            got[(r.partition, r.offset)] = got.get((r.partition, r.offset), []) + [r.value]
        assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in expected.items()}


def test_processing_window_stream_counts(spark):
    rows = [(i, "1" if i % 3 else "2", 1000 * i, i, 2 * i) for i in range(40)]
    root = tempfile.mkdtemp(prefix="ptwin-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _deliver(spark, rows, src, 3)
    counts = jobs.processing_window_counts_query(_stream(spark, src), "10 seconds", arrival="pt")
    from tidewater.streaming.runner import write_batch

    run_batches(counts, lambda b, i: write_batch(b, i, out), ckpt, "update")
    got = {(r.sensor_id, r.window_start): r.c for r in spark.read.parquet(out).groupBy("sensor_id", "window_start").agg(F.max("count").alias("c")).collect()}
    want = {}
    for seq, sid, _ts, _vc, pt in rows:
        import datetime as dt

        start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(pt // 10) * 10)
        want[(sid, start)] = want.get((sid, start), 0) + 1
    assert got == want


def test_console_preview_is_capped_and_labelled(spark, capsys):
    from tidewater.sinks.console import preview

    df = readings_df(spark, [(i, "1", i, None if i == 2 else i) for i in range(50)])
    preview(df.orderBy("seq").select("seq", "vc"), "lvl", 3)
    lines = capsys.readouterr().out.strip().split("\n")
    assert lines == ["lvl> 0, 0", "lvl> 1, 1", "lvl> 2, null"]


def test_table_to_stream_rejects_other_record_types(spark, small_dir):
    from tidewater.plans import streams
    from tidewater.sources.tables import as_records

    assert streams.table_to_stream(spark, small_dir).columns == ["seq", "sensor_id", "ts", "vc", "pt"]
    df = spark.read.parquet(os.path.join(small_dir, "readings.parquet"))
    for wrong in ("seq bigint, sensor string, ts bigint, vc int, pt timestamp", "seq int, sensor_id string, ts bigint, vc int, pt timestamp"):
        with pytest.raises(ValueError):
            as_records(df, wrong)
    assert as_records(df, "pt timestamp, seq bigint").columns == ["pt", "seq"]


def test_processing_time_timers_fire_once_per_key_and_time(spark):
    import time

    from tidewater.streaming.process import processing_timers

    root = tempfile.mkdtemp(prefix="pttimers-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    readings_df(spark, [(1, "a", 1, 1), (2, "a", 2, 2), (3, "b", 3, 3), (4, None, 4, 4)]).coalesce(1).write.parquet(src)
    started = time.time()
    query = run_to_files(processing_timers(_stream(spark, src), delay_ms=2000), out, ckpt, available_now=False, processing_time="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            time.sleep(1)
            try:
                if spark.read.parquet(out).count() >= 3:
                    break
            except Exception:
                pass
    finally:
        query.stop()
    fired = spark.read.parquet(out).collect()
    assert sorted((r.sensor_id is None, r.sensor_id) for r in fired) == [(False, "a"), (False, "b"), (True, None)]
    assert all(r.fire_time.timestamp() >= started for r in fired)


def test_running_operators_accept_streams(spark):
    rows = _random_readings(120, seed=9)
    root = tempfile.mkdtemp(prefix="dispatch-")
    src = f"{root}/in"
    _deliver(spark, rows, src, 3)
    batch = readings_df(spark, rows)
    for name, op in (("sum", running.running_sum), ("top", running.running_top_k), ("jump", running.jump_alerts), ("max_by", running.running_max_by)):
        out, ckpt = f"{root}/{name}", f"{root}/{name}_ckpt"
        streamed = op(_stream(spark, src))
        assert streamed.isStreaming and streamed.columns == op(batch).columns
        run_to_files(streamed, out, ckpt)
        assert as_multiset(spark.read.parquet(out).collect()) == as_multiset(op(batch).collect()), name


def test_running_streams_honour_their_arguments(spark):
    rows = [(seq, k, ts, vc, seq % 7) for seq, k, ts, vc in _random_readings(150, seed=21)]
    root = tempfile.mkdtemp(prefix="arguments-")
    src = f"{root}/in"
    names = {"sensor_id": "site", "seq": "nr", "vc": "level", "pt": "seen"}
    cases = {
        "top_k": lambda df: running.running_top_k(df, "site", "nr", "level", k=5),
        "min_by": lambda df: running.running_min_by(df, "site", "nr", "level", carried=("seen", "extra")),
        "max_by": lambda df: running.running_max_by(df, "site", "nr", "level", carried=("extra", "seen")),
        "reduce": lambda df: running.running_reduce(df, "site", "nr", summed=("extra", "level", "nr")),
        "min": lambda df: running.running_min(df, "site", "nr", "level", first="seen"),
        "total": lambda df: running.running_total(df, "site", "nr", "level"),
        "average": lambda df: running.running_average(df, "site", "nr", "level"),
    }

    def shaped(df):
        return df.withColumn("extra", F.when(F.col("seq") % 3 > 0, F.col("seq") * 2)).withColumnsRenamed(names).drop("ts")

    for part in (rows[:70], rows[70:]):
        _deliver(spark, part, src, 2)
        for name, op in cases.items():
            run_to_files(op(shaped(_stream(spark, src))), f"{root}/{name}", f"{root}/{name}_ckpt")
    for name, op in cases.items():
        want = op(shaped(readings_df(spark, rows)))
        got = spark.read.parquet(f"{root}/{name}")
        assert got.columns == want.columns and as_multiset(got.collect()) == as_multiset(want.collect()), name


def test_dedupe_stream_keeps_late_first_arrivals(spark):
    hour = 3_600_000
    rows = [(i, "a", 10 * hour + i, 1) for i in range(20)] + [(20, "a", 9 * hour, 1), (21, "a", 9 * hour, 1), (22, "a", 10 * hour, 1)]
    rows = [(*row, 1_777_852_800 + row[0]) for row in rows]  # arrival, one a second
    root = tempfile.mkdtemp(prefix="late-first-")
    _deliver(spark, rows, f"{root}/in", 4)
    run_to_files(keep_first_arrival(_stream(spark, f"{root}/in")), f"{root}/out", f"{root}/ckpt")
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/out").collect()) == list(range(21))


def test_window_counts_and_dedupe_accept_streams(spark):
    from tidewater.operators import windows

    # Event times rise by 1 s per row from a 2026 instant; exact copies of rows
    # 3 and 7 arrive last.
    base = 1_777_852_800_000
    rows = [(i, "a" if i % 2 else "b", base + 1000 * i, i % 5) for i in range(40)]
    rows += [(100, "a", base + 3000, 3), (101, "a", base + 7000, 2)]
    rows = [(*row, base // 1000 + row[0]) for row in rows]  # arrival, one a second
    root = tempfile.mkdtemp(prefix="winstream-")
    src = f"{root}/in"
    _deliver(spark, rows, src, 4)
    counted = windows.window_counts_event(_stream(spark, src), size_ms=10_000, delay_ms=3000)
    assert counted.isStreaming
    run_to_files(counted, f"{root}/w", f"{root}/w_ckpt")
    got = {(r.sensor_id, r.window_start): r["count"] for r in spark.read.parquet(f"{root}/w").collect()}
    batch = {(r.sensor_id, r.window_start): r["count"] for r in windows.window_counts_event(readings_df(spark, rows), delay_ms=3000).collect()}
    assert got and all(batch[k] == v for k, v in got.items())
    deduped = keep_first_arrival(_stream(spark, src))
    run_to_files(deduped, f"{root}/d", f"{root}/d_ckpt")
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/d").collect()) == list(range(40))


def test_running_word_count_stream_equals_batch(spark):
    # Made-up text lines for the test, with repeats, blanks and an empty line.
    lines = [(i, v) for i, v in enumerate(["a b a", "  ", "", "b  c", "a b a", "\tx", "c c c", "é e\u0301"])]
    root = tempfile.mkdtemp(prefix="runwords-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    schema = "line_id long, value string"
    for part in (lines[:3], lines[3:6], lines[6:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        run_to_files(jobs.running_word_count_query(stream), out, ckpt)
    got = spark.read.parquet(out).collect()
    want = words.running_word_count(spark.createDataFrame(lines, schema)).collect()
    assert as_multiset(got) == as_multiset(want)


def test_running_histogram_accepts_streams(spark):
    rows = _random_readings(90, seed=4)
    root = tempfile.mkdtemp(prefix="hist-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _deliver(spark, rows[:40], src, 2)
    run_to_files(running.running_histogram(_stream(spark, src)), out, ckpt)
    _deliver(spark, rows[40:], src, 2)
    run_to_files(running.running_histogram(_stream(spark, src)), out, ckpt)
    got = spark.read.parquet(out).collect()
    want = running.running_histogram(readings_df(spark, rows)).collect()
    assert as_multiset(got) == as_multiset(want)


def test_previous_with_ttl_accepts_streams(spark):
    rows = _random_readings(90, seed=8)
    rows = [(seq, k, ts, vc, seq // 4) for seq, k, ts, vc in rows]
    root = tempfile.mkdtemp(prefix="ttl-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _deliver(spark, rows[:50], src, 2)
    run_to_files(running.previous_with_ttl(_stream(spark, src)), out, ckpt)
    _deliver(spark, rows[50:], src, 2)
    run_to_files(running.previous_with_ttl(_stream(spark, src)), out, ckpt)
    got = spark.read.parquet(out).collect()
    want = running.previous_with_ttl(readings_df(spark, rows)).collect()
    assert as_multiset(got) == as_multiset(want)


def test_window_top_n_accepts_streams(spark):
    from tidewater.operators import windows

    # Levels and event times (seconds from a 2026 instant) chosen so each window has a clear top two.
    base = 1_777_852_800_000
    rows = [(i, "k", base + 1000 * t, v) for i, (t, v) in enumerate([(1, 1), (1, 1), (2, 2), (3, 3), (3, 3), (3, 3), (40, 9)])]
    root = tempfile.mkdtemp(prefix="topn-")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _deliver(spark, rows, src, 3)
    ranked = windows.window_top_n(_stream(spark, src))
    assert ranked.isStreaming and ranked.columns == ["window_start", "window_end", "rank", "vc", "count"]
    run_to_files(ranked, out, ckpt)
    got = sorted((r.window_start, r.rank, r.vc, r["count"]) for r in spark.read.parquet(out).collect())
    batch = sorted((r.window_start, r.rank, r.vc, r["count"]) for r in windows.window_top_n(readings_df(spark, rows)).collect())
    assert got and set(got) <= set(batch)


def test_sequence_stream_emits_each_index_once(spark):
    import time

    from tidewater.plans.tables import SEQUENCE_LABEL, sequence_stream

    root = tempfile.mkdtemp(prefix="seq-")
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    query = run_to_files(sequence_stream(spark, 20, rows_per_second=40), out, ckpt, available_now=False, processing_time="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            time.sleep(1)
            try:
                if spark.read.parquet(out).count() >= 20:
                    break
            except Exception:
                pass
        time.sleep(2)
    finally:
        query.stop()
    rows = spark.read.parquet(out).collect()
    assert sorted(r.idx for r in rows) == list(range(20))
    assert all(r.message == f"{SEQUENCE_LABEL}{r.idx}" for r in rows)


def test_preview_stream_prints_each_batch_capped(spark, capsys):
    from tidewater.sinks.console import preview_stream

    root = tempfile.mkdtemp(prefix="preview-")
    _deliver(spark, [(i, "a", i, i) for i in range(30)], f"{root}/in", 2)
    stream = _stream(spark, f"{root}/in").select("seq")
    preview_stream(stream, f"{root}/ckpt", label="lvl", n=3, available_now=True)
    printed = [line for line in capsys.readouterr().out.split("\n") if line.startswith("lvl ")]
    assert len(printed) == 6
    assert {line.split(">")[0] for line in printed} == {"lvl 0", "lvl 1"}


def test_running_stream_of_a_busy_sensor(spark):
    """More rows of one sensor than are folded at once, with sums of times beyond 64 bits."""
    rows = [(i, "a", 1 << 48, (i * 7919) % 1000) for i in range(40_000)]
    root = tempfile.mkdtemp(prefix="busy-")
    _deliver(spark, rows, f"{root}/in", 1)
    run_to_files(running.running_reduce(_stream(spark, f"{root}/in")), f"{root}/out", f"{root}/ckpt")
    got = {r.seq: (r.ts_sum, r.vc_sum) for r in spark.read.parquet(f"{root}/out").collect()}
    ts_sum = vc_sum = 0
    for seq, _key, ts, vc in rows:
        ts_sum, vc_sum = ts_sum + ts, vc_sum + vc
        assert got[seq] == (ts_sum if ts_sum < 1 << 63 else None, vc_sum)


def test_alert_lines_are_parsed_once(spark):
    """The lines are made up for the test."""
    root = tempfile.mkdtemp(prefix="parsed-once-")
    spark.createDataFrame([(i, f"a,{i},{i % 2 * 50}") for i in range(200)], "line_id long, value string").coalesce(1).write.parquet(f"{root}/in")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    lines = spark.readStream.schema("line_id long, value string").parquet(f"{root}/in").withColumn("value", counted("value"))
    carried.run_alerts_to_topic(lines, f"{root}/out", "jumps", f"{root}/bad", f"{root}/ckpt")
    assert carried.read_topic_log(spark, f"{root}/out", "jumps").count() == 199 and read.value == 200


def test_running_word_counts_go_on_after_a_restart(spark):
    """The lines are made up for the test."""
    lines = [(i, v) for i, v in enumerate(["a b a", "  ", "", "b  c", "a b a", "\tx", "c c c"])]
    root, schema = tempfile.mkdtemp(prefix="words-"), "line_id long, value string"
    for part in (lines[:3], lines[3:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{root}/in")
        carried.run_running_word_count(spark.readStream.schema(schema).parquet(f"{root}/in"), f"{root}/out", f"{root}/ckpt")
    got = carried.read_batches(spark, f"{root}/out", carried.WORD_OCCURRENCES).collect()
    assert as_multiset(got) == as_multiset(words.running_word_count(spark.createDataFrame(lines, schema)).collect())

"""Jobs without a SQL statement, checked on the real tables by their laws."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidewater.plans import keyed_joins, streams, tables


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def test_generated_table_laws(spark, small_dir):
    n = len(_table(small_dir, "readings"))
    first = tables.generated_table_to_sink(spark, small_dir, seed=7).collect()
    again = tables.generated_table_to_sink(spark, small_dir, seed=7).collect()
    ts = [r.ts for r in first]
    assert len(ts) == len(set(ts)) and all(1 <= t <= n for t in ts)
    assert all(6 <= r.id <= 10 and 1 <= r.vc <= 100 for r in first)
    assert 0.35 * n < len(first) < 0.65 * n
    assert sorted(first) == sorted(again)


def test_stream_interval_join_is_a_subset_without_repeats(spark, small_dir):
    batch = Counter((r.left_seq, r.right_seq) for r in keyed_joins.join_interval(spark, small_dir).collect())
    stream = Counter((r.left_seq, r.right_seq) for r in streams.join_interval_stream(spark, small_dir).collect())
    assert all(c == 1 for c in stream.values())
    assert not (stream - batch)


def test_stream_window_counts_never_exceed_batch(spark, small_dir):
    batch = {}
    for r in _table(small_dir, "readings"):
        start = r["ts"] - r["ts"] % 10_000
        batch[(r["sensor_id"], start)] = batch.get((r["sensor_id"], start), 0) + 1
    for r in streams.window_counts_stream(spark, small_dir).collect():
        start = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        assert 0 < r["count"] <= batch[(r.sensor_id, start)]
    for r in streams.window_top_n_stream(spark, small_dir).collect():
        assert r.rank in (1, 2) and r["count"] > 0


def test_keyed_process_counts_and_silence_timers(spark, small_dir):
    rows = _table(small_dir, "readings")
    out = streams.keyed_process(spark, small_dir)
    readings_out = out.where("kind = 'reading'").collect()
    assert len(readings_out) == len(rows)
    per_key = {}
    for r in sorted(readings_out, key=lambda r: r.seq):
        per_key[r.sensor_id] = per_key.get(r.sensor_id, 0) + 1
        assert r["count"] == per_key[r.sensor_id]
    final_watermark = max(r["ts"] for r in rows) - 3000
    last = {}
    for r in rows:
        last[r["sensor_id"]] = max(last.get(r["sensor_id"], r["ts"]), r["ts"])
    timers = {r.sensor_id: r.event_ms for r in out.where("kind = 'timer'").collect()}
    for key, ts in last.items():
        if ts + 5000 <= final_watermark:
            assert timers.get(key) == ts + 5000
    assert out.where(F.col("kind") == "timer").count() == len(timers)


def test_busy_sensor_is_returned_in_parts(monkeypatch):
    """Rows arrive out of order in several frames; counts and levels run on from part to part."""
    import types

    import pandas as pd

    from tidewater.streaming import process

    class Value:
        def __init__(self, *value):
            self.value = value

        def exists(self):
            return bool(self.value)

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    monkeypatch.setattr(process, "ROWS_AT_ONCE", 4, raising=False)
    activity, timers = process.SensorActivity(), []
    activity.count, activity.last = Value(5), Value()
    activity.handle = types.SimpleNamespace(listTimers=lambda: iter(timers), registerTimer=timers.append, deleteTimer=timers.remove)
    levels = [None, None, 3, None, None, 8, None, None, None, 2]
    rows = pd.DataFrame({"seq": range(10), "sensor_id": "a", "ts": range(100, 110), "vc": levels})
    parts = list(activity.handleInputRows(("a",), iter([rows[6:], rows[:6]]), None))
    assert [len(p) for p in parts] == [4, 4, 2]
    whole = pd.concat(parts)
    assert whole["seq"].tolist() == list(range(10)) and whole["count"].tolist() == list(range(6, 16))
    assert [None if pd.isna(v) else v for v in whole["last_vc"]] == [None, None, 3, 3, 3, 8, 8, 8, 8, 2]
    assert (activity.count.get(), activity.last.get(), timers) == ((15,), (2,), [5109])


def test_window_join_brute_force(spark):
    import random

    from tidewater.operators import joins

    rnd = random.Random(5)
    lrows = [(i, rnd.choice(["a", "b", None, " a"]), rnd.randint(-12, 30)) for i in range(150)]
    rrows = [(i, rnd.choice(["a", "b", None]), rnd.randint(-12, 30), rnd.choice([None, i])) for i in range(150)]
    left = spark.createDataFrame(lrows, "seq long, key string, sec int")
    right = spark.createDataFrame(rrows, "seq long, key string, sec int, payload int")
    want = Counter(
        (l[0], r[0], r[3]) for l in lrows for r in rrows if l[1] is not None and l[1] == r[1] and l[2] // 5 == r[2] // 5
    )
    got = Counter((r.left_seq, r.right_seq, r.payload) for r in joins.window_join(left, right).collect())
    assert got == want

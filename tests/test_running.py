"""Keyed running aggregates against plain Python folds, with blocks forced small."""

from __future__ import annotations

import random

import pytest

from tests.helpers import as_multiset, readings_df
from tidewater.operators import running as R


def random_readings(n=240, seed=7):
    rnd = random.Random(seed)
    ids = ["1", "1", "1", "2", None, "ws7", "WS7", " 1"]
    rows = []
    seq = 0
    for i in range(n):
        seq += rnd.choice([1, 3, 100])
        vc = rnd.choice([None, -3, 0, 5, 9, 9, 11, 25, 2_100_000_000, rnd.randint(-20, 110)])
        rows.append((seq, rnd.choice(ids), 1_000 * i + rnd.randint(0, 999), vc, i * 2 + rnd.choice([0, 0, 7])))
    return rows


def by_key(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[1], []).append(r)
    return groups


@pytest.fixture(scope="module")
def rows():
    return random_readings()


@pytest.fixture(scope="module")
def df(spark, rows):
    return readings_df(spark, rows)


BLOCKS = [1_000_000, 5]


@pytest.mark.parametrize("rpb", BLOCKS)
def test_running_sum_min_max(df, rows, rpb):
    exp_sum, exp_min, exp_max = [], [], []
    for k, rs in by_key(rows).items():
        s = mn = mx = None
        for r in rs:
            v = r[3]
            if v is not None:
                s = v if s is None else s + v
                mn = v if mn is None else min(mn, v)
                mx = v if mx is None else max(mx, v)
            exp_sum.append((r[0], k, rs[0][2], s))
            exp_min.append((r[0], k, rs[0][2], mn))
            exp_max.append((r[0], k, rs[0][2], mx))
    assert as_multiset(R.running_sum(df, rows_per_block=rpb).collect()) == as_multiset(exp_sum)
    assert as_multiset(R.running_min(df, rows_per_block=rpb).collect()) == as_multiset(exp_min)
    assert as_multiset(R.running_max(df, rows_per_block=rpb).collect()) == as_multiset(exp_max)


@pytest.mark.parametrize("rpb", BLOCKS)
def test_running_min_by_max_by(df, rows, rpb):
    exp_min, exp_max = [], []
    for k, rs in by_key(rows).items():
        best_min = best_max = None
        for r in rs:
            if r[3] is not None:
                if best_min is None or r[3] < best_min[3]:
                    best_min = r
                if best_max is None or r[3] > best_max[3]:
                    best_max = r
            exp_min.append((r[0], k) + ((best_min[0], best_min[2], best_min[3]) if best_min else (None, None, None)))
            exp_max.append((r[0], k) + ((best_max[0], best_max[2], best_max[3]) if best_max else (None, None, None)))
    assert as_multiset(R.running_min_by(df, rows_per_block=rpb).collect()) == as_multiset(exp_min)
    assert as_multiset(R.running_max_by(df, rows_per_block=rpb).collect()) == as_multiset(exp_max)


@pytest.mark.parametrize("rpb", BLOCKS)
def test_running_reduce_total_average(df, rows, rpb):
    exp_reduce, exp_total, exp_avg = [], [], []
    for k, rs in by_key(rows).items():
        ts = 0
        s = None
        n = 0
        for r in rs:
            ts += r[2]
            if r[3] is not None:
                s = r[3] if s is None else s + r[3]
                n += 1
            exp_reduce.append((r[0], k, ts, s))
            exp_total.append((r[0], k, s))
            exp_avg.append((r[0], k, (s / n) if n else None))
    assert as_multiset(R.running_reduce(df, rows_per_block=rpb).collect()) == as_multiset(exp_reduce)
    assert as_multiset(R.running_total(df, rows_per_block=rpb).collect()) == as_multiset(exp_total)
    got = {r[0]: r[2] for r in R.running_average(df, rows_per_block=rpb).collect()}
    for seq, _, avg in exp_avg:
        assert (got[seq] is None and avg is None) or abs(got[seq] - avg) < 1e-9 * max(1, abs(avg))


@pytest.mark.parametrize("rpb", BLOCKS)
def test_running_reduce_beyond_64_bits(spark, rpb):
    half = 1 << 62
    values = [half, half - 1, 5, -5, -half]
    sums = [sum(values[: i + 1]) for i in range(len(values))]
    big = readings_df(spark, [(i, "a", v, None) for i, v in enumerate(values)])
    assert [r.ts_sum for r in R.running_reduce(big, rows_per_block=rpb).orderBy("seq").collect()] == [s if s < 1 << 63 else None for s in sums]
    assert [r.ts_sum for r in R.running_reduce(big, rows_per_block=rpb, total="decimal(38,0)").orderBy("seq").collect()] == sums


@pytest.mark.parametrize("rpb", BLOCKS)
def test_running_top_k(df, rows, rpb):
    exp = []
    for k, rs in by_key(rows).items():
        seen = []
        for r in rs:
            if r[3] is not None:
                seen.append(r[3])
            exp.append((r[0], k, sorted(seen, reverse=True)[:3]))
    assert as_multiset(R.running_top_k(df, rows_per_block=rpb).collect()) == as_multiset(exp)


@pytest.mark.parametrize("rpb", BLOCKS)
def test_running_histogram(df, rows, rpb):
    exp = []
    for k, rs in by_key(rows).items():
        counts = {}
        for r in rs:
            if r[3] is not None:
                counts[r[3]] = counts.get(r[3], 0) + 1
            exp.append((r[0], k, dict(counts)))
    assert as_multiset(R.running_histogram(df, rows_per_block=rpb).collect()) == as_multiset(exp)


@pytest.mark.parametrize("rpb", BLOCKS)
def test_jump_alerts_and_previous_with_ttl(df, rows, rpb):
    exp_alerts, exp_prev = [], []
    for k, rs in by_key(rows).items():
        prev = 0
        last = None
        for r in rs:
            if r[3] is not None:
                if abs(r[3] - prev) > 10:
                    exp_alerts.append((r[0], k, r[3], prev))
                prev = r[3]
            p = None
            if last is not None and (r[4] - last[4]) < 5:
                p = last[3]
            exp_prev.append((r[0], k, r[3], p))
            last = r
    assert as_multiset(R.jump_alerts(df, rows_per_block=rpb).collect()) == as_multiset(exp_alerts)
    assert as_multiset(R.previous_with_ttl(df, rows_per_block=rpb).collect()) == as_multiset(exp_prev)


def test_recorded_examples(spark):
    one = readings_df(spark, [(i + 1, "1", t, v) for i, (t, v) in enumerate([(1, 5), (2, 9), (3, 9), (4, 2), (5, 2)])])
    assert sorted(r[2:] for r in R.running_sum(one).collect()) == [(1, 5), (1, 14), (1, 23), (1, 25), (1, 27)]
    assert [tuple(r[3:]) for r in R.running_min_by(one).orderBy("seq").collect()] == [(1, 5), (1, 5), (1, 5), (4, 2), (4, 2)]
    assert [tuple(r[3:]) for r in R.running_max_by(one).orderBy("seq").collect()] == [(1, 5), (2, 9), (2, 9), (2, 9), (2, 9)]
    assert [r.top for r in R.running_top_k(one).orderBy("seq").collect()] == [[5], [9, 5], [9, 9, 5], [9, 9, 5], [9, 9, 5]]
    jumps = readings_df(spark, [(i + 1, "1", i, v) for i, v in enumerate([11, 21, 32, 5])])
    assert [(r.vc, r.previous) for r in R.jump_alerts(jumps).orderBy("seq").collect()] == [(11, 0), (32, 21), (5, 32)]
    ttl = readings_df(spark, [(i + 1, "1", i, v, p) for i, (p, v) in enumerate([(0, 1), (4, 2), (8, 3), (13, 4)])])
    assert [r.previous for r in R.previous_with_ttl(ttl).orderBy("seq").collect()] == [None, 1, 2, None]

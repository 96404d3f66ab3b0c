"""Property tests: blocked scans equal plain Python folds for any block size."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import as_multiset, readings_df
from tidewater.operators import running
from tidewater.operators.scan import global_max_before, global_position

row = st.tuples(
    st.sampled_from(["1", "1", "1", "2", None, " 1"]),
    st.one_of(st.none(), st.integers(-30, 30), st.just(2_147_000_000)),
    st.integers(0, 5),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40), rows_per_block=st.integers(1, 9), seq_step=st.integers(1, 7))
def test_blocked_scans_match_folds(spark, rows, rows_per_block, seq_step):
    data = [(i * seq_step, k, (i * 37) % 11, v) for i, (k, v, _) in enumerate(rows)]
    df = readings_df(spark, data)
    groups = {}
    for r in data:
        groups.setdefault(r[1], []).append(r)
    exp_sum, exp_top, exp_jump = [], [], []
    for k, rs in groups.items():
        s, seen, prev = None, [], 0
        for r in rs:
            if r[3] is not None:
                s = r[3] if s is None else s + r[3]
                seen.append(r[3])
                if abs(r[3] - prev) > 10:
                    exp_jump.append((r[0], k, r[3], prev))
                prev = r[3]
            exp_sum.append((r[0], k, rs[0][2], s))
            exp_top.append((r[0], k, sorted(seen, reverse=True)[:3]))
    assert as_multiset(running.running_sum(df, rows_per_block=rows_per_block).collect()) == as_multiset(exp_sum)
    assert as_multiset(running.running_top_k(df, rows_per_block=rows_per_block).collect()) == as_multiset(exp_top)
    assert as_multiset(running.jump_alerts(df, rows_per_block=rows_per_block).collect()) == as_multiset(exp_jump)
    highs = {r.seq: r.high for r in global_max_before(df, "ts", "seq", "high", rows_per_block=rows_per_block).collect()}
    running_high = None
    for r in data:
        assert highs[r[0]] == running_high
        running_high = r[2] if running_high is None else max(running_high, r[2])
    positions = {r.seq: r.pos for r in global_position(df, "seq", "pos", rows_per_block=rows_per_block).collect()}
    assert [positions[r[0]] for r in data] == list(range(1, len(data) + 1))


def test_known_bounds_skip_sizing_and_clamp(spark):
    from tidewater.operators.scan import BLOCK, BlockedScan

    df = readings_df(spark, [(i, "1", i, i) for i in range(0, 100)])
    scan = BlockedScan(df, [], ["seq"], rows_per_block=10, bounds=(20, 79, 60))
    blocks = {r.seq: r[BLOCK] for r in scan.df.select("seq", BLOCK).collect()}
    assert scan.n_blocks == 6 and blocks[0] == 0 and blocks[99] == 5 and blocks[20] == 0 and blocks[79] == 5
    sized = running.run_folds(df, ["sensor_id"], ["seq"], [running.fold_sum("s", df.vc.cast("long"))], 10)
    given = running.run_folds(df, ["sensor_id"], ["seq"], [running.fold_sum("s", df.vc.cast("long"))], 10, (20, 79, 60))
    totals = {r.seq: r.s for r in given.collect()}
    assert {r.seq: r.s for r in sized.collect()} == totals == {i: i * (i + 1) // 2 for i in range(100)}

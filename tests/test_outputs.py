"""Outputs of jobs on empty and all-bad input, and streams that do not finish in time."""

from __future__ import annotations

import pytest

from tidewater.operators import changelog
from tidewater.operators import routing
from tidewater.plans import tables as tb
from tidewater.streaming.runner import run_to_files

READINGS = "seq bigint, sensor_id string, ts bigint, vc int, pt timestamp"


def test_lines_without_a_good_one_give_no_readings(spark, tmp_path):
    """The lines are made up for the test."""
    spark.createDataFrame([(1, "junk"), (2, "")], "line_id bigint, value string").write.parquet(f"{tmp_path}/sensor_lines.parquet")
    assert tb.ingest_readings(spark, str(tmp_path)).collect() == []


def test_both_alert_outputs_hold_whole_readings(spark, tmp_path):
    flagged = routing.threshold_alerts(spark.createDataFrame([(1, "a", 5, 9, None), (2, "a", 6, 11, None)], READINGS))
    main, warnings = routing.write_main_and_warnings(flagged, f"{tmp_path}/out")
    assert sorted(r.seq for r in spark.read.parquet(main).collect()) == [1, 2]
    assert [(r.seq, r.ts, r.vc) for r in spark.read.parquet(warnings).collect()] == [(2, 6, 11)]


def test_weighted_average_keeps_small_scores(spark):
    scores = spark.createDataFrame([(1.2e-7, 1), (3.4e-7, 1)], "score double, weight int")
    assert changelog.weighted_average(scores).first().avg == pytest.approx(2.3e-7)


def test_a_stream_out_of_time_is_an_error(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in")
    with pytest.raises(TimeoutError):
        run_to_files(stream, f"{tmp_path}/out", f"{tmp_path}/progress", timeout_s=0.001)

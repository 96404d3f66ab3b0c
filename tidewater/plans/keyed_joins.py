"""Jobs joining the two keyed event inputs ``join_left`` and ``join_right``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import joins
from tidewater.sources.tables import load


def join_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with the same key in the same 5 s tumbling window."""
    return joins.window_join(load(spark, data_dir, "join_left"), load(spark, data_dir, "join_right"), size_s=5)


def join_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with the same key where the right event lies within 2 s of the left one."""
    return joins.interval_join(load(spark, data_dir, "join_left"), load(spark, data_dir, "join_right"), lower=-2, upper=2)

"""Jobs over ``scores``: the weighted average and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import changelog
from tidewater.sources.tables import load


def udaf_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted average of scores over the whole table.

    The aggregate is registered by name for SQL use; the whole-table result is
    computed with native partial sums so that no single task sees every row.
    """
    changelog.register_weighted_avg(spark)
    return changelog.weighted_average(load(spark, data_dir, "scores"))


def aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running weighted average as insert, retract and update rows."""
    return changelog.weighted_average_changelog(load(spark, data_dir, "scores"))

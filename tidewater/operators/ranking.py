"""Global top-k with ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.running import running_top_k


def top_k_ranked(df: DataFrame, value: str = "vc", k: int = 2) -> DataFrame:
    """The ``k`` largest non-null values overall, duplicates kept, as
    ``(value, rank)`` with ranks 1..k.  Negative values rank normally.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition; the ranking window sees only those k rows.
    """
    top = df.where(F.col(value).isNotNull()).select(F.col(value).alias("value")).orderBy(F.desc("value")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("value"))).cast("int"))
    return ranked.select("value", "rank")


def ranking_changes(
    df: DataFrame, value: str = "vc", order: str = "seq", k: int = 2, bounds: tuple[int, int, int] | None = None
) -> DataFrame:
    """The ranking of the ``k`` largest values so far, each time a row changes it.

    Returns the whole new ranking per change: ``order`` of the row that made it,
    ``rank`` from 1, and ``value``.  A ranking never comes back once values have
    pushed it out, so its first row is the one that made it.  ``bounds`` (min, max,
    count of ``order``), when known, saves the sizing job.
    """
    running = running_top_k(df.withColumn("_all", F.lit(0)), "_all", order, value, k, bounds=bounds)
    first = running.where(F.size("top") > 0).groupBy("top").agg(F.min(order).alias(order))
    return first.select(order, F.posexplode("top").alias("rank", "value")).withColumn("rank", (F.col("rank") + 1).cast("int"))

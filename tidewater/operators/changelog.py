"""Weighted averages, whole-table and as a change feed of revisions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import Fold, fold_count, fold_sum, run_folds
from tidewater.operators.scan import GLOBAL_ROWS_PER_BLOCK, add_nullable


def _product(score: str, weight: str) -> Column:
    """Exact products: their sum does not depend on the order in which partial
    sums are merged.  These types multiply to ``decimal(38,12)``; wider ones
    would lose decimals."""
    return F.col(score).cast("decimal(27,12)") * F.col(weight).cast("decimal(10,0)")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def weighted_average(df: DataFrame, score: str = "score", weight: str = "weight") -> DataFrame:
    """``sum(score * weight) / sum(weight)`` over rows where neither is null, as
    one row ``avg``; null when no row remains or the weights sum to zero."""
    kept = df.where(F.col(score).isNotNull() & F.col(weight).isNotNull())
    sums = kept.agg(F.sum(_product(score, weight)).alias("_num"), F.sum(F.col(weight).cast("long")).alias("_den"))
    return sums.select(_ratio(F.col("_num"), F.col("_den")).alias("avg"))


WEIGHTED_AVG_FUNCTION = "weighted_avg"


def register_weighted_avg(spark: SparkSession, name: str = WEIGHTED_AVG_FUNCTION) -> str:
    """Register ``name(score, weight)`` as a SQL aggregate (a grouped-aggregate
    pandas function): the weighted average, skipping rows with a null argument,
    null when no row remains or the weights sum to zero.

    Spark gives each group to one Python worker, so it suits grouped queries;
    ``weighted_average`` is the form for a whole large table.
    """

    @F.pandas_udf("double")
    def weighted_avg(scores: pd.Series, weights: pd.Series) -> float:
        keep = scores.notna() & weights.notna()
        s = scores[keep].astype("float64")
        w = weights[keep].astype("float64")
        den = w.sum()
        if len(w) == 0 or den == 0:
            return None
        return float((s * w).sum() / den)

    spark.udf.register(name, weighted_avg)
    return name


def weighted_average_changelog(
    df: DataFrame,
    score: str = "score",
    weight: str = "weight",
    order: str = "seq",
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """The running weighted average as a change feed, one row per change.

    Rows with a null score or weight are skipped.  After each remaining row (in
    ``order``) the result is the weighted average so far.  The first emits
    ``+I``; each later row whose result differs from the previous one (null
    differs from any number) emits ``-U`` with the old result and ``+U`` with
    the new one; an unchanged result emits nothing.

    The running sums have no key, so they run on the blocked scan.  The sums
    before each row use the same exact decimals as the sums through it, so the
    previous result is reproduced bit for bit.
    """
    kept = df.where(F.col(score).isNotNull() & F.col(weight).isNotNull()).select(
        order, _product(score, weight).alias("_p"), F.col(weight).cast("long").alias("_w")
    )

    def before_sum(name: str, value: Column) -> Fold:
        return Fold(
            name,
            local=lambda s: F.sum(value).over(s.before),
            block=lambda s: F.sum(value),
            prefix=lambda b, w: F.sum(b).over(w),
            combine=add_nullable,
        )

    sums = run_folds(
        kept,
        [],
        [order],
        [
            fold_sum("_num", F.col("_p")),
            fold_sum("_den", F.col("_w")),
            before_sum("_pnum", F.col("_p")),
            before_sum("_pden", F.col("_w")),
            fold_count("_n"),
        ],
        rows_per_block,
    )
    cur = _ratio(F.col("_num"), F.col("_den"))
    prev = _ratio(F.col("_pnum"), F.col("_pden"))
    change = (
        F.when(F.col("_n") == 1, F.array(F.struct(F.lit("+I").alias("op"), cur.alias("avg"))))
        .when(
            ~cur.eqNullSafe(prev),
            F.array(F.struct(F.lit("-U").alias("op"), prev.alias("avg")), F.struct(F.lit("+U").alias("op"), cur.alias("avg"))),
        )
    )
    return sums.select(order, F.inline(change))


def weighted_average_revisions(
    df: DataFrame, earlier: DataFrame, score: str = "score", weight: str = "weight", order: str = "seq", rows_per_block: int = GLOBAL_ROWS_PER_BLOCK
) -> tuple[DataFrame, DataFrame]:
    """The change feed of a weighted average that goes on from ``earlier`` rows, and the sums to go on from next.

    ``earlier`` and the second result have one row with ``total`` (of score times
    weight) and ``weight``, or none if no row had both.  The feed is that of
    ``weighted_average_changelog``, but whether the average changes is decided on
    the exact sums: a row leaves it alone if its weight is 0 or its score is the
    average already.
    """
    kept = df.where(F.col(score).isNotNull() & F.col(weight).isNotNull())
    rows = kept.select(order, F.col(score).cast("decimal(27,12)").alias("_score"), _product(score, weight).alias("_p"), F.col(weight).cast("long").alias("_w"))
    start = earlier.first()
    total, weights = (start.total, start.weight) if start else (None, None)
    sums = run_folds(rows, [], [order], [fold_sum("_num", F.col("_p")), fold_sum("_den", F.col("_w")), fold_count("_n")], rows_per_block)
    num, den = (F.col(c) + F.lit(v or 0).cast(t) for c, v, t in (("_num", total, "decimal(38,12)"), ("_den", weights, "bigint")))
    sums = sums.withColumns({"_num": num.cast("decimal(38,12)"), "_den": den}).withColumns({"_before": (F.col("_num") - F.col("_p")).cast("decimal(38,12)"), "_was": F.col("_den") - F.col("_w")})
    same = (F.col("_w") == 0) | ((F.col("_score") * F.col("_was").cast("decimal(19,0)")).cast("decimal(38,12)") == F.col("_before"))
    changed = F.when((F.col("_was") == 0) | (F.col("_den") == 0), (F.col("_was") == 0) != (F.col("_den") == 0)).otherwise(~same)
    now, then = _ratio(F.col("_num"), F.col("_den")), _ratio(F.col("_before"), F.col("_was"))
    revision = F.array(F.struct(F.lit("-U").alias("op"), then.alias("avg")), F.struct(F.lit("+U").alias("op"), now.alias("avg")))
    if start is None:
        revision = F.when(F.col("_n") == 1, F.array(F.struct(F.lit("+I").alias("op"), now.alias("avg")))).when(changed, revision)
    else:
        revision = F.when(changed, revision)
    through = rows.select("_p", "_w").union(earlier).agg(F.sum("_p").cast("decimal(38,12)").alias("total"), F.sum("_w").alias("weight"))
    return sums.select(order, F.inline(revision)), through.where(F.col("weight").isNotNull())

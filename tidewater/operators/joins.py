"""Joins of two keyed event inputs: same-window pairs, time-bounded pairs, and
lateral joins with a table function.

Equality on the key alone would put every row of a hot key into one join task
and compare all its pairs.  Both event-time joins add a time bucket to the
equi-join key, so a key's rows are spread over its buckets and only rows close
in time are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_tokens, utf16_length


def _start(sec: Column, size: int) -> Column:
    return sec.cast("long") - F.pmod(sec.cast("long"), F.lit(size))


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "key",
    time: str = "sec",
    order: str = "seq",
    size_s: int = 5,
    payload: str = "payload",
) -> DataFrame:
    """Inner join of every left/right pair with equal, non-null keys whose
    event times (epoch seconds) fall in the same tumbling window."""
    lhs = left.select(
        F.col(key).alias("key"),
        F.col(order).alias("left_seq"),
        F.col(time).alias("left_sec"),
        _start(F.col(time), size_s).alias("_w"),
    )
    rhs = right.select(
        F.col(key).alias("_rkey"),
        F.col(order).alias("right_seq"),
        F.col(time).alias("right_sec"),
        F.col(payload).alias("payload"),
        _start(F.col(time), size_s).alias("_rw"),
    )
    joined = lhs.join(rhs, (lhs["key"] == rhs["_rkey"]) & (lhs["_w"] == rhs["_rw"]), "inner")
    return joined.select(
        "key", "left_seq", "right_seq", "left_sec", "right_sec", "payload", F.timestamp_seconds("_w").alias("window_start")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "key",
    time: str = "sec",
    order: str = "seq",
    lower: int = -2,
    upper: int = 2,
    payload: str = "payload",
    bucket_s: int | None = None,
) -> DataFrame:
    """Inner join of pairs with equal, non-null keys where
    ``left.time + lower <= right.time <= left.time + upper`` (bounds included).

    The right side is bucketed by ``floor(time / bucket)``; each left row is
    copied into the buckets its interval touches (two when the bucket equals
    the interval width), so every matching pair meets in exactly one bucket.
    """
    width = bucket_s or max(upper - lower, 1)
    lt = F.col(time).cast("long")
    first = F.floor((lt + lower) / width).cast("long")
    last = F.floor((lt + upper) / width).cast("long")
    lhs = left.select(
        F.col(key).alias("key"),
        F.col(order).alias("left_seq"),
        F.col(time).alias("left_sec"),
        F.explode(F.sequence(first, last)).alias("_b"),
    )
    rhs = right.select(
        F.col(key).alias("_rkey"),
        F.col(order).alias("right_seq"),
        F.col(time).alias("right_sec"),
        F.col(payload).alias("payload"),
        F.floor(F.col(time).cast("long") / width).cast("long").alias("_rb"),
    )
    cond = (
        (lhs["key"] == rhs["_rkey"])
        & (lhs["_b"] == rhs["_rb"])
        & (rhs["right_sec"] >= lhs["left_sec"] + lower)
        & (rhs["right_sec"] <= lhs["left_sec"] + upper)
    )
    return lhs.join(rhs, cond, "inner").select("key", "left_seq", "right_seq", "left_sec", "right_sec", "payload")


def word_rows(text: Column) -> Column:
    """The table function of the word splitter, as an array of
    ``(pos, word, length)`` structs: 1-based position, token, UTF-16 length."""
    return F.transform(
        split_tokens(text),
        lambda w, i: F.struct((i + 1).alias("pos"), w.alias("word"), utf16_length(w).alias("length")),
    )


def join_lateral(df: DataFrame, text: str = "value", keep=("line_id", "value")) -> DataFrame:
    """Pair each row with every row the word splitter returns for it; rows for
    which it returns nothing give no output."""
    return df.select(*keep, F.inline(word_rows(F.col(text))))


def join_lateral_left(df: DataFrame, text: str = "value", keep=("line_id", "value")) -> DataFrame:
    """As ``join_lateral``, but a row for which the splitter returns nothing is
    kept once with null function columns."""
    return df.select(*keep, F.inline_outer(word_rows(F.col(text))))


# SQL table function form of the word splitter.  Registered by name, it is
# inlined by the analyzer into a generator, so it runs as native code.
SPLIT_WORDS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
RETURNS TABLE (pos INT, word STRING, length INT)
RETURN SELECT p + 1, w, cast(octet_length(encode(w, 'UTF-16BE')) / 2 AS INT)
FROM (SELECT posexplode(
  CASE WHEN s = '' THEN array('')
       WHEN rtrim(s) = '' THEN cast(array() AS array<string>)
       ELSE split(rtrim(s), ' ', -1) END) AS (p, w))
"""


def register_split_words(spark, name: str = "split_words") -> str:
    """Register the word splitter as a SQL table function; returns its name."""
    spark.sql(SPLIT_WORDS_FUNCTION_SQL.format(name=name))
    return name

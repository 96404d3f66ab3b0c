"""Word counts over text lines: final counts and running counts per occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_tokens
from tidewater.operators.running import running_count

# Token occurrences per block for running word counts.  Blocks are ranges of
# line ids, so a line's tokens always share a block; a line may hold thousands
# of tokens, so blocks are smaller than the default row block.
TOKENS_PER_BLOCK = 1 << 16


def token_occurrences(lines: DataFrame, text: str = "value", order: str = "line_id") -> DataFrame:
    """One row per token occurrence: ``order``, 1-based ``pos`` and ``word``."""
    return lines.select(order, F.posexplode(split_tokens(F.col(text))).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Each distinct token with its number of occurrences.  Tokens are exact
    strings; the empty token counts as a word.  Partial counts are combined
    before the shuffle, so frequent words cost no more than rare ones."""
    tokens = lines.select(F.explode(split_tokens(F.col(text))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    lines: DataFrame, text: str = "value", order: str = "line_id", rows_per_block: int = TOKENS_PER_BLOCK
) -> DataFrame:
    """For each token occurrence in ``(order, pos)`` order, the number of
    occurrences of the same word so far.  Runs on the blocked scan, so a very
    frequent word is counted in parallel over blocks of lines."""
    occ = token_occurrences(lines, text, order)
    counted = running_count(occ, ["word"], [order, "pos"], "count", rows_per_block)
    return counted.select(order, "pos", "word", F.col("count").cast("long").alias("count"))

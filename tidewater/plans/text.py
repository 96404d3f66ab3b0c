"""Jobs over text lines (``word_lines``): splitting, lengths and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import split_tokens, utf16_length
from tidewater.operators import joins, words
from tidewater.session import scratch_dir
from tidewater.sources.tables import load


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "word_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every token over all lines, written as a table and read back."""
    counts = words.word_count(_lines(spark, data_dir), "value")
    path = scratch_dir(spark, "word_count")
    counts.write.parquet(path)
    return spark.read.parquet(path)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token occurrence, the count of that word so far in line order."""
    return words.running_word_count(_lines(spark, data_dir), "value", "line_id")


def text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's array of tokens on single spaces."""
    return _lines(spark, data_dir).select("line_id", split_tokens(F.col("value")).alias("tokens"))


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's length in UTF-16 code units."""
    return _lines(spark, data_dir).select("line_id", utf16_length(F.col("value")).alias("length"))


def udtf_split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token through the word splitter registered as a SQL table function."""
    name = joins.register_split_words(spark)
    view = f"word_lines_{abs(hash(data_dir)) % 10**8}"
    _lines(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT l.line_id, t.pos, t.word, t.length FROM {view} l, LATERAL {name}(l.value) t")


def join_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line paired with every row the word splitter returns for it."""
    return joins.join_lateral(_lines(spark, data_dir), "value", ("line_id", "value"))


def join_lateral_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """As join_lateral, keeping lines with no tokens once with null columns."""
    return joins.join_lateral_left(_lines(spark, data_dir), "value", ("line_id", "value"))

"""Text, keyed-join and scores jobs against their plain SQL statements in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duckdb_rows, normalized_multiset
from tidewater.plans import keyed_joins, keyed_joins_sql, scores, scores_sql, text, text_sql

CASES = {
    "word_count": (text.word_count, text_sql.WORD_COUNT_SQL),
    "running_word_count": (text.running_word_count, text_sql.RUNNING_WORD_COUNT_SQL),
    "text_split": (text.text_split, text_sql.TEXT_SPLIT_SQL),
    "text_length": (text.text_length, text_sql.TEXT_LENGTH_SQL),
    "udtf_split_words": (text.udtf_split_words, text_sql.UDTF_SPLIT_WORDS_SQL),
    "join_lateral": (text.join_lateral, text_sql.JOIN_LATERAL_SQL),
    "join_lateral_left": (text.join_lateral_left, text_sql.JOIN_LATERAL_LEFT_SQL),
    "join_window": (keyed_joins.join_window, keyed_joins_sql.JOIN_WINDOW_SQL),
    "join_interval": (keyed_joins.join_interval, keyed_joins_sql.JOIN_INTERVAL_SQL),
    "udaf_weighted_average": (scores.udaf_weighted_average, scores_sql.UDAF_WEIGHTED_AVERAGE_SQL),
    "aggregate_changelog": (scores.aggregate_changelog, scores_sql.AGGREGATE_CHANGELOG_SQL),
}

TABLES = ["word_lines", "join_left", "join_right", "scores"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    got = job(spark, data_dir).collect()
    want = duckdb_rows(data_dir, sql, TABLES)
    g, w = normalized_multiset(got), normalized_multiset(want)
    if g != w:
        extra = list((g - w).items())[:3]
        missing = list((w - g).items())[:3]
        pytest.fail(f"{name}: {len(got)} rows vs {len(want)}; extra {extra}; missing {missing}")

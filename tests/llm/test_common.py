"""Helpers of the training-data operators."""

from __future__ import annotations

from tidewater.llm.common import split_by_ids


def test_split_by_ids_loses_no_row_and_sets_most_others_apart(spark):
    rows = spark.range(5_000).selectExpr("id AS doc_id", "'a' AS bit", "id AS at").union(spark.sql("SELECT CAST(NULL AS bigint), 'b', 7L"))
    ids = spark.range(0, 5_000, 10).selectExpr("id AS wanted")
    alone, others = split_by_ids(rows, "doc_id", ids)
    assert alone.columns == others.columns == rows.columns
    apart, rest = [[r.doc_id for r in part.collect()] for part in (alone, others)]
    assert len(apart) + len(rest) == 5_001 and set(range(0, 5_000, 10)) <= set(rest)
    assert len(rest) < 1_500
    nothing, _ = split_by_ids(rows, "doc_id", ids.limit(0))
    assert nothing.count() == 5_001

"""Plain SQL statements of what the table and SQL jobs compute, for checking them."""

TEMP_VIEW_SQL = "SELECT seq, sensor_id, ts, vc, pt FROM readings WHERE vc > 5"

SQL_SELECT_SQL = "SELECT sensor_id AS id, ts, vc FROM readings WHERE vc > 5"

INSERT_INTO_SQL = "SELECT seq, sensor_id, ts, vc FROM readings WHERE vc > 5"

CREATE_TABLE_SQL = "SELECT seq, sensor_id, ts, vc FROM readings"

READ_TEXT_FILES_SQL = "SELECT value FROM word_lines"

GENERATE_SEQUENCE_SQL = """
SELECT range AS idx, '数据生成：' || CAST(range AS VARCHAR) AS message FROM range((SELECT count(*) FROM readings))
"""

# A line is good when, after dropping trailing empty fields, it has at least
# three comma-separated fields and the second and third are signed ASCII
# integers within bigint and int range.
_PARSED = """
SELECT line_id, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc,
  len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+') AS shape_ok
FROM (SELECT line_id, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM sensor_lines)
"""

INGEST_READINGS_SQL = f"""
SELECT line_id, id, ts, vc FROM ({_PARSED}) WHERE shape_ok AND ts IS NOT NULL AND vc IS NOT NULL
"""

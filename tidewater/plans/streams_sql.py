"""Plain SQL statements of what the streaming and output jobs deliver, for checking them."""

from tidewater.plans.tables_sql import INGEST_READINGS_SQL

TABLE_FROM_STREAM_SQL = "SELECT sensor_id AS id, ts, vc FROM readings"

TABLE_TO_STREAM_SQL = "SELECT seq, sensor_id, ts, vc, pt FROM readings"

STREAM_TABLE_TO_JDBC_SQL = "SELECT sensor_id AS id, ts, vc FROM readings"

READINGS_TO_JDBC_SQL = f"SELECT id, ts, vc FROM ({INGEST_READINGS_SQL})"

GENERATED_CONTENT_TO_JDBC_SQL = """
SELECT CAST(range AS VARCHAR) AS content FROM range(1, (SELECT count(*) FROM readings) + 1)
"""

LINES_TO_HOURLY_FILES_SQL = "SELECT strftime(received, '%Y-%m-%d %H') AS bucket, value FROM sensor_lines"

LINES_TO_TOPIC_SQL = "SELECT value FROM sensor_lines"

RELAY_TOPIC_EXACTLY_ONCE_SQL = """
SELECT "partition" AS source_partition, "offset" AS source_offset, key, value FROM topic_records
WHERE topic = 'water-levels' AND (txn_state IS NULL OR txn_state = 'committed')
"""

_RUN = "PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_AGGREGATES_STREAM_SQL = f"""
SELECT seq, sensor_id, first_ts, ts_sum, vc_sum, n, vc_min, vc_max, pmin.s AS min_seq, pmin.t AS min_ts,
  -pmax.s AS max_seq, pmax.t AS max_ts, top FROM (
  SELECT seq, sensor_id, first_value(ts) OVER ({_RUN}) AS first_ts,
    TRY_CAST(sum(ts) OVER ({_RUN}) AS BIGINT) AS ts_sum, TRY_CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc_sum,
    count(vc) OVER ({_RUN}) AS n, min(vc) OVER ({_RUN}) AS vc_min, max(vc) OVER ({_RUN}) AS vc_max,
    min(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': seq, 't': ts}} END) OVER ({_RUN}) AS pmin,
    max(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': -seq, 't': ts}} END) OVER ({_RUN}) AS pmax,
    list_slice(list_sort(list_filter(list(vc) OVER ({_RUN}), lambda x: x IS NOT NULL), 'DESC'), 1, 3) AS top
  FROM readings)
"""

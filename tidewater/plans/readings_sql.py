"""Plain SQL statements of what the readings jobs compute, for checking them.

Each constant is one SELECT over views named after the tables (``readings``,
``sensor_lines``, ...), written in the portable window-function dialect that
DuckDB also runs.  They are slow single-node formulations (running windows
without blocks, quadratic list frames) and serve only as baselines in tests.
"""

# Per-key running frame over readings in arrival order.
_RUN = "PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BEFORE_ALL = "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

MAP_PROJECT_SQL = "SELECT seq, sensor_id FROM readings"

FILTER_ROWS_SQL = "SELECT seq, sensor_id, ts, vc, pt FROM readings WHERE sensor_id IS DISTINCT FROM '1'"

FLAT_MAP_SQL = """
SELECT seq, 1 AS n, 'one' AS word FROM readings WHERE sensor_id = '1'
UNION ALL SELECT seq, 1, 'two' FROM readings WHERE sensor_id = '2'
UNION ALL SELECT seq, 2, 'two' FROM readings WHERE sensor_id = '2'
"""

SPLIT_BY_FILTER_SQL = """
SELECT seq, vc, 'odd' AS branch FROM readings WHERE vc % 2 = 1
UNION ALL SELECT seq, vc, 'even' FROM readings WHERE vc % 2 = 0
"""

SPLIT_SIDE_OUTPUT_SQL = """
SELECT seq, vc, CASE WHEN vc % 2 = 1 THEN 'main' ELSE 'side' END AS route FROM readings
"""

THRESHOLD_ALERTS_SQL = "SELECT seq, sensor_id, vc, coalesce(vc > 10, false) AS warn FROM readings"

KEY_BY_SQL = """
SELECT seq, sensor_id, ts, vc, CASE WHEN sensor_id = '1' THEN 'one' ELSE 'other' END AS key FROM readings
"""

UNION_ALL_SQL = """
SELECT vc AS value, 'readings' AS source FROM readings
UNION ALL SELECT payload, 'join_right' FROM join_right
UNION ALL SELECT weight, 'scores' FROM scores
"""

CONNECT_CO_MAP_SQL = """
SELECT CAST(vc AS VARCHAR) AS value, 'readings' AS source FROM readings
UNION ALL SELECT value, 'sensor_lines' FROM sensor_lines
"""

CAST_COLUMNS_SQL = r"""
SELECT seq,
  CASE WHEN regexp_full_match(sensor_id, '[+-]?[0-9]+') THEN TRY_CAST(sensor_id AS BIGINT) END AS id_num,
  CAST(vc AS VARCHAR) AS vc_text
FROM readings
"""

FORMAT_RECORDS_SQL = """
SELECT seq, rec AS record, CASE WHEN vc > 10 THEN rec || ' level ' || CAST(vc AS VARCHAR) || ' above 10' END AS warning
FROM (SELECT seq, vc, 'WaterSensor(id=' || coalesce(sensor_id, 'null') || ', ts=' || coalesce(CAST(ts AS VARCHAR), 'null')
      || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || ')' AS rec FROM readings)
"""

FORMAT_TIMESTAMPS_SQL = """
SELECT seq, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS ts_s, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g') AS ts_ms
FROM readings
"""

ARITHMETIC_SQL = """
SELECT seq, CAST(vc % 2 AS INTEGER) AS rem2, abs(CAST(vc AS BIGINT)) AS abs_vc, CAST(vc AS BIGINT) * 1000 AS vc_ms,
  CAST(trunc(ts / 1000) AS BIGINT) AS ts_s
FROM readings
"""

CONDITIONALS_SQL = """
SELECT seq, coalesce(sensor_id = '1', false) AS is_one,
  CASE WHEN vc IS NULL THEN 'unknown' WHEN vc > 10 THEN 'high' ELSE 'normal' END AS level,
  coalesce(vc, 0) AS vc_or_zero
FROM readings
"""

ASSIGN_EVENT_TIME_SQL = "SELECT seq, sensor_id, epoch_ms(ts) AS et FROM readings"

RUNNING_SUM_SQL = f"""
SELECT seq, sensor_id, first_value(ts) OVER ({_RUN}) AS ts, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc FROM readings
"""

RUNNING_MIN_SQL = f"""
SELECT seq, sensor_id, first_value(ts) OVER ({_RUN}) AS ts, min(vc) OVER ({_RUN}) AS vc FROM readings
"""

RUNNING_MAX_SQL = f"""
SELECT seq, sensor_id, first_value(ts) OVER ({_RUN}) AS ts, max(vc) OVER ({_RUN}) AS vc FROM readings
"""

RUNNING_MIN_BY_SQL = f"""
SELECT seq, sensor_id, p.s AS min_seq, p.t AS ts, p.v AS vc FROM (
  SELECT seq, sensor_id, min(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': seq, 't': ts}} END) OVER ({_RUN}) AS p
  FROM readings)
"""

RUNNING_MAX_BY_SQL = f"""
SELECT seq, sensor_id, -p.s AS max_seq, p.t AS ts, p.v AS vc FROM (
  SELECT seq, sensor_id, max(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': -seq, 't': ts}} END) OVER ({_RUN}) AS p
  FROM readings)
"""

RUNNING_REDUCE_SQL = f"""
SELECT seq, sensor_id, TRY_CAST(sum(ts) OVER ({_RUN}) AS BIGINT) AS ts_sum, TRY_CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc_sum
FROM readings
"""

RUNNING_TOTAL_SQL = f"SELECT seq, sensor_id, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS total FROM readings"

RUNNING_AVERAGE_SQL = f"""
SELECT seq, sensor_id, CAST(sum(vc) OVER ({_RUN}) AS DOUBLE) / nullif(count(vc) OVER ({_RUN}), 0) AS avg FROM readings
"""

RUNNING_TOP_K_SQL = f"""
SELECT seq, sensor_id,
  list_slice(list_sort(list_filter(list(vc) OVER ({_RUN}), lambda x: x IS NOT NULL), 'DESC'), 1, 3) AS top
FROM readings
"""

RUNNING_HISTOGRAM_SQL = f"""
SELECT seq, sensor_id, CAST(coalesce(histogram(vc) OVER ({_RUN}), MAP {{}}) AS MAP(INTEGER, BIGINT)) AS counts
FROM readings
"""

JUMP_ALERTS_SQL = """
SELECT seq, sensor_id, vc, previous FROM (
  SELECT seq, sensor_id, vc,
    coalesce(last_value(vc IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS previous
  FROM readings)
WHERE vc IS NOT NULL AND abs(CAST(vc AS BIGINT) - previous) > 10
"""

PREVIOUS_WITH_TTL_SQL = """
SELECT seq, sensor_id, vc,
  CASE WHEN pt - lag(pt) OVER w < INTERVAL 5 SECOND THEN lag(vc) OVER w END AS previous
FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""

RUNNING_COUNT_PER_SHARD_SQL = """
SELECT seq, CAST(seq % 4 AS INTEGER) AS shard, row_number() OVER (PARTITION BY seq % 4 ORDER BY seq) AS count
FROM readings
"""

TOP_K_RANKED_SQL = """
SELECT vc AS value, CAST(row_number() OVER (ORDER BY vc DESC) AS INTEGER) AS rank
FROM readings WHERE vc IS NOT NULL ORDER BY vc DESC LIMIT 2
"""

DEDUPE_REDELIVERED_SQL = """
SELECT seq, sensor_id, ts, vc, pt FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ts, vc ORDER BY seq) AS rn FROM readings)
WHERE rn = 1
"""

SOURCE_COLLECTION_SQL = "SELECT row_number() OVER (ORDER BY seq) AS seq, sensor_id AS id, ts, vc FROM readings"

SHARD_REPLICATE_SQL = """
SELECT seq, CAST(s AS INTEGER) AS shard, sensor_id, vc FROM readings, (SELECT unnest([0, 1]) AS s)
"""

SHARD_SINGLE_SQL = "SELECT seq, 0 AS shard FROM readings"

SHARD_CUSTOM_SQL = """
SELECT seq, sensor_id, CAST(((n % 2) + 2) % 2 AS INTEGER) AS shard FROM (
  SELECT seq, sensor_id, CASE WHEN regexp_full_match(sensor_id, '[+-]?[0-9]+') THEN TRY_CAST(sensor_id AS INTEGER) END AS n
  FROM readings)
WHERE n IS NOT NULL
"""

ARRAY_MAP_COLUMNS_SQL = """
WITH per_level AS (SELECT sensor_id, vc, count(*) AS n FROM readings GROUP BY sensor_id, vc),
per_sensor AS (
  SELECT sensor_id,
    CAST(coalesce(map_from_entries(list({'k': vc, 'v': n}) FILTER (WHERE vc IS NOT NULL)), MAP {}) AS MAP(INTEGER, BIGINT)) AS counts
  FROM per_level GROUP BY sensor_id),
tops AS (
  SELECT sensor_id, list_slice(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL), 'DESC'), 1, 3) AS top3
  FROM readings GROUP BY sensor_id)
SELECT p.sensor_id, p.counts, CAST(cardinality(p.counts) AS INTEGER) AS n_distinct, coalesce(t.top3, []) AS top3,
  CAST(coalesce(p.counts[0], 0) AS BIGINT) AS zero_count
FROM per_sensor p JOIN tops t ON p.sensor_id IS NOT DISTINCT FROM t.sensor_id
"""

# --- windows --------------------------------------------------------------------------

_HIGH_BEFORE = f"max(ts) OVER ({_BEFORE_ALL})"

WINDOW_TUMBLING_EVENT_SQL = f"""
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS count FROM (
  SELECT sensor_id, ts - ((ts % 10000) + 10000) % 10000 AS ws, {_HIGH_BEFORE} AS high FROM readings)
WHERE high IS NULL OR ws + 10000 > high - 3000
GROUP BY sensor_id, ws
"""

_CONTENTS = """
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS count,
  list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS rows FROM (
  SELECT sensor_id, seq, ts, vc, ts - ((ts % 10000) + 10000) % 10000 AS ws, {high} AS high FROM readings)
WHERE high IS NULL OR ws + 10000 > high - {delay}
GROUP BY sensor_id, ws
"""

WINDOW_CONTENTS_IN_ORDER_SQL = _CONTENTS.format(high=_HIGH_BEFORE, delay=0)
WINDOW_CONTENTS_OUT_OF_ORDER_SQL = _CONTENTS.format(high=_HIGH_BEFORE, delay=3000)

_PT_WINDOW = "time_bucket(INTERVAL 10 SECOND, pt::TIMESTAMP)"

WINDOW_CONTENTS_SQL = f"""
SELECT sensor_id, w AS window_start, w + INTERVAL 10 SECOND AS window_end, count(*) AS count,
  list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS rows
FROM (SELECT *, {_PT_WINDOW} AS w FROM readings) GROUP BY sensor_id, w
"""

WINDOW_REDUCE_SQL = f"""
SELECT sensor_id, w AS window_start, w + INTERVAL 10 SECOND AS window_end,
  CAST(sum(ts) AS BIGINT) AS ts_sum, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, {_PT_WINDOW} AS w FROM readings) GROUP BY sensor_id, w
"""

WINDOW_AGGREGATE_SQL = f"""
SELECT sensor_id, w AS window_start, w + INTERVAL 10 SECOND AS window_end, count(*) AS n,
  CAST(coalesce(sum(ts), 0) AS BIGINT) AS ts_sum, CAST(coalesce(sum(vc), 0) AS BIGINT) AS vc_sum
FROM (SELECT *, {_PT_WINDOW} AS w FROM readings) GROUP BY sensor_id, w
"""

WINDOW_SLIDING_ALL_SQL = """
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS count FROM (
  SELECT unnest([s - 5000, s]) AS ws FROM (SELECT ts - ((ts % 5000) + 5000) % 5000 AS s FROM readings))
GROUP BY ws
"""

WINDOW_TOP_N_SQL = f"""
WITH w AS (
  SELECT vc, unnest([s - 5000, s]) AS ws, high FROM (
    SELECT vc, ts - ((ts % 5000) + 5000) % 5000 AS s, {_HIGH_BEFORE} AS high FROM readings)
  WHERE vc IS NOT NULL),
c AS (SELECT ws, vc, count(*) AS count FROM w WHERE high IS NULL OR ws + 10000 > high - 3000 GROUP BY ws, vc),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY count DESC, vc ASC) AS rank FROM c)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, CAST(rank AS INTEGER) AS rank, vc, count
FROM r WHERE rank <= 2
"""

# --- watermarks, lateness, timers ----------------------------------------------------------

LATE_ROWS_SQL = f"""
SELECT seq, sensor_id, ts, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, high - 3001 AS watermark
FROM (SELECT seq, sensor_id, ts, ts - ((ts % 10000) + 10000) % 10000 AS ws, {_HIGH_BEFORE} AS high FROM readings)
WHERE ws + 10000 <= high - 3000
"""

WATERMARK_MONOTONIC_SQL = f"""
SELECT seq, ts, wm AS watermark, coalesce(ts <= wm, false) AS behind
FROM (SELECT seq, ts, {_HIGH_BEFORE} - 1 AS wm FROM readings)
"""

WATERMARK_BOUNDED_SQL = f"""
SELECT seq, ts, wm AS watermark, coalesce(ts <= wm, false) AS behind
FROM (SELECT seq, ts, {_HIGH_BEFORE} - 3001 AS wm FROM readings)
"""

WATERMARK_TRACE_PER_EVENT_SQL = """
SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 3001 AS watermark
FROM readings
"""

WATERMARK_TRACE_PERIODIC_SQL = """
WITH r AS (SELECT seq, pt, ts, CAST(floor(epoch_us(pt) / 2000000) AS BIGINT) AS tick FROM readings),
t AS (SELECT tick, max(ts) AS m FROM r GROUP BY tick),
p AS (SELECT tick, max(m) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM t)
SELECT r.seq, r.pt, r.ts, p.high - 3001 AS watermark FROM r JOIN p USING (tick)
"""

TIMERS_PROCESSING_SQL = """
SELECT DISTINCT sensor_id, make_timestamp(CAST(floor(epoch_us(pt) / 1000) AS BIGINT) * 1000 + 5000000) AS fire_time
FROM readings
"""

TIMERS_EVENT_SQL = """
SELECT DISTINCT sensor_id, ts + 5000 AS fire_ts FROM readings
WHERE ts + 5000 <= (SELECT max(ts) FROM readings) - 3001
"""


RUNNING_HISTOGRAM_CHANGES_SQL = """
SELECT seq, sensor_id, vc, row_number() OVER (PARTITION BY sensor_id, vc ORDER BY seq) AS count
FROM readings WHERE vc IS NOT NULL
"""

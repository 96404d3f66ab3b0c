"""Plain SQL statements of what the scores jobs compute, for checking them."""

UDAF_WEIGHTED_AVERAGE_SQL = """
SELECT CAST(sum(CAST(score AS DECIMAL(38, 12)) * weight) AS DOUBLE) / nullif(CAST(sum(weight) AS DOUBLE), 0) AS avg
FROM scores WHERE score IS NOT NULL AND weight IS NOT NULL
"""

AGGREGATE_CHANGELOG_SQL = """
WITH k AS (
  SELECT seq, CAST(score AS DECIMAL(38, 12)) * weight AS p, CAST(weight AS BIGINT) AS w
  FROM scores WHERE score IS NOT NULL AND weight IS NOT NULL),
s AS (
  SELECT seq, row_number() OVER (ORDER BY seq) AS n,
    CAST(sum(p) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DOUBLE)
      / nullif(CAST(sum(w) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DOUBLE), 0) AS cur,
    CAST(sum(p) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE)
      / nullif(CAST(sum(w) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE), 0) AS prev
  FROM k)
SELECT seq, '+I' AS op, cur AS avg FROM s WHERE n = 1
UNION ALL SELECT seq, '-U', prev FROM s WHERE n > 1 AND cur IS DISTINCT FROM prev
UNION ALL SELECT seq, '+U', cur FROM s WHERE n > 1 AND cur IS DISTINCT FROM prev
"""

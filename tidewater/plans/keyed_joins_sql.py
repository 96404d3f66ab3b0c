"""Plain SQL statements of what the keyed join jobs compute, for checking them."""

JOIN_WINDOW_SQL = """
SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.sec AS left_sec, r.sec AS right_sec, r.payload,
  to_timestamp(l.sec - ((l.sec % 5) + 5) % 5)::TIMESTAMP AS window_start
FROM join_left l JOIN join_right r
  ON l.key = r.key AND l.sec - ((l.sec % 5) + 5) % 5 = r.sec - ((r.sec % 5) + 5) % 5
"""

JOIN_INTERVAL_SQL = """
SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.sec AS left_sec, r.sec AS right_sec, r.payload
FROM join_left l JOIN join_right r ON l.key = r.key AND r.sec BETWEEN l.sec - 2 AND l.sec + 2
"""

"""Plain SQL statements of what the text jobs compute, for checking them."""

# Tokens of a line: split on U+0020 after removing trailing spaces; '' gives
# [''] and a line of spaces gives [].
_TOKENS = """CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(value, ' '), ' ') END"""

# UTF-16 code units: one per code point plus one more per supplementary character.
_UTF16 = "length({s}) + length(regexp_replace({s}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM word_lines) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH occ AS (
  SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word
  FROM (SELECT line_id, {_TOKENS} AS t FROM word_lines))
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count FROM occ
"""

TEXT_SPLIT_SQL = f"SELECT line_id, {_TOKENS} AS tokens FROM word_lines"

TEXT_LENGTH_SQL = f"SELECT line_id, CAST({_UTF16.format(s='value')} AS INTEGER) AS length FROM word_lines"

UDTF_SPLIT_WORDS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word,
  CAST({_UTF16.format(s='unnest(t)')} AS INTEGER) AS length
FROM (SELECT line_id, {_TOKENS} AS t FROM word_lines)
"""

JOIN_LATERAL_SQL = f"""
SELECT line_id, value, pos, word, CAST({_UTF16.format(s='word')} AS INTEGER) AS length FROM (
  SELECT line_id, value, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word
  FROM (SELECT line_id, value, {_TOKENS} AS t FROM word_lines))
"""

JOIN_LATERAL_LEFT_SQL = f"""
{JOIN_LATERAL_SQL}
UNION ALL
SELECT line_id, value, NULL, NULL, NULL FROM word_lines WHERE len({_TOKENS}) = 0
"""

"""Shared pieces of the DuckDB SQL that states what each report returns.

These queries run over the same tables registered as views under
their table names.  They restate each rule independently of the Spark code,
so a test can compare the two.
"""

# Words of a line: split at space, CR and LF, empty pieces dropped.
WORDS = "list_filter(regexp_split_to_array(value, '[ \\r\\n]'), lambda w: w <> '')"

# Space tokens and comma tokens of a line, empty pieces dropped.
SPACE_TOKENS = "list_filter(string_split(value, ' '), lambda w: w <> '')"
COMMA_TOKENS = "list_filter(string_split(value, ','), lambda w: w <> '')"

# Whole-string strict integer shape: optional sign, ASCII digits.
INTEGER_SHAPE = "'[+-]?[0-9]+'"

# Java whitespace: tab, LF, VT, FF, CR, U+001C-U+001F, U+2028, U+2029 and the
# space separators other than U+00A0, U+2007 and U+202F.
BLANK = "'[\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{2028}\\x{2029} \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{205F}\\x{3000}]*'"

# Usable roster lines and the id-to-name lookup: latest (path, offset) wins,
# then blank names are removed.
ROSTER = f"""
roster AS (
  SELECT tk[1] AS id, tk[2] AS name, path, "offset"
  FROM (SELECT path, "offset", {COMMA_TOKENS} AS tk FROM student_lines)
  WHERE len(tk) = 2
),
latest AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY path DESC, "offset" DESC) AS rn FROM roster
  ) WHERE rn = 1
),
lookup AS (SELECT id, name FROM latest WHERE NOT regexp_full_match(name, {BLANK}))
"""

# Distinct log lines split into space tokens, with the record tests.
LOG_TOKENS = f"""
log_distinct AS (SELECT DISTINCT path, "offset", value, host, shipped_at FROM log_lines),
log_tokens AS (
  SELECT *, {SPACE_TOKENS} AS tk FROM log_distinct
),
log_records AS (
  SELECT * FROM log_tokens WHERE len(tk) >= 4 AND length(tk[1]) = 10 AND length(tk[2]) >= 2
)
"""

# Records whose first two tokens are a valid 'yyyy-MM-dd HH:mm:ss,SSS' time.
TIMED_RECORDS = f"""
{LOG_TOKENS},
timed AS (
  SELECT *, try_strptime(tk[1] || ' ' || tk[2], '%Y-%m-%d %H:%M:%S,%g') AS event_time
  FROM log_records
  WHERE regexp_full_match(tk[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(tk[2], '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}')
),
lagged AS (
  SELECT *, (epoch_us(shipped_at) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM timed WHERE event_time IS NOT NULL
)
"""

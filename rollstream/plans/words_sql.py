"""Reference SQL (DuckDB dialect) for the word jobs, over a view
``text_lines``.  Tests run each statement and compare it with the Spark job.
"""

# Space tokens, JVM split rules: '' gives [''], spaces only give [], trailing
# empty tokens dropped.
_SPACE_TOKENS = r"""
WITH s AS (
  SELECT line_id, file_path,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS a
  FROM text_lines),
space_tokens AS (
  SELECT line_id, file_path, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos,
         unnest(a) AS word
  FROM s)
"""

# Non-empty tokens split at ASCII whitespace; pos counts non-empty tokens.
_WHITESPACE_TOKENS = r"""
WITH s AS (
  SELECT line_id, file_path,
         list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]'), lambda x: x <> '') AS a
  FROM text_lines),
ws_tokens AS (
  SELECT line_id, file_path, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos,
         unnest(a) AS word
  FROM s)
"""

TEXT_LINES_SQL = "SELECT line_id, value FROM text_lines"

SPACE_TOKENS_SQL = _SPACE_TOKENS + "SELECT line_id, pos, word FROM space_tokens"

WHITESPACE_TOKENS_SQL = _WHITESPACE_TOKENS + "SELECT line_id, pos, word FROM ws_tokens"

WORD_PAIRS_SQL = (
    _SPACE_TOKENS + "SELECT line_id, pos, word, 1::INTEGER AS cnt FROM space_tokens WHERE word <> ''"
)

WORD_TOTALS_SQL = _WHITESPACE_TOKENS + "SELECT word, count(*) AS cnt FROM ws_tokens GROUP BY word"

SPACE_WORD_TOTALS_SQL = (
    _SPACE_TOKENS + "SELECT word, count(*) AS cnt FROM space_tokens GROUP BY word"
)

WORD_TOTALS_PER_FILE_SQL = (
    _WHITESPACE_TOKENS
    + "SELECT file_path, word, count(*) AS cnt FROM ws_tokens GROUP BY file_path, word"
)

RUNNING_WORD_COUNTS_SQL = _SPACE_TOKENS + """
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM space_tokens WHERE word <> ''"""

RUNNING_WORD_COUNTS_WITH_EMPTY_SQL = _SPACE_TOKENS + """
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM space_tokens"""

LABELLED_RUNNING_COUNTS_SQL = _SPACE_TOKENS + """
SELECT 'stream> (' || word || ',' || CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS VARCHAR) || ')' AS value
FROM space_tokens WHERE word <> ''"""

TOKEN_PAIRS_OR_NULL_SQL = _SPACE_TOKENS + """
SELECT line_id, pos, CASE WHEN word = '' THEN NULL ELSE word END AS word,
       CASE WHEN word = '' THEN NULL ELSE 1 END::INTEGER AS cnt
FROM space_tokens"""

_RUNNING = _SPACE_TOKENS.rstrip() + """,
running AS (
  SELECT line_id, pos, word,
         row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
  FROM space_tokens WHERE word <> '')
"""

WORD_TOTAL_LINES_SQL = (
    _WHITESPACE_TOKENS + "SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS value "
    "FROM ws_tokens GROUP BY word"
)

RUNNING_WHITESPACE_COUNT_LINES_SQL = _WHITESPACE_TOKENS + """
SELECT '(' || word || ',' || CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS VARCHAR) || ')' AS value
FROM ws_tokens"""

WORD_TO_TOTAL_HASH_SQL = _RUNNING + """
SELECT word AS field, CAST(max(cnt) AS VARCHAR) AS value FROM running GROUP BY word"""

COUNT_TO_LAST_WORD_HASH_SQL = _RUNNING + """
SELECT CAST(cnt AS VARCHAR) AS field, arg_max(word, {'l': line_id, 'p': pos}) AS value
FROM running GROUP BY cnt"""

RUNNING_COUNT_DOCS_SQL = _RUNNING + """
SELECT word, CAST(cnt AS VARCHAR) AS "count" FROM running"""

WORD_DOCS_BY_ID_SQL = _RUNNING + """
SELECT word AS doc_id, word, CAST(max(cnt) AS VARCHAR) AS "count" FROM running GROUP BY word"""

RUNNING_COUNT_MESSAGES_SQL = _RUNNING + """
SELECT NULL::BLOB AS key, '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS value,
       'wordcount' AS topic
FROM running"""

RUNNING_COUNTS_TO_TWO_SINKS_SQL = _RUNNING + """
SELECT s.sink, '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS value
FROM running, (VALUES ('kafka'), ('text')) s(sink)"""

LINES_BY_FILE_SQL = "SELECT file_path, line_no, value FROM text_lines"

UPSERTED_WORD_TOTALS_SQL = _RUNNING + """,
totals AS (SELECT word, max(cnt) AS cnt FROM running GROUP BY word)
SELECT w.word, CAST(coalesce(t.cnt, w.count) AS INTEGER) AS count
FROM word_totals w LEFT JOIN totals t ON t.word = w.word
UNION ALL
SELECT t.word, CAST(t.cnt AS INTEGER) FROM totals t
WHERE NOT EXISTS (SELECT 1 FROM word_totals w WHERE w.word = t.word)"""

TOP_WORDS_PER_DAY_SQL = r"""
WITH tokens AS (
  SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day,
         unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]')) AS word
  FROM text_lines),
totals AS (SELECT day, word, count(*) AS cnt FROM tokens WHERE word <> '' GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM totals QUALIFY rank <= 10"""

WORD_TOTALS_AUDIT_SQL = """
WITH tokens AS (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines),
counted AS (SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word),
words AS (SELECT word FROM counted UNION SELECT word FROM word_totals),
seen AS (
  SELECT w.word, coalesce(c.n, 0) AS text_cnt,
         (SELECT count(*) FROM word_totals t WHERE t.word = w.word) AS row_cnt,
         (SELECT count(*) FROM word_totals t WHERE t.word = w.word AND t.count = coalesce(c.n, 0)) AS right_cnt
  FROM words w LEFT JOIN counted c ON c.word = w.word)
SELECT word, text_cnt, row_cnt,
       CASE WHEN row_cnt = 0 THEN 'missing' WHEN text_cnt = 0 THEN 'unknown'
            WHEN right_cnt < row_cnt THEN 'stale' WHEN row_cnt > 1 THEN 'repeated' ELSE 'right' END AS status
FROM seen"""

"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes, over views named after the input tables, exactly the
rows its job returns; the test suite runs both and compares them as
multisets.  Tokens use the same separator set as the tokenizer: space, tab,
LF, CR, vertical tab and form feed.
"""

_SEPS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"
_SPLIT = "'[ \\t\\n\\r\\x0B\\f]'"


def _tokens(table: str, id_cols: str, text: str) -> str:
    return f"""
    WITH s AS (SELECT {id_cols}, {text} AS _txt, rtrim({text}, {_SEPS}) AS _st FROM {table} WHERE {text} IS NOT NULL),
    a AS (SELECT {id_cols}, _txt, CASE WHEN _txt = '' THEN [''] WHEN _st = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(_st, {_SPLIT}) END AS _toks FROM s),
    u AS (SELECT {id_cols}, _txt, _toks, unnest(range(1, len(_toks) + 1)) AS _i FROM a)
    SELECT {id_cols}, _txt, CAST(_i - 1 AS INTEGER) AS pos, _toks[_i] AS token FROM u
    """


LINE_TOKENS_SQL = f"SELECT line_id, pos, token FROM ({_tokens('text_lines', 'line_id', 'line')})"

WORD_TOTALS_SQL = f"SELECT token AS word, count(*) AS count FROM ({_tokens('text_lines', 'line_id', 'line')}) GROUP BY token"

WORD_TOTALS_PRINT_SQL = f"SELECT word || ',' || CAST(count AS VARCHAR) AS line FROM ({WORD_TOTALS_SQL})"

DOCUMENT_WORD_TOTALS_SQL = (
    f"SELECT token AS word, count(*) AS count FROM ({_tokens('documents', 'doc_id', 'text')}) GROUP BY token"
)

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS running_count
FROM ({_tokens('text_lines', 'line_id', 'line')})
"""

COUNT_WINDOW_WORD_COUNT_SQL = f"""
SELECT line_id, pos, token AS word,
       least(row_number() OVER (PARTITION BY token ORDER BY line_id, pos), 2) AS window_sum
FROM ({_tokens('text_lines', 'line_id', 'line')})
"""

WORD_COUNT_CHANGELOG_SQL = f"""
WITH r AS (SELECT line_id, pos, token AS word,
                  row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS n
           FROM ({_tokens('text_lines', 'line_id', 'line')}))
SELECT line_id, pos, word, true AS is_add, n AS word_count FROM r
UNION ALL
SELECT line_id, pos, word, false AS is_add, n - 1 AS word_count FROM r WHERE n > 1
"""

DOCUMENT_RUNNING_WORD_COUNT_SQL = f"""
SELECT doc_id, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY doc_id, _txt, pos) AS running_count
FROM ({_tokens('documents', 'doc_id', 'text')})
"""

DOCUMENT_COUNT_WINDOW_WORD_COUNT_SQL = f"""
SELECT doc_id, pos, token AS word,
       least(row_number() OVER (PARTITION BY token ORDER BY doc_id, _txt, pos), 2) AS window_sum
FROM ({_tokens('documents', 'doc_id', 'text')})
"""

RUNNING_VALUE_SUM_SQL = """
SELECT seq, key, CAST(sum(value) OVER (PARTITION BY key ORDER BY arrived, seq
                                       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM keyed_readings
"""

COUNT_WINDOW_VALUE_SUM_SQL = """
SELECT seq, key, CAST(sum(value) OVER (PARTITION BY key ORDER BY arrived, seq
                                       ROWS 1 PRECEDING) AS BIGINT) AS window_sum
FROM keyed_readings
"""

COUNT_WINDOW_VALUE_SUM_5_3_SQL = """
SELECT seq, key, window_sum FROM (
  SELECT seq, key,
         row_number() OVER (PARTITION BY key ORDER BY arrived, seq) AS n,
         CAST(sum(value) OVER (PARTITION BY key ORDER BY arrived, seq ROWS 4 PRECEDING) AS BIGINT) AS window_sum
  FROM keyed_readings)
WHERE n % 3 = 0
"""

RUNNING_VALUE_CHANGELOG_SQL = """
WITH r AS (SELECT seq, key, value,
                  row_number() OVER (PARTITION BY key ORDER BY arrived, seq) AS n,
                  CAST(sum(value) OVER (PARTITION BY key ORDER BY arrived, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS s
           FROM keyed_readings)
SELECT seq, key, true AS is_add, s AS value_sum FROM r
UNION ALL
SELECT seq, key, false AS is_add, s - value AS value_sum FROM r WHERE n > 1
"""

READING_TOTALS_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS value_sum, count(*) AS readings FROM keyed_readings GROUP BY key
"""

SESSION_SUMS_ALL_ROWS_SQL = """
WITH f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t, seq) <= 3 THEN 0 ELSE 1 END AS opens
           FROM keyed_readings),
g AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT key, min(t) AS session_start, max(t) + 3 AS session_end, CAST(sum(value) AS BIGINT) AS value_sum,
       count(*) AS readings
FROM g GROUP BY key, sid
"""

SESSION_DISTINCT_ALL_ROWS_SQL = """
WITH f AS (SELECT *, CASE WHEN a - lag(a) OVER (PARTITION BY c ORDER BY a, seq) <= 5 THEN 0 ELSE 1 END AS opens
           FROM tagged_rows),
g AS (SELECT *, sum(opens) OVER (PARTITION BY c ORDER BY a, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT c, make_timestamp(min(a) * 1000) AS session_start, make_timestamp((max(a) + 5) * 1000) AS session_end,
       count(DISTINCT b) AS distinct_b
FROM g GROUP BY c, sid
"""

DISTINCT_B_PER_TAG_SQL = "SELECT c, count(DISTINCT b) AS distinct_b, count(*) AS rows FROM tagged_rows GROUP BY c"

_EVENTS = """(SELECT event_id, user_id, event_type, ts,
         CAST(round(value * 100) AS BIGINT) AS cents,
         CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts_ms FROM events)"""

EVENTS_RUNNING_SUM_SQL = f"""
SELECT event_id, user_id,
       CAST(sum(cents) OVER (PARTITION BY user_id ORDER BY event_id NULLS FIRST, ts NULLS FIRST, cents NULLS FIRST
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_cents
FROM {_EVENTS}
"""

EVENTS_COUNT_WINDOW_SUM_SQL = f"""
SELECT event_id, user_id, window_cents FROM (
  SELECT event_id, user_id,
         row_number() OVER w AS n,
         CAST(sum(cents) OVER (w ROWS 4 PRECEDING) AS BIGINT) AS window_cents
  FROM {_EVENTS}
  WINDOW w AS (PARTITION BY user_id ORDER BY event_id NULLS FIRST, ts NULLS FIRST, cents NULLS FIRST))
WHERE n % 3 = 0
"""

EVENTS_COUNT_CHANGELOG_SQL = f"""
WITH r AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_id, ts, cents) AS n FROM {_EVENTS})
SELECT user_id, true AS is_add, n AS event_count FROM r
UNION ALL
SELECT user_id, false AS is_add, n - 1 AS event_count FROM r WHERE n > 1
"""

_EVENT_SESSIONS = f"""
WITH e AS (SELECT * FROM {_EVENTS} WHERE ts IS NOT NULL),
f AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) <= 21600000
                     THEN 0 ELSE 1 END AS opens FROM e),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
"""

EVENTS_USER_SESSION_DISTINCT_SQL = _EVENT_SESSIONS + """
SELECT user_id, count(DISTINCT event_type) AS n_distinct, max(ts_ms) + 21600000 AS session_end
FROM g GROUP BY user_id, sid
"""

EVENTS_USER_SESSION_SUMS_SQL = _EVENT_SESSIONS + """
SELECT user_id, min(ts_ms) AS session_start, max(ts_ms) + 21600000 AS session_end,
       CAST(sum(cents) AS BIGINT) AS cents, count(*) AS events
FROM g GROUP BY user_id, sid
"""

EVENTS_LATE_ROWS_SQL = """
WITH e AS (SELECT event_id, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts,
                  event_id * 2 + CASE WHEN event_id % 10 = 0 THEN 41 ELSE 0 END AS arrival
           FROM events WHERE ts IS NOT NULL AND event_id IS NOT NULL),
w AS (SELECT event_id, ts, max(ts) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            - 3600000 AS watermark FROM e)
SELECT event_id, ts, watermark FROM w WHERE watermark IS NOT NULL AND ts <= watermark
"""

EVENTS_TOPIC_TEXT_ROUNDTRIP_SQL = "SELECT CAST(event_id AS VARCHAR) AS text FROM events"

MESSAGES_PER_KEY_SQL = """
SELECT key, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT DISTINCT * FROM raw_messages) GROUP BY key
"""

RAW_MESSAGE_DEDUP_SQL = "SELECT DISTINCT key, value, topic, partition, \"offset\", timestamp FROM raw_messages"

PRINT_RECORDS_SQL = "SELECT CAST(f0 AS VARCHAR) AS line FROM int_feed"

PUBLISH_INTEGERS_SQL = "SELECT 'test' AS topic, CAST(NULL AS BLOB) AS key, CAST(f0 AS VARCHAR) AS value FROM int_feed"

FILTER_TO_CSV_SQL = "SELECT f0 FROM int_feed WHERE f0 > 2"


def _count_changelog(n_sql: str) -> str:
    return f"""
    WITH n AS ({n_sql})
    SELECT true AS is_add, CAST(i AS BIGINT) AS row_count FROM n, range(1, n.c + 1) t(i)
    UNION ALL
    SELECT false AS is_add, CAST(i AS BIGINT) AS row_count FROM n, range(1, n.c) t(i)
    """


FILTER_STORE_COUNT_SQL = _count_changelog("SELECT count(*) AS c FROM int_feed WHERE f0 > 2")

LINEITEM_FILTER_STORE_COUNT_SQL = _count_changelog("SELECT count(*) AS c FROM lineitem WHERE l_linenumber > 2")

_LANDING = """(SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS body FROM csv_landing)"""
_VALID = "regexp_full_match(body, '[+-]?[0-9]+') AND TRY_CAST(body AS INTEGER) IS NOT NULL"

CSV_LANDING_LOAD_SQL = f"SELECT file, line_no, CAST(body AS INTEGER) AS f0 FROM {_LANDING} WHERE body <> '' AND {_VALID}"

CSV_LANDING_REJECTS_SQL = f"SELECT file, line_no, line FROM {_LANDING} WHERE body <> '' AND NOT ({_VALID})"

CSV_LANDING_COUNT_SQL = f"SELECT count(*) AS row_count FROM {_LANDING} WHERE body <> '' AND {_VALID}"

CSV_LANDING_COUNT_CHANGELOG_SQL = _count_changelog(
    f"SELECT count(*) AS c FROM {_LANDING} WHERE body <> '' AND {_VALID}"
)

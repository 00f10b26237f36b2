"""DuckDB SQL stating what the call-table jobs return, for checking them.

Each constant runs over views named after the input tables and uses the
default settings: period 20251001 to 20251231, English calls.
"""

PREPARED_CALLS_SQL = """
SELECT m.data_date, m.contact_id, m.language, t.transcript
FROM call_text t
JOIN call_meta m ON t.contact_id = m.contact_id
WHERE m.data_date BETWEEN 20251001 AND 20251231
  AND t.data_date BETWEEN 20251001 AND 20251231
  AND t.transcript IS NOT NULL
  AND m.language = 'English'
"""

# A yyyyMMdd key that names a real day, as a DATE; NULL otherwise.
REAL_DAY_SQL = "TRY_STRPTIME(CAST({col} AS VARCHAR), '%Y%m%d')::DATE"
REAL_DAY_CHECK_SQL = (
    "(regexp_full_match(CAST({col} AS VARCHAR), '[0-9]{{8}}') AND "
    "strftime(TRY_STRPTIME(CAST({col} AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST({col} AS VARCHAR))"
)


def real_day(col: str) -> str:
    return f"CASE WHEN {REAL_DAY_CHECK_SQL.format(col=col)} THEN {REAL_DAY_SQL.format(col=col)} END"


WEEKDAY_SQL = "strftime({day}, '%a')"

SCAN_CALL_META_SQL = """
SELECT contact_id, language, data_date FROM call_meta
WHERE data_date BETWEEN 20251001 AND 20251231
"""

SCAN_CALL_TEXT_SQL = """
SELECT contact_id, transcript FROM call_text
WHERE data_date BETWEEN 20251001 AND 20251231
"""

JOIN_CALLS_SQL = """
SELECT m.data_date, m.contact_id, m.language, t.transcript
FROM call_text t
JOIN call_meta m ON t.contact_id = m.contact_id
WHERE m.data_date BETWEEN 20251001 AND 20251231
  AND t.data_date BETWEEN 20251001 AND 20251231
"""

DAILY_VOLUME_SQL = f"""
SELECT data_date, {WEEKDAY_SQL.format(day=real_day('data_date'))} AS weekday, count(*) AS n_calls
FROM ({PREPARED_CALLS_SQL}) p
GROUP BY data_date
"""

SAMPLE_CALLS_SQL = f"""
SELECT * FROM ({PREPARED_CALLS_SQL}) p ORDER BY data_date, contact_id LIMIT 10000
"""

SAMPLE_CALLS_HASH_SQL = f"""
SELECT data_date, contact_id, language, transcript FROM ({PREPARED_CALLS_SQL}) p
ORDER BY md5('1234:' || CAST(contact_id AS VARCHAR)), data_date, contact_id LIMIT 10000
"""

SAMPLE_COVERAGE_SQL = f"""
WITH s AS (SELECT count(*) AS n FROM ({SAMPLE_CALLS_SQL}) x),
     t AS (SELECT count(*) AS n FROM ({PREPARED_CALLS_SQL}) y)
SELECT s.n AS n_sampled, t.n AS n_total,
       CASE WHEN t.n > 0 THEN CAST(round(CAST(s.n AS DECIMAL(38, 10)) * 100 / t.n, 2) AS DOUBLE) END AS pct
FROM s, t
"""

PARSE_DAY_KEYS_SQL = f"""
SELECT data_date, {real_day('data_date')} AS day, {WEEKDAY_SQL.format(day=real_day('data_date'))} AS weekday
FROM (SELECT data_date FROM call_meta UNION SELECT data_date FROM call_text) k
"""

LOAD_CALLS_VALIDATED_SQL = f"""
SELECT m.data_date, m.contact_id, m.language, t.transcript
FROM call_text t
JOIN call_meta m ON t.contact_id = m.contact_id
WHERE m.data_date BETWEEN 20251001 AND 20251231
  AND t.data_date BETWEEN 20251001 AND 20251231
  AND t.transcript IS NOT NULL
  AND m.language = 'English'
  AND {real_day('m.data_date')} IS NOT NULL
  AND {real_day('t.data_date')} IS NOT NULL
"""

QUARANTINE_CALL_ROWS_SQL = f"""
SELECT 'call_meta' AS source_table, contact_id, data_date, 'bad_day' AS reason
FROM call_meta WHERE {real_day('data_date')} IS NULL
UNION ALL
SELECT 'call_meta', contact_id, data_date, 'no_language' FROM call_meta WHERE language IS NULL
UNION ALL
SELECT 'call_text', contact_id, data_date, 'bad_day' FROM call_text WHERE {real_day('data_date')} IS NULL
"""

UNMATCHED_CALLS_SQL = """
SELECT contact_id, 'call_text' AS missing_from FROM (SELECT contact_id FROM call_meta EXCEPT SELECT contact_id FROM call_text)
UNION ALL
SELECT contact_id, 'call_meta' FROM (SELECT contact_id FROM call_text EXCEPT SELECT contact_id FROM call_meta)
"""

DUPLICATE_CONTACTS_SQL = """
SELECT 'call_meta' AS source_table, contact_id, count(*) AS n_rows,
       count(DISTINCT (contact_id, language, data_date)) AS n_versions,
       count(DISTINCT (contact_id, language, data_date)) > 1 AS conflicting
FROM call_meta GROUP BY contact_id HAVING count(*) >= 2
UNION ALL
SELECT 'call_text', contact_id, count(*), count(DISTINCT (contact_id, transcript, data_date, masked_at)),
       count(DISTINCT (contact_id, transcript, data_date, masked_at)) > 1
FROM call_text GROUP BY contact_id HAVING count(*) >= 2
"""

LATEST_TRANSCRIPT_PER_CALL_SQL = """
SELECT contact_id, transcript, data_date, masked_at FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id
         ORDER BY masked_at DESC, transcript ASC NULLS LAST, data_date ASC) AS rn
  FROM call_text) x
WHERE rn = 1
"""

LATE_TRANSCRIPTS_SQL = f"""
SELECT contact_id, data_date, masked_at,
       (epoch_us(masked_at) - epoch_us(CAST({real_day('data_date')} AS TIMESTAMPTZ))) / 3600000000.0 AS lag_hours
FROM call_text
WHERE {real_day('data_date')} IS NOT NULL
  AND (epoch_us(masked_at) - epoch_us(CAST({real_day('data_date')} AS TIMESTAMPTZ))) / 3600000000.0 > 168
"""

TRANSCRIPT_LENGTH_PROFILE_SQL = """
SELECT data_date, count(*) AS n_transcripts, min(length(transcript)) AS min_chars,
       max(length(transcript)) AS max_chars, avg(length(transcript)) AS avg_chars,
       count(*) FILTER (WHERE transcript = '') AS n_empty
FROM call_text WHERE transcript IS NOT NULL GROUP BY data_date
"""

TURN_COUNTS_SQL = """
SELECT contact_id, data_date, masked_at,
       CAST(len(list_filter(string_split(transcript, chr(10)), lambda l: starts_with(l, 'AGENT: '))) AS INT) AS n_agent,
       CAST(len(list_filter(string_split(transcript, chr(10)), lambda l: starts_with(l, 'CUSTOMER: '))) AS INT) AS n_customer
FROM call_text WHERE transcript IS NOT NULL
"""

UNMASKED_PII_IN_TRANSCRIPTS_SQL = r"""
SELECT contact_id, data_date, masked_at, has_email, has_phone FROM (
  SELECT DISTINCT contact_id, transcript, data_date, masked_at,
         regexp_matches(transcript, '\S@\S*\.') AS has_email,
         regexp_matches(transcript, '\+?[0-9]( ?[0-9]){7,}') AS has_phone
  FROM call_text WHERE transcript IS NOT NULL) x
WHERE has_email OR has_phone
"""

LANGUAGE_VARIANTS_SQL = """
SELECT language, lower(trim(language, ' ')) AS normal_form, count(*) AS n_rows, count(DISTINCT contact_id) AS n_calls
FROM call_meta GROUP BY language
"""

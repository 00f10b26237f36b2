"""DuckDB SQL stating what the reply-log jobs return, for checking them."""

from calltopics.plans.calls_sql import PREPARED_CALLS_SQL

# Every distinct logged reply with its content parsed: usable when the body,
# without code fences, is a JSON object whose first choice's message content
# is text holding a JSON object.
PARSED_REPLIES_SQL = r"""
WITH r AS (SELECT DISTINCT ON (contact_id, attempt) * FROM extract_replies),
c AS (SELECT *, replace(replace(body, '```json', ''), '```', '') AS clean FROM r),
e AS (SELECT *, CASE WHEN json_valid(clean) THEN json_type(clean) = 'OBJECT' ELSE false END AS env_ok FROM c),
f AS (SELECT *, CASE WHEN env_ok AND json_type(json_extract(clean, '$.choices[0].message.content')) = 'VARCHAR'
                THEN json_extract_string(clean, '$.choices[0].message.content') END AS content FROM e),
g AS (SELECT *, CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS usable FROM f)
SELECT contact_id, attempt, seed, http_status, body, received_at, clean, env_ok, usable,
       CASE WHEN usable THEN json_extract_string(content, '$.short_summary') END AS short_summary,
       CASE WHEN usable THEN json_transform(content, '{"topics_generated": ["VARCHAR"]}').topics_generated END AS topics
FROM g
"""

PARSE_EXTRACT_REPLIES_SQL = f"""
SELECT contact_id, attempt, http_status, usable, short_summary, topics FROM ({PARSED_REPLIES_SQL}) p
"""

CALL_OUTCOMES_SQL = f"""
SELECT contact_id, CAST(attempts AS INT) AS attempts, CAST(http_status AS VARCHAR) AS status_code,
       usable AS succeeded,
       CASE WHEN usable THEN NULL WHEN body IS NULL THEN 'connection dropped'
            ELSE 'reply not usable, http ' || coalesce(CAST(http_status AS VARCHAR), 'none') END AS error,
       short_summary, topics
FROM (SELECT *, count(*) OVER (PARTITION BY contact_id) AS attempts,
             row_number() OVER (PARTITION BY contact_id ORDER BY attempt DESC) AS rn
      FROM ({PARSED_REPLIES_SQL}) p) x
WHERE rn = 1
"""


def extraction_of(calls_sql: str) -> str:
    """Extraction stage rows of the calls selected by ``calls_sql``."""
    return f"""
SELECT c.data_date, c.contact_id, c.language, c.transcript, o.status_code,
       coalesce(o.succeeded, false) AS succeeded, coalesce(o.attempts, 0) AS attempts,
       coalesce(o.error, CASE WHEN o.attempts IS NULL THEN 'no request logged' END) AS error,
       o.short_summary, o.topics
FROM ({calls_sql}) c LEFT JOIN ({CALL_OUTCOMES_SQL}) o ON c.contact_id = o.contact_id
"""


EXTRACT_TOPICS_ALL_CALLS_SQL = extraction_of(PREPARED_CALLS_SQL)

REPLY_ATTEMPT_SUMMARY_SQL = f"""
SELECT contact_id, CAST(count(*) AS INT) AS attempts,
       CAST(count(*) FILTER (WHERE http_status = 429) AS INT) AS n_rate_limited,
       CAST(count(*) FILTER (WHERE http_status = 401) AS INT) AS n_unauthorized,
       CAST(count(*) FILTER (WHERE http_status IS NULL) AS INT) AS n_dropped,
       CAST(count(*) FILTER (WHERE body IS NOT NULL AND NOT coalesce(json_valid(clean), false)) AS INT) AS n_malformed,
       arg_max(usable, attempt) AS succeeded,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM ({PARSED_REPLIES_SQL}) p GROUP BY contact_id
"""

RETRY_DELAY_PROFILE_SQL = f"""
SELECT a.http_status AS prev_status, count(*) AS n_retries,
       min((epoch_us(b.received_at) - epoch_us(a.received_at)) / 1e6) AS min_gap_s,
       avg((epoch_us(b.received_at) - epoch_us(a.received_at)) / 1e6) AS avg_gap_s,
       max((epoch_us(b.received_at) - epoch_us(a.received_at)) / 1e6) AS max_gap_s
FROM ({PARSED_REPLIES_SQL}) a JOIN ({PARSED_REPLIES_SQL}) b
  ON a.contact_id = b.contact_id AND b.attempt = a.attempt + 1
GROUP BY a.http_status
"""

EXTRACTION_TOKEN_USAGE_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS reply_day, count(*) AS n_requests,
       count(*) FILTER (WHERE usable) AS n_usable,
       CAST(sum(CASE WHEN env_ok THEN coalesce(TRY_CAST(json_extract(clean, '$.usage.prompt_tokens') AS BIGINT), 0) ELSE 0 END) AS BIGINT) AS prompt_tokens,
       CAST(sum(CASE WHEN env_ok THEN coalesce(TRY_CAST(json_extract(clean, '$.usage.completion_tokens') AS BIGINT), 0) ELSE 0 END) AS BIGINT) AS completion_tokens
FROM ({PARSED_REPLIES_SQL}) p GROUP BY 1
"""

FAILURE_RATE_BY_DAY_SQL = f"""
SELECT data_date, count(*) AS n_rows, count(*) FILTER (WHERE NOT succeeded) AS n_failed,
       count(*) FILTER (WHERE NOT succeeded) / count(*) AS failure_rate
FROM ({EXTRACT_TOPICS_ALL_CALLS_SQL}) x GROUP BY data_date
"""

SUMMARY_KEYWORD_SEARCH_SQL = f"""
SELECT DISTINCT contact_id, data_date, short_summary FROM ({EXTRACT_TOPICS_ALL_CALLS_SQL}) x
WHERE short_summary IS NOT NULL AND contains(lower(short_summary), 'refund')
"""

GENERATE_TOPICS_SQL = extraction_of(
    f"SELECT * FROM ({PREPARED_CALLS_SQL}) p ORDER BY data_date, contact_id LIMIT 10000"
)

WRITE_READ_STAGE_SQL = EXTRACT_TOPICS_ALL_CALLS_SQL

AUDIT_REPLIES_SQL = r"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY attempt DESC) AS rn
                 FROM ({parsed}) p) x WHERE rn = 1 AND usable),
vocab AS (SELECT list(level1) AS names FROM topic_vocabulary),
flags AS (
  SELECT contact_id,
    coalesce(len(regexp_extract_all(short_summary, '\S+')) > 300, false) AS long_summary,
    coalesce(len(list_filter(topics, lambda t: t IS NOT NULL
        AND NOT list_contains(names, trim(string_split(t, '|')[1], ' ')))) > 0, false) AS off_list,
    coalesce(len(list_filter(topics, lambda t: t IS NOT NULL
        AND (coalesce(list_contains(names, trim(string_split(t, '|')[2], ' ')), false)
          OR coalesce(list_contains(names, trim(string_split(t, '|')[3], ' ')), false)))) > 0, false) AS level1_reused,
    coalesce(regexp_matches(short_summary, '\S@\S*\.') OR regexp_matches(short_summary, '\+?[0-9]( ?[0-9]){{7,}}'), false) AS personal_data
  FROM last, vocab)
SELECT * FROM flags WHERE long_summary OR off_list OR level1_reused OR personal_data
"""
AUDIT_REPLIES_SQL = AUDIT_REPLIES_SQL.replace("{parsed}", PARSED_REPLIES_SQL).replace("{{7,}}", "{7,}")

# The keyed extraction stage after every delivery is merged: one row per key.
MERGED_EXTRACTION_SQL = f"SELECT DISTINCT * FROM ({EXTRACT_TOPICS_ALL_CALLS_SQL}) x"

REPLY_LATENCY_PROFILE_SQL = """
WITH first AS (SELECT contact_id, arg_min(data_date, masked_at) AS data_date, min(masked_at) AS delivered_at
               FROM call_text GROUP BY contact_id),
last AS (SELECT contact_id, arg_max(received_at, attempt) AS replied_at FROM extract_replies GROUP BY contact_id),
c AS (SELECT f.data_date, (epoch_us(l.replied_at) - epoch_us(f.delivered_at)) / 3600e6 AS h
      FROM first f JOIN last l ON f.contact_id = l.contact_id)
SELECT data_date, count(*) AS n_calls, avg(h) AS avg_hours, max(h) AS max_hours,
       count(*) FILTER (WHERE h > 24) AS n_over_day, count(*) FILTER (WHERE h > 168) AS n_backfill
FROM c GROUP BY data_date
"""

"""DuckDB SQL stating what the upkeep jobs return, for checking them."""

from calltopics.plans.calls_sql import LATEST_TRANSCRIPT_PER_CALL_SQL, UNMASKED_PII_IN_TRANSCRIPTS_SQL
from calltopics.plans.replies_sql import AUDIT_REPLIES_SQL, EXTRACT_TOPICS_ALL_CALLS_SQL, PARSED_REPLIES_SQL

CALLS_TO_REEXTRACT_SQL = f"""
WITH usable AS (SELECT contact_id, attempt FROM ({PARSED_REPLIES_SQL}) p WHERE usable),
answers AS (SELECT u.contact_id, t.text_md5 FROM usable u JOIN request_texts t USING (contact_id, attempt))
SELECT contact_id, CASE WHEN contact_id IN (SELECT contact_id FROM usable) THEN 'stale' ELSE 'unanswered' END AS reason, transcript
FROM ({LATEST_TRANSCRIPT_PER_CALL_SQL}) l
WHERE transcript IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM answers a WHERE a.contact_id = l.contact_id AND a.text_md5 = md5(l.transcript))
"""

PURGE_UNMASKED_CALLS_SQL = f"""
SELECT * FROM ({EXTRACT_TOPICS_ALL_CALLS_SQL}) e
WHERE contact_id NOT IN (SELECT contact_id FROM ({UNMASKED_PII_IN_TRANSCRIPTS_SQL}) u)
  AND contact_id NOT IN (SELECT contact_id FROM ({AUDIT_REPLIES_SQL}) a WHERE personal_data)
"""

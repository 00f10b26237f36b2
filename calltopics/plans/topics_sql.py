"""DuckDB SQL stating what the topic jobs return, for checking them."""

from calltopics.plans.calls_sql import PREPARED_CALLS_SQL, real_day
from calltopics.plans.replies_sql import EXTRACT_TOPICS_ALL_CALLS_SQL, PARSED_REPLIES_SQL, extraction_of


def mentions_of(extraction_sql: str) -> str:
    return f"""
SELECT contact_id, data_date, language, CAST(generate_subscripts(topics, 1) - 1 AS INT) AS pos,
       unnest(topics) AS topic
FROM ({extraction_sql}) x
"""


def level(col: str, i: int) -> str:
    return f"trim(string_split({col}, '|')[{i}], ' ')"


def candidates_of(mentions_sql: str) -> str:
    return f"""
WITH f AS (SELECT language, topic, count(topic) AS n FROM ({mentions_sql}) m GROUP BY language, topic),
l AS (SELECT language, topic, n, {level('topic', 1)} AS level1, {level('topic', 2)} AS level2,
             {level('topic', 3)} AS level3
      FROM f WHERE topic IS NOT NULL),
k AS (SELECT * FROM l WHERE n >= 2 AND level1 IN (SELECT level1 FROM topic_vocabulary)
                          AND level2 IS NOT NULL AND level3 IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY topic, language) AS BIGINT) AS topic_id,
       language, level1, level2, level3, topic, n
FROM k
"""


MENTIONS_SQL = mentions_of(EXTRACT_TOPICS_ALL_CALLS_SQL)
EXPLODE_TOPICS_SQL = MENTIONS_SQL

TOPIC_FREQUENCY_SQL = f"""
SELECT language, topic, count(topic) AS n FROM ({MENTIONS_SQL}) m GROUP BY language, topic
"""

SPLIT_TOPIC_PATH_SQL = f"""
SELECT topic, {level('topic', 1)} AS level1, {level('topic', 2)} AS level2, {level('topic', 3)} AS level3,
       CAST(len(string_split(topic, '|')) AS INT) AS n_parts
FROM (SELECT DISTINCT topic FROM ({MENTIONS_SQL}) m WHERE topic IS NOT NULL) d
"""

CANDIDATE_TOPICS_SQL = candidates_of(MENTIONS_SQL)

CANDIDATE_REJECTIONS_SQL = f"""
WITH f AS (SELECT language, topic, count(topic) AS n FROM ({MENTIONS_SQL}) m GROUP BY language, topic),
l AS (SELECT language, topic, n, {level('topic', 1)} AS level1, {level('topic', 2)} AS level2,
             {level('topic', 3)} AS level3 FROM f WHERE topic IS NOT NULL),
r AS (SELECT language, topic, n, list_filter([
        CASE WHEN n < 2 THEN 'rare' END,
        CASE WHEN level1 NOT IN (SELECT level1 FROM topic_vocabulary) THEN 'off_list' END,
        CASE WHEN level2 IS NULL OR level3 IS NULL THEN 'shallow' END], lambda x: x IS NOT NULL) AS reasons FROM l)
SELECT * FROM r WHERE len(reasons) > 0
"""

INDEX_TOPICS_BY_CATEGORY_SQL = f"""
SELECT language, level1, topic,
       CAST(row_number() OVER (PARTITION BY language, level1 ORDER BY topic) AS BIGINT) AS topic_id
FROM ({CANDIDATE_TOPICS_SQL}) c
"""

PACK_TOPIC_LISTS_SQL = f"""
SELECT language, level1, string_agg('[' || topic_id || '] ' || topic, chr(10) ORDER BY topic_id) AS topic_list,
       count(*) AS n_topics
FROM ({CANDIDATE_TOPICS_SQL}) c GROUP BY language, level1
"""

CAP_TOPICS_SQL = f"""
WITH c AS (SELECT language, topic, n FROM ({CANDIDATE_TOPICS_SQL}) x),
kth AS (SELECT count(*) AS rows, min(n) AS c FROM (SELECT n FROM c ORDER BY n DESC LIMIT 301) t),
th AS (SELECT CAST(CASE WHEN rows <= 300 THEN 1 ELSE least(c + 1, 100) END AS INT) AS threshold FROM kth),
kept AS (SELECT c.*, th.threshold FROM c, th WHERE c.n >= th.threshold)
SELECT language, topic, n, threshold, (SELECT count(*) FROM kept) <= 300 AS cap_met FROM kept
"""

MULTILINGUAL_CANDIDATES_SQL = candidates_of(
    mentions_of(
        extraction_of(
            PREPARED_CALLS_SQL.replace("AND m.language = 'English'", "AND m.language IS NOT NULL")
        )
    )
)

CALLS_PER_TOPIC_SQL = f"""
SELECT language, topic, count(*) AS n_mentions, count(DISTINCT contact_id) AS n_calls
FROM ({MENTIONS_SQL}) m WHERE topic IS NOT NULL GROUP BY language, topic
"""

LEVEL1_DISTRIBUTION_SQL = f"""
WITH m AS (SELECT {level('topic', 1)} AS level1 FROM ({MENTIONS_SQL}) x WHERE topic IS NOT NULL)
SELECT level1, count(*) AS n_mentions, count(*) / (SELECT count(*) FROM m) AS share,
       level1 IN (SELECT level1 FROM topic_vocabulary) AS on_list
FROM m GROUP BY level1
"""

# Any white space a strip removes, written out for RE2.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

def normal_form(col: str) -> str:
    return f"""array_to_string(list_transform(string_split(lower({col}), '|'),
                  lambda p: regexp_replace(p, '^{_WS}+|{_WS}+$', '', 'g')), ' | ')"""


TOPIC_VARIANTS_SQL = f"""
WITH f AS ({TOPIC_FREQUENCY_SQL}),
nf AS (SELECT language, topic, n, {normal_form('topic')} AS normal_form FROM f WHERE topic IS NOT NULL)
SELECT language, normal_form, list_sort(list(topic)) AS variants, CAST(sum(n) AS BIGINT) AS n
FROM nf GROUP BY language, normal_form HAVING count(*) >= 2
"""

TOP_TOPICS_PER_DAY_SQL = f"""
SELECT data_date, topic, n, CAST(rank AS INT) AS rank FROM (
  SELECT data_date, topic, count(*) AS n, rank() OVER (PARTITION BY data_date ORDER BY count(*) DESC) AS rank
  FROM ({MENTIONS_SQL}) m WHERE topic IS NOT NULL GROUP BY data_date, topic) x
WHERE rank <= 5
"""

ON_LIST_MENTIONS_SQL = f"""
SELECT *, {level('topic', 1)} AS level1 FROM ({MENTIONS_SQL}) m
WHERE topic IS NOT NULL AND {level('topic', 1)} IN (SELECT level1 FROM topic_vocabulary)
"""

TOPIC_COOCCURRENCE_SQL = f"""
WITH s AS (SELECT DISTINCT contact_id, level1 FROM ({ON_LIST_MENTIONS_SQL}) m)
SELECT a.level1 AS level1_a, b.level1 AS level1_b, count(*) AS n_calls
FROM s a JOIN s b ON a.contact_id = b.contact_id AND a.level1 < b.level1
GROUP BY a.level1, b.level1
"""

TOPIC_FIRST_SEEN_SQL = f"""
SELECT c.language, c.topic, min(m.data_date) AS first_day, max(m.data_date) AS last_day,
       count(DISTINCT m.data_date) AS n_days
FROM ({CANDIDATE_TOPICS_SQL}) c JOIN ({MENTIONS_SQL}) m ON c.language = m.language AND c.topic = m.topic
GROUP BY c.language, c.topic
"""

TAG_CALLS_WITH_CANDIDATES_SQL = f"""
SELECT DISTINCT m.contact_id, c.topic_id, c.topic
FROM ({MENTIONS_SQL}) m JOIN ({CANDIDATE_TOPICS_SQL}) c ON c.language = m.language AND c.topic = m.topic
"""

TAXONOMY_TREE_COUNTS_SQL = f"""
WITH c AS ({CANDIDATE_TOPICS_SQL})
SELECT language, 1 AS depth, level1, NULL AS level2, NULL AS level3, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_topics
FROM c GROUP BY language, level1
UNION ALL
SELECT language, 2, level1, level2, NULL, CAST(sum(n) AS BIGINT), count(*) FROM c GROUP BY language, level1, level2
UNION ALL
SELECT language, 3, level1, level2, level3, CAST(sum(n) AS BIGINT), count(*) FROM c GROUP BY language, level1, level2, level3
"""

MONTHLY_LEVEL1_ROLLUP_SQL = f"""
WITH m AS (SELECT CAST(data_date // 100 AS INT) AS month, level1 FROM ({ON_LIST_MENTIONS_SQL}) x)
SELECT 'detail' AS grain, month, level1, count(*) AS n_mentions FROM m GROUP BY month, level1
UNION ALL
SELECT 'month', month, NULL, count(*) FROM m GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM m
"""

TOPIC_TREND_WEEKLY_SQL = f"""
WITH m AS (SELECT contact_id, level1, {real_day('data_date')} AS day FROM ({ON_LIST_MENTIONS_SQL}) x)
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, level1, count(*) AS n_mentions,
       count(DISTINCT contact_id) AS n_calls
FROM m WHERE day IS NOT NULL GROUP BY 1, 2
"""

USABLE_MENTION_COUNTS_SQL = f"""
SELECT topic, count(*) AS n FROM (
  SELECT unnest(topics) AS topic FROM ({PARSED_REPLIES_SQL}) p WHERE usable) x
WHERE topic IS NOT NULL GROUP BY topic
"""

TOPIC_SHARE_BY_LANGUAGE_WEEKLY_SQL = f"""
WITH m AS (SELECT language, {level('topic', 1)} AS level1, {real_day('data_date')} AS day
           FROM ({mentions_of(extraction_of(PREPARED_CALLS_SQL.replace("AND m.language = 'English'", "AND m.language IS NOT NULL")))}) x
           WHERE topic IS NOT NULL AND {level('topic', 1)} IN (SELECT level1 FROM topic_vocabulary)),
c AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, language, level1, count(*) AS n_mentions
      FROM m WHERE day IS NOT NULL GROUP BY 1, 2, 3)
SELECT week_start, language, level1, n_mentions,
       n_mentions / sum(n_mentions) OVER (PARTITION BY week_start, language) AS share
FROM c
"""

CANDIDATE_COVERAGE_BY_DAY_SQL = f"""
WITH e AS (SELECT * FROM ({EXTRACT_TOPICS_ALL_CALLS_SQL}) x WHERE succeeded),
c AS (SELECT data_date, count(DISTINCT contact_id) AS n_calls FROM e GROUP BY data_date),
m AS (SELECT contact_id, data_date, language, unnest(topics) AS topic FROM e),
k AS (SELECT m.data_date, count(DISTINCT m.contact_id) AS n_covered
      FROM m JOIN ({CANDIDATE_TOPICS_SQL}) cand ON cand.language = m.language AND cand.topic = m.topic
      GROUP BY m.data_date)
SELECT c.data_date, c.n_calls, coalesce(k.n_covered, 0) AS n_covered, coalesce(k.n_covered, 0) / c.n_calls AS share
FROM c LEFT JOIN k ON c.data_date = k.data_date
"""

TOPIC_DEPTH_PROFILE_SQL = f"""
WITH c AS (SELECT language, CAST(least(len(string_split(topic, '|')), 4) AS INT) AS depth, count(*) AS n_mentions
           FROM ({MENTIONS_SQL}) m WHERE topic IS NOT NULL GROUP BY 1, 2)
SELECT language, depth, n_mentions, n_mentions / sum(n_mentions) OVER (PARTITION BY language) AS share FROM c
"""

# Each sample's candidates are counted anew from its own calls.
SAMPLE_SIZE_CURVE_SQL = f"""
WITH e AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY md5('1234:' || CAST(contact_id AS VARCHAR)), data_date, contact_id) AS place
                        FROM ({EXTRACT_TOPICS_ALL_CALLS_SQL}) x),
total AS (SELECT count(*) AS n_rows FROM e),
sizes AS (SELECT CAST(m * pow(10, p) AS BIGINT) AS n_calls FROM range(2, 12) r(p), (VALUES (1), (2), (5)) v(m), total
          WHERE m * pow(10, p) < n_rows UNION SELECT n_rows FROM total),
m AS (SELECT place, language, unnest(topics) AS topic FROM e),
c AS (SELECT s.n_calls, language, topic, count(topic) AS n FROM sizes s JOIN m ON m.place <= s.n_calls
      GROUP BY s.n_calls, language, topic),
k AS (SELECT * FROM c WHERE n >= 2 AND {level('topic', 1)} IN (SELECT level1 FROM topic_vocabulary)
                        AND {level('topic', 3)} IS NOT NULL),
w AS (SELECT k.* FROM k, total WHERE n_calls = n_rows)
SELECT s.n_calls, count(k.topic) AS n_candidates,
       CASE WHEN (SELECT count(*) FROM w) > 0
            THEN CAST(coalesce(sum(w.n), 0) AS DOUBLE) / (SELECT sum(n) FROM w) END AS covered
FROM sizes s LEFT JOIN k ON k.n_calls = s.n_calls LEFT JOIN w ON w.language = k.language AND w.topic = k.topic
GROUP BY s.n_calls
"""

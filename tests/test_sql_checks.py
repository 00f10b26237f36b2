"""Each job against DuckDB SQL stating its result, on real and odd rows."""

import pytest

from calltopics.plans import calls, calls_sql, replies, replies_sql, streaming_jobs, topics, topics_sql, upkeep, upkeep_sql
from tests.compare import assert_same

CASES = {
    "calls_to_reextract": (upkeep.calls_to_reextract, upkeep_sql.CALLS_TO_REEXTRACT_SQL),
    "purge_unmasked_calls": (upkeep.purge_unmasked_calls, upkeep_sql.PURGE_UNMASKED_CALLS_SQL),
    "scan_call_meta": (calls.scan_call_meta, calls_sql.SCAN_CALL_META_SQL),
    "scan_call_text": (calls.scan_call_text, calls_sql.SCAN_CALL_TEXT_SQL),
    "join_calls": (calls.join_calls, calls_sql.JOIN_CALLS_SQL),
    "prepare_calls": (calls.prepare_calls, calls_sql.PREPARED_CALLS_SQL),
    "daily_volume": (calls.daily_volume, calls_sql.DAILY_VOLUME_SQL),
    "sample_calls": (calls.sample_calls, calls_sql.SAMPLE_CALLS_SQL),
    "sample_calls_hash": (calls.sample_calls_hash, calls_sql.SAMPLE_CALLS_HASH_SQL),
    "sample_coverage": (calls.sample_coverage, calls_sql.SAMPLE_COVERAGE_SQL),
    "parse_day_keys": (calls.parse_day_keys, calls_sql.PARSE_DAY_KEYS_SQL),
    "load_calls_validated": (calls.load_calls_validated, calls_sql.LOAD_CALLS_VALIDATED_SQL),
    "quarantine_call_rows": (calls.quarantine_call_rows, calls_sql.QUARANTINE_CALL_ROWS_SQL),
    "unmatched_calls": (calls.unmatched_calls, calls_sql.UNMATCHED_CALLS_SQL),
    "duplicate_contacts": (calls.duplicate_contacts, calls_sql.DUPLICATE_CONTACTS_SQL),
    "latest_transcript_per_call": (calls.latest_transcript_per_call, calls_sql.LATEST_TRANSCRIPT_PER_CALL_SQL),
    "late_transcripts": (calls.late_transcripts, calls_sql.LATE_TRANSCRIPTS_SQL),
    "transcript_length_profile": (calls.transcript_length_profile, calls_sql.TRANSCRIPT_LENGTH_PROFILE_SQL),
    "turn_counts": (calls.turn_counts, calls_sql.TURN_COUNTS_SQL),
    "unmasked_pii_in_transcripts": (calls.unmasked_pii_in_transcripts, calls_sql.UNMASKED_PII_IN_TRANSCRIPTS_SQL),
    "parse_extract_replies": (replies.parse_extract_replies, replies_sql.PARSE_EXTRACT_REPLIES_SQL),
    "reply_attempt_summary": (replies.reply_attempt_summary, replies_sql.REPLY_ATTEMPT_SUMMARY_SQL),
    "retry_delay_profile": (replies.retry_delay_profile, replies_sql.RETRY_DELAY_PROFILE_SQL),
    "extraction_token_usage": (replies.extraction_token_usage, replies_sql.EXTRACTION_TOKEN_USAGE_SQL),
    "extract_topics_all_calls": (replies.extract_topics_all_calls, replies_sql.EXTRACT_TOPICS_ALL_CALLS_SQL),
    "audit_replies": (replies.audit_replies, replies_sql.AUDIT_REPLIES_SQL),
    "failure_rate_by_day": (replies.failure_rate_by_day, replies_sql.FAILURE_RATE_BY_DAY_SQL),
    "summary_keyword_search": (replies.summary_keyword_search, replies_sql.SUMMARY_KEYWORD_SEARCH_SQL),
    "generate_topics": (replies.generate_topics, replies_sql.GENERATE_TOPICS_SQL),
    "write_read_stage": (replies.write_read_stage, replies_sql.WRITE_READ_STAGE_SQL),
    "upsert_extractions": (streaming_jobs.upsert_extractions, replies_sql.MERGED_EXTRACTION_SQL),
    "reply_latency_profile": (replies.reply_latency_profile, replies_sql.REPLY_LATENCY_PROFILE_SQL),
    "candidate_coverage_by_day": (topics.candidate_coverage_by_day, topics_sql.CANDIDATE_COVERAGE_BY_DAY_SQL),
    "topic_depth_profile": (topics.topic_depth_profile, topics_sql.TOPIC_DEPTH_PROFILE_SQL),
    "language_variants": (calls.language_variants, calls_sql.LANGUAGE_VARIANTS_SQL),
    "topic_share_by_language_weekly": (topics.topic_share_by_language_weekly, topics_sql.TOPIC_SHARE_BY_LANGUAGE_WEEKLY_SQL),
    "streaming_daily_volume": (streaming_jobs.streaming_daily_volume, calls_sql.DAILY_VOLUME_SQL),
    "streaming_extraction": (streaming_jobs.streaming_extraction, replies_sql.EXTRACT_TOPICS_ALL_CALLS_SQL),
    "streaming_topic_counts": (streaming_jobs.streaming_topic_counts, topics_sql.USABLE_MENTION_COUNTS_SQL),
    "explode_topics": (topics.explode_topics, topics_sql.EXPLODE_TOPICS_SQL),
    "topic_frequency": (topics.topic_frequency, topics_sql.TOPIC_FREQUENCY_SQL),
    "split_topic_path": (topics.split_topic_path, topics_sql.SPLIT_TOPIC_PATH_SQL),
    "candidate_topics": (topics.candidate_topics, topics_sql.CANDIDATE_TOPICS_SQL),
    "candidate_rejections": (topics.candidate_rejections, topics_sql.CANDIDATE_REJECTIONS_SQL),
    "index_topics_by_category": (topics.index_topics_by_category, topics_sql.INDEX_TOPICS_BY_CATEGORY_SQL),
    "pack_topic_lists": (topics.pack_topic_lists, topics_sql.PACK_TOPIC_LISTS_SQL),
    "cap_topics": (topics.cap_topics, topics_sql.CAP_TOPICS_SQL),
    "multilingual_candidates": (topics.multilingual_candidates, topics_sql.MULTILINGUAL_CANDIDATES_SQL),
    "calls_per_topic": (topics.calls_per_topic, topics_sql.CALLS_PER_TOPIC_SQL),
    "level1_distribution": (topics.level1_distribution, topics_sql.LEVEL1_DISTRIBUTION_SQL),
    "topic_variants": (topics.topic_variants, topics_sql.TOPIC_VARIANTS_SQL),
    "top_topics_per_day": (topics.top_topics_per_day, topics_sql.TOP_TOPICS_PER_DAY_SQL),
    "topic_cooccurrence": (topics.topic_cooccurrence, topics_sql.TOPIC_COOCCURRENCE_SQL),
    "topic_first_seen": (topics.topic_first_seen, topics_sql.TOPIC_FIRST_SEEN_SQL),
    "tag_calls_with_candidates": (topics.tag_calls_with_candidates, topics_sql.TAG_CALLS_WITH_CANDIDATES_SQL),
    "taxonomy_tree_counts": (topics.taxonomy_tree_counts, topics_sql.TAXONOMY_TREE_COUNTS_SQL),
    "monthly_level1_rollup": (topics.monthly_level1_rollup, topics_sql.MONTHLY_LEVEL1_ROLLUP_SQL),
    "sample_size_curve": (topics.sample_size_curve, topics_sql.SAMPLE_SIZE_CURVE_SQL),
    "topic_trend_weekly": (topics.topic_trend_weekly, topics_sql.TOPIC_TREND_WEEKLY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)

"""Jobs over topic mentions and candidates of the extraction stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltopics.config import TaxonomyConfig
from calltopics.operators import topic_reports as reports
from calltopics.operators import topics as ops
from calltopics.operators.calls import filter_calls, join_calls, scan_call_meta, scan_call_text
from calltopics.operators.finalize import cap_topics as cap
from calltopics.operators.consolidate import pack_topic_lists as pack
from calltopics.operators.replies import extract_from_log, usable_mentions
from calltopics.operators.sampling import sample_size_curve as size_curve
from calltopics.plans.inputs import candidates, config_for, extracted, mentions
from calltopics.sources.tables import read_call_meta, read_call_text, read_extract_replies


def explode_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    return mentions(spark, source_dir)


def topic_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.topic_frequency(mentions(spark, source_dir))


def split_topic_path(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.split_topic_paths(mentions(spark, source_dir))


def candidate_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    return candidates(spark, source_dir)


def candidate_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    config = config_for(spark, source_dir)
    freq = ops.topic_frequency(mentions(spark, source_dir, config))
    return ops.candidate_rejections(freq, config.level1, config.min_support)


def index_topics_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category ids need no global numbering, so they start from the unnumbered candidates."""
    config = config_for(spark, source_dir)
    freq = ops.topic_frequency(mentions(spark, source_dir, config))
    return ops.index_topics_by_category(ops.filter_candidates(freq, config.level1, config.min_support))


def pack_topic_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return pack(candidates(spark, source_dir)).drop("chunk")


def cap_topics(spark: SparkSession, source_dir: str, config: TaxonomyConfig | None = None) -> DataFrame:
    config = config or config_for(spark, source_dir)
    rows = candidates(spark, source_dir, config).select("language", "topic", "n")
    return cap(rows, config.max_topics, config.max_threshold)


def multilingual_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates for every call language as written, language kept in every key."""
    config = config_for(spark, source_dir)
    meta = scan_call_meta(read_call_meta(spark, source_dir), config)
    text = scan_call_text(read_call_text(spark, source_dir), config)
    calls = filter_calls(join_calls(text, meta), languages=None)
    stage = extract_from_log(calls, read_extract_replies(spark, source_dir))
    freq = ops.topic_frequency(ops.explode_topics(stage))
    return ops.candidate_topics(freq, config.level1, config.min_support)


def calls_per_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.calls_per_topic(mentions(spark, source_dir))


def level1_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    config = config_for(spark, source_dir)
    return reports.level1_distribution(mentions(spark, source_dir, config), config.level1)


def topic_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.topic_variants(ops.topic_frequency(mentions(spark, source_dir)))


def top_topics_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_topics_per_day(mentions(spark, source_dir))


def topic_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    config = config_for(spark, source_dir)
    return reports.topic_cooccurrence(mentions(spark, source_dir, config), config.level1)


def topic_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    config = config_for(spark, source_dir)
    return reports.topic_first_seen(mentions(spark, source_dir, config), candidates(spark, source_dir, config))


def tag_calls_with_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    config = config_for(spark, source_dir)
    return reports.tag_calls_with_candidates(mentions(spark, source_dir, config), candidates(spark, source_dir, config))


def taxonomy_tree_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.taxonomy_tree_counts(candidates(spark, source_dir))


def monthly_level1_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    config = config_for(spark, source_dir)
    return reports.monthly_level1_rollup(mentions(spark, source_dir, config), config.level1)


def topic_trend_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    config = config_for(spark, source_dir)
    return reports.topic_trend_weekly(mentions(spark, source_dir, config), config.level1)


def approx_topic_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter topics over every usable logged reply."""
    return reports.approx_topic_heavy_hitters(usable_mentions(read_extract_replies(spark, source_dir)))


def topic_share_by_language_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly level-1 shares per call language, over calls of every language."""
    config = config_for(spark, source_dir)
    meta = scan_call_meta(read_call_meta(spark, source_dir), config)
    text = scan_call_text(read_call_text(spark, source_dir), config)
    calls = filter_calls(join_calls(text, meta), languages=None)
    stage = extract_from_log(calls, read_extract_replies(spark, source_dir))
    return reports.topic_share_by_language_weekly(ops.explode_topics(stage), config.level1)


def candidate_coverage_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each day's extracted calls that mention at least one candidate topic."""
    config = config_for(spark, source_dir)
    return reports.candidate_coverage_by_day(extracted(spark, source_dir, config), candidates(spark, source_dir, config))


def topic_depth_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mentions by path depth per language, over the prepared calls' extraction."""
    return reports.topic_depth_profile(mentions(spark, source_dir))


def sample_size_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """What samples of rising size would find, to choose how many calls to pay the model for."""
    config = config_for(spark, source_dir)
    return size_curve(extracted(spark, source_dir, config), config.level1, config.min_support, config.sample_seed)

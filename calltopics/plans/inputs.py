"""Shared starting points of the jobs: the input tables and the derived stages.

Every job takes the folder holding the input tables. The derived frames
below are lazy; each job composes them and Spark plans the whole query.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from calltopics.config import TaxonomyConfig
from calltopics.operators.calls import prepare_calls
from calltopics.operators.replies import extract_from_log
from calltopics.operators.topics import candidate_topics, explode_topics, topic_frequency
from calltopics.sources.tables import (
    load_level1,
    read_call_meta,
    read_call_text,
    read_extract_replies,
)

DEFAULT = TaxonomyConfig()
# For jobs over a sample of the calls.
SAMPLED = replace(DEFAULT, sample_size=10_000)


def config_for(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> TaxonomyConfig:
    """The configuration with the level-1 list read from the vocabulary table."""
    return config.with_level1(load_level1(spark, source_dir))


def prepared(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    return prepare_calls(read_call_meta(spark, source_dir), read_call_text(spark, source_dir), config)


def extracted(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    """Extraction stage rows of every prepared call, replayed from the reply log."""
    return extract_from_log(prepared(spark, source_dir, config), read_extract_replies(spark, source_dir))


def mentions(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    return explode_topics(extracted(spark, source_dir, config))


def candidates(spark: SparkSession, source_dir: str, config: TaxonomyConfig | None = None) -> DataFrame:
    config = config or config_for(spark, source_dir)
    freq = topic_frequency(mentions(spark, source_dir, config))
    return candidate_topics(freq, config.level1, config.min_support)

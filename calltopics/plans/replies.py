"""Jobs over the model's reply log and the extraction stage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from calltopics.config import TaxonomyConfig
from calltopics.operators import quality, replies
from calltopics.operators.extraction import build_extract_requests as build_requests
from calltopics.plans.inputs import DEFAULT, SAMPLED, config_for, extracted, prepared
from calltopics.session import fresh_dir
from calltopics.sources.stages import note_counts, read_stage, write_stage
from calltopics.sources.tables import read_extract_replies

log = logging.getLogger(__name__)


def store_counted(df: DataFrame, path: str, name: str, counts_at: str | None = None) -> DataFrame:
    """Stores a stage, reporting its rows and successful rows from the same write.

    ``counts_at``, if given, names the ledger that notes them.
    """
    obs = Observation(name)
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("succeeded")).alias("succeeded"))
    write_stage(counted, path)
    metrics = obs.get
    if counts_at:
        note_counts(df.sparkSession, counts_at, name, metrics["rows"], metrics["succeeded"])
    log.info("%s: %s of %s rows succeeded, stored at %s", name, metrics["succeeded"], metrics["rows"], path)
    return read_stage(df.sparkSession, path)


def parse_extract_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return replies.parse_extract_replies(read_extract_replies(spark, source_dir))


def reply_attempt_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return replies.reply_attempt_summary(read_extract_replies(spark, source_dir))


def retry_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return replies.retry_delay_profile(read_extract_replies(spark, source_dir))


def extraction_token_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return replies.extraction_token_usage(read_extract_replies(spark, source_dir))


def extract_topics_all_calls(
    spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT, stage_dir: str | None = None
) -> DataFrame:
    """Extraction stage of every prepared call, replayed from the reply log and stored."""
    path = stage_dir or fresh_dir(spark, "extraction")
    return store_counted(extracted(spark, source_dir, config), path, "extraction")


def build_extract_requests(spark: SparkSession, source_dir: str, config: TaxonomyConfig | None = None) -> DataFrame:
    config = config or config_for(spark, source_dir)
    return build_requests(prepared(spark, source_dir, config), config)


def audit_replies(spark: SparkSession, source_dir: str, config: TaxonomyConfig | None = None) -> DataFrame:
    config = config or config_for(spark, source_dir)
    return quality.audit_replies(read_extract_replies(spark, source_dir), config.level1)


def failure_rate_by_day(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    return quality.failure_rate_by_day(extracted(spark, source_dir, config))


def summary_keyword_search(
    spark: SparkSession, source_dir: str, keyword: str = "refund", config: TaxonomyConfig = DEFAULT
) -> DataFrame:
    return quality.summary_keyword_search(extracted(spark, source_dir, config), keyword)


def write_read_stage(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    """Stores the extraction stage over an older stage of another schema and reads it back."""
    path = fresh_dir(spark, "stage")
    write_stage(spark.range(3).withColumn("old", F.lit("earlier contents")), path)
    write_stage(extracted(spark, source_dir, config), path)
    return read_stage(spark, path)


def generate_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepare, profile, sample 10,000 calls and extract (replayed from the reply log); stored."""
    from calltopics.plans.taxonomy import generate_topics as generate

    return generate(spark, source_dir, SAMPLED)


def reply_latency_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from first delivery to deciding reply, per call day, over every logged call."""
    from calltopics.sources.tables import read_call_text

    return replies.reply_latency_profile(read_call_text(spark, source_dir), read_extract_replies(spark, source_dir))

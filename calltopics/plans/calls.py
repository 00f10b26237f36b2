"""Jobs over the raw call tables: selection, sampling, validation, profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from calltopics.config import TaxonomyConfig
from calltopics.operators import calls as ops
from calltopics.operators import profiles
from calltopics.plans.inputs import DEFAULT, SAMPLED, prepared
from calltopics.session import fresh_dir
from calltopics.sources.stages import store, write_stage
from calltopics.sources.tables import read_call_meta, read_call_text

log = logging.getLogger(__name__)


def scan_call_meta(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    return ops.scan_call_meta(read_call_meta(spark, source_dir), config)


def scan_call_text(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    return ops.scan_call_text(read_call_text(spark, source_dir), config)


def join_calls(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    meta = ops.scan_call_meta(read_call_meta(spark, source_dir), config)
    text = ops.scan_call_text(read_call_text(spark, source_dir), config)
    return ops.join_calls(text, meta)


def prepare_calls(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    return prepared(spark, source_dir, config)


def daily_volume(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    return profiles.daily_volume(prepared(spark, source_dir, config))


def sample_calls(spark: SparkSession, source_dir: str, config: TaxonomyConfig = SAMPLED) -> DataFrame:
    return ops.sample_calls(prepared(spark, source_dir, config), config.sample_size, "head")


def sample_calls_hash(spark: SparkSession, source_dir: str, config: TaxonomyConfig = SAMPLED) -> DataFrame:
    return ops.sample_calls(prepared(spark, source_dir, config), config.sample_size, "hash", config.sample_seed)


def sample_coverage(spark: SparkSession, source_dir: str, config: TaxonomyConfig = SAMPLED) -> DataFrame:
    calls = prepared(spark, source_dir, config)
    return profiles.sample_coverage(ops.sample_calls(calls, config.sample_size, config.sample_method), calls)


def parse_day_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.parse_day_keys(read_call_meta(spark, source_dir), read_call_text(spark, source_dir))


def quarantine_call_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows failing validation, written as the quarantine table and read back."""
    rows = ops.quarantine_call_rows(read_call_meta(spark, source_dir), read_call_text(spark, source_dir))
    return store(rows, out_dir or fresh_dir(spark, "quarantine"))


def load_calls_validated(
    spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Prepared calls from rows with real day keys; rejects go to a quarantine table."""
    out_dir = out_dir or fresh_dir(spark, "validated")
    meta, text = read_call_meta(spark, source_dir), read_call_text(spark, source_dir)
    write_stage(ops.quarantine_call_rows(meta, text), f"{out_dir}/quarantine")
    clean = store(ops.load_calls_validated(meta, text, config), f"{out_dir}/calls")
    log.info("validated calls stored at %s/calls", out_dir)
    return clean


def unmatched_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.unmatched_calls(read_call_meta(spark, source_dir), read_call_text(spark, source_dir))


def duplicate_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.duplicate_contacts(read_call_meta(spark, source_dir), read_call_text(spark, source_dir))


def latest_transcript_per_call(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.latest_transcript_per_call(read_call_text(spark, source_dir))


def late_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.late_transcripts(read_call_text(spark, source_dir))


def transcript_length_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.transcript_length_profile(read_call_text(spark, source_dir))


def approx_transcript_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.approx_transcript_length_quantiles(read_call_text(spark, source_dir))


def approx_distinct_calls_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.approx_distinct_calls_per_day(read_call_meta(spark, source_dir))


def turn_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.turn_counts(read_call_text(spark, source_dir))


def unmasked_pii_in_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.unmasked_pii_in_transcripts(read_call_text(spark, source_dir))


def language_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.language_variants(read_call_meta(spark, source_dir))

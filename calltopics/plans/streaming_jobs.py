"""Incremental jobs over the input folder: streams and keyed merges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltopics.config import TaxonomyConfig
from calltopics.operators.calls import prepare_calls
from calltopics.operators.replies import attach_outcomes
from calltopics.plans.inputs import DEFAULT
from calltopics.session import fresh_dir
from calltopics.sources.stages import read_stage
from calltopics.sources.tables import read_call_meta, read_call_text, read_extract_replies, table_path
from calltopics.streaming import jobs, upsert

log = logging.getLogger(__name__)


def _source(source_dir: str, name: str) -> str:
    # A pattern, so a single Parquet file and a folder of files both stream.
    return table_path(source_dir, name) + "*"


def streaming_daily_volume(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    work = fresh_dir(spark, "stream-daily")
    jobs.daily_volume_stream(
        spark, _source(source_dir, "call_text"), read_call_meta(spark, source_dir),
        f"{work}/out", f"{work}/checkpoint", config,
    )
    return jobs.read_daily_volume(spark, f"{work}/out")


def streaming_topic_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-topics")
    jobs.topic_counts_stream(spark, _source(source_dir, "extract_replies"), f"{work}/out", f"{work}/checkpoint")
    return read_stage(spark, f"{work}/out")


def streaming_extraction(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    work = fresh_dir(spark, "stream-extraction")
    outcomes = jobs.store_outcomes(spark, read_extract_replies(spark, source_dir), f"{work}/outcomes")
    jobs.extraction_stream(
        spark, _source(source_dir, "call_text"), read_call_meta(spark, source_dir), outcomes,
        f"{work}/stage", f"{work}/checkpoint", config,
    )
    return read_stage(spark, f"{work}/stage")


def delivery_cutoffs(text: DataFrame, n_batches: int = 3) -> list:
    """Rising masked_at cutoffs splitting deliveries into batches; the last covers all."""
    qs = [i / n_batches for i in range(1, n_batches)]
    row = text.agg(
        F.percentile_approx(F.unix_micros("masked_at"), qs, 1000).alias("q"),
        F.max(F.unix_micros("masked_at")).alias("last"),
    ).first()
    cuts = sorted(set([*(row["q"] or []), row["last"]])) if row["last"] is not None else []
    return cuts


def upsert_extractions(spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT) -> DataFrame:
    """Merges deliveries batch by batch into a keyed extraction stage, then re-runs one batch."""
    work = fresh_dir(spark, "upsert")
    stage = f"{work}/stage"
    meta, text = read_call_meta(spark, source_dir), read_call_text(spark, source_dir)
    # Outcomes are decided once from the reply log; each batch only joins them.
    outcomes = jobs.store_outcomes(spark, read_extract_replies(spark, source_dir), f"{work}/outcomes")
    cuts = delivery_cutoffs(text)
    for cut in cuts + cuts[:1]:
        delivered = text.where(F.unix_micros("masked_at") <= F.lit(cut))
        added = upsert.merge_batch(
            spark, prepare_calls(meta, delivered, config), lambda calls: attach_outcomes(calls, outcomes), stage
        )
        log.info("deliveries up to %s: %s new rows", cut, added)
    return upsert.read_merged(spark, stage)

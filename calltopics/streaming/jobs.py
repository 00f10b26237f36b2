"""Incremental versions of the job for transcripts and replies that keep arriving.

Each stream reads files as they land in a source folder, keeps its progress
and state in a checkpoint folder, and writes results so that a restart
neither loses nor repeats rows:

* aggregates run in complete mode and replace their result table in
  ``foreachBatch``, which is idempotent for a replayed batch;
* the extraction stream appends to a file sink, whose commit log makes each
  batch land exactly once.

Late deliveries are never dropped: there is no watermark, and state is kept
per day or per key rather than per time window. Deduplication state grows
with the number of distinct reply keys; on a cluster, use the RocksDB state
store provider so that it lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltopics.config import TaxonomyConfig
from calltopics.functions.dates import parse_day_key, weekday_name
from calltopics.operators.calls import filter_calls, in_period
from calltopics.operators.replies import EXTRACTION_COLUMNS, attach_outcomes, call_outcomes, with_extraction_fields
from calltopics.sources.stages import read_stage, write_stage
from calltopics.sources.tables import CALL_TEXT_SCHEMA, EXTRACT_REPLIES_SCHEMA


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet folder (or file pattern) read as a stream of arriving files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _prepared_stream(text_stream: DataFrame, meta: DataFrame, config: TaxonomyConfig) -> DataFrame:
    """Arriving transcripts joined to static metadata under the prepare rules."""
    text = in_period(text_stream, config.start_day, config.end_day).select("contact_id", "transcript")
    meta = in_period(meta, config.start_day, config.end_day).select("contact_id", "language", "data_date")
    joined = text.join(meta, "contact_id", "inner").select("data_date", "contact_id", "language", "transcript")
    return filter_calls(joined, config.languages)


def _replace_each_batch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_stage(batch, path)

    return write


def _run(writer, checkpoint: str, once: bool):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if once else query.trigger(processingTime="1 minute")
    started = query.start()
    if once:
        started.awaitTermination()
    return started


def daily_volume_stream(
    spark: SparkSession,
    text_source: str,
    meta: DataFrame,
    out_path: str,
    checkpoint: str,
    config: TaxonomyConfig = TaxonomyConfig(),
    once: bool = True,
    max_files: int | None = None,
):
    """Keeps calls per day current as transcripts arrive; returns the query."""
    prepared = _prepared_stream(stream_table(spark, text_source, CALL_TEXT_SCHEMA, max_files), meta, config)
    counts = prepared.groupBy("data_date").agg(F.count(F.lit(1)).alias("n_calls"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(out_path))
    return _run(writer, checkpoint, once)


def read_daily_volume(spark: SparkSession, out_path: str) -> DataFrame:
    counts = read_stage(spark, out_path)
    return counts.select("data_date", weekday_name(parse_day_key(F.col("data_date"))).alias("weekday"), "n_calls")


def topic_counts_stream(
    spark: SparkSession,
    replies_source: str,
    out_path: str,
    checkpoint: str,
    once: bool = True,
    max_files: int | None = None,
):
    """Running mentions per topic of usable replies, each logged reply counted once."""
    replies = stream_table(spark, replies_source, EXTRACT_REPLIES_SCHEMA, max_files)
    unique = replies.dropDuplicates(["contact_id", "attempt"])
    parsed = with_extraction_fields(unique)  # unusable replies have no topics
    topics = parsed.select(F.explode_outer("topics").alias("topic")).where(F.col("topic").isNotNull())
    counts = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(out_path))
    return _run(writer, checkpoint, once)


def extraction_stream(
    spark: SparkSession,
    text_source: str,
    meta: DataFrame,
    outcomes: DataFrame,
    stage_path: str,
    checkpoint: str,
    config: TaxonomyConfig = TaxonomyConfig(),
    once: bool = True,
    max_files: int | None = None,
):
    """Appends extraction rows for arriving transcripts to the extraction stage.

    ``outcomes`` is a stored table of per-call outcomes (``call_outcomes``),
    joined to each batch as a static side.
    """
    prepared = _prepared_stream(stream_table(spark, text_source, CALL_TEXT_SCHEMA, max_files), meta, config)
    rows = attach_outcomes(prepared, outcomes).select(*EXTRACTION_COLUMNS)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", stage_path)
    return _run(writer, checkpoint, once)


def store_outcomes(spark: SparkSession, replies: DataFrame, path: str) -> DataFrame:
    """Stores per-call outcomes of a reply log once, for streams to join against."""
    write_stage(call_outcomes(replies), path)
    return read_stage(spark, path)

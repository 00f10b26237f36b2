"""Merging newly delivered calls into the stored extraction stage by key.

Each batch prepares the calls delivered so far, keeps only keys the stage
does not hold yet, extracts those, and appends them. Existing keys are
never rewritten, so re-running a batch changes nothing and no request is
made twice for a stored key. The key is (contact_id, data_date, language,
transcript); a 256-bit digest of it is stored beside the rows so the
anti-join shuffles digests instead of transcripts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from calltopics.functions.dates import month_key
from calltopics.operators.replies import EXTRACTION_COLUMNS
from calltopics.sources.stages import stage_exists

KEY_COLUMNS = ["contact_id", "data_date", "language", "transcript"]


def row_key():
    """SHA-256 of the key columns, NULL-safe and unambiguous."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0001null")) for c in KEY_COLUMNS]
    lengths = [F.coalesce(F.length(F.col(c).cast("string")), F.lit(-1)).cast("string") for c in KEY_COLUMNS]
    return F.sha2(F.concat_ws("\u0000", *lengths, *parts), 256)


def merge_batch(spark: SparkSession, prepared: DataFrame, extract, stage_path: str) -> int:
    """Extracts and appends the prepared calls whose key the stage lacks.

    The stage is stored partitioned by call month (yyyyMM). Only the months
    present in the batch (a short list) are read back for the anti-join, so
    its cost follows the batch, not the whole history.
    ``extract(calls)`` returns extraction rows for ``calls``. Returns the
    number of rows appended.
    """
    keyed = (
        prepared.withColumn("row_key", row_key())
        .dropDuplicates(["row_key"])
        .withColumn("data_month", month_key(F.col("data_date")))
    )
    if stage_exists(spark, stage_path):
        months = [r["data_month"] for r in keyed.select("data_month").distinct().collect()]
        stored = spark.read.parquet(stage_path).where(F.col("data_month").isin(months))
        keyed = keyed.join(stored.select("data_month", "row_key"), ["data_month", "row_key"], "left_anti")
    new_rows = extract(keyed.drop("row_key", "data_month")).withColumn("row_key", row_key())
    obs = Observation("merged")
    counted = new_rows.select(
        *EXTRACTION_COLUMNS, "row_key", month_key(F.col("data_date")).alias("data_month")
    ).observe(obs, F.count(F.lit(1)).alias("rows"))
    # One append per batch; the write commits whole or not at all.
    counted.write.mode("append").partitionBy("data_month").parquet(stage_path)
    return int(obs.get["rows"])


def read_merged(spark: SparkSession, stage_path: str) -> DataFrame:
    return spark.read.parquet(stage_path).select(*EXTRACTION_COLUMNS)

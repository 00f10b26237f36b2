"""Jobs that keep the extraction stage current and free of personal data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from calltopics.config import TaxonomyConfig
from calltopics.operators import upkeep
from calltopics.plans.inputs import DEFAULT, extracted
from calltopics.session import fresh_dir
from calltopics.sources.stages import current_version, replace_version, store_counted
from calltopics.sources.tables import read_call_text, read_extract_replies, read_request_texts

log = logging.getLogger(__name__)


def calls_to_reextract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next extraction run's input: calls whose current transcript has no usable reply."""
    return upkeep.calls_to_reextract(
        read_call_text(spark, source_dir), read_extract_replies(spark, source_dir), read_request_texts(spark, source_dir)
    )


def purge_unmasked_calls(
    spark: SparkSession, source_dir: str, config: TaxonomyConfig = DEFAULT, stage_dir: str | None = None
) -> DataFrame:
    """The extraction stage without calls whose masking failed; their ids are stored beside it.

    ``stage_dir`` names the versioned stage; if it has no version yet, it is first
    built from the reply log.
    """
    stage_dir = stage_dir or fresh_dir(spark, "extraction")
    if current_version(spark, stage_dir) is None:
        replace_version(extracted(spark, source_dir, config), stage_dir)
    found = upkeep.unmasked_calls(read_call_text(spark, source_dir), read_extract_replies(spark, source_dir))
    withdrawn, n = store_counted(found, f"{stage_dir}_withdrawn")
    log.info("%s calls withdrawn, to be masked again: %s_withdrawn", n, stage_dir)
    return upkeep.purge_calls(spark, stage_dir, withdrawn)

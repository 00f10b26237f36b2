"""Keeping a stored extraction stage right as transcripts are masked again or found unmasked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltopics.operators.prefilter import keep_likely
from calltopics.operators.profiles import latest_transcript_per_call, unmasked_pii_in_transcripts
from calltopics.operators.quality import audit_replies
from calltopics.operators.replies import distinct_attempts, parse_extract_replies
from calltopics.session import fresh_dir
from calltopics.sources.stages import current_version, read_stage, replace_version, store_counted


def answered_texts(replies: DataFrame, request_texts: DataFrame) -> DataFrame:
    """Per call with a usable reply: the MD5 of every transcript that such a reply answers.

    A reply without a row in ``request_texts`` answers no known text.
    """
    usable = parse_extract_replies(replies).where("usable").select("contact_id", "attempt")
    asked = usable.join(distinct_attempts(request_texts), ["contact_id", "attempt"], "left")
    # One entry at most for each attempt.
    return asked.groupBy("contact_id").agg(F.collect_set("text_md5").alias("answered"))


def calls_to_reextract(text: DataFrame, replies: DataFrame, request_texts: DataFrame) -> DataFrame:
    """Calls whose current transcript no usable reply answers, with that transcript.

    ``reason`` is 'stale' if the call has a usable reply to another text, else
    'unanswered'. Calls whose current transcript is NULL are left out. Calls are
    judged by the digests of their transcripts; a transcript leaves its task only
    if its call may be returned.
    """
    spark = text.sparkSession
    digest = F.md5("transcript")
    code = F.when(F.col("digest").isNotNull(), F.xxhash64("digest"))
    # Several texts can share the latest time. The largest and the smallest code
    # then differ, and the transcripts have to decide.
    latest = (
        text.select("contact_id", F.col("masked_at").alias("at"), digest.alias("digest"))
        .groupBy("contact_id")
        .agg(
            F.max(F.struct("at", code.alias("code"), "digest")).alias("last"),
            F.max(F.struct("at", (-code).alias("code"))).alias("least"),
        )
        .where("last.digest IS NOT NULL")
    )
    answered = answered_texts(replies, request_texts)
    up_to_date = (F.col("last.code") == -F.col("least.code")) & F.array_contains("answered", F.col("last.digest"))
    waiting = latest.join(answered, "contact_id", "left").where(~F.coalesce(up_to_date, F.lit(False)))
    waiting, n = store_counted(waiting.select("contact_id", "answered"), fresh_dir(spark, "waiting"))
    current = latest_transcript_per_call(keep_likely(text, waiting, "contact_id", n)).join(waiting, "contact_id")
    reason = F.when(F.col("answered").isNull(), "unanswered").otherwise("stale")
    is_answered = F.coalesce(F.array_contains("answered", digest), F.lit(False))
    return current.where(~is_answered).select("contact_id", reason.alias("reason"), "transcript")


def unmasked_calls(text: DataFrame, replies: DataFrame) -> DataFrame:
    """Ids of calls with personal data in any transcript delivery or in the summary of their reply."""
    in_replies = audit_replies(replies, ()).where("personal_data")
    return unmasked_pii_in_transcripts(text).select("contact_id").unionByName(in_replies.select("contact_id")).distinct()


def purge_calls(spark: SparkSession, stage_path: str, withdrawn: DataFrame) -> DataFrame:
    """Replaces the versioned stage at ``stage_path`` by one without the ``withdrawn`` calls.

    Rows without a call id stay. The stage before is readable until the new one is
    stored whole, and is then emptied.
    """
    stage = read_stage(spark, current_version(spark, stage_path))
    kept = stage.join(withdrawn, "contact_id", "left_anti").select(*stage.columns)
    return replace_version(kept, stage_path, forget=True)

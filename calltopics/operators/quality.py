"""Checks of model output against the rules the prompts state.

The prompts ask for short summaries, level-1 names from the closed list, no
level-1 name reused lower down, and no personal data. Nothing enforces that
at generation time, so these queries report violations without changing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.functions.text import contains_ignore_case, has_email, has_phone, word_count
from calltopics.functions.topics import topic_level
from calltopics.operators.replies import with_extraction_fields


def audit_replies(replies: DataFrame, level1: Sequence[str], max_summary_words: int = 300) -> DataFrame:
    """Calls whose deciding, usable reply breaks a prompt rule, with one flag per rule."""
    names = list(level1)
    last = replies.groupBy("contact_id").agg(F.max_by("body", "attempt").alias("body"))
    parsed = with_extraction_fields(last).where("usable")
    summary = F.col("short_summary")
    topics = F.col("topics")
    long_summary = F.coalesce(word_count(summary) > max_summary_words, F.lit(False))
    off_list = F.coalesce(
        F.exists(topics, lambda t: t.isNotNull() & ~topic_level(t, 1).isin(names)), F.lit(False)
    )
    reused = F.coalesce(
        F.exists(
            topics,
            lambda t: F.coalesce(topic_level(t, 2).isin(names), F.lit(False))
            | F.coalesce(topic_level(t, 3).isin(names), F.lit(False)),
        ),
        F.lit(False),
    )
    personal = F.coalesce(has_email(summary) | has_phone(summary), F.lit(False))
    flags = parsed.select(
        "contact_id",
        long_summary.alias("long_summary"),
        off_list.alias("off_list"),
        reused.alias("level1_reused"),
        personal.alias("personal_data"),
    )
    return flags.where(F.col("long_summary") | F.col("off_list") | F.col("level1_reused") | F.col("personal_data"))


def failure_rate_by_day(extracted: DataFrame) -> DataFrame:
    """Failed extractions per call day, calls never sent included."""
    return (
        extracted.groupBy("data_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("succeeded")).alias("n_failed"))
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_rows"))
    )


def summary_keyword_search(extracted: DataFrame, keyword: str = "refund") -> DataFrame:
    """Distinct extracted calls whose summary contains ``keyword``, ignoring case."""
    s = F.col("short_summary")
    return (
        extracted.where(s.isNotNull() & contains_ignore_case(s, keyword))
        .select("contact_id", "data_date", "short_summary")
        .distinct()
    )


def success_counts(stage: DataFrame, name: str, ok) -> DataFrame:
    """One row (stage, n_rows, n_ok) for a model stage; ``ok`` marks a successful row."""
    return stage.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(ok).alias("n_ok")).select(
        F.lit(name).alias("stage"), "n_rows", "n_ok"
    )


def inference_success(extraction: DataFrame, groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Successful requests against all requests for the three model stages."""
    return (
        success_counts(extraction, "extract", F.col("succeeded"))
        .unionByName(success_counts(groups, "group", F.col("status_code") == "200"))
        .unionByName(success_counts(labels, "label", F.col("status_code") == "200"))
    )

"""Reading the model's reply log.

The log holds one row per request attempt: call id, attempt number, seed,
HTTP status, raw body and arrival time. Copies of a row (same call and
attempt) may be logged more than once; every operator here counts them once.
Per-call aggregates collect at most one entry per attempt number, so their
size is bounded by the retry policy, not by how often a row was copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltopics.functions.dates import seconds_between, utc_date
from calltopics.functions.replies import (
    EXTRACT_CONTENT_SCHEMA,
    computed_once,
    envelope,
    is_json,
    is_json_object,
    parse_content,
    reply_content,
    strip_code_fences,
)

EXTRACTION_COLUMNS = [
    "data_date",
    "contact_id",
    "language",
    "transcript",
    "status_code",
    "succeeded",
    "attempts",
    "error",
    "short_summary",
    "topics",
]


def distinct_attempts(replies: DataFrame) -> DataFrame:
    """One row per (contact_id, attempt); logged copies are identical."""
    return replies.dropDuplicates(["contact_id", "attempt"])


def with_extraction_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds usable, short_summary and topics read from the raw reply in ``body``.

    Each JSON text is parsed once per row, whatever later reads the fields.
    Helper columns ``_env`` (the parsed envelope) and ``_c`` are kept for
    callers that need them; ``drop_parse_columns`` removes them.
    """
    enveloped = df.select("*", computed_once(envelope(F.col(body))).alias("_env"))
    parsed = enveloped.select("*", computed_once(parse_content(reply_content(F.col("_env")), EXTRACT_CONTENT_SCHEMA)).alias("_c"))
    return (
        parsed.withColumn("usable", F.col("_c").isNotNull())
        .withColumn("short_summary", F.col("_c.short_summary"))
        .withColumn("topics", F.col("_c.topics_generated"))
    )


def drop_parse_columns(df: DataFrame) -> DataFrame:
    return df.drop("_env", "_c")


def parse_extract_replies(replies: DataFrame) -> DataFrame:
    """Every distinct logged reply parsed into summary and topics, with a usable flag.

    Bodies are parsed before logged copies are removed, so the deduplication
    shuffles the parsed fields rather than raw bodies.
    """
    parsed = with_extraction_fields(replies).select(
        "contact_id", "attempt", "http_status", "usable", "short_summary", "topics"
    )
    return distinct_attempts(parsed)


def usable_mentions(replies: DataFrame) -> DataFrame:
    """One row per non-NULL topic of every usable distinct reply; other replies have no topics."""
    parsed = parse_extract_replies(replies)
    return parsed.select(F.explode_outer("topics").alias("topic")).where(F.col("topic").isNotNull())


def call_outcomes(replies: DataFrame, keys=("contact_id",)) -> DataFrame:
    """The logged outcome of each call, decided by its highest attempt.

    Columns: the key columns, attempts, status_code, succeeded, error,
    short_summary, topics. Only the deciding body is parsed.
    """
    per_call = replies.groupBy(*keys).agg(
        F.size(F.collect_set("attempt")).alias("attempts"),
        F.max_by(F.struct("http_status", "body"), "attempt").alias("last"),
    )
    parsed = with_extraction_fields(
        per_call.select(*keys, "attempts", F.col("last.http_status").alias("_status"), F.col("last.body").alias("_body")),
        "_body",
    )
    status = F.col("_status")
    usable = F.col("usable")
    error = (
        F.when(usable, F.lit(None).cast("string"))
        .when(F.col("_body").isNull(), F.lit("connection dropped"))
        .otherwise(F.concat(F.lit("reply not usable, http "), F.coalesce(status.cast("string"), F.lit("none"))))
    )
    return parsed.select(
        *keys,
        F.col("attempts").cast("int").alias("attempts"),
        status.cast("string").alias("status_code"),
        usable.alias("succeeded"),
        error.alias("error"),
        F.when(usable, F.col("short_summary")).alias("short_summary"),
        F.when(usable, F.col("topics")).alias("topics"),
    )


def attach_outcomes(calls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Prepared calls with their extraction outcome; calls never sent get attempts 0."""
    joined = calls.join(outcomes, "contact_id", "left")
    return joined.select(
        "data_date",
        "contact_id",
        "language",
        "transcript",
        "status_code",
        F.coalesce(F.col("succeeded"), F.lit(False)).alias("succeeded"),
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.coalesce(F.col("error"), F.when(F.col("attempts").isNull(), F.lit("no request logged"))).alias("error"),
        "short_summary",
        "topics",
    )


def extract_from_log(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Extraction stage rows for ``calls`` from the reply log, making no model request."""
    return attach_outcomes(calls, call_outcomes(replies))


def reply_attempt_summary(replies: DataFrame) -> DataFrame:
    """Per call: attempts, rate limits, refreshes, drops, malformed bodies and outcome."""
    checked = replies.withColumn("_json", is_json(strip_code_fences(F.col("body"))))
    malformed = F.col("body").isNotNull() & ~F.col("_json")
    status = F.col("http_status")

    def attempts_where(cond: Column) -> Column:
        return F.size(F.collect_set(F.when(cond, F.col("attempt")))).cast("int")

    per_call = checked.groupBy("contact_id").agg(
        F.size(F.collect_set("attempt")).cast("int").alias("attempts"),
        attempts_where(status == 429).alias("n_rate_limited"),
        attempts_where(status == 401).alias("n_unauthorized"),
        attempts_where(status.isNull()).alias("n_dropped"),
        attempts_where(malformed).alias("n_malformed"),
        F.max_by(F.col("body"), F.col("attempt")).alias("last_body"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return with_extraction_fields(per_call, "last_body").select(
        "contact_id",
        "attempts",
        "n_rate_limited",
        "n_unauthorized",
        "n_dropped",
        "n_malformed",
        F.col("usable").alias("succeeded"),
        "first_at",
        "last_at",
    )


def retry_delay_profile(replies: DataFrame) -> DataFrame:
    """Wait before each retry, grouped by the status of the reply that was retried."""
    per_call = replies.groupBy("contact_id").agg(
        F.array_sort(F.collect_set(F.struct("attempt", "http_status", "received_at"))).alias("a")
    )
    pairs = per_call.select(
        F.explode(
            F.filter(
                F.arrays_zip(F.col("a").alias("prev"), F.slice("a", F.lit(2), F.size("a")).alias("next")),
                lambda p: p["next"]["attempt"] == p["prev"]["attempt"] + 1,
            )
        ).alias("p")
    )
    gaps = pairs.select(
        F.col("p.prev.http_status").alias("prev_status"),
        seconds_between(F.col("p.next.received_at"), F.col("p.prev.received_at")).alias("gap"),
    )
    return gaps.groupBy("prev_status").agg(
        F.count(F.lit(1)).alias("n_retries"),
        F.min("gap").alias("min_gap_s"),
        F.avg("gap").alias("avg_gap_s"),
        F.max("gap").alias("max_gap_s"),
    )


def extraction_token_usage(replies: DataFrame) -> DataFrame:
    """Requests, usable replies and tokens per UTC day of reply.

    Each row is reduced to a few numbers before copies are removed, so the
    deduplication shuffles narrow rows rather than bodies.
    """
    env = F.col("_env")
    ok = is_json_object(env)
    narrow = with_extraction_fields(replies).select(
        "contact_id",
        "attempt",
        utc_date(F.col("received_at")).alias("reply_day"),
        "usable",
        F.when(ok, F.coalesce(env["usage"]["prompt_tokens"], F.lit(0))).otherwise(F.lit(0)).alias("pt"),
        F.when(ok, F.coalesce(env["usage"]["completion_tokens"], F.lit(0))).otherwise(F.lit(0)).alias("ct"),
    ).dropDuplicates(["contact_id", "attempt"])
    return narrow.groupBy("reply_day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("usable").alias("n_usable"),
        F.sum("pt").cast("long").alias("prompt_tokens"),
        F.sum("ct").cast("long").alias("completion_tokens"),
    )


def reply_latency_profile(text: DataFrame, replies: DataFrame, backfill_hours: float = 168.0) -> DataFrame:
    """Hours from a call's first transcript delivery to its deciding reply, per call day.

    The day and delivery time come from the call's earliest delivery; the
    reply time is that of its highest logged attempt. Columns: data_date,
    n_calls, avg_hours, max_hours, n_over_day (over 24 hours) and n_backfill
    (over ``backfill_hours``). Both sides are reduced to one row per call
    before they meet.
    """
    first = text.groupBy("contact_id").agg(F.min(F.struct("masked_at", "data_date")).alias("d"))
    last = replies.groupBy("contact_id").agg(F.max_by("received_at", "attempt").alias("replied_at"))
    hours = seconds_between(F.col("replied_at"), F.col("d.masked_at")) / F.lit(3600.0)
    per_call = first.join(last, "contact_id").select(F.col("d.data_date").alias("data_date"), hours.alias("h"))
    return per_call.groupBy("data_date").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("h").alias("avg_hours"),
        F.max("h").alias("max_hours"),
        F.count_if(F.col("h") > 24).alias("n_over_day"),
        F.count_if(F.col("h") > backfill_hours).alias("n_backfill"),
    )

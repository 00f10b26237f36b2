"""Profiles of the raw call tables and of prepared calls.

These are the sense checks a data team runs before paying for model calls:
daily volumes, day-key quality, duplicates, orphans, lengths and leftover
personal data. All are single-pass aggregations with map-side combining, so
a hot day or a heavily repeated call id does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.functions.dates import hours_since_day_start, is_real_day, parse_day_key, weekday_name
from calltopics.functions.text import char_length, count_line_prefix, has_email, has_phone


def daily_volume(calls: DataFrame) -> DataFrame:
    """Calls per day with the short weekday name; impossible days get a NULL weekday."""
    return (
        calls.groupBy("data_date")
        .agg(F.count(F.lit(1)).alias("n_calls"))
        .select("data_date", weekday_name(parse_day_key(F.col("data_date"))).alias("weekday"), "n_calls")
    )


def parse_day_keys(meta: DataFrame, text: DataFrame) -> DataFrame:
    """Every distinct day key of both tables with its date and weekday."""
    keys = meta.select("data_date").unionByName(text.select("data_date")).distinct()
    day = parse_day_key(F.col("data_date"))
    return keys.select("data_date", day.alias("day"), weekday_name(day).alias("weekday"))


def sample_coverage(sampled: DataFrame, calls: DataFrame) -> DataFrame:
    """Sampled rows against all prepared rows, with the share in percent.

    The percentage is rounded half up to two decimals and is NULL when there
    are no prepared calls. Both counts come from one aggregate over a union.
    """
    tagged = sampled.select(F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        calls.select(F.lit(0).alias("s"), F.lit(1).alias("t"))
    )
    totals = tagged.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("n_sampled"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("n_total"),
    )
    share = F.round(
        F.col("n_sampled").cast("decimal(38,0)") * F.lit(100) / F.col("n_total").cast("decimal(38,0)"), 2
    )
    return totals.select(
        "n_sampled", "n_total", F.when(F.col("n_total") > 0, share.cast("double")).alias("pct")
    )


def unmatched_calls(meta: DataFrame, text: DataFrame) -> DataFrame:
    """Call ids present in only one of the two tables, on any day."""
    ids = meta.select("contact_id", F.lit(1).alias("in_meta"), F.lit(0).alias("in_text")).unionByName(
        text.select("contact_id", F.lit(0).alias("in_meta"), F.lit(1).alias("in_text"))
    )
    seen = ids.groupBy("contact_id").agg(F.max("in_meta").alias("m"), F.max("in_text").alias("t"))
    return seen.where(F.col("m") != F.col("t")).select(
        "contact_id",
        F.when(F.col("m") == 1, F.lit("call_text")).otherwise(F.lit("call_meta")).alias("missing_from"),
    )


def _version_key(df: DataFrame) -> list:
    """Columns that tell two rows apart: long text is compared by its SHA-256 digest.

    A NULL and an empty text differ through the NULL flag; the digest keeps
    the shuffle narrow when transcripts are long.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name == "transcript":
            cols += [c.isNull().alias("_t_null"), F.sha2(F.coalesce(c, F.lit("")), 256).alias("_t_sha")]
        else:
            cols.append(c)
    return cols


def _duplicates(df: DataFrame, source_table: str) -> DataFrame:
    # Exact copies collapse in the first aggregate (combined map-side) before
    # anything is shuffled by call id alone.
    versions = df.groupBy(*_version_key(df)).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("contact_id").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2).select(
        F.lit(source_table).alias("source_table"),
        "contact_id",
        "n_rows",
        "n_versions",
        (F.col("n_versions") > 1).alias("conflicting"),
    )


def duplicate_contacts(meta: DataFrame, text: DataFrame) -> DataFrame:
    """Call ids with two or more rows in a table, exact copies told from conflicts."""
    return _duplicates(meta, "call_meta").unionByName(_duplicates(text, "call_text"))


def latest_transcript_per_call(text: DataFrame) -> DataFrame:
    """The current delivery of each call's transcript.

    Latest ``masked_at`` wins; ties go to the smallest transcript (NULL last),
    then the smallest day. One partially aggregated minimum per call.
    """
    best = F.min(
        F.struct(
            (-F.unix_micros("masked_at")).alias("k1"),
            F.col("transcript").isNull().alias("k2"),
            F.col("transcript").alias("transcript"),
            F.col("data_date").alias("data_date"),
            F.col("masked_at").alias("masked_at"),
        )
    ).alias("best")
    return text.groupBy("contact_id").agg(best).select(
        "contact_id", "best.transcript", "best.data_date", "best.masked_at"
    )


def late_transcripts(text: DataFrame, max_lag_hours: float = 168.0) -> DataFrame:
    """Deliveries that arrived more than ``max_lag_hours`` after the start of their day."""
    lag = hours_since_day_start(F.col("masked_at"), parse_day_key(F.col("data_date")))
    return (
        text.where(is_real_day(F.col("data_date")))
        .select("contact_id", "data_date", "masked_at", lag.alias("lag_hours"))
        .where(F.col("lag_hours") > max_lag_hours)
    )


def transcript_length_profile(text: DataFrame) -> DataFrame:
    """Per day: count, shortest, longest and mean length in code points, and empty texts."""
    length = char_length(F.col("transcript"))
    return (
        text.where(F.col("transcript").isNotNull())
        .groupBy("data_date")
        .agg(
            F.count(F.lit(1)).alias("n_transcripts"),
            F.min(length).alias("min_chars"),
            F.max(length).alias("max_chars"),
            F.avg(length).alias("avg_chars"),
            F.count_if(length == 0).alias("n_empty"),
        )
    )


def approx_transcript_length_quantiles(text: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile length per day.

    Each quantile is a length that occurs on the day, with rank error at most
    ``1 / accuracy`` of the day's rows; the sketch per day has bounded size.
    """
    length = char_length(F.col("transcript"))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (
        text.where(F.col("transcript").isNotNull())
        .groupBy("data_date")
        .agg(F.count(F.lit(1)).alias("n_transcripts"), q.alias("q"))
        .select(
            "data_date",
            "n_transcripts",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def approx_distinct_calls_per_day(meta: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct call ids per day with a fixed-size sketch per day."""
    return meta.groupBy("data_date").agg(F.approx_count_distinct("contact_id", rsd).cast("long").alias("n_calls_est"))


def turn_counts(text: DataFrame) -> DataFrame:
    """Agent and customer turns of each transcript delivery."""
    t = F.col("transcript")
    return text.where(t.isNotNull()).select(
        "contact_id",
        "data_date",
        "masked_at",
        count_line_prefix(t, "AGENT: ").alias("n_agent"),
        count_line_prefix(t, "CUSTOMER: ").alias("n_customer"),
    )


def unmasked_pii_in_transcripts(text: DataFrame) -> DataFrame:
    """Distinct transcript rows that still hold an e-mail address or phone number.

    Flags are computed before deduplication, so only flagged rows are shuffled.
    """
    t = F.col("transcript")
    flagged = (
        text.where(t.isNotNull())
        .withColumn("has_email", has_email(t))
        .withColumn("has_phone", has_phone(t))
        .where(F.col("has_email") | F.col("has_phone"))
    )
    return flagged.dropDuplicates(["contact_id", "transcript", "data_date", "masked_at"]).select(
        "contact_id", "data_date", "masked_at", "has_email", "has_phone"
    )


def language_variants(meta: DataFrame) -> DataFrame:
    """Every raw language value of the metadata with its rows, distinct calls and normal form.

    The normal form is trimmed and lower-cased, so variant spellings of one
    language share it and can be mapped upstream; NULL stays NULL.
    """
    return meta.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("contact_id").alias("n_calls"),
    ).select("language", F.lower(F.trim(F.col("language"))).alias("normal_form"), "n_rows", "n_calls")

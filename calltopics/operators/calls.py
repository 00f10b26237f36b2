"""Stage 1: selecting the calls that go to topic extraction.

Masked transcripts are paired with call metadata on the call id, restricted
to one period and the configured languages, and optionally capped to a
sample. Period filters are applied on both inputs so they reach both scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.config import TaxonomyConfig
from calltopics.functions.dates import is_real_day
from calltopics.functions.text import md5_key
from calltopics.operators.ordering import first_rows

CALL_COLUMNS = ["data_date", "contact_id", "language", "transcript"]


def in_period(df: DataFrame, start: int, end: int) -> DataFrame:
    """Rows whose integer day key lies in [start, end]; impossible keys inside pass."""
    return df.where(F.col("data_date").between(start, end))


def scan_call_meta(meta: DataFrame, config: TaxonomyConfig = TaxonomyConfig()) -> DataFrame:
    """Call id, language and day of the metadata rows in the period."""
    return in_period(meta, config.start_day, config.end_day).select("contact_id", "language", "data_date")


def scan_call_text(text: DataFrame, config: TaxonomyConfig = TaxonomyConfig()) -> DataFrame:
    """Call id and masked transcript of transcripts dated in the period.

    The day filters the rows but is not returned.
    """
    return in_period(text, config.start_day, config.end_day).select("contact_id", "transcript")


def join_calls(text: DataFrame, meta: DataFrame) -> DataFrame:
    """Every pair of transcript and metadata rows with the same call id.

    Day and language come from the metadata. Repeated ids multiply rows.
    """
    return text.join(meta, "contact_id", "inner").select(*CALL_COLUMNS)


def filter_calls(calls: DataFrame, languages=("English",)) -> DataFrame:
    """Calls with text (an empty string stays) in one of the exact languages.

    Pass ``languages=None`` to keep every non-NULL language as written.
    """
    keep = F.col("transcript").isNotNull()
    if languages is None:
        keep = keep & F.col("language").isNotNull()
    else:
        keep = keep & F.col("language").isin(list(languages))
    return calls.where(keep)


def fill_missing_text(calls: DataFrame, value: str = "Null") -> DataFrame:
    """Replaces a NULL transcript with a placeholder so every request has a user message.

    Prepared calls never have NULL text; this guards requests built from other inputs.
    """
    return calls.fillna({"transcript": value})


def prepare_calls(meta: DataFrame, text: DataFrame, config: TaxonomyConfig = TaxonomyConfig()) -> DataFrame:
    """Stage 1: period calls in the configured languages that have text.

    Nothing is deduplicated; the language and NULL filters reach the scans.
    """
    calls = join_calls(scan_call_text(text, config), scan_call_meta(meta, config))
    return filter_calls(calls, config.languages)


def sample_calls(
    calls: DataFrame, n: int = 10_000, method: str = "head", seed: int = 1234, keys: DataFrame | None = None
) -> DataFrame:
    """Caps the calls sent to the model at ``n``.

    ``head`` keeps the earliest calls by (day, id). ``hash`` orders by the MD5
    of '<seed>:<id>' first, which spreads the sample evenly over the period
    and does not depend on row order or partitioning. ``keys`` may hold a
    stored copy of the calls' (data_date, contact_id) to find the cut from.
    """
    if method == "head":
        return first_rows(calls, ["data_date", "contact_id"], n, keys)
    if method == "hash":
        def hashed(df):
            return None if df is None else df.withColumn("_sample_key", md5_key(seed, F.col("contact_id")))

        cols = ["_sample_key", "data_date", "contact_id"]
        return first_rows(hashed(calls), cols, n, hashed(keys)).drop("_sample_key")
    raise ValueError(f"unknown sample method {method!r}")


def drop_bad_days(df: DataFrame) -> DataFrame:
    """Rows whose day key names a real calendar day."""
    return df.where(is_real_day(F.col("data_date")))


def load_calls_validated(meta: DataFrame, text: DataFrame, config: TaxonomyConfig = TaxonomyConfig()) -> DataFrame:
    """Prepared calls built only from rows whose day key is a real day."""
    return prepare_calls(drop_bad_days(meta), drop_bad_days(text), config)


def quarantine_call_rows(meta: DataFrame, text: DataFrame) -> DataFrame:
    """Raw rows that fail validation, one row per (row, reason).

    'bad_day': the day key is not a real yyyyMMdd day (either table).
    'no_language': a metadata row without a language.
    """
    meta_reasons = F.filter(
        F.array(
            F.when(~is_real_day(F.col("data_date")), F.lit("bad_day")),
            F.when(F.col("language").isNull(), F.lit("no_language")),
        ),
        lambda r: r.isNotNull(),
    )
    from_meta = meta.select(
        F.lit("call_meta").alias("source_table"),
        "contact_id",
        "data_date",
        F.explode(meta_reasons).alias("reason"),
    )
    from_text = text.where(~is_real_day(F.col("data_date"))).select(
        F.lit("call_text").alias("source_table"),
        "contact_id",
        "data_date",
        F.lit("bad_day").alias("reason"),
    )
    return from_meta.unionByName(from_text)

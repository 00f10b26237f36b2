"""Call preparation and validation rules on hand-written rows."""

import datetime as dt

from calltopics.operators.calls import load_calls_validated, prepare_calls, quarantine_call_rows
from calltopics.operators.profiles import daily_volume, parse_day_keys

META = "contact_id bigint, language string, data_date int"
TEXT = "contact_id bigint, transcript string, data_date int, masked_at timestamp"
AT = dt.datetime(2025, 12, 1, 8, 0)

# Made-up calls covering the period ends, impossible days and dirty languages.
META_ROWS = [
    (1, "English", 20251001),
    (2, "English", 20251231),
    (3, "English", 20250930),
    (4, "English", 20260101),
    (5, "English", 20251131),
    (6, "English", 20251010),
    (6, "English", 20251010),
    (7, "English", 20251012),
    (8, "English", 20251013),
    (9, None, 20251014),
    (10, "english", 20251015),
    (11, "English ", 20251016),
    (12, "English", 20251017),
    (13, None, 20251100),
]
TEXT_ROWS = [
    (1, "AGENT: hi", 20251001, AT),
    (2, "AGENT: hi", 20251231, AT),
    (3, "AGENT: hi", 20251001, AT),
    (4, "AGENT: hi", 20251201, AT),
    (5, "AGENT: hi", 20251130, AT),
    (6, "AGENT: hi", 20251010, AT),
    (7, "AGENT: hi", 20251013, AT),
    (8, "", 20251013, AT),
    (9, "AGENT: hi", 20251014, AT),
    (10, "AGENT: hi", 20251015, AT),
    (11, "AGENT: hi", 20251016, AT),
    (12, None, 20251017, AT),
    (14, "AGENT: no metadata", 20251018, AT),
]


def frames(spark):
    return spark.createDataFrame(META_ROWS, META), spark.createDataFrame(TEXT_ROWS, TEXT)


def test_prepare_rules(spark):
    meta, text = frames(spark)
    rows = sorted((r["contact_id"], r["data_date"], r["transcript"]) for r in prepare_calls(meta, text).collect())
    assert rows == [
        (1, 20251001, "AGENT: hi"),
        (2, 20251231, "AGENT: hi"),
        (5, 20251131, "AGENT: hi"),
        (6, 20251010, "AGENT: hi"),
        (6, 20251010, "AGENT: hi"),
        (7, 20251012, "AGENT: hi"),
        (8, 20251013, ""),
    ]


def test_impossible_day_keeps_its_row_with_null_weekday(spark):
    meta, text = frames(spark)
    days = {r["data_date"]: r["weekday"] for r in daily_volume(prepare_calls(meta, text)).collect()}
    assert days[20251131] is None and days[20251001] == "Wed" and days[20251231] == "Wed"


def test_day_keys(spark):
    meta, text = frames(spark)
    keys = {r["data_date"]: r["day"] for r in parse_day_keys(meta, text).collect()}
    assert keys[20251100] is None and keys[20251131] is None and keys[20251001] == dt.date(2025, 10, 1)


def test_validation_drops_and_quarantines_bad_days(spark):
    meta, text = frames(spark)
    clean = {r["contact_id"] for r in load_calls_validated(meta, text).collect()}
    assert 5 not in clean and {1, 2, 6, 7, 8} <= clean
    reasons = sorted((r["source_table"], r["contact_id"], r["reason"]) for r in quarantine_call_rows(meta, text).collect())
    assert reasons == [
        ("call_meta", 5, "bad_day"),
        ("call_meta", 9, "no_language"),
        ("call_meta", 13, "bad_day"),
        ("call_meta", 13, "no_language"),
    ]

"""Column functions over transcript and summary text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An e-mail address: non-space text, '@', then non-space text holding a dot.
EMAIL_PATTERN = r"(?U)\S@\S*\."
# A phone number: an optional '+', then at least eight digits, single spaces
# allowed between the digits. Eight are enough to know; matching all of a very
# long run would exhaust the pattern engine's stack.
PHONE_PATTERN = r"\+?[0-9](?: ?[0-9]){7}"


def has_email(text: Column) -> Column:
    return text.rlike(EMAIL_PATTERN)


def has_phone(text: Column) -> Column:
    return text.rlike(PHONE_PATTERN)


def word_count(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.regexp_count(text, F.lit(r"(?U)\S+"))


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text).cast("long")


def count_line_prefix(text: Column, prefix: str) -> Column:
    """Lines (split on U+000A only) that start with ``prefix``, case-sensitive."""
    import re

    return F.regexp_count(text, F.lit("(?md)^" + re.escape(prefix))).cast("int")


def md5_key(seed: int, value: Column) -> Column:
    """Lower-case hex MD5 of '<seed>:<value>', reproducible in any engine."""
    return F.md5(F.concat(F.lit(f"{seed}:"), value.cast("string")))


def contains_ignore_case(text: Column, keyword: str) -> Column:
    return F.contains(F.lower(text), F.lower(F.lit(keyword)))

"""Column functions for topic paths written as 'Level-1 | Level-2 | Level-3'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind, as Python's str.strip() removes it: ASCII blanks and
# separators, next line, no-break space and the Unicode space characters.
ANY_SPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def topic_parts(topic: Column) -> Column:
    """All parts of a topic path split on every '|', empty parts kept."""
    return F.split(topic, r"\|", -1)


def topic_level(topic: Column, level: int) -> Column:
    """Level ``level`` (1-based) with leading and trailing U+0020 removed.

    NULL when the path has fewer parts; tabs and no-break spaces are kept.
    """
    return F.trim(F.get(topic_parts(topic), level - 1))


def split_topic_path(topic: Column) -> list[Column]:
    """Columns level1, level2, level3 of a topic path."""
    return [topic_level(topic, i).alias(f"level{i}") for i in (1, 2, 3)]


def first_word(text: Column) -> Column:
    """Text before the first space; all of it without a space; '' for ''."""
    return F.substring_index(text, " ", 1)


def normal_form(topic: Column) -> Column:
    """Lower-cased path with every part stripped of any white space, joined by ' | '."""
    strip = F.lit(f"^{ANY_SPACE}+|{ANY_SPACE}+$")
    parts = F.split(F.lower(topic), r"\|", -1)
    return F.array_join(F.transform(parts, lambda p: F.regexp_replace(p, strip, F.lit(""))), " | ")


def format_indexed_topic(topic_id: Column, topic: Column) -> Column:
    """One prompt line such as '[12] Claim | Status | Delay'."""
    return F.format_string("[%d] %s", topic_id, topic)


def ordered_join(order_key: Column, value: Column, sep: str = "\n") -> Column:
    """Aggregate: values joined by ``sep`` in ascending ``order_key`` order.

    The order is fixed by the data, not by how rows arrive after a shuffle.
    """
    pairs = F.array_sort(F.collect_list(F.struct(order_key.alias("k"), value.alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)

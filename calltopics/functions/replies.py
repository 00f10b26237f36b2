"""Column functions that read chat-completion reply bodies in the JVM.

A body is usable when, after code fences are deleted, it is a JSON object
whose ``choices[0].message.content`` is text that is itself a JSON object.
Text that is truncated, not strict JSON, or followed by anything else is
rejected as a whole, not read up to the break.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD = "_bad"
ENVELOPE_SCHEMA = (
    "choices array<struct<message: struct<content: string>>>, "
    "usage struct<prompt_tokens: bigint, completion_tokens: bigint>, "
    f"{BAD} string"
)
EXTRACT_CONTENT_SCHEMA = f"short_summary string, topics_generated array<string>, {BAD} string"
GROUP_CONTENT_SCHEMA = f"index_consolidated array<array<bigint>>, {BAD} string"
LABEL_CONTENT_SCHEMA = (
    f"topic_consolidated string, topic_description string, topics_description string, {BAD} string"
)
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def computed_once(value: Column) -> Column:
    """``value`` for a ``select``, computed once per row however many later columns and filters read it.

    The optimizer copies a plain column into each filter that reads it. It
    doesn't do so with the rows of a list, here of one item.
    """
    return F.explode(F.array(value))


def strip_code_fences(body: Column) -> Column:
    """Deletes every '```json' marker, then every '```' marker."""
    return F.replace(F.replace(body, F.lit("```json"), F.lit("")), F.lit("```"), F.lit(""))


def is_json(text: Column) -> Column:
    """True when ``text`` is one whole JSON value; never NULL.

    The variant parser stops after the first value. In brackets, anything
    behind that value breaks the list.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.try_parse_json(text).isNotNull() & listed.isNotNull()


def parse_json(text: Column, schema: str) -> Column:
    """Struct parsed from JSON text; its ``_bad`` field is set unless the text is one JSON object.

    A field whose value has another type than ``schema`` says is NULL.
    """

    def checked(t: Column) -> Column:
        is_object = is_json(t) & t.rlike(r"\A[ \t\r\n]*\{")
        return bound(F.from_json(t, schema, _OPTIONS), lambda p: p.withField(BAD, F.when(~is_object, t)))

    return bound(text, checked)


def is_json_object(parsed: Column) -> Column:
    """True when ``parse_json`` read a whole JSON object; never NULL."""
    return F.coalesce(parsed.isNotNull() & parsed[BAD].isNull(), F.lit(False))


def envelope(body: Column) -> Column:
    """The parsed reply envelope of a raw body, with the first choice's ``content`` if that is text."""

    def parsed(text: Column) -> Column:
        found = F.try_variant_get(F.try_parse_json(text), "$.choices[0].message.content", "variant")
        content = bound(found, lambda c: F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string")))
        return bound(parse_json(text, ENVELOPE_SCHEMA), lambda env: env.withField("content", content))

    return bound(strip_code_fences(body), parsed)


def reply_content(env: Column) -> Column:
    """Message content of the first choice; NULL when the envelope is broken."""
    return bound(env, lambda e: F.when(is_json_object(e), e["content"]))


def parse_content(content: Column, schema: str) -> Column:
    """Parsed content, or NULL when it is not a JSON object."""
    return bound(parse_json(content, schema), lambda p: F.when(is_json_object(p), p))

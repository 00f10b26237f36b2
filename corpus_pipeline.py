"""Prepares a table of documents for training a language model.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that go
on, with the columns of ``docs``; the last one returns packed sequences. ``run``
applies them in order and stores each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltopics.llm.packing import pack_documents
from calltopics.llm.quality_rules import passes, quality_ledger
from calltopics.llm.queries import table, tokenizer_path
from calltopics.llm.shared_passages import remove_shared_passages
from calltopics.llm.similar_texts import similar_texts
from calltopics.llm.source_mix import mix_sources
from calltopics.llm.storage import discard, stored


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, ``text`` and ``doc``, a struct of its columns; stored.

    Rows are numbered in the order of the ids. Ids may be missing, repeated or
    stand for several texts; row numbers do not.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    in_order = docs.select(F.struct(*rest).alias("doc"), "text").orderBy(F.asc_nulls_last("doc.doc_id"), F.xxhash64("text"))
    return stored(in_order.withColumn("row", F.monotonically_increasing_id()), "numbered")


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` out of numbered rows."""
    return [F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy.

    A NULL or empty text has too few words, so it goes.
    """
    ledger = quality_ledger(docs.select(F.struct("*").alias("doc"), "text"))
    return ledger.where(passes("v1")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicate texts, one row: that with the smallest id.

    Texts that are NULL, empty or without words all stay.
    """
    rows = _numbered(docs)
    others = similar_texts(rows.select("row", "text"), "row").where("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return rows.join(others, "row", "left_anti").select(*_columns(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier document has too.

    A document of which nothing is left goes; NULL and empty texts stay. A column
    ``n_chars`` is counted again.
    """
    kept = remove_shared_passages(_numbered(docs), "row").select(*_columns(docs))
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; texts without words follow their source."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sequences of 4,096 token ids, each with all sources in proportion; a NULL text is its end id."""
    return pack_documents(docs, tokenizer_path(), end_id=2)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``source_dir``; a result is deleted once the next one is stored."""
    docs, before = table(spark, source_dir, "documents"), []
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
        discard(*before)
        before = [docs]
    return docs

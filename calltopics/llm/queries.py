"""Jobs over a folder of tables: ``documents``, ``embeddings``, ``labels`` and ``pages``.

Each job takes ``(spark, source_dir)``, runs one operator over a whole table, and
returns a row for each document, vector, page or passage. Token ids are returned
as checksums. Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltopics.llm.license_notices import find_notices
from calltopics.llm.packing import pack_documents
from calltopics.llm.page_text import extract_pages
from calltopics.llm.quality_rules import passes, quality_ledger
from calltopics.llm.shared_passages import shared_passages
from calltopics.llm.similar_texts import similar_texts
from calltopics.llm.similar_vectors import similar_vectors
from calltopics.llm.source_mix import mix_shares
from calltopics.llm.text_likelihood import score_texts
from calltopics.llm.token_alignment import align_documents
from calltopics.llm.token_files import read_token_files, write_token_files
from calltopics.llm.toxic_spans import fit_spans, sample_labelled, tag_toxic


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, fixed by its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return shared_passages(table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return similar_vectors(table(spark, source_dir, "embeddings"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, then read them back and sum them up."""
    docs = table(spark, source_dir, "documents")
    files = write_token_files(docs, tokenizer_path(), end_id=1)
    read = read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent."""
    return similar_texts(table(spark, source_dir, "documents"))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = fit_spans(*sample_labelled(docs, labels.where(_fold(4) != 2)))
    return tag_toxic(docs, model).select(
        "doc_id",
        (_fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "n_toxic_words",
        "spans",
    )


def likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document, learned from six of seven folds."""
    docs = table(spark, source_dir, "documents").withColumn("train", _fold(7) != 2)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_texts(docs, "train").select("doc_id", (~F.col("train")).alias("held_out"), *columns)


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ledger = quality_ledger(table(spark, source_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", *measures, (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    pieces = pack_documents(table(spark, source_dir, "documents"), tokenizer_path(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mix_shares(table(spark, source_dir, "documents"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligned = align_documents(table(spark, source_dir, "documents"), *paths, hashed=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document names."""
    found = find_notices(table(spark, source_dir, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})

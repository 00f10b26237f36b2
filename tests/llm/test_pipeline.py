import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from calltopics.llm import queries
from tests.conftest import data_root


def test_stages_keep_the_columns(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.count() > 0
        if name != "pack":
            assert docs.columns == columns
        if name == "repeated_passages":
            assert docs.count() > 0.6 * before


def test_repeated_and_missing_ids(spark):
    rng = random.Random(3)
    a, b, c, d, e, shared = (["".join(rng.choices("abcdefghij", k=5)) for _ in range(80)] for _ in range(6))
    near = [*a[:-1], "changed"]
    rows = [(1, a), (1, a), (2, near), (2, b), (None, c), (None, c), (3, shared + d), (None, shared + e), (4, None), (4, None)]
    rows = [(i, t and " ".join(t), len(" ".join(t or []))) for i, t in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int").repartition(3)
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    left = [" ".join(t) for t in (a, b, c, shared + d, shared + e)]
    assert sorted(r["text"] or "" for r in docs.collect()) == sorted([*left, "", ""])
    docs = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert sorted(r["text"] or "" for r in docs.collect()) == sorted([*left[:-1], " ".join(e), "", ""])


HELPERS = ["n_words", "_words", "_lines", "_row", "row", "doc", "failed", "_mix", "_copy", "_spans", "hash", "of", "block"]


@pytest.mark.parametrize("id_type", ["smallint", "decimal(20,0)"])
def test_other_columns_pass_through(spark, id_type):
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(6)]
    rows = [(i, t, "s", *[100 * i + k for k in range(len(HELPERS))]) for i, t in enumerate(texts)]
    schema = "doc_id int, text string, source string, " + ", ".join(f"{c} int" for c in HELPERS)
    docs = spark.createDataFrame(rows, schema).withColumn("doc_id", F.col("doc_id").cast(id_type))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stage(spark, docs, ""), docs
        assert docs.schema.simpleString() == before.schema.simpleString(), name
        assert sorted(map(tuple, docs.collect())) == rows, name
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert {p["doc_id"] for p in pieces} == set(range(6))


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []


@pytest.mark.parametrize("job", ["toxicity", "likelihood", "quality", "page_texts", "source_mix"])
def test_one_row_for_each_row(spark, job):
    folder = os.path.join(data_root(), "sf0.001")
    name = "pages" if job == "page_texts" else "documents"
    assert getattr(queries, job)(spark, folder).count() == queries.table(spark, folder, name).count()

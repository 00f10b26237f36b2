"""Distributed top-n and row numbering against brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st

from calltopics.operators.ordering import first_rows, number_rows

KEYS = st.lists(st.tuples(st.integers(0, 3), st.text("abé |", max_size=4)), max_size=60, unique=True)


@settings(max_examples=15, deadline=None)
@given(KEYS)
def test_number_rows_matches_sorted_position(spark, rows):
    df = spark.createDataFrame(rows, "g int, t string")
    got = {(r["g"], r["t"]): r["row_id"] for r in number_rows(df, ["t"], ["g"], partitions=3).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: r[1].encode("utf-8"))
        want.update({m: i + 1 for i, m in enumerate(members)})
    assert got == want


@settings(max_examples=10, deadline=None)
@given(KEYS)
def test_global_numbering(spark, rows):
    df = spark.createDataFrame(rows, "g int, t string")
    got = {(r["g"], r["t"]): r["row_id"] for r in number_rows(df, ["t", "g"], partitions=4).collect()}
    ordered = sorted(rows, key=lambda r: (r[1].encode("utf-8"), r[0]))
    assert got == {r: i + 1 for i, r in enumerate(ordered)}


def test_numbers_of_many_candidates(spark, tmp_path):
    # Enough rows that Spark samples the range boundaries. The names are made up.
    from pyspark.sql import functions as F

    from calltopics.operators.topics import candidate_topics

    names = F.concat(F.lit("Claim | Status | "), F.md5(F.col("id").cast("string")))
    mentions = spark.range(25_000).select(F.lit("English").alias("language"), names.alias("topic"), F.lit(2).cast("bigint").alias("n"))
    candidate_topics(mentions, ("Claim",), 2).write.parquet(str(tmp_path / "c"))
    rows = spark.read.parquet(str(tmp_path / "c")).select("topic", "topic_id").collect()
    assert [r["topic_id"] for r in sorted(rows)] == list(range(1, 25_001))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(1, 3)), max_size=40), st.integers(1, 45))
def test_first_rows_count_and_cut(spark, rows, n):
    # Repeated keys on purpose: ties straddling the cut.
    df = spark.createDataFrame([(d, c, i) for i, (d, c) in enumerate(rows)], "d int, c int, i int")
    got = first_rows(df, ["d", "c"], n).collect()
    assert len(got) == min(n, len(rows))
    kept = sorted((r["d"], r["c"]) for r in got)
    all_keys = sorted((d, c) for d, c in rows)
    assert kept == all_keys[: len(kept)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3)), max_size=30), st.integers(1, 35))
def test_first_rows_with_stored_keys(spark, rows, n):
    df = spark.createDataFrame([(d, c, i) for i, (d, c) in enumerate(rows)], "d int, c int, i int")
    got = first_rows(df, ["d", "c"], n, keys=df.select("d", "c")).collect()
    assert len(got) == min(n, len(rows))
    assert sorted((r["d"], r["c"]) for r in got) == sorted(rows)[: len(got)]

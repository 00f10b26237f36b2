import os
import time

from calltopics.llm.similar_texts import similar_texts
from calltopics.llm.storage import stored
from calltopics.session import run_dir


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    copies = [stored(spark.range(1000).repartition(3, "id"), "numbers") for _ in range(3)]
    end = time.time() + 10
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert [c.count() for c in copies] == [1000] * 3


def test_similar_texts_leave_only_their_result(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat_ws(' ', 'one two three four five six', id DIV 2) AS text")
    scratch = run_dir(spark, "scratch").removeprefix("file:")
    before = set(os.listdir(scratch)) if os.path.isdir(scratch) else set()
    assert similar_texts(docs).where("doc_id != component_id").count() == 20
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(scratch)) - before}
    assert left <= {"text-groups", "components"}

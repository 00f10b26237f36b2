"""Stored intermediate tables."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from calltopics.session import fresh_dir

# Spark then deletes the shuffle files of a query as soon as it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_places: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    The copy cuts the lineage, survives lost executors, and lets later steps
    read it as often as they need without repeating the work behind it. The
    shuffles that led to it leave no files behind.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    copy = spark.read.schema(df.schema).parquet(path)
    _places[copy] = path
    return copy


def discard(*copies: DataFrame) -> None:
    """Deletes tables that ``stored`` returned, once all that reads them is stored too."""
    for copy in copies:
        spark, path = copy.sparkSession, copy.sparkSession._jvm.org.apache.hadoop.fs.Path(_places.pop(copy))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

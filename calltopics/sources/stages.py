"""Stored stages: tables fully replaced on each write and read back later.

A stage counts as stored only when its write committed (the ``_SUCCESS``
marker exists); a stage interrupted while being written is not used and is
written again. Model output is always stored before anything else reads it,
so a lost executor or a second action never repeats a paid request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stage_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a stage was stored whole at ``path``.

    File formats mark a committed write with ``_SUCCESS``; a Delta table
    commits through its transaction log.
    """
    marker = "_delta_log" if fmt == "delta" else "_SUCCESS"
    fs, hpath = _fs_path(spark, path.rstrip("/") + "/" + marker)
    return bool(fs.exists(hpath))


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces the stage at ``path``: data and schema."""
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)


def read_stage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a stored stage from storage."""
    return spark.read.format(fmt).load(path)


def store(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Writes ``df`` as a stage and returns the stored copy, cutting its lineage."""
    write_stage(df, path, fmt)
    return read_stage(df.sparkSession, path, fmt)


def store_counted(df: DataFrame, path: str, fmt: str = "parquet") -> tuple[DataFrame, int]:
    """Like ``store``, also returning the row count, taken during the write."""
    obs = Observation("rows")
    write_stage(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt)
    return read_stage(df.sparkSession, path, fmt), int(obs.get["rows"])


def stored_or_build(spark: SparkSession, path: str, build, fmt: str = "parquet") -> tuple[DataFrame, bool]:
    """The stored stage at ``path``, or ``build()`` stored there first.

    Returns ``(stage, reused)``.
    """
    if stage_exists(spark, path, fmt):
        return read_stage(spark, path, fmt), True
    return store(build(), path, fmt), False


def _version(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/v{number}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Location of the newest whole version of a stage that jobs replace while they read it.

    Versions are numbered folders below ``path``. A version counts from the moment
    its write committed, so the marker of that commit is also the switch.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    numbers = sorted((int(n[1:]) for n in names if n[:1] == "v" and n[1:].isdigit()), reverse=True)
    return next((_version(path, n) for n in numbers if stage_exists(spark, _version(path, n))), None)


def replace_version(df: DataFrame, path: str, forget: bool = False) -> DataFrame:
    """Stores ``df`` as the next version of the stage at ``path`` and returns the stored copy.

    ``df`` may read the current version. A job that stops before the end leaves
    that version current. With ``forget``, the version before is then overwritten
    with an empty table, so that rows left out of ``df`` are gone from storage.
    """
    spark = df.sparkSession
    old = current_version(spark, path)
    number = int(old.rsplit("/v", 1)[1]) + 1 if old else 1
    new = store(df, _version(path, number))
    if forget and old:
        write_stage(new.limit(0), old)
    return new


def note_counts(spark: SparkSession, path: str, stage: str, n_rows: int, n_ok: int | None = None) -> None:
    """Adds one line to the ledger of stage counts at ``path``.

    The counts are those taken while the stage was written. ``n_ok`` is the number
    of successful model requests, for stages that make any.
    """
    line = spark.createDataFrame([(stage, n_rows, n_ok)], "stage string, n_rows bigint, n_ok bigint").coalesce(1)
    line.withColumn("noted_at", F.current_timestamp()).write.mode("append").parquet(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest counts of every stage in the ledger."""
    newest = F.max_by(F.struct("n_rows", "n_ok"), "noted_at").alias("c")
    return spark.read.parquet(path).groupBy("stage").agg(newest).select("stage", "c.*")

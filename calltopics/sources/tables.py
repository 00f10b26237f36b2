"""Readers for the input tables, always with declared column types.

Each reader takes the place of the tables and returns a lazy DataFrame; filters
and projections applied later reach the scan. The place is a folder of Parquet
files, or ``catalog:<database>`` for tables registered in the session's catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALL_META_SCHEMA = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("data_date", T.IntegerType()),
    ]
)

CALL_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("transcript", T.StringType()),
        T.StructField("data_date", T.IntegerType()),
        T.StructField("masked_at", T.TimestampType()),
    ]
)

EXTRACT_REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TOPIC_VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("level1", T.StringType()),
    ]
)

REQUEST_TEXTS_SCHEMA = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("text_md5", T.StringType()),
    ]
)

TOPIC_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("level1", T.StringType()),
        T.StructField(
            "topics", T.ArrayType(T.StructType([T.StructField("topic", T.StringType()), T.StructField("n", T.LongType())]))
        ),
    ]
)

# The tables every run of the taxonomy job reads.
SCHEMAS = {
    "call_meta": CALL_META_SCHEMA,
    "call_text": CALL_TEXT_SCHEMA,
    "extract_replies": EXTRACT_REPLIES_SCHEMA,
    "topic_vocabulary": TOPIC_VOCABULARY_SCHEMA,
}

# The vocabulary is a short closed list; a longer table is refused rather than
# shipped to every task.
MAX_VOCABULARY = 10_000
CATALOG = "catalog:"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads one input table with its declared schema."""
    schema = schema or SCHEMAS[name]
    if source_dir.startswith(CATALOG):
        rows = spark.read.table(f"{source_dir.removeprefix(CATALOG)}.{name}")
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def _contents_key(spark: SparkSession, source_dir: str) -> str:
    """Short digest of all rows of the input tables, whatever their order."""
    total = 0
    for name, schema in SCHEMAS.items():
        row = F.xxhash64(F.lit(name), *[f.name for f in schema]).cast("decimal(38,0)")
        found = read_table(spark, source_dir, name).agg(F.count("*").alias("n"), F.sum(row).alias("rows")).first()
        total = (total * 31 + found["n"] + int(found["rows"] or 0)) % (1 << 64)
    return f"rows-{total:016x}"


def files_key(spark: SparkSession, source_dir: str) -> str:
    """Short digest that changes with the input.

    For a folder it covers the files' names, sizes and times, and reads no
    contents. Catalog tables need not have files, so their rows are summed up.
    """
    if source_dir.startswith(CATALOG):
        return _contents_key(spark, source_dir)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(source_dir, name) for name in SCHEMAS])
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    )
    row = files.agg(F.count("file").alias("n"), F.sum("file").alias("total")).first()
    return f"{row['n']}-{int(row['total'] or 0) % (1 << 64):016x}"


def read_call_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "call_meta")


def read_call_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "call_text")


def read_extract_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "extract_replies")


def read_request_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which transcript, by MD5, each logged request carried."""
    return read_table(spark, source_dir, "request_texts", REQUEST_TEXTS_SCHEMA)


def read_topic_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic lists saved from earlier runs; a topic's number is its place in the list."""
    return read_table(spark, source_dir, "topic_lists", TOPIC_LISTS_SCHEMA)


def read_topic_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "topic_vocabulary")


def load_level1(spark: SparkSession, source_dir: str) -> tuple[str, ...]:
    """The closed level-1 list in its stated order, checked for size.

    The list is small by definition (it is written into every prompt), so it
    is read once and passed to operators as a literal set.
    """
    rows = (
        read_topic_vocabulary(spark, source_dir)
        .where("level1 IS NOT NULL")
        .orderBy("position")
        .limit(MAX_VOCABULARY + 1)
        .collect()
    )
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"topic vocabulary holds more than {MAX_VOCABULARY} names")
    return tuple(r["level1"] for r in rows)

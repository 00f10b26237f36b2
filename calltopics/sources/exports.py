"""Publishing the final taxonomy: a JSON Lines tag list and a CSV report.

Both list the topics in ascending order of topic, then language, by UTF-8 bytes.
Each file holds a range of that order, so files read by name are sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_COLUMNS = ["language", "level1", "level2", "level3", "topic", "description", "n"]
REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS[:-1]] + [T.StructField("n", T.LongType())]
)
TAG_SCHEMA = T.StructType([T.StructField("tag", T.StringType()), T.StructField("description", T.StringType())])

# CSV has no NULL: an unquoted empty field stands for NULL and a quoted empty
# field for the empty string. White space around values is kept as written.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_tags(final: DataFrame, path: str) -> None:
    """One JSON object per topic, keys 'tag' and 'description'; NULL kept as null.

    Non-ASCII text is written as itself. Spark's JSON writer never escapes it.
    """
    (
        final.orderBy("topic", "language")
        .select(final["topic"].alias("tag"), "description")
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TAG_SCHEMA).json(path)


def export_report(final: DataFrame, path: str) -> None:
    """The seven report columns as CSV with a header line, quoted where needed."""
    final.select(*REPORT_COLUMNS).orderBy("topic", "language").write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    # The reader's NULL marker is a control character no report text holds, so
    # only unquoted empty fields (which the parser reports as missing) read as
    # NULL, while a quoted empty field stays the empty string.
    return (
        spark.read.schema(REPORT_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )

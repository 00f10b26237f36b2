"""Exports read back to the rows written, odd values included."""

import json
import os

from calltopics.sources import exports
from calltopics.sources.stages import read_stage, stage_exists, write_stage

ROWS = [
    ("English", "Claim", "Status", "Delay", "Claim | Status | Delay", "Covers 2 topic(s)", 7),
    ("Malay", " Premium ", "Pay, now", "", " Premium |Pay, now| ", 'He said "due"', 3),
    ("Tamil", "கட்டணம்", "நிலை", None, "கட்டணம் | நிலை", None, 1),
    ("English", "Website", "Login", "Line\nbreak", "Website | Login | Line\nbreak", "", 2),
]
COLUMNS = "language string, level1 string, level2 string, level3 string, topic string, description string, n bigint"


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, COLUMNS)
    path = str(tmp_path / "report")
    exports.export_report(df, path)
    back = exports.read_report(spark, path)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    header = next(p for p in sorted(os.listdir(path)) if p.endswith(".csv"))
    with open(os.path.join(path, header), encoding="utf-8") as f:
        assert f.readline().strip() == "language,level1,level2,level3,topic,description,n"


def test_tags_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, COLUMNS)
    path = str(tmp_path / "tags")
    exports.export_tags(df, path)
    back = exports.read_tags(spark, path)
    assert sorted(back.collect(), key=repr) == sorted(
        [(r[4], r[5]) for r in ROWS], key=repr
    )
    lines = []
    for name in os.listdir(path):
        if name.endswith(".json"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                lines += [line for line in f.read().splitlines() if line]
    objects = [json.loads(line) for line in lines]
    assert all(set(o) == {"tag", "description"} for o in objects)
    assert any("கட்டணம்" in line for line in lines)
    assert any(o["description"] is None for o in objects)


def test_stage_replaces_data_and_schema(spark, tmp_path):
    path = str(tmp_path / "stage")
    write_stage(spark.range(5), path)
    df = spark.createDataFrame(ROWS, COLUMNS)
    write_stage(df, path)
    assert stage_exists(spark, path)
    back = read_stage(spark, path)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_unfinished_stage_is_not_used(spark, tmp_path):
    path = tmp_path / "partial"
    path.mkdir()
    (path / "part-0000.parquet").write_bytes(b"not finished")
    assert not stage_exists(spark, str(path))

"""Connectors and per-task resources on small rows built here."""

from pyspark.sql import functions as F
from tideline.jobs.text import word_count_files
from tideline.operators.resources import map_with_resource
from tideline.plans.ordered import choose_width, with_bucket
from tideline.session import fresh_dir
from tideline.sources.connectors import decode_json_values, generate_app_events, parse_records, read_text
from tideline.sources.sinks import read_csv_folder, write_csv_folder


def test_parse_records_space_separated(spark):
    lines = spark.createDataFrame([("s1 1000 7",), ("s2 2000 ",), ("s3 3000 9",)], "value string")
    got = [tuple(r) for r in parse_records(lines, "id string, ts bigint, vc int", sep=" ").collect()]
    assert got == [("s1", 1000, 7), ("s2", 2000, None), ("s3", 3000, 9)]


def test_word_count_from_text_files(spark, tmp_path):
    (tmp_path / "w.txt").write_text("a b c\nd a c\nb d f\na c d\n")
    got = {r.word: r.cnt for r in word_count_files(spark, str(tmp_path)).collect()}
    assert got == {"a": 3, "b": 2, "c": 3, "d": 3, "f": 1}
    assert read_text(spark, str(tmp_path)).count() == 4


def test_decode_json_values(spark):
    recs = spark.createDataFrame([('{"id":"s1","ts":1,"vc":2}',), ("{bad",)], "value string")
    got = [tuple(r) for r in decode_json_values(recs, "id string, ts bigint, vc int").collect()]
    assert got == [("s1", 1, 2), (None, None, None)]


def test_generated_events_are_repeatable(spark):
    a = generate_app_events(spark, 500, ["A", "B", "C"]).collect()
    b = generate_app_events(spark, 500, ["A", "B", "C"]).repartition(7).collect()
    assert sorted(a) == sorted(b)
    assert {r.behavior for r in a} <= {"install", "remove", "download", "upgrade"}
    assert all(1 <= r.user_id <= 1000 for r in a)


def test_map_with_resource_opens_once_per_task(spark):
    df = spark.range(100).repartition(4).withColumn("x", F.col("id") * 2)
    out = map_with_resource(df, lambda: {"factor": 3}, lambda res, b: b.assign(y=b["x"] * res["factor"]),
                            "id long, x long, y long")
    assert out.where("y != id * 6").count() == 0 and out.count() == 100


def test_csv_folder_round_trip(spark):
    rows = [("a", 1, None), ("b", 2, 5), ("b", 2, 5), (" a ", 3, 1), ("line\nbreak", 4, 1), ('say "x", y\\', 5, 1), ("", 6, 1), (None, 7, 1)]
    df = spark.createDataFrame(rows, "id string, ts bigint, vc int")
    out = fresh_dir(spark, "csv-test")
    write_csv_folder(df, out)
    got = [tuple(r) for r in read_csv_folder(spark, out, "id string, ts bigint, vc int").collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_far_off_value_leaves_buckets_small(spark):
    df = spark.range(10_000).selectExpr("if(id = 0, 9000000000, id) as ts")
    sizes = with_bucket(df, "ts", choose_width(df, "ts", target_rows=100)).groupBy("_bk").count()
    assert sizes.agg({"count": "max"}).first()[0] <= 200

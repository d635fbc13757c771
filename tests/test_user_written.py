"""Aggregates, table functions and folds written by a caller."""

import heapq
import os
import random

import pytest
from pyspark.sql import functions as F

from tideline.jobs import user_written as J
from tideline.operators import user_functions
from tideline.operators.folds import Fold, running_fold
from tideline.operators.user_functions import Aggregate, aggregate_by, apply_table_function
from tideline.session import ROWS_PER_BUCKET_CONF

from .compare import assert_same, rows_of_duck, rows_of_spark
from .conftest import duck

CASES = [(J.sensor_median_level, J.SENSOR_MEDIAN_LEVEL_SQL), (J.word_index, J.WORD_INDEX_SQL),
         (J.longest_steady_run, J.LONGEST_STEADY_RUN_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    spark.conf.set(ROWS_PER_BUCKET_CONF, "997")
    try:
        assert_same(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


class TopTwo(Aggregate):
    """The two highest values with their ranks: a table aggregate."""

    output = "rank int, value int"

    def start(self):
        return []

    def add(self, accumulator, value):
        return accumulator if value is None else heapq.nlargest(2, [*accumulator, value])

    def merge(self, accumulator, other):
        return heapq.nlargest(2, accumulator + other)

    def finish(self, accumulator):
        return enumerate(accumulator, 1)


# (id, level): a null id, repeated levels, and ids with one level or none
LEVELS = [("a", 3), ("a", 9), ("a", 9), ("a", None), ("b", 5), (None, 1), (None, 4), (None, 2), ("c", None), ("a", 1)]


@pytest.mark.parametrize("held", [1, 100_000])
def test_own_aggregates(spark, monkeypatch, held):
    monkeypatch.setattr(user_functions, "GROUPS_HELD", held)
    rows = spark.createDataFrame(LEVELS, "id string, vc int").repartition(7)
    assert_same(rows_of_spark(aggregate_by(rows, ["id"], ["vc"], TopTwo())),
                [("a", 1, 9), ("a", 2, 9), ("b", 1, 5), (None, 1, 4), (None, 2, 2)])
    assert_same(rows_of_spark(aggregate_by(rows, ["id"], ["vc"], J.Median())),
                [("a", 4, 6.0), ("b", 1, 5.0), (None, 3, 2.0), ("c", 0, None)])
    assert rows_of_spark(aggregate_by(rows, [], [F.col("vc") * 2], TopTwo())) == [(1, 18), (2, 18)]
    assert aggregate_by(rows.where("false"), ["id"], ["vc"], J.Median()).collect() == []


def test_no_task_reads_a_whole_group(spark):
    class Tasks(J.Median):
        output = "tasks int, most int"

        def start(self):
            return [0]

        def add(self, accumulator, value):
            accumulator[-1] += 1
            return accumulator

        def merge(self, accumulator, other):
            return accumulator + other

        def finish(self, accumulator):
            return [(len(accumulator), max(accumulator))]

    one_key = spark.range(8000).select(F.lit("hot").alias("id"), "id").toDF("id", "vc").repartition(8)
    assert rows_of_spark(aggregate_by(one_key, ["id"], ["vc"], Tasks())) == [("hot", 8, 1000)]


def test_own_table_function(spark):
    def halves(text, n):
        for i in range(n or 0):
            yield text[i::2], i, None

    rows = spark.createDataFrame([(1, "abcd", 2), (2, "x", 0), (3, None, None)], "k int, text string, n int")
    inner = apply_table_function(rows, halves, ["text", "n"], "half string, no int, none double")
    assert_same(rows_of_spark(inner), [(1, "abcd", 2, "ac", 0, None), (1, "abcd", 2, "bd", 1, None)])
    outer = apply_table_function(rows, halves, ["text", "n"], "half string, no int, none double", keep_empty=True)
    assert_same(rows_of_spark(outer), [*rows_of_spark(inner), (2, "x", 0, None, None, None), (3, None, None, None, None, None)])


class Joined(Fold):
    """Texts one after the other: a fold whose order matters."""

    output = "so_far string"

    def of(self, text):
        return text

    def join(self, before, after):
        return before + after

    def result(self, summary):
        return (summary,)


@pytest.mark.parametrize("width", [1, 7, 1000, None])
def test_own_fold(spark, width):
    rng, rows, expected, so_far = random.Random(2), [], [], {}
    for seq in range(150):
        key, text = rng.choice(["a", "b", None]), rng.choice(["x", "y", "z", None])
        so_far[key] = so_far.get(key, "") + (text or "")
        rows.append((key, seq, text))
        expected.append((key, seq, text, so_far[key] or None))
    frame = spark.createDataFrame(rows, "id string, seq bigint, text string").repartition(5)
    assert_same(rows_of_spark(running_fold(frame, ["id"], ["seq"], ["text"], Joined(), width)), expected)


def test_steady_runs(spark):
    # level, then run and longest run after it
    steps = [(None, 0, 0), (5, 1, 1), (5, 2, 2), (None, 2, 2), (7, 3, 3), (6, 1, 3), (6, 2, 3), (8, 3, 3), (9, 4, 4), (0, 1, 4)]
    frame = spark.createDataFrame([("a", i, level) for i, (level, _, _) in enumerate(steps)], "id string, seq bigint, vc int")
    for width in (1, 3, 100):
        got = running_fold(frame, ["id"], ["seq"], ["vc"], J.LongestRun(), width).orderBy("seq").collect()
        assert [(r.vc, r.run, r.longest) for r in got] == steps

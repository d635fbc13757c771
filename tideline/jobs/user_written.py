"""Jobs built from functions that a user writes: an aggregate, a table function and a fold.

Each job takes the function as a parameter; the ones given here are its defaults and serve as examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tideline.operators.folds import Fold, running_fold
from tideline.operators.user_functions import Aggregate, aggregate_by, apply_table_function
from tideline.sources.tables import read_table


class Median(Aggregate):
    """The number of non-null values and their exact median.  Holds one counter per distinct value."""

    output = "n bigint, vc_median double"

    def start(self) -> Counter:
        return Counter()

    def add(self, accumulator: Counter, value: float | None) -> Counter:
        if value is not None:
            accumulator[value] += 1
        return accumulator

    def merge(self, accumulator: Counter, other: Counter) -> Counter:
        accumulator.update(other)
        return accumulator

    def finish(self, accumulator: Counter) -> Iterable[tuple]:
        n, below, middle = accumulator.total(), 0, []
        for value, count in sorted(accumulator.items()):
            middle += [value] * sum(below <= place < below + count for place in ((n - 1) // 2, n // 2))
            below += count
        return [(n, sum(middle) / 2 if n else None)]


def sensor_median_level(spark: SparkSession, tables_dir: str, aggregate: Aggregate | None = None) -> DataFrame:
    """Per sensor, how many levels it reported and their exact median, or what another aggregate makes of them."""
    return aggregate_by(read_table(spark, tables_dir, "sensor_readings"), ["id"], ["vc"], aggregate or Median())


SENSOR_MEDIAN_LEVEL_SQL = "SELECT id, count(vc) AS n, quantile_cont(vc::DOUBLE, 0.5) AS vc_median FROM sensor_readings GROUP BY id"


def first_places(line: str | None) -> Iterator[tuple[str, int, int]]:
    """Each distinct word of a line, the number of its first occurrence, and its count; only spaces part words."""
    first, count = {}, Counter()
    for number, word in enumerate(filter(None, (line or "").split(" ")), 1):
        first.setdefault(word, number)
        count[word] += 1
    for word, number in first.items():
        yield word, number, count[word]


def word_index(spark: SparkSession, tables_dir: str, function: Callable[[str | None], Iterable[tuple]] = first_places,
               output: str = "word string, first_no int, cnt int", keep_empty: bool = True) -> DataFrame:
    """Where each word of a line stands first and how often it occurs; lines without words have one row of nulls."""
    lines = read_table(spark, tables_dir, "text_lines")
    return apply_table_function(lines, function, ["value"], output, keep_empty).drop("value")


WORD_INDEX_SQL = """
WITH w AS (SELECT line_no, list_filter(string_split(value, ' '), lambda x: x <> '') AS words FROM text_lines),
e AS (SELECT line_no, unnest(words) AS word, generate_subscripts(words, 1) AS no FROM w)
SELECT line_no, word, min(no)::INTEGER AS first_no, count(*)::INTEGER AS cnt FROM e GROUP BY line_no, word
UNION ALL SELECT line_no, NULL, NULL, NULL FROM w WHERE len(words) = 0
"""


class Runs(NamedTuple):
    """A stretch of levels: where it starts and ends, and its runs without a drop."""

    first: int
    last: int
    opening: int    # length of the run that the stretch begins with
    closing: int    # length of the run that it ends with
    longest: int
    rows: int


class LongestRun(Fold):
    """The current run of levels without a drop and the longest so far; null levels are passed over."""

    output = "run bigint, longest bigint"

    def of(self, level: int | None) -> Runs | None:
        return None if level is None else Runs(level, level, 1, 1, 1, 1)

    def join(self, before: Runs, after: Runs) -> Runs:
        goes_on = after.first >= before.last
        return Runs(before.first, after.last,
                    before.opening + after.opening * (goes_on and before.opening == before.rows),
                    after.closing + before.closing * (goes_on and after.closing == after.rows),
                    max(before.longest, after.longest, (before.closing + after.opening) * goes_on), before.rows + after.rows)

    def result(self, summary: Runs | None) -> tuple[int, int]:
        return (summary.closing, summary.longest) if summary else (0, 0)


def longest_steady_run(spark: SparkSession, tables_dir: str, fold: Fold | None = None) -> DataFrame:
    """After every reading, its sensor's current and longest run of levels without a drop, or what another fold gives."""
    readings = read_table(spark, tables_dir, "sensor_readings").select("seq", "id", "vc")
    return running_fold(readings, ["id"], ["seq"], ["vc"], fold or LongestRun()).drop("vc")


LONGEST_STEADY_RUN_SQL = """
WITH v AS (SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS before FROM sensor_readings WHERE vc IS NOT NULL),
r AS (SELECT seq, id, sum((before IS NULL OR vc < before)::INT) OVER (PARTITION BY id ORDER BY seq) AS run_no FROM v),
n AS (SELECT seq, id, row_number() OVER (PARTITION BY id, run_no ORDER BY seq) AS run FROM r),
a AS (SELECT s.seq, s.id, last_value(n.run IGNORE NULLS) OVER w AS run, max(n.run) OVER w AS longest
      FROM sensor_readings s LEFT JOIN n USING (seq, id) WINDOW w AS (PARTITION BY s.id ORDER BY s.seq))
SELECT seq, id, coalesce(run, 0) AS run, coalesce(longest, 0) AS longest FROM a
"""

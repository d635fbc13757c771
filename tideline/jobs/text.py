"""Word count over free text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.scalars import split_words
from tideline.sources.tables import read_table


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each exact token, lines cut at single spaces (see ``split_words``).

    Tokens are compared byte for byte: no case folding or Unicode
    normalisation.  Partial aggregation before the shuffle keeps a very
    frequent word from loading one task.
    """
    words = lines.select(F.explode(split_words(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over every line of the stored text."""
    return count_words(read_table(spark, tables_dir, "text_lines"))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word frequencies over plain text files read as lines."""
    return count_words(spark.read.text(path))


WORD_COUNT_SQL = r"""
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS words
  FROM text_lines)
SELECT word, count(*) AS cnt FROM (SELECT unnest(words) AS word FROM t) GROUP BY word
"""

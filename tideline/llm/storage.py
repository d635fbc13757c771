"""Intermediate tables and files in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tideline.session import shared_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """The URI of an unused folder under spark.checkpoint.dir."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, written once as Parquet and read back.

    Later steps start from the files: a lost executor costs no recomputation, ids
    drawn while writing stay fixed, and the planner knows the table's true size
    when it chooses between a broadcast and a shuffled join.
    """
    spark = frame.sparkSession
    path = new_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for tasks that read or write raw files."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))

"""Tables registered in a catalog and read by qualified name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tideline.sources.tables import SCHEMAS, table_path


def register_table(spark: SparkSession, catalog: str, database: str, name: str, tables_dir: str) -> str:
    """Register a stored log as an external table ``catalog.database.name``.

    Only metadata is written; the data stays where it is, and an existing
    registration is pointed at ``tables_dir``.  Returns the qualified name to
    read it by.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{catalog}`.`{database}`")
    qualified = f"`{catalog}`.`{database}`.`{name}`"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    location = table_path(tables_dir, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {qualified}")
    return f"{catalog}.{database}.{name}"

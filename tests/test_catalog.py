"""A table registered in a catalog is read by its qualified name, also after re-registration."""

import os

from tideline.jobs import shop
from tideline.sources.catalog import register_table


def test_catalog_sample_is_sub_multiset(spark):
    for which in ("odd", "sf0.01"):
        tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
        sample = shop.catalog_table_sample(spark, tables)
        rows = sample.collect()
        assert len(rows) == 10
        full = spark.read.parquet(os.path.join(tables, "behaviors.parquet"))
        assert sample.exceptAll(full).count() == 0
    name = register_table(spark, "spark_catalog", "shop", "behaviors", os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert spark.table(name).count() == spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd", "behaviors.parquet")).count()

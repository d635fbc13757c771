"""Per-task resources for row transformations (open once per task, use for every row, close)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_with_resource(df: DataFrame, open_resource: Callable[[], object],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str,
                      close_resource: Callable[[object], None] = lambda r: None) -> DataFrame:
    """Apply ``fn(resource, batch)`` to Arrow batches of each partition; the resource is
    opened once per task and closed when the task ends, also on failure."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)

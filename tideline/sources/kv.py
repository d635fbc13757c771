"""Named structures of a key-value store: strings, hashes, lists, sets and sorted sets.

A structure is stored as its entries, one row each, so that no structure has to fit in one value:

* string: one entry, field empty, value the text;
* hash: field and value;
* list: the position as field, the item as value;
* set: the member as field, no value;
* sorted set: the member as field, its score as value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tideline.sources.sinks import append_version, read_latest

# Opens a client of a networked store, which offers put(name, field, value) and close().
ClientFactory = Callable[[], object]


def write_entries(entries: DataFrame, store: str | ClientFactory) -> None:
    """Write (name, field, value) entries, one task per partition.

    ``store`` opens a client of a networked store; putting an entry twice leaves one.  It may also be a
    folder that all executors share, standing in for a store: there the newest write of a structure replaces
    it whole, and a failed or repeated task leaves nothing twice.
    """
    rows = entries.select("name", "field", "value")
    if isinstance(store, str):
        append_version(rows, store)
        return

    def put_all(part: Iterable) -> None:
        client = store()
        try:
            for name, field, value in part:
                client.put(name, field, value)
        finally:
            client.close()

    rows.foreachPartition(put_all)


def read_entries(spark: SparkSession, store: str) -> DataFrame:
    """The current entries of all structures in a store folder."""
    return read_latest(spark, store, ["name"])

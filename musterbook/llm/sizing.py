"""Helpers that bound the size of broadcasts and training samples."""

from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.storage.scratch import materialize

BROADCAST_ROWS = 500_000


class BroadcastModel:
    """Broadcasts a bounded-size object with its class definition, which a plain broadcast pickles only by reference."""

    def __init__(self, spark: SparkSession, model: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self):
        """The broadcast object, deserialized once per task."""
        return cloudpickle.loads(self._pickled.value)


def fits_broadcast(materialized: DataFrame) -> bool:
    """Count a materialized table of narrow rows and return whether it is small enough to broadcast."""
    return materialized.count() <= BROADCAST_ROWS


def broadcast_if_small(materialized: DataFrame) -> DataFrame:
    """Count a materialized table of narrow rows and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts when the table is joined to a corpus. Above `BROADCAST_ROWS`, the join
    is a regular shuffle join of two scans, the plan shape in which adaptive query execution can split a skewed key.
    """
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Write narrow rows to scratch space and prepare them for a join with `broadcast_if_small`."""
    return broadcast_if_small(materialize(rows, label))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample at most `size` rows by the hash of `key`, returning all rows if they fit."""
    row_count = rows.count()
    if row_count <= size:
        return rows
    key_hash = F.pmod(F.xxhash64(key), F.lit(1 << 40))
    # Prefilter to about `size` rows in total so that the limit does not collect that many from every task.
    return (
        rows.filter(key_hash < size / row_count * (1 << 40))
        .orderBy(key_hash)
        .limit(size)
    )

"""Batch-numbered snapshot tables and a keyed latest-row table built on them.

A table lives in one folder; every merged batch writes a complete new
snapshot ``batch_<id>`` computed only from the previous committed snapshot
and the batch's own rows.  Re-running a batch after a stop therefore rewrites
exactly the same snapshot, and readers never see a half-written batch: they
use the newest snapshot that carries Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators.relational import latest_by_key
from lodestar.sources.storage import child_names, is_complete

_PREFIX = "batch_"


class Snapshots:
    """Committed, batch-numbered snapshots of one table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def path_for(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id:010d}"

    def committed(self) -> list[int]:
        ids = [int(n[len(_PREFIX):]) for n in child_names(self.spark, self.path)
               if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()]
        return sorted(i for i in ids if is_complete(self.spark, self.path_for(i)))

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Newest committed snapshot (with an id below ``before`` when given)."""
        ids = [i for i in self.committed() if before is None or i < before]
        return self.spark.read.parquet(self.path_for(ids[-1])) if ids else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path_for(batch_id))

    def all_batches(self, schema: str) -> DataFrame:
        """Union of every committed snapshot (for append-only tables)."""
        ids = self.committed()
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path_for(i) for i in ids])


class LatestTable:
    """Keyed table holding the latest row per ``key`` by ``order``.

    Rows tying on (key, order) must be identical, as exact re-deliveries are.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: str):
        self.key, self.order = key, order
        self.snapshots = Snapshots(spark, path)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge ``batch`` and return the new snapshot as read back from storage.

        A stream passes its ``batch_id``, so that a repeated batch replaces
        itself; without one the batch follows the last committed one.
        """
        if batch_id is None:
            batch_id = max(self.snapshots.committed(), default=-1) + 1
        previous = self.snapshots.latest(before=batch_id)
        rows = batch if previous is None else previous.unionByName(batch.select(*previous.columns))
        self.snapshots.write(latest_by_key(rows, self.key, self.order), batch_id)
        return self.snapshots.latest(before=batch_id + 1)

    def current(self) -> DataFrame | None:
        """The newest committed snapshot, or None before the first batch."""
        return self.snapshots.latest()

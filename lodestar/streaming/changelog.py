"""Batch-numbered change logs written by streaming sinks.

A stateful streaming aggregation in update mode emits, for every
micro-batch, the new value of each key the batch changed.  The sink writes
those rows to ``<path>/batch_<id>`` (replacing the folder, so a replayed batch
writes the same rows again) and the current table is the newest change of
every key.  Each micro-batch writes only the keys it changed; the state
itself lives in Structured Streaming's state store.

Every ``MERGE_EVERY`` batches the whole table is written to ``<path>-merged``.
Readers start from the newest merged table, so a read costs the table and a few
batches, however old the stream is.  Older folders are left for their owner to delete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.streaming.upsert import Snapshots

MERGE_EVERY = 20


class ChangeLog:
    """Changed rows per batch for a table keyed by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], merge_every: int = MERGE_EVERY):
        self.keys = list(keys)
        self.batches = Snapshots(spark, path)
        self.merged = Snapshots(spark, f"{path.rstrip('/')}-merged")
        self.merge_every = merge_every
        self.spark = spark

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Record the rows a batch changed (idempotent per batch id)."""
        self.batches.write(changes.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self.merged.write(self._newest(self._rows(batch_id + 1)), batch_id)

    def _rows(self, before: int | None) -> DataFrame | None:
        """The newest merged table and the changes after it, of batches below ``before``."""
        earlier = lambda ids: [i for i in ids if before is None or i < before]
        merged = earlier(self.merged.committed())[-1:]
        ids = [i for i in earlier(self.batches.committed()) if not merged or i > merged[0]]
        paths = [self.merged.path_for(i) for i in merged] + [self.batches.path_for(i) for i in ids]
        return self.spark.read.parquet(*paths) if paths else None

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "_batch").alias("_v"))
        return newest.select(*self.keys, "_v.*")

    def current(self, schema: str, before: int | None = None) -> DataFrame:
        """The newest change of every key: the table as of the last committed
        batch, or of the last one below ``before``."""
        rows = self._rows(before)
        return self.spark.createDataFrame([], schema) if rows is None else self._newest(rows).drop("_batch")

    def update_totals(self, totals: Snapshots, batch_id: int, summarize: Callable[[DataFrame], DataFrame],
                      keys: Sequence[str]) -> None:
        """Bring ``totals`` up to date with a batch already written to the log.

        ``summarize`` turns table rows into ``keys`` and sums.  The new rows' sums
        are added to the last totals and those of the rows they replace are taken
        off, so only the keys that the batch changed are summed again.
        """
        new = self.spark.read.parquet(self.batches.path_for(batch_id)).drop("_batch")
        parts = summarize(new)
        sums = [c for c in parts.columns if c not in keys]
        rows = self._rows(batch_id)
        if rows is not None:
            replaced = self._newest(rows.join(new.select(*self.keys), self.keys, "left_semi"))
            parts = parts.unionByName(summarize(replaced).select(*keys, *[(-F.col(c)).alias(c) for c in sums]))
        previous = totals.latest(before=batch_id)
        if previous is not None:
            parts = parts.unionByName(previous)
        totals.write(parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]), batch_id)

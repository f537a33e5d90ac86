"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table, and tables kept by key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as stored.

    Column pruning and filters applied later still reach the Parquet scan.
    ``partitions`` deals the rows out over that many tasks first, which pays
    off only for a small table in a single file with heavy work on each row.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df


class KeyedTable:
    """A table under ``path`` that grows step by step, with the rows of each ``key`` kept together.

    Spark joins and groups it by that key without shuffling it (it is bucketed by key), which pays off
    when many steps read the same rows.  Its name in the session's catalog lasts until :meth:`forget`,
    its files stay.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._spark, self.path, self._key = spark, path, key
        self._name = f"keyed_{uuid.uuid4().hex}"
        self._parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """The rows shuffled to where this table keeps them."""
        return rows.repartition(self._parts, self._key)

    def add(self, rows: DataFrame, step: int) -> DataFrame:
        """Append rows, best dealt by key already, and return them as stored."""
        out = rows.withColumn("step", F.lit(step)).write.mode("append").partitionBy("step").bucketBy(self._parts, self._key)
        out.option("path", self.path).saveAsTable(self._name)
        return self.rows().where(F.col("step") == step)

    def rows(self) -> DataFrame:
        return self._spark.table(self._name)

    def forget(self) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")

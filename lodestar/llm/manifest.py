"""Merkle manifest: proves for each row that it belongs to a published root.

Rows are leaves, in order within their group; two neighbours at a time become
the hash of both, a last one without neighbour the hash of itself, until one
subroot is left for each group.  Subroots become the root in the same way.

Every row knows its place, so no level needs a table of its own: a node is kept
on the row of its first leaf, the sibling stands a fixed number of rows before
or after it (lag and lead), and the first of two siblings hashes the parent.
Places come from a range partitioning, and ``LEVELS`` levels at a time are built
within blocks of that height, so one large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import read_whole
from lodestar.sources.storage import fresh_folder

#: Levels built in one pass, within blocks of 2^LEVELS nodes.
LEVELS = 10
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of strings put together."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row's values, each as its length in bytes, ':' and its text; nulls are '-'."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(start: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way give."""
    return F.aggregate(proof, start, lambda own, s: F.when(s["before"], digest(s["hash"], own)).otherwise(digest(own, s["hash"])))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stored rows with their place in ``_group`` (from 0) and the group's size.

    Each task numbers its own range; the ranges' sizes give the rest.  Equal rows
    are dealt by their number, so they fill no single task.
    """
    by = ["_group", *order, "_any"]
    ranged = rows.withColumn("_any", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    stored = _stored(ranged.drop("_any").withColumn("_id", F.monotonically_increasing_id()), "manifest-rows")
    stored = stored.withColumn("_task", F.shiftright("_id", 33))
    sizes = stored.groupBy("_task", "_group").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_task", "_group", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("_size"))
    return stored.join(starts, ["_task", "_group"]).withColumn("_at", F.col("_id") + F.col("_shift")).drop("_task", "_id", "_shift")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Nodes with their siblings on ``LEVELS`` levels (``_proof``) and the block's top (``_top``)."""
    block = Window.partitionBy("_group", "_block").orderBy("_at")
    df = nodes.withColumn("_block", F.shiftright("_at", LEVELS)).withColumn("_h0", F.col("_hash"))
    siblings = []
    for level in range(LEVELS):
        step, own = 1 << level, F.col(f"_h{level}")
        is_node, is_first = F.col("_at") % step == 0, F.shiftright("_at", level) % 2 == 0
        goes_on = F.col("_size") > step
        sibling = F.when(is_node & goes_on, F.when(is_first, F.lead(own, step).over(block)).otherwise(F.lag(own, step).over(block)))
        df = df.withColumn(f"_s{level}", F.when(is_node, F.coalesce(sibling, F.lit(""))))
        parent = F.when(goes_on, digest(own, F.col(f"_s{level}"))).otherwise(own)
        df = df.withColumn(f"_h{level + 1}", F.when(is_node & is_first, parent))
        # The latest node at or before a row is the one above it.
        above = F.last(f"_s{level}", ignorenulls=True).over(block.rowsBetween(Window.unboundedPreceding, 0))
        siblings.append(F.when(goes_on, F.struct((~is_first).alias("before"), above.alias("hash"))))
    top = F.first(f"_h{LEVELS}").over(block.rowsBetween(Window.unboundedPreceding, 0))
    return df.select(*nodes.columns, "_block", F.array_compact(F.array(*siblings)).alias("_proof"), top.alias("_top"))


def _proven(nodes: DataFrame) -> DataFrame:
    """Nodes with all their siblings up to their group's top, and that top."""
    climbed = _climbed(nodes)
    if nodes.where(F.col("_size") > 1 << LEVELS).isEmpty():
        return climbed.drop("_block")
    tops = climbed.where(F.col("_at") % (1 << LEVELS) == 0).select(
        "_group", F.col("_block").alias("_at"), F.col("_top").alias("_hash"),
        F.shiftright(F.col("_size") + (1 << LEVELS) - 1, LEVELS).alias("_size"),
    )
    above = _proven(_stored(tops, "manifest-blocks")).select(
        "_group", F.col("_at").alias("_block"), F.col("_proof").alias("_rest"), F.col("_top").alias("_last")
    )
    joined = climbed.join(above, ["_group", "_block"])
    return joined.select(*nodes.columns, F.concat("_proof", "_rest").alias("_proof"), F.col("_last").alias("_top"))


def merkle_manifest(
    docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, key: str = "doc_id", group: str = "lang",
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per document: key, leaf, subroot, root and proof.

    ``proof`` lists the siblings from the leaf to the root as (before, hash); the
    hash is '' where a node has none.  Leaves are in order of ``key``, nulls first,
    rows with equal keys in order of their leaves; groups are in byte order after
    null.  ``also`` adds columns computed from ``docs``, under names of their own.
    Repeated rows are leaves of their own; an empty table gives no row.
    """
    also = also or {}
    own = [F.col(key).alias("_key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group")]
    rows = docs.select(*own, leaf(*[F.col(c) for c in columns]).alias("_hash"), F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in also.items()]).alias("_also"))
    leaves = _proven(_placed(_stored(rows, "manifest-leaves"), ["_key", "_hash"]))
    leaves = _stored(leaves.withColumnRenamed("_proof", "_lower").withColumnRenamed("_top", "_subroot"), "manifest-proofs")
    subroots = leaves.where("_at = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_name"), F.col("_subroot").alias("_hash"))
    roots = _proven(_placed(subroots, ["_name"])).select(F.col("_name").alias("_group"), "_proof", "_top")
    return leaves.join(roots, "_group").select(
        F.col("_key").alias(key), F.col("_hash").alias("leaf"), F.col("_subroot").alias("subroot"), F.col("_top").alias("root"),
        F.concat("_lower", "_proof").alias("proof"), *[F.col("_also")[n].alias(n) for n in also],
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document of ``documents``, then see which ones a change exposes.

    In about a seventh of the documents, chosen by a checksum of doc_id, n_chars
    grows by 1 after the manifest was made.  Returns doc_id, leaf, subroot, root
    and proof_sha256 as published, folded_root from the present row and the
    published siblings, and whether it still equals the root.
    """
    docs = read_whole(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    present = [F.col(c) + F.lit(1) if c == "n_chars" else F.col(c) for c in DOCUMENT_COLUMNS]
    proven = merkle_manifest(docs, also={"_present": F.when(changed, leaf(*present))})
    result = proven.withColumn("folded_root", folded(F.coalesce("_present", "leaf"), F.col("proof")))
    return result.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(F.transform("proof", lambda s: s["hash"]), ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )

"""Near-duplicate groups from SimHash fingerprints, found by meeting in the middle.

Two 64-bit fingerprints that differ in at most ``2 r`` bits have a common
neighbour within ``r`` bits of both.  So every distinct fingerprint is sent to
all values of its ball of radius ``r``, and fingerprints that arrive at the same
value are linked.  A value has at most 65 distinct fingerprints within one bit,
however many documents are copies of each other, and any two of them are close
enough to link; linking each to the smallest keeps the groups whole without
listing all pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.llm.rows import map_rows, read_whole
from lodestar.sources.storage import fresh_folder

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
BLOCK = 1 << 14


def simhash(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z.  Every
    shingle's XXH64 votes for the bits it has set; more than half wins.  A text
    with fewer words is one shingle; one without words (or null) gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    stops = (ends - 1).tolist()[words_per_shingle - 1 :] or [len(joined)]
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(stops), BLOCK):
        hashes = np.array(
            [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + BLOCK], stops[at : at + BLOCK], strict=False)],
            dtype="<u8",
        )
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(stops), bitorder="little").view("<u8")[0])


def simhash_fingerprints(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: key and ``fingerprint`` (bigint holding the 64 bits)."""
    key_type = docs.schema[key].dataType.simpleString()

    def process(columns):
        for k, value in zip(*columns, strict=True):
            bits = simhash(value, words_per_shingle)
            yield k, bits - (bits >> 63 << 64)

    return map_rows(docs.select(key, text), process, f"`{key}` {key_type}, fingerprint bigint")


def ball_masks(radius: int) -> list[int]:
    """All signed 64-bit masks with at most ``radius`` bits set."""
    masks = (reduce(lambda m, i: m | 1 << i, bits, 0) for n in range(radius + 1) for bits in combinations(range(64), n))
    return [m - (m >> 63 << 64) for m in masks]


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)``, a < b, that connect all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one distinct bigint column, ``fingerprint``; ``max_bits``
    must be even, so that all members of a ball are close to each other.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = F.lit(ball_masks(max_bits // 2))
    met = fingerprints.select(
        "fingerprint", F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("variant")
    )
    first = met.withColumn("a", F.min("fingerprint").over(Window.partitionBy("variant")))
    links = first.where("a < fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: later steps start from the files."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is its component's smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then so do its smaller ones.  Minima are
    aggregated before the join, so a node with many links is no single group.
    """
    edges = _stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        outer = _stored(outer, "links")
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = _stored(inner.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct(), "links")


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: key, ``fingerprint`` and ``component_id``.

    The component is named by the smallest key reachable over links of at most
    ``max_bits`` differing bits.  Null and empty texts share fingerprint 0 and
    link like any other; null keys never name a component unless it has no other.
    """
    marked = _stored(simhash_fingerprints(docs, key, text, words_per_shingle), "fingerprints")
    distinct = _stored(marked.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct")
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(roots, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(placed.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without near-duplicates: the row whose key names its component stays.

    Of several rows with that key one stays.  Rows without a key can't be told
    apart by it and all stay.
    """
    kept = groups.where(F.col("component_id") == F.col(key)).select(F.col(key).alias("_kept")).distinct()
    rows = docs.join(kept, F.col(key) == F.col("_kept"), "left").where(F.col("_kept").isNotNull() | F.col(key).isNull())
    own = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    return rows.withColumn("_kept", own).dropDuplicates([key, "_kept"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document of ``documents``.

    Returns doc_id, fingerprint (16 hex digits) and component_id.
    """
    groups = near_duplicate_groups(read_whole(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

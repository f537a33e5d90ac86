"""Document fingerprints from closed syncmers, in column expressions only.

A text becomes a sequence of short units that restart at every word.  Of all
runs of ``RUN`` units those are anchors whose smallest unit, by hash, stands at
one of the run's ends.  That depends on the run alone, so an edit changes only
the anchors that touch it, and texts with common passages have anchors in
common wherever the passages stand.  The fingerprint keeps every anchor whose hash
is below a fixed limit, one in ``ONE_IN``, and the ``KEPT`` smallest in any case, each
with its first position.  So it grows with the text, and a common passage shows in
texts of any length.  The share of common hashes, as far as both fingerprints
hold them all, estimates how much two texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.llm.rows import read_whole

#: Up to three ASCII characters of a word, or one other character.
UNIT = r"[\x21-\x7e]{1,3}|[^\x00-\x20\x7f]"
RUN = 4
KEPT = 64
ONE_IN = 8
#: Digits of an anchor's hash and of its position, counted in units.
HEX_DIGITS, PLACE_DIGITS = 8, 6


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def syncmer_anchors(text: Column) -> Column:
    """Hashes of the anchors of a text in their order, null where a run is none.

    A text with fewer units than a run is one anchor; one without units has none.
    """
    units = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), lambda u: F.xxhash64(u))

    def anchor(hashes: Column, first: Column, at: Column) -> Column:
        inner = [first, *(F.get(hashes, at + i) for i in range(1, RUN))]
        return F.when(F.least(*inner).isin(inner[0], inner[-1]) & inner[-1].isNotNull(), F.xxhash64(*inner))

    return _let(
        units,
        lambda h: F.when(F.size(h) >= RUN, F.transform(h, lambda first, at: anchor(h, first, at)))
        .when(F.size(h) > 0, F.array(F.xxhash64(F.array_join(h.cast("array<string>"), " "))))
        .otherwise(F.array().cast("array<bigint>")),
    )


def syncmer_fingerprint(text: Column) -> Column:
    """The kept anchors by hash, each as digits of its hash and first position, in one string."""
    places = 16**PLACE_DIGITS
    hashed = lambda a: F.shiftright(a, 4 * PLACE_DIGITS)

    def packed(anchor: Column, at: Column) -> Column:
        return F.shiftrightunsigned(anchor, 64 - 4 * HEX_DIGITS) * places + F.least(at, F.lit(places - 1))

    every = F.sort_array(F.array_compact(F.transform(syncmer_anchors(text), packed)))
    first = _let(every, lambda s: F.filter(s, lambda a, i: (i == 0) | (hashed(a) != hashed(F.get(s, i - 1)))))
    kept = F.filter(first, lambda a, i: (i < KEPT) | (hashed(a) < 16**HEX_DIGITS // ONE_IN))
    return F.array_join(F.transform(kept, lambda a: F.lpad(F.hex(a), HEX_DIGITS + PLACE_DIGITS, "0")), "")


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, from 0 to 1; two empty fingerprints are alike."""
    parts = lambda f: F.regexp_extract_all(f, F.lit(f"(.{{{HEX_DIGITS}}}).{{{PLACE_DIGITS}}}"), F.lit(1))
    limit = f"{16**HEX_DIGITS // ONE_IN - 1:0{HEX_DIGITS}X}"

    def complete_to(hashes: Column) -> Column:
        return F.when(F.size(hashes) < KEPT, "F" * HEX_DIGITS).otherwise(F.greatest(F.element_at(hashes, -1), F.lit(limit)))

    def share(s: Column) -> Column:
        up_to = F.least(complete_to(s["a"]), complete_to(s["b"]))
        both = F.size(F.filter(F.array_intersect(s["a"], s["b"]), lambda h: h <= up_to))
        return both / F.size(F.filter(F.array_union(s["a"], s["b"]), lambda h: h <= up_to))

    return F.when(a == b, F.lit(1.0)).otherwise(_let(F.struct(parts(a).alias("a"), parts(b).alias("b")), share))


def with_next_row(rows: DataFrame, key: str, columns: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller key; the last gets the first's.

    Keys are cut into ranges at quantiles.  Each range is sorted by itself, with
    a copy of the row that begins the next range at its end, so the rows move
    once and no task sees them all.  Of equal keys the order is that of the columns.
    """
    spark = rows.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = [i / partitions for i in range(1, partitions)] or [0.5]
    first, cuts = rows.agg(F.max(key), F.percentile_approx(key, at, 100 * partitions)).first()
    heads = sorted({first, *(cuts or [])} - {None}, reverse=True)  # each range's first key
    if not heads:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns})
    listed = F.lit(heads).cast("array<bigint>")
    own = F.size(F.filter(listed, lambda h: h >= F.coalesce(F.col(key), F.lit(heads[-1]))))
    before = F.when(own == 1, len(heads)).otherwise(own - 1)
    copies = F.array_compact(
        F.array(
            F.struct(own.alias("range"), F.lit(False).alias("copy")),
            F.when(F.array_contains(listed, F.col(key)), F.struct(before.alias("range"), F.lit(True).alias("copy"))),
        )
    )
    dealt = rows.withColumn("_at", F.explode(copies))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.desc_nulls_last(key), *columns)
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not _at.copy").drop("_at")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document of ``documents`` and of an edited version of it.

    In the edited text the last third gives way to the beginning of the next
    document (by descending doc_id, the first following the last).  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    likeness of the fingerprint to the edited text's and to the next document's.
    """
    docs = read_whole(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("fingerprint", syncmer_fingerprint(F.col("text")))
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - third), F.substr("next_text", F.lit(1), third))
    both = with_next_row(marked, "doc_id", ["text", "fingerprint"]).select(
        "doc_id", n_chars.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint"
    )
    done = both.withColumn("edited_fingerprint", syncmer_fingerprint(F.col("edited")))
    return done.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint_likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprint_likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )

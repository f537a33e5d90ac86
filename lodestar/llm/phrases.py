"""Phrases whose words occur together more often than by chance.

A phrase that occurs often enough is found in two passes.  The first deals the
hashes of all phrases over partitions, each with a Misra-Gries summary: a bounded
number of counters, all lowered when there are too many.  With more counters than
the partition's occurrences divided by the least count, what is lowered stays
below that count, so no frequent phrase is lost.  The second pass counts the
phrases left over exactly.

Tasks count what they read before they send it on, so a very common phrase is one
entry for each of them.  A phrase holds no rarer words than itself; tasks skip
phrases with rare words and, in the second pass, those that no summary kept.  Both
sets reach them as bit tables of a fixed size, whose false hits cost time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import read_whole
from lodestar.runtime import ship_to_executors
from lodestar.sources.storage import fresh_folder

LEAST_COUNT = 100
LONGEST = 5
REPORTED = 2000
#: Bytes of text that are counted together, unless a single text is longer.
SLICE_BYTES = 8_000_000
TABLE_BITS = 26
#: Most occurrences of phrases for each summary, on average.
SUMMARY_MASS = 1 << 23
#: Counters for each phrase that could be frequent.  One would do; more keep out those that nearly are.
SPARE_COUNTERS = 8
#: Most phrases whose counts a task holds before it sends them on.
HELD_PHRASES = 1 << 20

_SPACE, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Ids, pieces, different words and texts of all words; a text's end also ends a piece."""
    held = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*held, b""]).lower(), np.uint8)
    kinds = _KINDS[data]
    inside = kinds == 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    breaks = np.cumsum(kinds == _BREAK, dtype=np.int64)
    letters = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    offsets = np.append(letters[starts], letters[-1])
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside].tobytes())).dictionary_encode()
    ends = np.cumsum([len(t) + 1 for t in held], dtype=np.int64)
    return found.indices.to_numpy().astype(np.int64), breaks[starts], found.dictionary, np.searchsorted(ends, starts, side="right")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, tuple]]:
    """The words of bounded runs of texts, language by language."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).filter(pc.equal(langs.indices, number)).to_pylist()
            start = held = 0
            for n, text in enumerate(texts):
                held += len(text)
                if held >= SLICE_BYTES or n == len(texts) - 1:
                    yield lang, _words(texts[start : n + 1])
                    start, held = n + 1, 0


def _hashes(lang: str, names: pa.Array) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in names.to_pylist()), np.uint64, len(names))


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _phrase_hashes(lang: str, words: tuple, common: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: where its phrases of common words start, and their hashes."""
    ids, pieces, names, _ = words
    own = _hashes(lang, names)
    word, usable = own[ids], _in_table(common, own)[ids]
    at, hashes = np.flatnonzero(usable), word[usable]
    for length in range(2, LONGEST + 1):
        last = at + length - 1
        goes_on = last < len(ids)
        at, last, hashes = at[goes_on], last[goes_on], hashes[goes_on]
        goes_on = usable[last] & (pieces[last] == pieces[at])
        at, last, hashes = at[goes_on], last[goes_on], hashes[goes_on]
        hashes = (hashes ^ hashes >> np.uint64(29)) * _MIX + word[last]
        yield length, at, (hashes ^ hashes >> np.uint64(32)) * _MIX


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def lowered(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """At most ``capacity`` counters, and by how much all went down: the largest one that has no room."""
    if len(keys) <= capacity:
        return keys, counts, 0
    cut = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
    kept = counts > cut
    return keys[kept], counts[kept] - cut, int(cut)


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of 2^TABLE_BITS bits with those of the column ``hash`` set, made of its 4096 parts."""
    shift = 64 - TABLE_BITS
    parts = hashes.select(F.shiftrightunsigned("hash", shift).alias("bit")).distinct()
    size = 1 << TABLE_BITS - 3 - 12

    def fill(key, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros(size, np.uint8)
        for batch in rows:
            bit = batch.column("bit").to_numpy()
            np.bitwise_or.at(part, bit // 8 % size, (1 << bit % 8).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"part": [key[0].as_py()], "bits": [part.tobytes()]})

    fill.__annotations__ = {"key": tuple[pa.Scalar, ...], "rows": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    dealt = parts.withColumn("part", F.shiftright("bit", TABLE_BITS - 12))
    table = np.zeros((4096, size), np.uint8)
    for row in dealt.groupBy("part").applyInArrow(fill, "part bigint, bits binary").toLocalIterator():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, word, n, hash)`` for columns lang and text without nulls."""

    def run(batches):
        for lang, (ids, _, names, _) in _slices(batches):
            hashes = _hashes(lang, names).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(names), pa.string()), "word": names.cast(pa.string()), "n": np.bincount(ids, minlength=len(names)), "hash": hashes})

    counted = texts.mapInArrow(run, "lang string, word string, n bigint, hash bigint")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"), F.first("hash").alias("hash"))


def surviving_hashes(texts: DataFrame, common: np.ndarray, least: int, bits: int) -> DataFrame:
    """Hashes of phrases that the summaries keep, ``hash``; every phrase with ``least`` occurrences is among them.

    The first ``bits`` bits of a hash choose its summary, which knows it by the next 32.
    Phrases that share them count as one there, so none is lost.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)
    summaries = 1 << bits

    def count(batches):
        for lang, words in _slices(batches):
            hashes = np.concatenate([h for _, _, h in _phrase_hashes(lang, words, shared.value)])
            keys, counts = summed(hashes, np.ones(len(hashes), np.int64))
            ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(summaries + 1, dtype=np.uint64))
            keys = (keys >> np.uint64(32 - bits)).astype(np.uint32)
            used = np.flatnonzero(np.diff(ends))
            mass = np.add.reduceat(counts, ends[used]) if len(used) else []
            pieces = [slice(ends[p], ends[p + 1]) for p in used]
            # A summary's occurrences come first, since they decide on the number of its counters.
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.tile(used, 2), pa.int64()), "mass": pa.array([*mass, *[0] * len(used)], pa.int64()),
                "filled": pa.array([False] * len(used) + [True] * len(used), pa.bool_()),
                "keys": pa.array([b""] * len(used) + [keys[p].tobytes() for p in pieces], pa.binary()),
                "counts": pa.array([b""] * len(used) + [np.minimum(counts[p], 2**31 - 1).astype(np.int32).tobytes() for p in pieces], pa.binary()),
            })

    def merge(key, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass, keys, counts, waiting, size, missing = 0, np.zeros(0, np.uint32), np.zeros(0, np.int64), [], 0, 0
        for batch in rows:
            for filled, more, *counters in zip(*map(batch.column, ("filled", "mass", "keys", "counts")), strict=True):
                if not filled.as_py():
                    if waiting or len(keys):
                        raise ValueError("occurrences must come before counters")
                    mass += more.as_py()
                    continue
                waiting.append(tuple(np.frombuffer(c.as_buffer(), t) for c, t in zip(counters, (np.uint32, np.int32), strict=True)))
                size += len(waiting[-1][0])
                if size > max(len(keys), 1 << 20):
                    keys, counts, cut = lowered(*summed(*map(np.concatenate, zip((keys, counts), *waiting, strict=True))), SPARE_COUNTERS * mass // least + 1)
                    waiting, size, missing = [], 0, missing + cut
        keys, counts, cut = lowered(*summed(*map(np.concatenate, zip((keys, counts), *waiting, strict=True))), SPARE_COUNTERS * mass // least + 1)
        enough = counts + missing + cut >= least  # no phrase occurs more often than its counter and all that was taken off
        hashes = (np.uint64(key[0].as_py() << 32) | keys[enough]) << np.uint64(32 - bits)
        yield pa.RecordBatch.from_pydict({"hash": hashes.astype(np.int64), "counter": counts[enough].astype(np.int64)})

    merge.__annotations__ = {"key": tuple[pa.Scalar, ...], "rows": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    dealt = texts.mapInArrow(count, "part bigint, mass bigint, filled boolean, keys binary, counts binary")
    first = dealt.repartition("part").sortWithinPartitions("part", "filled")
    return first.groupBy("part").applyInArrow(merge, "hash bigint, counter bigint")


def _added_up(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of phrases with those of equal ones added up, as far as ``HELD_PHRASES`` of them allow."""
    held, waiting, size = None, [], 0

    def merged() -> pa.Table:
        table = pa.Table.from_batches(waiting)
        table = table if held is None else pa.concat_tables([held, table])
        return table.group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(table.column_names)

    for batch in counts:
        waiting.append(batch)
        size += len(batch)
        if size >= HELD_PHRASES // 4:
            held, waiting, size = merged(), [], 0
            if len(held) >= HELD_PHRASES:
                yield from held.to_batches(1 << 16)
                held = None
    if waiting:
        held = merged()
    if held is not None:
        yield from held.to_batches(1 << 16)


def phrase_counts(texts: DataFrame, common: np.ndarray, kept: np.ndarray) -> DataFrame:
    """Exact ``(lang, phrase, words, n)`` of phrases whose hashes are in ``kept``.

    Every task sends each of its phrases, so there is one task for each core,
    however many texts there are, and it adds up its counts first.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((common, kept))

    def count(batches):
        for lang, words in _slices(batches):
            ids, _, names, _ = words
            for length, at, hashes in _phrase_hashes(lang, words, shared.value[0]):
                at = at[_in_table(shared.value[1], hashes)]
                same = ids[at]
                for n in range(1, length):  # number the different phrases, a word more each time
                    _, same = np.unique(same * len(names) + ids[at + n], return_inverse=True)
                _, first, n = np.unique(same, return_index=True, return_counts=True)
                parts = [names.take(pa.array(ids[at[first] + k])) for k in range(length)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "phrase": phrases, "words": pa.array([length] * len(n), pa.int32()), "n": pa.array(n, pa.int64())})

    def run(batches):
        yield from _added_up(count(batches))

    counted = texts.coalesce(context.defaultParallelism).mapInArrow(run, "lang string, phrase string, words int, n bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of 2 to ``LONGEST`` words with ``least`` occurrences in a language, and how tightly they hold.

    Returns lang, phrase, a (its occurrences), l and r (those of the two parts at
    its weakest cut), n (all words of the language) and score, floor(1000 a n / (l r)).
    Phrases inside a longer one that is as frequent are left out.  Null texts count
    as empty, null languages as 'und'; repeated rows count each time.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = fresh_folder(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("length(text) > 0")
    every_word = stored(word_counts(texts), "phrase-words")
    common_words = every_word.where(F.col("n") >= least)
    common = _bit_table(common_words)
    mass = (LONGEST - 1) * (common_words.agg(F.sum("n")).first()[0] or 0)
    summaries = max(spark.sparkContext.defaultParallelism, mass // SUMMARY_MASS + 1)
    bits = (summaries - 1).bit_length()
    kept = _bit_table(stored(surviving_hashes(texts, common, least, bits), "phrase-summaries"))
    phrases = stored(phrase_counts(texts, common, kept).where(F.col("n") >= least), "phrase-counts")

    parts = phrases.select("lang", "phrase", "n").unionByName(common_words.select("lang", F.col("word").alias("phrase"), "n"))
    side = lambda name, count: parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    totals = every_word.groupBy("lang").agg(F.sum("n").alias("n"))
    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({
        "left": F.array_join(F.slice(split, 1, F.col("cut")), " "),
        "right": F.array_join(F.slice(split, F.col("cut") + 1, F.col("words")), " "),
    })
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang").withColumns(
        {"_over": (whole("a") * F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,0)") * whole("n"), "_under": whole("l") * whole("r")}
    )
    weakest = scored.withColumn("score", F.expr("_over div _under")).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("_cut")
    )
    # A longer phrase as frequent as one inside it is so, too, with one word more.
    shorter = F.explode(F.array(F.array_join(F.slice(split, 1, F.col("words") - 1), " "), F.array_join(F.slice(split, 2, F.col("words") - 1), " ")))
    inside = phrases.where("words > 2").select("lang", shorter.alias("phrase"), F.col("n").alias("a")).distinct()
    return weakest.join(inside, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 tightest phrases of each language of ``documents``: lang, rank, phrase, a, l, r, n, score."""
    found = collocations(read_whole(spark, tables_dir, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= REPORTED)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

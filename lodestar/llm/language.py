"""Language identification by compression.

Every language gets a few raw-content zstandard dictionaries of equal size, cut
from labelled texts.  A text is encoded with the first dictionary of each
language, and the language that needs the fewest bytes wins.  While the best
two are closer than ``min_margin``, the next dictionaries are tried as well and
the bytes add up.  Whole texts are scored, in pieces of ``PIECE_BYTES`` that are
compressed on their own, so a text of any length needs constant memory.

A text is *rejected* when it is null, has no letter, or when after the last
dictionary the runner-up still needs less than ``min_margin`` more bytes than
the winner, relative to the winner's size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.llm.rows import keep_rows, map_rows, read_whole

UNDETERMINED = "und"
#: Distinct labelled texts used for each language, and the characters cut from each.
SAMPLES_PER_LANGUAGE = 300
SAMPLE_CHARS = 320
DICTIONARIES = 4
DICTIONARY_BYTES = 16384
PIECE_BYTES = 4096
#: Least relative gap between the best two languages; below it a text is rejected.
#: Nearly all texts of random letters or in a language without a dictionary stay
#: below, and most that are half in one language and half in another.
MIN_MARGIN = 0.03
#: Put before each text.  The coder stores what doesn't shrink as it is, so a text
#: of one or two words would otherwise take as many bytes in every language.
LEAD = b" " * 64
#: Optimal parsing with three-byte matches: short words of a language count.
CODER = {
    "window_log": 17, "hash_log": 14, "chain_log": 14, "search_log": 2,
    "min_match": 3, "target_length": 0, "strategy": zstandard.STRATEGY_BTOPT,
}


class CompressionClassifier:
    """Picks the language whose dictionaries compress a text best.

    ``contents`` maps a language to the bytes of its dictionaries.
    """

    def __init__(self, contents: dict[str, Sequence[bytes]]):
        settings = zstandard.ZstdCompressionParameters(**CODER)
        self.coders = {}
        for language in sorted(contents):
            self.coders[language] = []
            for content in contents[language]:
                primed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                primed.precompute_compress(compression_params=settings)
                self.coders[language].append(zstandard.ZstdCompressor(compression_params=settings, dict_data=primed))

    def classify(self, text: str | None, min_margin: float = MIN_MARGIN) -> tuple[str, float, float]:
        """``(language, score, margin)``; ties go to the first language by name.

        The margin is the runner-up's size over the winner's, minus one.  The
        score is 0 for a tie and nears 1 as the gap in bytes grows.
        """
        if text is None or not self.coders or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        data = LEAD + text.lower().encode("utf-8", "replace")
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = dict.fromkeys(self.coders, 0)
        for tried in range(1, DICTIONARIES + 1):
            for language, coders in self.coders.items():
                sizes[language] += sum(len(coders[tried - 1].compress(piece)) for piece in pieces)
            (best, winner), *rest = sorted((size, language) for language, size in sizes.items())
            if not rest:
                return winner, 1.0, 1.0
            gap = rest[0][0] - best
            if gap and gap >= min_margin * best:
                break
        return winner, 1.0 - 2.0 ** (-gap / tried), gap / best


def dictionary_contents(samples: Iterable[tuple[str, str]]) -> dict[str, list[bytes]]:
    """Deal the distinct sample texts of each language over its dictionaries."""
    texts = defaultdict(dict)
    for language, text in samples:
        texts[language][text.lower()] = None
    return {
        language: [
            "\n".join(list(own)[i::DICTIONARIES] or own).encode("utf-8", "replace")[:DICTIONARY_BYTES]
            for i in range(DICTIONARIES)
        ]
        for language, own in texts.items()
    }


def fit_language_classifier(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLES_PER_LANGUAGE
) -> dict[str, list[bytes]]:
    """Dictionary contents from at most ``per_language`` distinct labelled texts of each language.

    Texts are taken in the order of a hash of their content, so the choice
    does not depend on how the rows are stored.  Rows without text or label
    are left out; an empty table gives an empty model.
    """
    order = Window.partitionBy("lang").orderBy("h", "cut")
    usable = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and length(text) > 0"
    )
    h = F.xxhash64("text")
    last = F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)
    cuts = usable.select("lang", h.alias("h"), F.substring("text", F.pmod(h, last) + 1, F.lit(SAMPLE_CHARS)).alias("cut"))
    chosen = cuts.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    rows = chosen.select("lang", "h", "cut").collect()
    return dictionary_contents((r.lang, r.cut) for r in sorted(rows, key=lambda r: (r.lang, r.h, r.cut)))


_BUILT: list[tuple[dict, CompressionClassifier]] = []


def _classifier(contents: dict[str, list[bytes]]) -> CompressionClassifier:
    """The classifier of these dictionaries, built once in each Python worker."""
    if not _BUILT or _BUILT[0][0] != contents:
        _BUILT[:] = [(contents, CompressionClassifier(contents))]
    return _BUILT[0][1]


def identify_languages(
    docs: DataFrame, contents: dict[str, list[bytes]], key: str = "doc_id", text: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """One row per document: key, ``lang_pred``, ``score``, ``margin``, ``rejected``."""
    key_type = docs.schema[key].dataType.simpleString()

    def process(columns):
        classifier = _classifier(contents)
        for k, value in zip(*columns, strict=True):
            language, score, margin = classifier.classify(value, min_margin)
            yield k, language, score, margin, margin == 0 or margin < min_margin

    schema = f"`{key}` {key_type}, lang_pred string, score double, margin double, rejected boolean"
    return map_rows(docs.select(key, text), process, schema)


def drop_unclear_languages(
    docs: DataFrame, contents: dict[str, list[bytes]], text: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """``docs`` without the rows that :func:`identify_languages` rejects."""

    def clear(value: str | None) -> bool:
        margin = _classifier(contents).classify(value, min_margin)[2]
        return margin > 0 and margin >= min_margin

    return keep_rows(docs, text, clear)


def crc_fold(key: str, folds: int) -> Column:
    """``crc32`` of the key as text, modulo ``folds``: a fold that every run repeats."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of ``documents``.

    Dictionaries come from the documents outside the held-out third (``held_out``
    marks those inside).  Returns doc_id, held_out, lang_pred, score, margin, rejected.
    """
    docs = read_whole(spark, tables_dir, "documents")
    contents = fit_language_classifier(docs.where(F.coalesce(crc_fold("doc_id", 3), F.lit(0)) != 1))
    found = identify_languages(docs, contents)
    return found.select(
        "doc_id", F.coalesce(crc_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )

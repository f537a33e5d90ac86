"""Encoding and decoding with SentencePiece vocabularies of the merge type.

A word starts as single characters.  Its agenda holds the pairs of neighbours
that together are a piece, the best score first and the leftmost among equals.
The pair on top is joined, which changes the pairs on both its sides, until no
pair is left.  The agendas of short words are columns of one array, and all
advance by a pair at a time; that of a long word is a heap, so a word of n
characters takes n log n steps.

Text is cut where no piece of the vocabulary reaches across, so the words on
both sides can't influence each other, and each different word of a slice of
rows is encoded once.  These words are then checked against the sentencepiece
library in one call, so that a vocabulary of another type stops the job instead
of giving wrong ids.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.rows import map_rows, read_whole

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
#: Characters of text that are encoded together, unless a single text is longer.
SLICE_CHARACTERS = 4_000_000
#: Words up to the last length have their agenda in an array with others up to the same length.
SHORT_WORDS = (8, 16, 32)

_NEVER = np.iinfo(np.int32).max


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("lodestar-mark-bytes", _one_mark_per_byte)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


class Encoded(NamedTuple):
    """Encoded texts: the ids of each different word, the words in use, and their number in each text."""

    ids: pa.ListArray
    words: pa.Array
    counts: np.ndarray


class PieceCoder:
    """Encoder and decoder for one model file's bytes."""

    def __init__(self, model: bytes):
        library = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = library.id_to_piece(list(range(library.get_piece_size())))
        self.byte_of = {i: int(p[3:5], 16) for i, p in enumerate(pieces) if library.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.byte_of.items()}
        self.hidden = {i for i in range(len(pieces)) if library.is_control(i)}
        self.unknown = library.unk_id()
        self.unknown_text = library.decode([self.unknown])
        named = self.hidden | {self.unknown} | set(self.byte_of)
        self.id_of = {p: i for i, p in enumerate(pieces) if i not in named}
        self.shown = {i: p.replace(BLANK, " ") for p, i in self.id_of.items()}
        self.decimals = pa.array(list(map(str, range(len(pieces)))))
        self.displays = pa.array([self.shown.get(i, "") for i in range(len(pieces))])

        scores = {p: library.get_score(i) for p, i in self.id_of.items()}
        order = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.place = {p: order[score] for p, score in scores.items()}
        self.letter_ids = np.full(0x110000, -1, np.int32)
        for piece, i in self.id_of.items():
            if len(piece) == 1:
                self.letter_ids[ord(piece)] = i
        self._stride = len(pieces) + 1
        pairs = sorted(
            (self._pair(self.id_of[p[:n]], self.id_of[p[n:]]), self.place[p], i)
            for p, i in self.id_of.items() for n in range(1, len(p)) if p[:n] in self.id_of and p[n:] in self.id_of
        )
        self._pairs, self._places, self._joined = (np.array(c, t) for c, t in zip(zip(*pairs, strict=True), (np.int64, np.int32, np.int32), strict=True))
        self._kinds = self._finest_kinds()
        self._apart = next(c for c in map(chr, range(1, 0x110000)) if self.letter_ids[ord(c)] < 0 and not any(c in p for p in self.id_of))

    # -- cutting text into words

    def _finest_kinds(self) -> np.ndarray:
        """A kind for each character, 0 for blanks, such that no piece reaches across a cut between kinds."""
        fine = np.array([1 if unicodedata.category(chr(c))[0] in "LM" else 2 for c in range(0x110000)], np.uint8)
        fine[ord(BLANK)] = 0
        for kinds in (fine, np.minimum(fine, 1), np.zeros_like(fine)):
            if not any(self._cuts(kinds[_code_points(piece)]).any() for piece in self.id_of):
                break
        return kinds

    @staticmethod
    def _cuts(kinds: np.ndarray) -> np.ndarray:
        """Whether a word ends after each character but the last; blanks belong to the word after them."""
        return (kinds[1:] != kinds[:-1]) & (kinds[:-1] != 0)

    def _words(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of normalized texts, and how many each text has."""
        whole = "".join(texts)
        points = _code_points(whole)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        first = np.zeros(len(points) + 1, bool)
        first[1:-1] = self._cuts(self._kinds[points]) if len(points) else False
        first[0] = first[ends] = True
        starts = np.flatnonzero(first)
        width = 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)
        offsets = np.concatenate([[0], np.cumsum(width)])[starts].astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(offsets), pa.py_buffer(whole.encode()))
        return words.dictionary_encode(), np.diff(np.searchsorted(starts, ends), prepend=0)

    # -- joining symbols

    def _pair(self, left, right):
        return (left + 1) * self._stride + right + 1

    def _look_up(self, left: np.ndarray, right: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Agenda entries (place, then start) of pairs of ids, and the ids of the joined pieces."""
        pair = self._pair(left.astype(np.int64), right)
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._places[at] * SHORT_WORDS[-1] + start, _NEVER), self._joined[at]

    def _join_together(self, ids: np.ndarray) -> np.ndarray:
        """Encode the short words in the columns of ``ids``, padded with -1; joined symbols leave a -1.

        The last row holds no symbol and stands for both ends of a word.
        """
        size = len(ids) - 1
        rows = np.arange(size + 1, dtype=np.int32)[:, None]
        after = np.broadcast_to(np.minimum(rows + 1, size), ids.shape).copy()
        before = np.broadcast_to(np.where(rows > 0, rows - 1, size), ids.shape).copy()
        agenda, joined = self._look_up(ids, np.concatenate([ids[1:], ids[-1:]]), rows)
        while (words := np.flatnonzero((top := agenda.min(axis=0)) != _NEVER)).size:
            start = top[words] % SHORT_WORDS[-1]
            middle, previous = after[start, words], before[start, words]
            following = after[middle, words]
            ids[start, words] = joined[start, words]
            ids[middle, words], agenda[middle, words] = -1, _NEVER
            after[start, words], before[following, words] = following, start
            for left, right in ((start, following), (previous, start)):
                agenda[left, words], joined[left, words] = self._look_up(ids[left, words], ids[right, words], left)
        return ids

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of any length and with any characters."""
        size, place = len(word), self.place.get
        end = [*range(1, size + 1), 0]  # of the symbol that starts here; 0 once it was joined to the one before
        before = list(range(-1, size))  # start of the symbol before
        agenda = [(at, i, i + 2) for i in range(size - 1) if (at := place(word[i : i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, start, stop = heappop(agenda)
            middle = end[start]
            if not middle or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            if start and (at := place(word[before[start] : stop])) is not None:
                heappush(agenda, (at, before[start], stop))
            if stop < size and (at := place(word[start : end[stop]])) is not None:
                heappush(agenda, (at, start, end[stop]))
        ids, start = [], 0
        while start < size:
            piece = word[start : end[start]]
            if piece in self.id_of:
                ids.append(self.id_of[piece])
            else:
                ids.extend([self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown])
            start = end[start]
        return ids

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        ids = self.letter_ids[_code_points("".join(words.to_pylist()))]
        starts = np.cumsum(lengths) - lengths
        plain = np.minimum.reduceat(ids, starts) >= 0 if len(ids) else np.zeros(0, bool)
        done, shortest = [], 0
        for longest in SHORT_WORDS:
            which = np.flatnonzero(plain & (lengths > shortest) & (lengths <= longest))
            rows = np.arange(longest + 1)[:, None]
            inside = rows < lengths[which]
            joined = self._join_together(np.where(inside, ids[np.where(inside, starts[which] + rows, 0)], -1)).T if len(which) else np.zeros((0, 1), np.int32)
            done.append((which, (joined >= 0).sum(axis=1), joined[joined >= 0]))
            shortest = longest
        which = np.flatnonzero(~plain | (lengths > shortest))
        others = [self.encode_word(word) for word in words.take(pa.array(which)).to_pylist()]
        done.append((which, np.array(list(map(len, others)), np.int64), np.array([i for w in others for i in w], np.int32)))
        which, counts, found = (np.concatenate(c) for c in zip(*done, strict=True))
        return _lists(pa.array(found, pa.int32()), counts).take(pa.array(np.argsort(which)))

    def check(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Fail unless the library gives the same ids for these words.

        They go to it in texts of some words each, with a character before each
        word that is in no piece.
        """
        texts = [self._apart + self._apart.join(words[n : n + 100].to_pylist()) for n in range(0, len(words), 100)]
        given = np.fromiter(chain.from_iterable(self.library.encode(texts, num_threads=1)), np.int32)
        counts, number = pc.list_value_length(ids).to_numpy(), np.arange(len(words))
        blank, apart = len(self.encode_word(BLANK)), len(self.encode_word(self._apart))
        others = (number // 100 + 1) * blank + (number + 1) * apart  # ids in front of each word's that aren't a word's
        own = ids.flatten().to_numpy()
        at = np.arange(len(own)) + np.repeat(others, counts)
        if len(words) and (len(given) != len(own) + others[-1] or not np.array_equal(given[at], own)):
            raise ValueError("the library encodes these words otherwise: this vocabulary is not of the merge type")

    def encode_texts(self, texts: list[str | None]) -> Encoded:
        words, counts = self._words([self.library.normalize(t or "") for t in texts])
        ids = self.encode_words(words.dictionary)
        self.check(words.dictionary, ids)
        return Encoded(ids, words.indices, counts)

    # -- ids to text

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the blank that encoding put before it.

        Bytes that form no character come out as one replacement mark each.
        """
        ids = list(ids)
        first = next((i for i in ids if i not in self.hidden), self.unknown)
        text = self._display(ids)
        return text.removeprefix(" ") if first in self.shown else text

    def _display(self, ids: list[int]) -> str:
        parts: list[str] = []
        pending = bytearray()
        for i in ids:
            if i in self.byte_of:
                pending.append(self.byte_of[i])
                continue
            if pending:
                parts.append(pending.decode("utf-8", "lodestar-mark-bytes"))
                pending.clear()
            parts.append(self.unknown_text if i == self.unknown else self.shown.get(i, ""))
        parts.append(pending.decode("utf-8", "lodestar-mark-bytes"))
        return "".join(parts)

    def displayed_words(self, ids: pa.ListArray) -> pa.Array:
        """The text of each word; a character's bytes never lie in two words."""
        text = pc.binary_join(_lists(self.displays.take(ids.flatten()), pc.list_value_length(ids).to_numpy()), "")
        unusual = pc.equal(pc.binary_length(self.displays), 0).take(ids.flatten()).to_numpy(zero_copy_only=False)
        rows = np.unique(pc.list_parent_indices(ids).to_numpy()[unusual])
        mask = np.zeros(len(ids), bool)
        mask[rows] = True
        return pc.replace_with_mask(text, pa.array(mask), pa.array([self._display(w) for w in ids.take(pa.array(rows)).to_pylist()], pa.string()))


def model_bytes(path: str | None = None) -> bytes:
    """Content of a model file; by default the merge-type one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _slices(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts with about ``SLICE_CHARACTERS`` together."""
    start = held = 0
    for n, text in enumerate(texts):
        held += len(text or "")
        if held >= SLICE_CHARACTERS or n == len(texts) - 1:
            yield slice(start, n + 1)
            start, held = n + 1, 0


def _map_keyed(
    df: DataFrame, model: bytes, convert: Callable[[PieceCoder, list], Iterable[tuple]], schema: str
) -> DataFrame:
    """Key and converted columns for each row of a key and a value."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    key_type = df.schema[0].dataType.simpleString()
    coder: list[PieceCoder] = []

    def process(columns):
        if not coder:
            coder.append(PieceCoder(shared.value))
        keys, values = columns
        for part in _slices(values):
            for key, row in zip(keys[part], convert(coder[0], values[part]), strict=True):
                yield key, *row

    return map_rows(df, process, f"`{df.columns[0]}` {key_type}, {schema}", 4096)


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``ids array<int>``.

    Null and empty texts have no ids.  Repeated rows and keys keep their own
    rows; other columns are left out.
    """

    def convert(coder, texts):
        ids, words, counts = coder.encode_texts(texts)
        used = ids.take(words)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(used).to_numpy())])[np.concatenate([[0], np.cumsum(counts)])]
        return [(i,) for i in _lists(used.flatten(), np.diff(ends)).to_pylist()]

    return _map_keyed(docs.select(key, text), model, convert, "ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per document: key and the ``text`` of its ids; null ids give an empty text."""
    return _map_keyed(encoded.select(key, ids), model, lambda coder, rows: [(coder.decode(r or []),) for r in rows], "text string")


def document_round_trips(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document of ``documents`` and digest both results.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded text).  Null texts count as empty.
    """

    def convert(coder, texts):
        ids, words, counts = coder.encode_texts(texts)
        sizes = pc.list_value_length(ids)
        decimals = pc.binary_join(_lists(coder.decimals.take(ids.flatten()), sizes.to_numpy()), ",")
        tokens = np.concatenate([[0], np.cumsum(sizes.take(words).to_numpy(), dtype=np.int64)])
        totals = np.diff(tokens[np.concatenate([[0], np.cumsum(counts)])])
        joined = (pc.binary_join(_lists(t.take(words), counts), mark) for t, mark in ((decimals, ","), (coder.displayed_words(ids), "")))
        for total, id_text, text in zip(totals.tolist(), *(j.to_pylist() for j in joined), strict=True):
            yield total, *(hashlib.sha256(t.encode()).hexdigest() for t in (id_text, text.removeprefix(" ")))

    docs = read_whole(spark, tables_dir, "documents").select("doc_id", "text")
    return _map_keyed(docs, model_bytes(model), convert, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")

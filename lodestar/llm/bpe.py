"""Byte-pair encoding as a bounded-lookahead transducer, and its decoder.

A merge never crosses a boundary of the final tokens, so what stands left of
such a boundary is encoded exactly as if the text ended there.  No token is
longer than ``lookahead`` symbols (found from the merge list), hence some
boundary lies in any stretch of that length.  The transducer keeps the last
token of every prefix; once the prefixes that end in the newest ``lookahead``
symbols all go back to one boundary, the tokens before it can't change any more
and are emitted.  Memory stays constant however long a word is.

Text is first cut as the tokenizer file asks (normalization, split pattern).
Units between white space repeat a lot, so their results are kept in a bounded
dictionary, which changes speed only.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import regex
from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.rows import map_rows, read_whole

TOKENIZER_FILE = "word_bpe_49k.json"
KEPT_UNITS = 300_000
#: Longer units are encoded anew each time.
KEPT_LENGTH = 64

# What the byte-level split uses when the file names no pattern of its own.
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# str.split() also cuts at these controls, which aren't white space to the pattern.
_CONTROLS = re.compile("[\x1c-\x1f]")
_NONE = 1 << 62
_NOT_SPACE = regex.compile(r"[^\p{White_Space}]+")


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Tokenizer:
    """Encoder and decoder for one tokenizer file's text (JSON of a BPE model)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = self.vocabulary
        # Pairs and results are packed into single numbers, so that comparing them compares ranks.
        self.merges = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.text_of = {i: t for t, i in (*ids.items(), *self.special.items())}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        steps = (spec.get("normalizer") or {}).get("normalizers", [spec["normalizer"]] if spec.get("normalizer") else [])
        kinds = {s["type"] for s in steps}
        if unknown := kinds - {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"unsupported normalizers: {sorted(unknown)}")
        self.composes, self.lowers = "NFC" in kinds, "Lowercase" in kinds
        pattern = re.search(r'"Regex": ("(?:[^"\\]|\\.)*")', json.dumps(spec.get("pre_tokenizer"), ensure_ascii=False))
        self.pattern = regex.compile(json.loads(pattern[1]) if pattern else _BYTE_LEVEL_PATTERN)
        self.drops_space = pattern is not None
        self.byte_decoder = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        self.alphabet = _byte_alphabet()
        self._inner = [ids.get(c, -1) for c in self.alphabet]
        self._final = [ids.get(c + self.suffix, -1) for c in self.alphabet]
        self._byte_of = {c: b for b, c in enumerate(self.alphabet)}
        self.lookahead = max(map(self._symbols, self.vocabulary))
        self._beside: dict[tuple[int | None, int], bool] = {}

    def _symbols(self, token: str) -> int:
        return len(token.removesuffix(self.suffix)) if self.suffix else len(token)

    # -- merging

    def _merged(self, ids: list[int]) -> list[int]:
        """Apply the earliest possible merge, leftmost first, until none is left."""
        merge = self.merges.get
        ids = list(ids)
        found = [merge(a << 32 | b, _NONE) for a, b in pairwise(ids)]
        while found and (best := min(found)) != _NONE:
            i = found.index(best)
            token = ids[i] = best & 0xFFFFFFFF
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = merge(ids[i - 1] << 32 | token, _NONE)
            if i < len(found):
                found[i] = merge(token << 32 | ids[i + 1], _NONE)
        return ids

    def _letters(self, token: int) -> list[int]:
        text = self.text_of[token]
        body = text.removesuffix(self.suffix) if self.suffix else text
        letters = list(body)
        if len(body) < len(text):
            letters[-1] += self.suffix
        return [self.vocabulary[c] for c in letters]

    def _stand_together(self, before: int | None, token: int) -> bool:
        """Whether ``token`` can follow ``before`` without any merge across or inside."""
        known = self._beside.get((before, token))
        if known is None:
            if len(self._beside) > KEPT_UNITS:
                self._beside.clear()
            want = [token] if before is None else [before, token]
            known = self._beside[before, token] = self._merged([s for t in want for s in self._letters(t)]) == want
        return known

    def stream(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one word given symbol by symbol, each emitted once it is settled."""
        reach = self.lookahead
        text = ""  # symbols since the last settled boundary
        last: list[tuple[int, int]] = []  # of each prefix of text: where its last token starts, and the token
        settled: int | None = None

        def add(final: str) -> None:
            end = len(text)
            for start in range(end - 1, max(-1, end - 1 - reach), -1):
                token = self.vocabulary.get(text[start:end] + final)
                if token is not None and self._stand_together(last[start - 1][1] if start else settled, token):
                    last.append((start, token))
                    return
            raise ValueError("the vocabulary lacks a symbol of this text")

        def tokens(end: int) -> list[int]:
            found = []
            while end:
                end, token = last[end - 1]
                found.append(token)
            return found[::-1]

        for n, symbol in enumerate(symbols):
            if n:
                add("")
                if len(last) >= 8 * reach:
                    ends = set(range(len(last) - reach + 1, len(last) + 1))
                    while len(ends) > 1:
                        ends.add(last[max(ends) - 1][0])
                        ends.remove(max(ends))
                    if cut := ends.pop():
                        done = tokens(cut)
                        yield from done
                        settled = done[-1]
                        text = text[cut:]
                        last = [(start - cut, token) for start, token in last[cut:]]
            text += symbol
        if text:
            add(self.suffix)
            yield from tokens(len(text))

    # -- text to ids

    def _piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "surrogatepass")
        if len(data) > 4 * self.lookahead:
            return list(self.stream(self.alphabet[b] for b in data))
        return self._merged([*map(self._inner.__getitem__, data[:-1]), self._final[data[-1]]])

    def unit_ids(self, unit: str) -> list[int]:
        """Ids of one unit of :meth:`units`."""
        if unit in self.special:
            return [self.special[unit]]
        if not self.drops_space or (unit.isascii() and unit.isalpha()):
            return self._piece(unit)
        return [i for piece in self.pattern.findall(unit) for i in self._piece(piece)]

    def units(self, text: str) -> Iterator[list[str]]:
        """Cut a text into units that are encoded independently."""
        sections = self._special.split(text) if self.special and any(s in text for s in self.special) else [text]
        for at, section in enumerate(sections):
            if at % 2:
                yield [section]
                continue
            if self.composes and not unicodedata.is_normalized("NFC", section):
                section = unicodedata.normalize("NFC", section)
            if self.lowers:
                section = section.replace("Σ", "σ").lower()
            if not self.drops_space:
                yield self.pattern.findall(section)
            elif _CONTROLS.search(section):
                yield _NOT_SPACE.findall(section)
            else:
                yield section.split()

    def encode(self, text: str | None) -> list[int]:
        return [i for units in self.units(text or "") for unit in units for i in self.unit_ids(unit)]

    # -- ids to text

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, piece by piece.

        With a byte-level decoder the bytes of each token go through an
        incremental UTF-8 state machine; else tokens are shown with a blank between.
        """
        if not self.byte_decoder:
            for n, i in enumerate(ids):
                yield " " * (n > 0) + self.text_of[i]
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.text_of[i]
            in_bytes = token not in self.special and all(c in self._byte_of for c in token)
            yield state.decode(bytes(self._byte_of[c] for c in token) if in_bytes else token.encode())
        yield state.decode(b"", final=True)


class Rendered(dict):
    """Units of a tokenizer with what ``render`` makes of their ids.

    At most ``2 * KEPT_UNITS`` stay: when the newer half is full, it replaces the
    older one, from which units in use come back.  ``join`` puts together what
    was made of neighbouring ids, so that a word is encoded once whatever
    punctuation it stands next to.
    """

    def __init__(self, tokenizer: Tokenizer, render: Callable[[list[int]], object], join: Callable[[list], object]):
        super().__init__()
        self.tokenizer, self.render, self.join = tokenizer, render, join
        self.older: dict[str, object] = {}

    def __missing__(self, unit: str):
        value = self.older.pop(unit, None)
        if value is None:
            own = self.tokenizer
            plain = not own.drops_space or unit.isalpha() or unit in own.special or len(unit) > KEPT_LENGTH
            pieces = [unit] if plain else own.pattern.findall(unit)
            value = self.join([self[p] for p in pieces]) if len(pieces) > 1 else self.render(own.unit_ids(unit))
        if len(unit) <= KEPT_LENGTH:
            if len(self) >= KEPT_UNITS:
                self.older = dict(self)
                self.clear()
            self[unit] = value
        return value

    def of(self, text: str | None) -> list:
        return [self[unit] for units in self.tokenizer.units(text or "") for unit in units]


_LOADED: dict[str, Tokenizer] = {}


def loaded(definition: str) -> Tokenizer:
    """The tokenizer of a definition, built once in each process."""
    mark = hashlib.sha256(definition.encode()).hexdigest()
    if mark not in _LOADED:
        _LOADED[mark] = Tokenizer(definition)
    return _LOADED[mark]


def tokenizer_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``ids array<int>``.  Null texts give no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key_type = docs.schema[key].dataType.simpleString()
    cache: list[Rendered] = []

    def process(columns):
        units = cache[0] if cache else cache.append(Rendered(loaded(shared.value), tuple, lambda parts: sum(parts, ()))) or cache[0]
        for k, value in zip(*columns, strict=True):
            yield k, [i for ids in units.of(value) for i in ids]

    return map_rows(docs.select(key, text), process, f"`{key}` {key_type}, ids array<int>", 64)


def decode_documents(encoded: DataFrame, definition: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per document: key and ``text`` decoded from its ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    key_type = encoded.schema[key].dataType.simpleString()

    def process(columns):
        for k, value in zip(*columns, strict=True):
            yield k, "".join(loaded(shared.value).decode(value or []))

    return map_rows(encoded.select(key, ids), process, f"`{key}` {key_type}, text string", 64)


def document_round_trips(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document of ``documents`` and digest both results.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by blanks)
    and decoded_sha256 (of the decoded text).  Null texts count as empty.
    """
    docs = read_whole(spark, tables_dir, "documents")
    shared = spark.sparkContext.broadcast(tokenizer_definition(tokenizer))
    cache: list[Rendered] = []

    def process(columns):
        if not cache:
            own = loaded(shared.value)
            if own.byte_decoder:
                raise ValueError("characters can span units with a byte-level decoder: use decode_documents")
            cache.append(
                Rendered(own, lambda ids: (" ".join(map(str, ids)), "".join(own.decode(ids))), lambda p: tuple(map(" ".join, zip(*p, strict=True))))
            )
        for k, value in zip(*columns, strict=True):
            shown = [u for u in cache[0].of(value) if u[0]]
            ids = " ".join([u[0] for u in shown])
            digests = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in (ids, " ".join([u[1] for u in shown]))]
            yield k, ids.count(" ") + 1 if ids else 0, *digests

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_rows(docs.select("doc_id", "text"), process, schema)

"""Secrets in text: known forms, and strings that a primed compressor can't shorten.

Assignments to secret-like names, access key ids and long hexadecimal strings
are found by pattern.  Further long strings near a sensitive word are judged by
novelty: the bytes that a zstandard coder, primed with common identifiers and
the text around, needs on top for the string.  Ordinary words and identifiers
cost little, keys made at random nearly their full information.

The sensitive word may stand before or after the string.  Strings with nothing
but blanks and punctuation between them share their context, so all lines of a
wrapped key are judged.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.rows import map_rows, read_whole

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"passw|secret|token|api.?key|private|credential|bearer|auth|access.?key|signature", re.ASCII | re.IGNORECASE)
#: How far from a candidate the sensitive word may stand, and the text that primes the coder.
CONTEXT_CHARS, AROUND_CHARS = 64, 512
#: Least marginal bytes for each character, by the characters used: amid others of
#: their kind, random hexadecimal digits need half a byte, letters and digits about 0.75.
LEAST_HEX_NOVELTY, LEAST_NOVELTY = 0.5, 0.65
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
#: Numbers as names have them: a word's own (dates, versions), at its end, or before a capitalized word.
NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9]+|[0-9]+(?![A-Za-z0-9])|[0-9]+(?=[A-Z][a-z]{2})")
#: The least for strings without digits but such numbers, of which the letters are measured in lower case
#: behind a fixed text, as the coder's cost of a letter depends on what it wrote before.
#: About 87 in 100 long identifiers need less, and 98 in 100 random strings of letters more.
LEAST_LETTER_NOVELTY = 0.53
LETTERS_BEFORE = "a quick movement of the enemy will jeopardize six gunboats"
#: A secret line of this length may be followed by a last line too short for a candidate.
WRAPPED_CHARS = 60
LAST_LINE = re.compile(r"""(?:\\n|[^\w\\]{0,16}[\r\n])[^\w+/\\]{0,64}([A-Za-z0-9+/][A-Za-z0-9+/_=-]{0,14})(?=["'\x20\t]*(?:[\r\n\\]|$))""")

# Names that code and configuration repeat, in the usual spellings.
_WORDS = (
    "access account address admin application authorization base bearer client config connection content count credential "
    "data database default description directory environment error example expires file function header host identifier "
    "index input integration key length message method name number object option output parameter password path port "
    "private production public request response result secret server service session signature size source status string "
    "system table target test time token type update user username value version"
).split()
IDENTIFIERS = "\n".join(
    form for a, b in zip(_WORDS, _WORDS[7:] + _WORDS[:7], strict=True) for form in (f"{a}_{b}", a + b.title(), f"{a}-{b}", f"{a}/{b}.", f"{a}=")
).encode()

# Words that long names are made of, the most frequent last, where they cost least.
NAME_PARTS = (
    "ignore zero package special compile support clear loader async extra register super task float defined parameter "
    "encoder hasattr strict stderr cannot field delete mapping transport attributes label returned screen stdout update "
    "note does parts decoder separator pipe queue closed each yield wait part escape member strings continue response port "
    "files optional directory example callback traceback flag into future ascii light form debug connection entry load "
    "local system insert like window writer more idle specified stop options content property config namespace copy modules "
    "implemented headers range pattern indent objects lock found output also split make before sequence horizontal getattr "
    "exit same find there then host remove using target invalid replace width cache vertical widget element length down "
    "child than assert section http methods incremental keys after action table request block thread token empty types "
    "arguments count help case items match main process group given next socket prefix timeout returns stack break kwargs "
    "last while reader flags parent user level single protocol mark called offset command join parse func digit values "
    "instance open names handle spec server buffer should root loop address character must check current create print "
    "decode decimal lines item tuple mode pass first parser option close attribute state encode handler number codec time "
    "codecs argument info source version used errors double which input header frame only control drawings have when right "
    "dict isinstance node test size index start stream python filename bytes left format message will base function "
    "encoding event read elif write call method init exception sign append code result context other default except list "
    "module string false args object true line data text that import raise this else file path from type small class value "
    "with error name letter none return self"
).replace(" ", "_").encode()


def _coder(around: str = "") -> zstandard.ZstdCompressor:
    names = around.encode("utf-8", "surrogatepass") + NAME_PARTS + IDENTIFIERS
    primed = zstandard.ZstdCompressionDict(names, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primed)


def novelty(coder: zstandard.ZstdCompressor, around: str, candidate: str) -> float:
    """Bytes for each character that ``candidate`` adds to its compressed surroundings."""
    before = around.encode("utf-8", "surrogatepass") + b" " * 64
    return (len(coder.compress(before + candidate.encode())) - len(coder.compress(before))) / len(candidate)


def _is_novel(coder: zstandard.ZstdCompressor, text: str, start: int, end: int) -> bool:
    candidate = text[start:end]
    around = text[max(0, start - AROUND_CHARS) : start] + text[end : end + AROUND_CHARS]
    around = around.replace(candidate, "")  # a key given twice is no less a key
    name = NUMBER.sub("", candidate)
    if candidate.isdigit() or any(map(str.isdigit, name)):
        return novelty(coder, around, candidate) >= (LEAST_HEX_NOVELTY if HEX_DIGITS.issuperset(candidate) else LEAST_NOVELTY)
    letters = "".join(filter(str.isalpha, name)).lower()
    return letters != "" and novelty(_coder(around.lower()), LETTERS_BEFORE, letters) * len(letters) >= LEAST_LETTER_NOVELTY * len(name)


def _in_sensitive_context(text: str) -> list[tuple[int, int]]:
    """Candidates near a sensitive word, and those that adjoin one of them."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    if not words:
        return []
    ends = [end for _, end in words]
    groups, last = [], None
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if last is None or start - last > CONTEXT_CHARS or any(map(str.isalnum, text[last:start])):
            groups.append([False, []])
        word = bisect_left(ends, start - CONTEXT_CHARS)
        groups[-1][0] |= word < len(words) and words[word][0] <= end + CONTEXT_CHARS
        groups[-1][1].append((start, end))
        last = end
    return [span for near, group in groups if near for span in group]


def secret_spans(coder: zstandard.ZstdCompressor, text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets, sorted; ``kind`` counts in ``KINDS``."""
    spans = []
    low = text.lower()
    if any(word in low for word in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    starts, reach = [a for a, _, _ in spans], [0, *accumulate((b for _, _, b in spans), max)]
    for start, end in _in_sensitive_context(text):
        if reach[bisect_left(starts, end)] > start or not _is_novel(coder, text, start, end):
            continue
        spans.append((start, 3, end))
        rest = LAST_LINE.match(text, end) if end - start >= WRAPPED_CHARS else None
        if rest:
            spans.append((rest.start(1), 3, rest.end(1)))
    return sorted(spans)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``spans array<struct<kind, start, end>>``.

    Positions count code points, the end is exclusive.  Null texts have no spans.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def process(columns):
        coder = _coder()
        for k, value in zip(*columns, strict=True):
            yield k, [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in secret_spans(coder, value or "")]

    return map_rows(docs.select(key, text), process, f"`{key}` {key_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document of ``documents``, digested.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans found
    by pattern, as kind:start:end joined by commas) and spans (all of them).
    """
    found = scan_secrets(read_whole(spark, tables_dir, "documents"))

    def process(columns):
        for k, spans in zip(*columns, strict=True):
            shown = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in spans]
            kinds = [kind for kind, _ in shown]
            base = ",".join(s for kind, s in shown if kind != "novel")
            yield k, *map(kinds.count, KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(), ",".join(s for _, s in shown)

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_rows(found, process, schema)

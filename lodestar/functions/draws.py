"""Reproducible random draws keyed on row content.

``rand(seed)`` depends on how rows are partitioned, so a re-run on a different
cluster would give different samples.  Instead every draw is a function of a
key string: u(x) = first 13 hex digits of MD5(x) as an integer, divided by 2^52,
which is uniform on [0, 1).  For example u('-559038737:v:1') = 0.8350012862419969.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)


def keyed_uniform(*parts: Column | str | int) -> Column:
    """u(concat(parts)) in [0, 1).  Integers and columns are written in decimal.

    Plain Python strings and ints are literals; pass columns for row values.
    A null part makes the draw null, so callers reject null keys first.
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    key = F.concat(*[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint") / F.lit(_TWO_POW_52)


def at_least_one_success(p: Column | float, tries: Column | str) -> Column:
    """Probability that at least one of ``tries`` independent trials of
    probability ``p`` succeeds: 1 - (1 - p)^tries."""
    pc = p if isinstance(p, Column) else F.lit(float(p))
    tc = F.col(tries) if isinstance(tries, str) else tries
    return F.lit(1.0) - F.pow(F.lit(1.0) - pc, tc.cast("double"))


_TURNS = np.repeat([[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]], 4, axis=0).ravel().tolist()
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def _md5_heads(blocks: np.ndarray) -> np.ndarray:
    """The first 52 bits of the MD5 of many padded 64-byte blocks at once."""
    m = [w if w.any() else None for w in np.ascontiguousarray(blocks.view("<u4").T)]
    a, b, c, d = (np.full(len(blocks), v, np.uint32) for v in _START)
    f, turned = np.empty_like(a), np.empty_like(a)
    for i in range(64):
        if i < 16:
            g = i
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif i < 32:
            g = (5 * i + 1) % 16
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif i < 48:
            g = (3 * i + 5) % 16
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:
            g = 7 * i % 16
            np.invert(d, out=f)
            f |= b
            f ^= c
        f += a
        if m[g] is not None:
            f += m[g]
        f += np.uint32(_SINES[i])
        np.left_shift(f, np.uint32(_TURNS[i]), out=turned)
        f >>= np.uint32(32 - _TURNS[i])
        turned |= f
        turned += b
        a, d, c, b, turned = d, c, b, turned, a
    first, second = (a + np.uint32(_START[0])).byteswap(), (b + np.uint32(_START[1])).byteswap()
    return first.astype(np.int64) << 20 | second >> np.uint32(12)


def draws_in_runs(seeds: Sequence[int], keys: Sequence[str]) -> Iterator[np.ndarray]:
    """For one seed after the other u(seed + key) of all ``keys``: what :func:`keyed_uniform` gives, for a whole batch at once."""
    text = np.array([k.encode() for k in keys], dtype="S")
    sizes, width = np.char.str_len(text), max(text.dtype.itemsize, 1)
    room, blocks = None, None
    for seed in seeds:
        start = str(seed).encode()
        if len(start) + width > 55:  # more than one block, which only ids of 15 digits and more need
            heads = [int(hashlib.md5(start + k).hexdigest()[:13], 16) for k in text.tolist()]
            yield np.array(heads, dtype=np.int64) / _TWO_POW_52
            continue
        if room != len(start):
            room, blocks = len(start), np.zeros((len(text), 64), np.uint8)
            blocks[:, room : room + width] = text.view(np.uint8).reshape(len(text), width)
            blocks[np.arange(len(text)), room + sizes] = 0x80
            blocks[:, 56:58] = (8 * (room + sizes)).astype("<u2").view(np.uint8).reshape(-1, 2)
        blocks[:, :room] = np.frombuffer(start, np.uint8)
        yield _md5_heads(blocks) / _TWO_POW_52

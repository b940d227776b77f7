"""Words and hashed word shingles of whole texts, for many documents at once.

A word is a run of bytes other than space and the control characters 9 to 13, with A-Z in
lower case.  Word hashes come from one running sum over the bytes of a batch, so the work per
byte is a few numpy operations and no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_U = np.uint64
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Bytes handled at once; longer single texts are handled alone.
_CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SPACE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n + 1, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


class _Powers:
    up = down = np.empty(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            cls.up, cls.down = _powers(_BASE, max(n, 2 * _CHUNK)), _powers(_INVERSE, max(n, 2 * _CHUNK))
        return cls.up, cls.down


def encode(text: str | None) -> bytes:
    """UTF-8 of a text, with lone surrogates kept apart; null is empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def chunks(texts) -> Iterator[tuple[int, list[bytes]]]:
    """Position of the first text and the encoded texts of runs of about a megabyte."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = encode(text)
        if held and size + len(data) > _CHUNK:
            yield start, held
            start, held, size = i, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield start, held


def word_hashes(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and where each text's words begin (one more at the end)."""
    joined = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
    up, down = _Powers.upto(len(joined))
    space = _SPACE[joined]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[joined] * up[: len(joined)], dtype=np.uint64)])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    first = np.cumsum([1] + [len(d) + 1 for d in data])
    return hashes, np.searchsorted(start, first)


def shingle_sets(data: list[bytes], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, first = word_hashes(data)
    sums = np.zeros(max(0, len(words) - size + 1), np.uint64)
    factors = _powers(0xD6E8FEB86659FD93, size)
    for i in range(size):
        sums += words[i: i + len(sums)] * factors[i + 1]
    sums = mix(sums)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(sums[a: b - size + 1]))
        else:
            short = (words[a:b] * factors[1: b - a + 1]).sum(dtype=np.uint64) + _U(b - a)
            out.append(mix(np.array([short] if b > a else [], np.uint64)))
    return out

"""Words of many texts at once, as numpy arrays of byte ranges and 64-bit hashes.

Texts are UTF-8 bytes. A word is a maximal run of word bytes of an ``Alphabet``;
every byte of a non-ASCII character is a word byte. Hashes are polynomial
(Rabin-Karp) with wrap-around 64-bit arithmetic over random byte codes, so a
window of any length costs one subtraction of prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, 1 << 20), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown, dtype=np.uint64)
    return _powers[base][:n]


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each counts as."""

    inside: np.ndarray
    fold: np.ndarray


def alphabet(separators: Sequence[int], lower: bool) -> Alphabet:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    return Alphabet(inside, fold)


WHITE_SPACE = (*range(0x09, 0x0E), 0x20)
SPACED = alphabet(WHITE_SPACE, lower=False)
SPACED_LOWER = alphabet(WHITE_SPACE, lower=True)
ALPHANUMERIC_LOWER = alphabet([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)


@dataclass(frozen=True)
class Words:
    """``first[d]:first[d + 1]`` are the words of text ``d``; ``folded`` holds all bytes."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def phrase(self, start: int, stop: int) -> bytes:
        """Words ``start:stop`` joined by one space."""
        return b" ".join(self.folded[a:b].tobytes() for a, b in zip(self.starts[start:stop], self.ends[start:stop]))


def split_words(texts: Sequence[bytes], letters: Alphabet) -> Words:
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = letters.inside[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    folded = letters.fold[raw]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[folded] * powers(_BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(raw))[starts] + (ends - starts).astype(np.uint64))
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return Words(folded, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive word hashes, text borders ignored."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(_INVERSE, n)[: n - size + 1] + np.uint64(size))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the ``size``-word windows that lie within one text."""
    hashes, text = window_hashes(words.hashes, size), words.text_of
    at = np.flatnonzero(text[: len(hashes)] == text[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[at], at


def covered(at: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that starts at one of ``at``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def kept_words(words: Words, gone: np.ndarray) -> list[bytes]:
    """The words of each text that are not ``gone``, joined by one space."""
    starts, ends = words.starts[~gone], words.ends[~gone]
    change = np.zeros(len(words.folded) + 1, np.int8)
    change[starts] += 1
    change[ends + 1] -= 1  # each word brings the separator after it
    out = words.folded.copy()
    out[ends] = 32
    data = out[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes()
    sizes = np.append(0, np.cumsum(ends - starts + 1))
    first = np.append(0, np.cumsum(~gone))[words.first]
    return [data[a:max(a, b - 1)] for a, b in zip(sizes[first[:-1]].tolist(), sizes[first[1:]].tolist())]


def text_chunks(texts: Sequence[bytes | None], limit: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``limit`` bytes with the index of the first; null counts as empty.

    A longer text is a run of its own: it is never cut.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held

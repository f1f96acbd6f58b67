"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Splitting, hashing and joining words into n-grams are whole-array operations, so a batch
of texts costs a few passes over its bytes however short or long the texts are. Words are
runs of bytes of one class; a class that holds every byte from 0x80 up never cuts a
character apart. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 2_000_000

#: Bytes hashed at a time, as each takes many times its size meanwhile.
HASHED_BYTES = 500_000

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM_BASE = 0xD6E8FEB86659FD93 | 1
_END, _START = np.uint64(0x0E4D), np.uint64(0x57A7)


def byte_class(excluded: bytes) -> np.ndarray:
    """A table that is true for each byte outside ``excluded``."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Words between ASCII white space.
SPACED = byte_class(b" \t\n\v\f\r")
#: Letters and digits of ASCII, and every other character beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def fold_case(values: np.ndarray) -> np.ndarray:
    """A byte table in which A-Z has the entries of a-z."""
    folded = values.copy()
    folded[65:91] = values[97:123]
    return folded


_FOLDED = fold_case(_BYTE_VALUES)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        inverse = pow(_BASE, -1, 2**64)
        _powers, _inverses = (
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
            for b in (_BASE, inverse)
        )
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> Callable[..., np.ndarray]:
    """A function that hashes the strings of given lengths from given places, in constant time each."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return lambda starts, lengths: mix((sums[starts + lengths] - sums[starts]) * inverses[starts])


@dataclass
class Words:
    """The words of some consecutive texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold``, A-Z counts as a-z."""
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            begin = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, begin + HASHED_BYTES, "right")))
            hashed = byte_hashes(self.data[begin : self.ends[j - 1]], _FOLDED if fold else _BYTE_VALUES)
            out[i:j] = hashed(self.starts[i:j] - begin, self.ends[i:j] - self.starts[i:j])
            i = j
        return out

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each n consecutive words of one text: its first word's index, and its hash."""
        whole = len(hashes) - n + 1
        if whole <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text_of[:whole] == self.text_of[n - 1 :])
        return at, gram_hashes(hashes, n)[at]


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each n consecutive word hashes."""
    whole = len(hashes) - n + 1
    total = np.full(whole, n, np.uint64)
    for k in range(n):
        total *= np.uint64(_GRAM_BASE)
        total += hashes[k : k + whole]
    return mix(total)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of texts that lie one after another in ``data``: the longest runs of bytes of
    one class, but for class 0. ``word_bytes`` has the class of each byte."""
    kind = word_bytes[data]
    before, after = np.zeros_like(kind), np.zeros_like(kind)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = 0
    after[edges - 1] = 0
    starts = np.flatnonzero((kind != 0) & (kind != before))
    return Words(data, offsets, starts, np.flatnonzero((kind != 0) & (kind != after)) + 1, np.searchsorted(starts, offsets))


def token_grams(data: np.ndarray, offsets: np.ndarray, n: int, fold: bool = True) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """What language models count: the tokens of a text are its words and one end token.

    ``grams[k]`` has for each token the hash of the k + 1 tokens up to it, ``contexts[k]`` that
    of the k tokens before it; start tokens stand before each text. Last comes where each
    text's tokens begin."""
    words = split_words(data, offsets, SPACED)
    texts = len(words.counts)
    token = np.full(len(words.starts) + texts, _END)
    token[np.arange(len(words.starts)) + words.text_of] = words.hashes(fold)
    first = words.first + np.arange(texts + 1)
    grams, contexts, outside = [mix(token)], [np.zeros_like(token)], mix(np.array([_START]))
    for _ in range(1, n):
        before = np.roll(grams[-1], 1)
        before[first[:-1]] = outside
        contexts.append(before)
        grams.append(mix(before * np.uint64(_BASE) + token))
        outside = mix(outside * np.uint64(_BASE) + _START)
    return grams, contexts, first


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_groups(texts: pa.Array, size: int = 2 * SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive texts of about ``size`` bytes together, to bound what is made of them."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + size, "right")))
        yield texts[i:j]
        i = j


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``size`` bytes together: the first one's index, their
    bytes, and where each begins."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))

"""Words of many texts at once, as numpy arrays.

A column of texts arrives from Arrow as one run of UTF-8 bytes. Words are
runs of the bytes in an alphabet, with A-Z read as a-z. Their 64-bit hashes come from one running sum over the bytes, so no Python object
is made per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # small enough for the arrays of a slice to stay in the cache

_byte = np.arange(256)
_lower = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
_LOWER = _lower.astype(np.uint8)
LETTERS = ((_lower >= 97) & (_lower <= 122)) | (_byte >= 128)
WORD = LETTERS | ((_byte >= 48) & (_byte <= 57))
NOT_SPACE = (_byte != 32) & ((_byte < 9) | (_byte > 13))
#: First characters of ranges, from U+0800 on, and what those are: words of one character each (scripts written without
#: spaces: Thai to Tibetan, Burmese, Khmer, kana, Chinese), gaps (their punctuation), or part of a longer word.
_PART, _SINGLE, _GAP = 0, 1, 2
_RANGES = np.array([
    (0x0800, _PART), (0x0E00, _SINGLE), (0x1000, _SINGLE), (0x10A0, _PART), (0x1780, _SINGLE), (0x1800, _PART), (0x3000, _GAP),
    (0x3005, _SINGLE), (0x3008, _GAP), (0x3040, _SINGLE), (0x3100, _PART), (0x31F0, _SINGLE), (0x3200, _PART),
    (0x3400, _SINGLE), (0xA000, _PART), (0xF900, _SINGLE), (0xFB00, _PART), (0xFF01, _GAP), (0xFF10, _PART), (0xFF1A, _GAP),
    (0xFF21, _PART), (0xFF3B, _GAP), (0xFF41, _PART), (0xFF5B, _GAP), (0xFF66, _SINGLE), (0xFFA0, _PART), (0x20000, _SINGLE),
    (0x40000, _PART)])
_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_lower]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_known_powers.get(base, ())) < n:
        powers = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        powers[0] = 1
        _known_powers[base] = np.multiply.accumulate(powers)
    return _known_powers[base][:n]


@dataclass
class Words:
    """All words in order; text i has those from ``first[i]`` to ``first[i + 1]``.

    ``starts`` and ``stops`` are their places in the lower-cased ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a text, and their first words.

        With ``short``, a text of fewer words gives one run of them all.
        """
        n = len(self.hashes)
        ends = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(n)
        total = np.zeros(n, dtype=np.uint64)
        for k, factor in enumerate(_powers(_BASE, size + 1)[1:]):
            part = self.hashes[k:] * factor
            if short:
                part = part * (at[k:] < ends[:n - k])
            total[:len(part)] += part
        whole = at + size <= ends
        if short:
            starts = np.repeat(self.first[:-1], np.diff(self.first))
            whole |= (at == starts) & (ends - starts < size)
        return mix(total[whole]), at[whole]


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of three and four bytes: where they start and stop, and what they are."""
    at = np.flatnonzero(data >= 0xE0)
    size = 3 + (data[at] >= 0xF0)
    code = data[at].astype(np.int64) & np.where(size == 3, 15, 7)
    for k in (1, 2, 3):
        following = data[np.minimum(at + k, len(data) - 1)] & 63
        code = np.where(k < size, code << 6 | following, code)
    return at, at + size, _RANGES[np.searchsorted(_RANGES[:, 0], code, "right") - 1, 1]


def words_of(texts: pa.Array, alphabet: np.ndarray = WORD, single: bool = False) -> Words:
    """The words of every text; NULL has none.

    With ``single``, each character of a script written without spaces is a word.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if high == low:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, dtype=np.int64), none.astype(np.uint8), none, none)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high]
    edges = offsets - low
    inside = alphabet[data]
    if single:
        at, stop, what = _wide_characters(data)
        for k in range(3):
            inside[at[what == _GAP] + k] = False
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    if single:
        at, stop = at[what == _SINGLE], stop[what == _SINGLE]
        before, after = at[at > 0], stop[stop < len(data)]
        begins[at] = ends[stop - 1] = True
        ends[before - 1], begins[after] = inside[before - 1], inside[after]
    borders = edges[(edges > 0) & (edges < len(data))]  # a word ends where its text ends
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # sum(code * base**position) over a word, moved back to position 0
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(_INVERSE, len(data))[starts]
    return Words(mix((sums[stops] - sums[starts]) * back), np.searchsorted(starts, edges), _LOWER[data], starts, stops)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about half a megabyte of text each."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)

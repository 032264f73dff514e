"""Words and word hashes of many texts at once, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return).  Hashing works on the UTF-8 bytes of a whole slice of texts, so the
cost per word is a few vector operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection, so distinct inputs stay distinct)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, kept and grown between calls."""
    held = _powers.get(base)
    if held is None or len(held) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        held = _powers[base] = np.multiply.accumulate(factors)
    return held[:size]


class Texts:
    """The bytes of some consecutive texts and where their words lie.

    data: uint8 bytes; offsets: first byte of each text, then the end;
    starts, ends: byte range of each word; text_of: the word's text;
    first_word: index of each text's first word, then the number of words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        edge = inside[1:] != inside[:-1]
        starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends inside a run: the next text's word starts there
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        self.starts, self.ends = starts, ends
        self.first_word = np.searchsorted(starts, offsets)
        self.text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first_word))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> "Texts":
        """The same texts with A-Z as a-z; words keep their places."""
        out = object.__new__(Texts)
        out.__dict__.update(self.__dict__)
        out.data = np.where((self.data >= 65) & (self.data <= 90), self.data + np.uint8(32), self.data)
        return out

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, equal for equal bytes wherever the word stands."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        size = len(self.data) + 1
        sums = np.zeros(size, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, size)[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _power_table(INVERSE, size)[self.starts])


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into slices of about limit bytes; gives (first row, Texts).

    A null counts as an empty text; a longer text makes a slice of its own.
    """
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        filled = pa.array(chunk).fill_null("").cast(pa.large_string())
        _, offsets, data = filled.buffers()
        if not len(filled):
            continue
        ends = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(filled):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
            yield row, Texts(whole[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
            row = stop


def distinct_per_text(text_of: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and the offsets of the texts in them."""
    order = np.lexsort((hashes, text_of))
    text_of, hashes = text_of[order], hashes[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[keep], np.searchsorted(text_of[keep], np.arange(texts + 1))

"""Words of many texts at once, hashed with numpy.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit polynomials, rolled over the words
by prefix sums (Rabin-Karp) and then mixed; arithmetic wraps at 2**64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE, _WORD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTES_AT_ONCE = 8_000_000

# bytes that are neither ASCII letters or digits nor part of other characters
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_slices(batch: pa.RecordBatch, column: str, size: int = BYTES_AT_ONCE):
    """The batch in slices whose texts hold `size` bytes or little more; a text
    that is longer makes a slice of its own."""
    total = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _rolled(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of value * base**i, and base**-i."""
    n = len(values)
    if base not in _powers or len(_powers[base][0]) <= n:
        size = 1 << max(n, 1).bit_length()
        inverse = pow(base, -1, 1 << 64)
        _powers[base] = tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (base, inverse))
    powers, back = _powers[base]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers[:n], out=sums[1:])
    return sums, back


class Words:
    """The words of an Arrow array of texts; a null text has none.

    `first[d]` to `first[d + 1]` are the words of text d, `start` and `end`
    their bytes in `data`, and `hash` their hashes. `separators` tells for each
    byte whether it parts words."""

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray | None = None):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        cuts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        low, high = int(cuts[0]), int(cuts[-1])
        self.data = np.frombuffer(data, np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        self.cuts = cuts - low
        if lower:
            self.data = self.data + np.uint8(32) * ((self.data >= 65) & (self.data <= 90))
        inside = np.ones(len(self.data) + 1, bool)
        if separators is None:
            inside[:-1] = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        else:
            inside[:-1] = ~separators[self.data]
        inside[-1] = False
        opens = inside[:-1].copy()
        opens[1:] &= ~inside[:-2]
        begins = self.cuts[:-1][self.cuts[:-1] < len(self.data)]
        opens[begins] = inside[begins]  # a text's first byte opens a word of its own
        self.start = np.flatnonzero(opens)
        closes = inside[:-1] & ~inside[1:]
        stops = self.cuts[1:][self.cuts[1:] > 0] - 1
        closes[stops] = inside[stops]
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.cuts)
        sums, back = _rolled(self.data + np.uint64(1), _BYTE)
        self.hash = mixed((sums[self.end] - sums[self.start]) * back[self.start])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` words inside one text."""
        n = len(self.start) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        sums, back = _rolled(self.hash, _WORD)
        left = np.repeat(self.first[1:], np.diff(self.first))[:n] - np.arange(n)  # words up to the text's end
        at = np.flatnonzero(left >= size)
        return at, mixed((sums[at + size] - sums[at]) * back[at])

"""Texts of Arrow batches as flat NumPy arrays of bytes and hashed words.

Words are runs of anything but space and the control characters tab to
carriage return; letters A-Z count as a-z. Nulls are empty texts. Working on
one flat byte array per block keeps the cost per text small and the memory
bounded by the block, whatever the batch size is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _random_bytes_table() -> np.ndarray:
    table = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    table[65:91] = table[97:123]
    table[[32, *range(9, 14)]] = 0
    return table


_BYTE_VALUES = _random_bytes_table()
IS_SPACE = _BYTE_VALUES == 0


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    ups, downs = np.full(size, _STEP), np.full(size, inverse)
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


@dataclass
class Block:
    """Some rows of a batch: ``data`` holds all their bytes, text i spans
    ``bounds[i]`` to ``bounds[i + 1]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def word_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte position of each word, and per text the index of its first word
        (one more entry at the end)."""
        inside = ~IS_SPACE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = self.bounds[:-1][self.bounds[:-1] < len(self.data)]
        begins[firsts] = inside[firsts]
        starts = np.flatnonzero(begins)
        return starts, np.searchsorted(starts, self.bounds)

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of each word, and the word bounds of each text."""
        starts, bounds = self.word_starts()
        if not len(starts):
            return np.empty(0, np.uint64), bounds
        size = 1 << max(21, int(len(self.data) - 1).bit_length())
        ups, downs = _powers(size)
        sums = np.add.reduceat(_BYTE_VALUES[self.data] * ups[: len(self.data)], starts)
        return mix(sums * downs[starts]), bounds


def _flat(rows: pa.RecordBatch, column: str) -> Block:
    texts = pc.fill_null(rows.column(column), "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data and bounds[-1] else np.empty(0, np.uint8)
    return Block(rows, data, bounds - bounds[0])


def letters(block: Block, column: str = "text") -> Block:
    """The block in lower case with everything but letters turned into spaces;
    all characters outside ASCII count as letters."""
    lowered = pc.utf8_lower(pc.fill_null(block.rows.column(column), ""))
    flat = _flat(pa.RecordBatch.from_arrays([lowered], [column]), column)
    kept = (flat.data >= 128) | ((flat.data >= 97) & (flat.data <= 122))
    return Block(block.rows, np.where(kept, flat.data, 32).astype(np.uint8), flat.bounds)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``most_bytes`` of text; a longer text
    forms a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            before = sizes[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
            yield _flat(batch.slice(row, end - row), column)
            row = end

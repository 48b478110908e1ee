"""Words of whole Arrow text columns as numpy arrays, for use inside Arrow UDFs.

Working on the UTF-8 bytes of a column at once costs a few nanoseconds a byte,
where a Python loop over words costs a hundred times that.  Words carry a
64-bit hash instead of their text; two different words share a hash with a
probability of about 2**-60.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Bytes worked on at once; it bounds the size of per-byte arrays."""

_BYTES = np.arange(256)
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
"""Bytes of words that ASCII white space separates."""
LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
"""Each byte with A-Z turned into a-z."""
ALPHANUMERIC = ((LOWERED >= 97) & (LOWERED <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
"""Bytes of words made of ASCII letters and digits and all characters beyond ASCII."""
NOT_NEWLINE = _BYTES != 10

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
EXACT_CODES = _CODES
LOWERED_CODES = _CODES[LOWERED]


class Words(NamedTuple):
    """Words in text order; ``rows[i]:rows[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    rows: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and the offsets at which its texts begin and end."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, most_bytes: int = 4 * BLOCK_BYTES, most_rows: int = 1 << 16) -> Iterator[pa.Array]:
    """The column cut into runs of texts of about ``most_bytes`` each; a longer text is a run of its own."""
    _, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        fitting = int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1
        last = max(first + 1, min(fitting, first + most_rows))
        yield column.slice(first, last - first)
        first = last
    pa.default_memory_pool().release_unused()  # workers live on and share memory with the executor


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def find_words(data: np.ndarray, bounds: np.ndarray, of_word: np.ndarray, codes: np.ndarray = EXACT_CODES) -> Words:
    """The maximal runs of ``of_word`` bytes within each text, hashed over ``codes`` of their bytes."""
    fresh = np.zeros(len(data) + 1, bool)
    fresh[bounds] = True
    hashes, starts, stops = [], [], []
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and of_word[data[end]] and of_word[data[end - 1]] and not fresh[end]:
            ahead = data[end : end + BLOCK_BYTES]
            closed = ~of_word[ahead] | fresh[end : end + len(ahead)]
            end += int(closed.argmax()) if closed.any() else len(ahead)
        block, new = data[at:end], fresh[at : end + 1]
        inside = of_word[block]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | new[1:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | new[1:-1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        size = BLOCK_BYTES if len(block) <= BLOCK_BYTES else 1 << int(len(block) - 1).bit_length()
        up, down = _powers(size)
        value = codes[block] * up[: len(block)]
        total = np.cumsum(value, dtype=np.uint64)
        hashes.append(mixed((total[last] - total[first] + value[first]) * down[first]))
        starts.append(first + at)
        stops.append(last + at + 1)
        at = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    begin = np.concatenate(starts)
    return Words(np.concatenate(hashes), begin, np.concatenate(stops), np.searchsorted(begin, bounds))


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``length`` words, by its first word, and whether the run lies in one text."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words.hashes[i : i + n]
    left = np.repeat(words.rows[1:], np.diff(words.rows))[:n] - np.arange(n)
    return mixed(total), left >= length


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each pair of neighbouring bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def covered(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``length`` places that begins at one of ``first``."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, first, 1)
    np.add.at(steps, np.minimum(first + length, n), -1)
    return np.cumsum(steps[:-1]) > 0


def struct_column(parts: list[dict[str, pa.Array]], types: dict[str, pa.DataType]) -> pa.Array:
    """One struct column from the columns computed for each slice."""
    whole = [
        pa.concat_arrays([pa.array(p[name], kind) for p in parts]) if parts else pa.array([], kind)
        for name, kind in types.items()
    ]
    return pa.StructArray.from_arrays(whole, names=list(types))

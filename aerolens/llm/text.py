"""Vectorised text helpers on Arrow string buffers.

Texts are handled as UTF-8 bytes. White space, A-Z and the other classes
used here are ASCII, so byte positions never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, 1 << 19), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection, so nothing collides)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    return np.frombuffer(body, np.uint8) if body else np.empty(0, np.uint8), offsets


def blocks(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``:
    (index of the first text, bytes, offsets from 0). A longer text is a run
    of its own."""
    body, offsets = utf8(column)
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, body[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power_table("up", len(data))[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes give equal hashes."""
    return mix((prefix[end] - prefix[start]) * _power_table("down", len(prefix))[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words between white space, and the
    index of each text's first word (one entry more than texts)."""
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = solid
    ends[:-1] &= ~solid
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    ends[inner] |= solid[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return span_hash(prefix_hash(LOWER[data]), start, end), np.searchsorted(start, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats a hash table when most differ."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text index of every item, from the items' bounds per text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


_PLAIN = np.zeros(256, bool)
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = _PLAIN[128:] = True


def plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text without case (A-Z), punctuation and layout: letters, digits and
    non-ASCII bytes, with one space for whatever lies between. Also returns
    where each byte came from."""
    solid = _PLAIN[data]
    keep = solid.copy()
    keep[1:] |= solid[:-1]
    origin = np.flatnonzero(keep)
    return np.where(solid, LOWER[data], np.uint8(32))[origin], origin


def characters(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Byte positions ``at`` in texts ``owner`` as code points from the
    text's start."""
    count = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return count[at] - count[offsets[owner]]

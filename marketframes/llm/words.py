"""Word and shingle hashes of whole text columns, computed on their UTF-8 bytes.

Words are runs of bytes other than ASCII white space.  A column is worked on
in chunks of whole rows; a row longer than a chunk is read in pieces that end
at white space, so memory follows the chunk and the row's word count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.RandomState(20_240_229)
_BYTE_CODES = _random.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_PLACE_CODES = _random.randint(1, 2**63 - 1, 16, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept per process."""
    if "up" not in _powers or len(_powers["up"]) < size:
        size = max(size, CHUNK_BYTES * 5 // 4)
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[key] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so every bit depends on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def row_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row bounds; null rows are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), bounds


def row_chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows holding about ``size`` bytes; a longer row stands alone."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def _hash_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    space = WHITE_SPACE[data]
    first = np.concatenate(([True], space[:-1]))
    last = np.concatenate((space[1:], [True]))
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[starts] = True
    last[starts[1:] - 1] = True
    starts, ends = np.flatnonzero(first & ~space), np.flatnonzero(last & ~space)
    up, down = _power_tables(len(data))
    terms = codes[data] * up[:len(data)]
    sums = np.cumsum(terms, dtype=np.uint64)
    hashes = (sums[ends] - sums[starts] + terms[starts]) * down[starts]
    return mixed(hashes), np.searchsorted(starts, bounds)


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """One long row cut at white space into pieces of about a chunk."""
    start = 0
    while start < len(data):
        end = start + CHUNK_BYTES
        while end < len(data):
            gaps = np.flatnonzero(WHITE_SPACE[data[end:end + CHUNK_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += CHUNK_BYTES
        yield data[start:end]
        start = end


def hashed_words(texts: pa.Array, fold: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of a text column as (first row, word hashes, word bounds of each row).

    ``fold`` takes A-Z and a-z as equal.
    """
    codes = _FOLDED_CODES if fold else _BYTE_CODES
    data, bounds = row_bytes(texts)
    for row, end in row_chunks(bounds):
        own = data[bounds[row]:bounds[end]]
        if end == row + 1 and len(own) > CHUNK_BYTES:
            parts = [_hash_words(x, np.array([0, len(x)]), codes)[0] for x in _pieces(own)]
            hashes = np.concatenate(parts)
            yield row, hashes, np.array([0, len(hashes)])
        else:
            yield row, *_hash_words(own, bounds[row:end + 1] - bounds[row], codes)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a row, and the rows' bounds.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    ends = np.concatenate(([0], np.cumsum(counts)))
    out = np.empty(ends[-1], dtype=np.uint64)
    if len(words) >= width:
        runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for place in range(width):
            runs += words[place:place + len(runs)] * _PLACE_CODES[place]
        whole = np.arange(len(runs)) + width <= np.repeat(bounds[1:], sizes)[:len(runs)]
        out[np.repeat(sizes >= width, counts)] = runs[whole]
    for row in np.flatnonzero((sizes > 0) & (sizes < width)):
        own = words[bounds[row]:bounds[row + 1]]
        terms = np.append(own * _PLACE_CODES[:len(own)], _PLACE_CODES[-len(own)])
        out[ends[row]] = terms.sum(dtype=np.uint64)
    return mixed(out), ends

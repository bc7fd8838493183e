"""Whole batches of texts as numpy byte arrays: splitting into words and hashing them.

Texts are handled as UTF-8 bytes. All word rules used here only name ASCII characters, so a
byte of 0x80 or more always belongs to a character outside ASCII and needs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20  # texts worked on at once; numpy's temporaries take about 50 times that
BASE = np.uint64(0x9E3779B97F4A7C15)

#: Upper-case A-Z to lower case, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: 1 for bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = 0


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (index of the first text, bytes, bounds), about CHUNK_BYTES each.

    Text i of a chunk lies at bytes[bounds[i]:bounds[i + 1]]. A null counts as an empty text.
    """
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of one kind; kind 0 is a gap.

    ``kinds`` has a number for each byte. No stretch crosses a text's bound.
    """
    if not len(kinds):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    change = np.ones(len(kinds), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:])
    change[bounds[bounds < len(kinds)]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(kinds))
    kept = kinds[starts] > 0
    return starts[kept], ends[kept]


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values spread evenly over their range; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch data[start:end]; none may be empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
    return mixed(np.add.reduceat(letters * powers[place], first))


def owners(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The index of the text that each position lies in."""
    return np.searchsorted(bounds, starts, "right") - 1

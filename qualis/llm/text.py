"""Vectorised words and hashes over Arrow columns of text, for use inside tasks.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return; A-Z count as a-z.  Everything works on the UTF-8 bytes of a block of documents
at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
PIECE_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for every range; equal bytes give equal hashes.

    ``starts`` ascend.  Works piece by piece, so memory stays bounded on very long texts whose
    ranges are short.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(starts, base + PIECE_BYTES)))
        stop = int(ends[done:upto].max())
        up, down = powers(stop - base + 1)
        total = np.zeros(stop - base + 1, np.uint64)
        np.cumsum((data[base:stop].astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        s = starts[done:upto] - base
        out[done:upto] = (total[ends[done:upto] - base] - total[s]) * down[s]
        done = upto
    return mix(out)


@dataclass
class Block:
    """Consecutive documents: their Arrow rows, joined bytes and the limits of each text."""

    rows: pa.RecordBatch
    data: np.ndarray
    limits: np.ndarray

    @property
    def n(self) -> int:
        return self.rows.num_rows


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``size`` bytes of text; NULL texts are empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        whole = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:][:len(whole) + 1]
        if not len(whole):
            continue
        data = whole.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(whole):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            last = min(last, len(whole))
            yield Block(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


@dataclass
class Words:
    """Words of a block in order: hash, byte limits, and the first word of each document."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    limits: np.ndarray

    @property
    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.limits) - 1), np.diff(self.limits))


def words(block: Block) -> Words:
    data, limits = LOWER[block.data], block.limits
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[limits] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
    return Words(range_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, limits))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the limits of each document's runs.

    A document with fewer words, but at least one, has its whole sequence as its only run.
    """
    hashes, limits = found.hashes, found.limits
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    left = np.repeat(limits[1:], np.diff(limits)) - np.arange(len(hashes))
    first = np.zeros(len(hashes) + 1, bool)
    first[limits] = True
    total = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        total += np.where(left > i, padded[i:i + len(hashes)], np.uint64(0)) * factor
    valid = np.flatnonzero((left >= size) | first[:-1])
    return mix(total[valid]), np.searchsorted(valid, limits)


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """The sorted set of shingle hashes of every document."""
    hashes, limits = shingles(found, size)
    return [np.unique(hashes[a:b]) for a, b in zip(limits[:-1], limits[1:], strict=True)]

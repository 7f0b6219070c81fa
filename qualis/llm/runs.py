"""Runs of bytes of one class, such as words, over whole blocks of documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from qualis.llm.text import Block


@dataclass
class Runs:
    """The runs of a block in order: ``codes`` are positions in ``values``, which holds each
    distinct run once, and document i has the runs ``limits[i]`` to ``limits[i + 1]``."""

    values: pa.Array
    codes: np.ndarray
    limits: np.ndarray


def runs(block: Block, kinds: np.ndarray) -> Runs:
    """Every longest run of bytes whose kind, by the table ``kinds``, is not 0, within one document.

    A run also ends where a byte of kind 1 and one of kind 2 meet.
    """
    kind = np.zeros(len(block.data) + 2, np.uint8)
    kind[1:-1] = kinds[block.data]
    inside = kind > 0
    fresh = kind[1:] * kind[:-1] == 2
    fresh[block.limits] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(block.data[inside[1:-1]])]).dictionary_encode()
    return Runs(found.dictionary, found.indices.to_numpy(), np.searchsorted(starts, block.limits))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]`` to ``starts[i] + lengths[i]`` of every i, one after another."""
    begins = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - begins, lengths)

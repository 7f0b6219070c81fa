"""Near-duplicate documents by HyperMinHash signatures.

Every document becomes the set of its word shingles.  A signature keeps, for each of 128 buckets
of the hash space, the least hash as a leading-zero count and ten mantissa bits.  Four registers
form a band; documents that share a band are compared by their registers, with chance collisions
taken out of the estimate, and what may reach the threshold is confirmed on the full sets.

Equal sets are collapsed before the search, and all comparisons happen in blocks of bounded size
that report at most one link per document, so a large group of copies neither fills one task nor
multiplies into pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.tables import Scratch, components, group_limits, in_blocks, whole_groups
from qualis.llm.text import Block, mix, shingle_sets, text_blocks, words
from qualis.session import cut_lineage
from qualis.sources.tables import read_table

BUCKETS, BAND = 128, 4
MANTISSA_BITS = 10
SIGNATURES_PER_BLOCK, TEXTS_PER_BLOCK = 2048, 512
ROWS_AT_ONCE = 256


@cache
def _lenders(buckets: int) -> np.ndarray:
    """For each bucket, itself and then the others at random.

    An empty bucket borrows from the first one that is filled, so that small sets have full
    signatures too.
    """
    random = np.random.default_rng(7)
    return np.array([[i, *random.permutation(np.delete(np.arange(buckets), i))] for i in range(buckets)])


def signatures(sets: list[np.ndarray], buckets: int = BUCKETS) -> np.ndarray:
    """Registers of sorted, non-empty sets of 64-bit hashes; ``buckets`` is a power of two."""
    bits = buckets.bit_length() - 1
    edges = np.arange(buckets, dtype=np.uint64) << np.uint64(64 - bits)
    out = np.empty((len(sets), buckets), np.uint16)
    for start in range(0, len(sets), ROWS_AT_ONCE):
        some = sets[start:start + ROWS_AT_ONCE]
        first = np.stack([np.searchsorted(members, edges) for members in some])
        size = np.array([len(members) for members in some])
        filled = np.diff(first, axis=1, append=size[:, None]) > 0
        lender = np.broadcast_to(np.arange(buckets), first.shape).copy()
        short = np.flatnonzero(~filled.all(axis=1))
        lender[short] = _lenders(buckets)[np.arange(buckets), filled[short][:, _lenders(buckets)].argmax(axis=2)]
        at = np.take_along_axis(first, lender, axis=1) + (np.cumsum(size) - size)[:, None]
        least = np.concatenate(some)[at] << np.uint64(bits)
        fraction, exponent = np.frexp(least.astype(np.float64))
        zeros = np.minimum(64 - exponent, 63).astype(np.uint16)
        mantissa = np.clip((2 * fraction - 1) * (1 << MANTISSA_BITS), 0, None).astype(np.uint16)
        out[start:start + len(some)] = zeros << np.uint16(MANTISSA_BITS) | mantissa
    return out


def _cells(sizes: np.ndarray, buckets: int) -> np.ndarray:
    """Chance of each leading-zero count in a register of a set with so many members."""
    bounds = 1 - 2.0 ** -np.arange(41)
    return np.diff(bounds[None, :] ** np.maximum(sizes / buckets, 1)[:, None], axis=1)


def estimated_similarity(registers: np.ndarray, sizes: np.ndarray, row: int) -> np.ndarray:
    """Jaccard similarity of one set to all, corrected for registers that agree by chance."""
    equal = (registers == registers[row]).mean(axis=1)
    cells = _cells(sizes, registers.shape[1])
    chance = cells @ cells[row] / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def _least_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The least id that each row reaches over the symmetric matrix ``linked``."""
    label = ids.copy()
    while True:
        reach = np.where(linked, label[None, :], label[:, None]).min(axis=1)
        if (reach == label).all():
            return label
        label = reach


def _links(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    least = _least_linked(ids, linked)
    found = least != ids
    return ids[found], least[found]


#: Turns a block of texts into one sorted set of hashes per text.
Sets = Callable[[Block], list[np.ndarray]]


def word_shingles(size: int) -> Sets:
    return lambda block: shingle_sets(words(block), size)


def _describe(sets_of: Sets, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = sets_of(block)
            filled = [i for i, s in enumerate(sets) if len(s)]
            registers: list[bytes | None] = [None] * len(sets)
            for i, row in zip(filled, signatures([sets[i] for i in filled], buckets), strict=True):
                registers[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays([
                block.rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                          for s in sets], pa.binary()),
                pa.array(registers, pa.binary()),
            ], ["id", "n_shingles", "set", "registers"])
    return run


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            packed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            packed = packed.reshape(batch.num_rows, -1)
            keys = mix(packed + mix(np.arange(packed.shape[1], dtype=np.uint64) + np.uint64(1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)),
                 pa.array(np.repeat(batch.column(0).to_numpy(), packed.shape[1]))], ["band", "id"])


def _edges(us: list[np.ndarray], vs: list[np.ndarray]) -> pa.RecordBatch:
    join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))
    return pa.RecordBatch.from_arrays([join(us), join(vs)], ["u", "v"])


def _likely_links(least: float, buckets: int):
    """Within each block of signatures, link what the registers say is at least so similar."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            ids, sizes = table["id"].to_numpy(), table["n_shingles"].to_numpy()
            registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16)
            registers = registers.reshape(-1, buckets)
            limits, us, vs = group_limits(table["block"].to_numpy()), [], []
            for a, b in zip(limits[:-1], limits[1:], strict=True):
                linked = np.stack([estimated_similarity(registers[a:b], sizes[a:b], i) >= least
                                   for i in range(b - a)])
                u, v = _links(ids[a:b], linked | linked.T)
                us.append(u), vs.append(v)
            yield _edges(us, vs)
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    owner, member = owner[shared[member]], number[member[shared[member]]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(member, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], member[a:b] - start] = 1
        total += holds @ holds.T
    return total


def confirmed_links(sets_of: Sets, percent: int):
    """Within each block of texts, link those whose full sets are similar enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            blocks = list(text_blocks(table.to_batches()))
            sets = [s for block in blocks for s in sets_of(block)]
            ids, limits = table["id"].to_numpy(), group_limits(table["block"].to_numpy())
            us, vs = [], []
            for a, b in zip(limits[:-1], limits[1:], strict=True):
                if b - a > 1:
                    shared = shared_counts(sets[a:b])
                    n = np.array([len(s) for s in sets[a:b]])
                    u, v = _links(ids[a:b], (100 * shared >= percent * (n[:, None] + n - shared))
                                  & (shared > 0))
                    us.append(u), vs.append(v)
            yield _edges(us, vs)
    return run


def similar_sets(scratch: Scratch, source: DataFrame, sets_of: Sets, percent: int,
                 buckets: int = BUCKETS) -> DataFrame:
    """Link texts (id, text) whose sets overlap by ``percent`` or more.

    Returns one row per input row: id, n_shingles and component, the least linked id.  It reads
    from ``scratch``.
    """
    slack = 5 * (percent / 100 * (1 - percent / 100) / buckets) ** 0.5
    described = scratch.save(source.mapInArrow(
        _describe(sets_of, buckets), "id long, n_shingles long, set binary, registers binary"), "described")
    sets = scratch.save(described.where("id is not null and set is not null").groupBy("set").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("registers").alias("registers")), "sets")
    bands = sets.select("id", "registers").mapInArrow(_bands, "band long, id long")
    near = (in_blocks(scratch, bands, "band", "id", SIGNATURES_PER_BLOCK).select("block", "id")
            .join(sets.select("id", "n_shingles", "registers"), "id"))
    likely = near.repartition("block").sortWithinPartitions("block").mapInArrow(
        _likely_links(percent / 100 - slack, buckets), "u long, v long")
    groups = scratch.save(components(scratch, likely, "likely"), "groups")
    near = (in_blocks(scratch, groups, "component", "node", TEXTS_PER_BLOCK)
            .select("block", F.col("node").alias("id")).join(source, "id"))
    confirmed = near.repartition("block").sortWithinPartitions("block").mapInArrow(
        confirmed_links(sets_of, percent), "u long, v long")
    linked = components(scratch, confirmed, "confirmed")
    owner = scratch.save(
        sets.join(linked, sets.id == linked.node, "left").where("copies > 1 or component is not null")
        .select("set", F.coalesce("component", "id").alias("component")), "owner")
    return described.drop("registers").join(owner, "set", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def similar_documents(documents: DataFrame, id: str = "doc_id", text: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the least id that is
    reachable over such links, itself included) and ``kept``, true for that least document.
    Documents with fewer words have one shingle, their whole sequence; a NULL or blank text has
    none and is linked with nothing.  Rows that share an id count as one document.  A row without
    an id stays alone, with a NULL component, and is kept.  Other columns are not looked at.
    """
    source = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    with Scratch(documents.sparkSession, "near-dedup") as scratch:
        return cut_lineage(similar_sets(scratch, source, word_shingles(words), percent).select(
            F.col("id").alias(id), "n_shingles", F.col("component").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")))


def document_components(spark, folder) -> DataFrame:
    """Near-duplicate groups of ``documents`` over four-word shingles at 80 % overlap."""
    return similar_documents(read_table(spark, folder, "documents"), words=4)

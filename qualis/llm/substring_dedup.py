"""Removal of long strings that occur more than once, by suffix arrays.

Strings that may repeat are brought together first: every string of the given length has a least
hash among its shorter runs of bytes, and equal strings have the same one.  Neighbouring strings with
the same least hash form a stretch of text.  Stretches whose hash belongs to a single run of bytes hold
no repeats; of the others, equal ones are collapsed and the rest is suffix-sorted in bounded blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.tables import Scratch, group_limits, in_blocks, whole_groups
from qualis.llm.text import mix, powers, range_hashes, text_blocks
from qualis.session import cut_lineage
from qualis.sources.tables import read_table

STRETCHES_PER_BLOCK = 512
LONGEST_STRETCH = 1024
SORT_BYTES = 256 << 10
HASH_BYTES = 512 << 10
# Strings that are held at once while suffixes are compared.
SORT_STRINGS = 1 << 14


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, from running minima to both sides of fixed cuts."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    cut = padded.reshape(-1, width)
    left = np.minimum.accumulate(cut[:, ::-1], axis=1)[:, ::-1].ravel()
    right = np.minimum.accumulate(cut, axis=1).ravel()
    return np.minimum(left[:n], right[width - 1:width - 1 + n])


def least_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes, the least hash of its runs of a quarter as many.

    Also returns those least hashes that more than one run has.
    """
    run = max(length // 4, 1)
    width, keys, places, values = length - run + 1, [], [], []
    for first in range(0, len(data) - length + 1, HASH_BYTES):
        piece = data[first:first + HASH_BYTES + length - 1]
        up, down = powers(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        hashes = mix((total[run:] - total[:-run]) * down[:len(piece) - run + 1])
        keys.append(sliding_minimum(hashes, width))
        # A run is the least of some string if no string that holds it has a greater least hash.
        around = np.concatenate([np.zeros(width - 1, np.uint64), keys[-1], np.zeros(width - 1, np.uint64)])
        least = np.flatnonzero(hashes == ~sliding_minimum(~around, width))
        places.append(least + first)
        values.append(hashes[least])
    _, once = np.unique(np.concatenate(places), return_index=True)
    value, count = np.unique(np.concatenate(values)[once], return_counts=True)
    return np.concatenate(keys), value[count > 1]


def _stretches(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=HASH_BYTES):
            if len(block.data) < length:
                continue
            keys, several = least_hashes(block.data, length)
            room = np.repeat(block.limits[1:], np.diff(block.limits))[:len(keys)] - np.arange(len(keys))
            fits = room >= length
            fresh = np.ones(len(keys), bool)
            fresh[1:] = (keys[1:] != keys[:-1]) | ~fits[:-1]
            fresh[block.limits[:-1][block.limits[:-1] < len(keys)]] = True
            start = np.flatnonzero(fresh & fits)
            stop = np.searchsorted(np.flatnonzero(fresh | ~fits), start, "right")
            ends = np.concatenate([np.flatnonzero(fresh | ~fits), [len(keys)]])[stop]
            # Cut very long stretches, such as one repeated letter, into bounded ones.
            pieces = -(-(ends - start) // LONGEST_STRETCH)
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, ends = np.repeat(start, pieces) + number * LONGEST_STRETCH, np.repeat(ends, pieces)
            n = np.minimum(ends - start, LONGEST_STRETCH)
            same = range_hashes(block.data, start, start + n + length - 1)
            document = np.searchsorted(block.limits, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[start].view(np.int64)), pa.array(same.view(np.int64)),
                 *(block.rows.column(i).take(pa.array(document)) for i in (0, 1)),
                 pa.array(start - block.limits[document]), pa.array(n),
                 pa.array(1 + np.isin(keys[start], several))],
                ["key", "same", "id", "version", "start", "n", "runs"])
    return run


def _cut(length: int):
    """Bytes of the stretches that each text lists."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            lists = block.rows.column(block.rows.schema.get_field_index("stretches"))
            items = lists.flatten()
            owner = np.repeat(np.arange(block.n), np.diff(lists.offsets.to_numpy()))
            start = items.field("start").to_numpy() + block.limits[owner]
            stop, raw = start + items.field("n").to_numpy() + length - 1, block.data.tobytes()
            for some in range(0, len(start), 10_000):
                part = slice(some, some + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [*(items.field(c)[part] for c in ("block", "key", "same", "copies")),
                     pa.array([raw[a:b] for a, b in zip(start[part], stop[part], strict=True)], pa.binary())],
                    ["block", "key", "same", "copies", "bytes"])
    return run


def compared_suffixes(raw: bytes, at: np.ndarray, depth: int) -> np.ndarray:
    """The positions ``at`` in order of the ``depth`` bytes that follow each.

    They are first sorted by eight bytes, as numbers.  Whole strings are then compared among few
    neighbours at a time, as those of a large group would fill a task's memory.
    """
    first = np.ndarray(len(raw), ">u8", raw + bytes(8), 0, (1,))[at].astype(np.uint64)
    order = np.argsort(first, kind="stable")
    at, limits = at[order], group_limits(first[order])
    done, begin, string = [np.zeros(0, np.int64)], 0, lambda i: raw[i:i + depth]
    while begin < len(limits) - 1:
        end = max(begin + 1, int(np.searchsorted(limits, limits[begin] + SORT_STRINGS, "right")) - 1)
        runs = [sorted(at[i:min(i + SORT_STRINGS, limits[end])].tolist(), key=string)
                for i in range(limits[begin], limits[end], SORT_STRINGS)]
        done.append(np.fromiter(runs[0] if len(runs) == 1 else merge(*runs, key=string), np.int64))
        begin = end
    return np.concatenate(done)


def sorted_suffixes(raw: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions where ``wanted`` is true, in order of their first ``depth`` bytes.

    Two-stage sorting: suffixes smaller than their successor are sorted by comparison; a scan over
    the buckets of first bytes then puts each larger one behind its successor's place.
    """
    data = np.frombuffer(raw, np.uint8)
    n = len(data)
    rise = np.zeros(n, np.int8)
    rise[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    decided = np.minimum.accumulate(np.where(rise != 0, np.arange(n), n - 1)[::-1])[::-1]
    smaller = rise[decided] > 0
    # Larger suffixes are placed by their successors, so each run of wanted ones needs those up to
    # the next smaller suffix.
    next_smaller = np.minimum.accumulate(np.where(smaller, np.arange(n), n)[::-1])[::-1]
    needed = np.zeros(n + 2, np.int64)
    at = np.flatnonzero(wanted)
    np.add.at(needed, at, 1)
    np.add.at(needed, next_smaller[at] + 1, -1)
    needed = np.cumsum(needed)[:n] > 0
    direct = compared_suffixes(raw, np.flatnonzero(needed & smaller), depth)
    direct_limits = np.searchsorted(data[direct], np.arange(257))
    larger = needed & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and larger[n - 1]:
        waiting[data[n - 1]].append(np.array([n - 1]))
    order = []
    for letter in range(256):
        wave = np.concatenate(waiting[letter]) if waiting[letter] else np.zeros(0, np.int64)
        bucket = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            wave = before[larger[before] & (data[before] == letter)]
            bucket.append(wave)
        bucket = np.concatenate([*bucket, direct[direct_limits[letter]:direct_limits[letter + 1]]])
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[larger[before] & (data[before] > letter)]
        before = before[np.argsort(data[before], kind="stable")]
        limits = group_limits(data[before]) if len(before) else []
        for a, b in zip(limits[:-1], limits[1:]):
            waiting[data[before[a]]].append(before[a:b])
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    return order[wanted[order]]


def repeated_strings(parts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Where in each part a string of ``length`` bytes starts that also starts elsewhere."""
    raw = b"".join(parts)
    limits = np.cumsum([0, *map(len, parts)])
    room = np.repeat(limits[1:], np.diff(limits)) - np.arange(len(raw))
    wanted = room >= length
    order = sorted_suffixes(raw, wanted, length)
    agree = np.zeros(len(order) + 1, bool)
    for first in range(0, len(order) - 1, SORT_STRINGS):
        strings = order[first:first + SORT_STRINGS + 1].tolist()
        agree[first + 1:first + len(strings)] = [
            raw[a:a + length] == raw[b:b + length] for a, b in zip(strings, strings[1:])]
    repeated = np.zeros(len(raw), bool)
    repeated[order] = agree[:-1] | agree[1:]
    repeated |= wanted & np.repeat(copies > 1, np.diff(limits))
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(limits[:-1], limits[1:], strict=True)]


def first_of_each(key: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Where each pair of ``key`` and ``same`` stands first, in ascending order."""
    order = np.lexsort((same, key))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (key[order][1:] != key[order][:-1]) | (same[order][1:] != same[order][:-1])
    return np.sort(order[fresh])


def _sort(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            parts, copies = table["bytes"].to_pylist(), table["copies"].to_numpy()
            limits = group_limits(table["block"].to_numpy())
            sizes = np.concatenate([[0], np.cumsum([len(p) for p in parts])])[limits]
            first = 0
            while first < len(limits) - 1:
                last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + SORT_BYTES, "right")) - 1)
                # A stretch of a frequent key is in several blocks; here it must meet the others, not itself.
                some = limits[first] + first_of_each(table["key"].to_numpy()[limits[first]:limits[last]],
                                                     table["same"].to_numpy()[limits[first]:limits[last]])
                found = repeated_strings([parts[i] for i in some], copies[some], length)
                rows, runs = [], []
                for i, at in enumerate(found):
                    if len(at):
                        breaks = np.flatnonzero(np.diff(at) > 1)
                        rows.append(i)
                        runs.append([{"first": int(a), "last": int(b)} for a, b in zip(
                            at[np.concatenate([[0], breaks + 1])], at[np.concatenate([breaks, [-1]])])])
                chosen = table.take(pa.array(some[rows] if rows else [], pa.int64()))
                for batch in pa.table({"key": chosen["key"], "same": chosen["same"], "runs": pa.array(
                        runs, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))}).to_batches():
                    yield batch
                first = last
    return run


def _remove(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            lists = block.rows.column(block.rows.schema.get_field_index("runs")).to_pylist()
            out = []
            for i, runs in enumerate(lists):
                data = block.data[block.limits[i]:block.limits[i + 1]]
                cover = np.zeros(len(data) + 1, np.int32)
                if runs:
                    np.add.at(cover, [r["first"] for r in runs], 1)
                    np.add.at(cover, [r["last"] + length for r in runs], -1)
                gone = np.cumsum(cover)[:-1] > 0
                kept = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), *(pa.array(c) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def without_repeats(scratch: Scratch, documents: DataFrame, length: int = 400, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which occurs more than once.

    Texts are taken as UTF-8 bytes, NULL as none; strings do not cross documents, may overlap, and
    are judged on the input.  Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept_sha256`` and ``kept``, the bytes that remain, which
    may begin or end inside a character.  Reads from ``scratch``, which must outlive the result.
    """
    texts = documents.select(F.col(id).alias("id"), F.hash(text).alias("version"), F.col(text).alias("text"))
    source = texts.where(F.octet_length("text") >= length).withColumn("id", F.coalesce("id", F.lit(0)).cast("long"))
    stretches = scratch.save(source.mapInArrow(
        _stretches(length), "key long, same long, id long, version int, start long, n long, runs long"), "stretches")
    # All columns are non-null, so the first values of a group come from one row.
    distinct = stretches.groupBy("key", "same").agg(
        F.count("*").alias("copies"), F.sum("runs").alias("runs"), *(F.first(c).alias(c) for c in ("id", "version", "start", "n")))
    distinct = scratch.save(distinct, "distinct")
    chosen = in_blocks(scratch, distinct, "key", "same", STRETCHES_PER_BLOCK, "runs").groupBy("id", "version").agg(
        F.collect_list(F.struct("block", "key", "same", "copies", "start", "n")).alias("stretches"))
    # A row that repeats both id and text gives its stretches again, rightly: they are copies.
    bytes_of = source.join(chosen, ["id", "version"]).select("text", "stretches").mapInArrow(
        _cut(length), "block long, key long, same long, copies long, bytes binary")
    runs = scratch.save(bytes_of.repartition("block").sortWithinPartitions("block").mapInArrow(
        _sort(length), "key long, same long, runs array<struct<first:long,last:long>>"), "runs")
    shifted = F.transform("runs", lambda r: F.struct(
        (r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last")))
    per_document = stretches.drop("runs").join(runs, ["key", "same"]).select("id", "version", shifted.alias("runs")).groupBy(
        "id", "version").agg(F.flatten(F.collect_list("runs")).alias("runs")).withColumnRenamed("id", "owner")
    joined = texts.join(per_document, (F.coalesce("id", F.lit(0)) == F.col("owner"))
                        & (texts["version"] == per_document["version"]), "left")
    return joined.select("id", "text", "runs").mapInArrow(
        _remove(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    ).withColumnRenamed("id", id)


def repeated_passages(spark, folder) -> DataFrame:
    """What is left of all ``documents`` without strings of 400 bytes that occur elsewhere."""
    with Scratch(spark, "substring-dedup") as scratch:
        return cut_lineage(without_repeats(scratch, read_table(spark, folder, "documents")).drop("kept"))

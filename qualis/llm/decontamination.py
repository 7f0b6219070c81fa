"""Benchmark passages in training documents: rare word runs find them, alignment scores them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.text import Words, mix, text_blocks, words
from qualis.sources.tables import read_table

RUN = 3
#: A run is a seed if, by its words' frequencies, it is expected less than once in so many words.
#: The bound is a rate, so it holds at any size of the corpus, and a passage that leaked into many
#: documents keeps its seeds.
RARE = 1e8
ITEMS_AT_ONCE = 20_000
PAIRS_AT_ONCE = 512
MATCH, MISMATCH, GAP = 2, -1, -1
TABLE_BITS = 22


@dataclass
class Items:
    """Benchmark items of one pass: their words in a row, and their seeds in order of hash."""

    ids: pa.RecordBatch
    hashes: np.ndarray
    limits: np.ndarray
    seeds: np.ndarray
    seed_at: np.ndarray
    present: np.ndarray


def run_hashes(hashes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``RUN`` words inside one text, and where it starts."""
    if len(hashes) < RUN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(hashes) - RUN + 1
    total = np.zeros(n, np.uint64)
    for i in range(RUN):
        total = mix(total + hashes[i:i + n])
    inside = np.repeat(limits[1:], np.diff(limits))[:n] - np.arange(n) >= RUN
    at = np.flatnonzero(inside)
    return total[at], at


def _read_items(rows: pa.Table) -> tuple[pa.RecordBatch, Words]:
    batch = rows.combine_chunks().to_batches()[0]
    blocks = list(text_blocks([batch], size=1 << 40))
    return batch.select(["id", "unnamed"]), words(blocks[0])


def _count_known(known: np.ndarray):
    """Occurrences of the ``known`` word hashes, and of all words at position -1."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(known), np.int64), 0
        for block in text_blocks(batches):
            hashes = words(block).hashes
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            counts += np.bincount(at[known[at] == hashes], minlength=len(known))
            total += len(hashes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(known))),
                                          pa.array(np.concatenate([[total], counts]))], ["word", "n"])
    return run


def _prepare(ids: pa.RecordBatch, found: Words, known: np.ndarray, rate: np.ndarray) -> Items:
    """Choose each item's seeds: its rare runs, and at least the rarest quarter of its runs."""
    hashes, at = run_hashes(found.hashes, found.limits)
    rates = np.log(np.maximum(rate[np.searchsorted(known, found.hashes)], 1e-12))
    chance = sum(rates[at + i] for i in range(RUN)) if len(at) else np.zeros(0)
    keep = chance < -np.log(RARE)
    limits = np.searchsorted(at, found.limits)
    for a, b in zip(limits[:-1], limits[1:], strict=True):
        keep[a:b] |= chance[a:b] <= np.quantile(chance[a:b], 0.25) if b > a else False
    hashes, at = hashes[keep], at[keep]
    order = np.argsort(hashes, kind="stable")
    present = np.zeros(1 << TABLE_BITS, bool)
    present[hashes >> np.uint64(64 - TABLE_BITS)] = True
    return Items(ids, found.hashes, found.limits, hashes[order], at[order], present)


def align(item: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of many (item, window) rows at once, and where each best one ends.

    Words are hashes and 0 is padding, which matches nothing.
    """
    n, width = window.shape
    row = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    steps = np.arange(width + 1, dtype=np.int32) * -GAP
    for i in range(item.shape[1]):
        letter = item[:, i:i + 1]
        gain = np.where((letter == window) & (letter != 0), MATCH, MISMATCH).astype(np.int32)
        fresh = np.maximum(row + GAP, 0)
        fresh[:, 1:] = np.maximum(fresh[:, 1:], row[:, :-1] + gain)
        # A gap in the item costs the same at every step, so a running maximum finds the best one.
        row = np.maximum.accumulate(fresh + steps, axis=1) - steps
        top = row.max(axis=1)
        better = top > best
        best = np.where(better, top, best)
        end = np.where(better, row.argmax(axis=1), end)
    return best, end


def _candidates(items: Items, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, item, first word of the passage) wherever seeds agree on a place.

    Places within a quarter of the item's length after one that is returned are left to it.
    """
    hashes, at = run_hashes(found.hashes, found.limits)
    likely = np.flatnonzero(items.present[hashes >> np.uint64(64 - TABLE_BITS)])
    hashes, at = hashes[likely], at[likely]
    first, last = (np.searchsorted(items.seeds, hashes, side) for side in ("left", "right"))
    n = last - first
    which = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    seed, at = items.seed_at[which], np.repeat(at, n)
    item = np.searchsorted(items.limits, seed, "right") - 1
    document = np.searchsorted(found.limits, at, "right") - 1
    start = at - (seed - items.limits[item])
    order = np.lexsort((start, item, document))
    document, item, start = document[order], item[order], start[order]
    # Seeds of one passage differ in place by its insertions and deletions only.
    near = np.diff(items.limits)[item] // 4
    fresh = np.ones(len(start), bool)
    fresh[1:] = ((document[1:] != document[:-1]) | (item[1:] != item[:-1])
                 | (start[1:] - start[:-1] > near[1:]))
    # A repeated phrase can chain places over a whole document, so each chain is cut into stretches.
    chain = np.flatnonzero(fresh)
    stretch = (start - np.repeat(start[chain], np.diff(np.append(chain, len(start))))) // (near + 1)
    fresh[1:] |= stretch[1:] != stretch[:-1]
    return document[fresh], item[fresh], start[fresh]


def _search(items: Items, least: float):
    lengths = np.diff(items.limits)
    padded_items = np.concatenate([items.hashes, [np.uint64(0)]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = words(block)
            every = _candidates(items, found)
            order = np.argsort(lengths[every[1]], kind="stable")
            for some in range(0, len(order), PAIRS_AT_ONCE):
                document, item, start = (x[order[some:some + PAIRS_AT_ONCE]] for x in every)
                size = lengths[item]
                # More added words than this put the score below the least one.
                spare = np.ceil(2 * (1 - least) * size).astype(np.int64)
                width = size + size // 4 + 2 * spare
                cells = np.arange(size.max())
                texts = padded_items[np.where(cells < size[:, None], items.limits[item][:, None] + cells, -1)]
                at = (start - spare)[:, None] + np.arange(width.max())
                upto = np.minimum(found.limits[document + 1], start - spare + width)
                inside = (at >= found.limits[document][:, None]) & (at < upto[:, None])
                window = np.where(inside, found.hashes[np.clip(at, 0, len(found.hashes) - 1)], np.uint64(0))
                best, end = align(texts, window)
                score = best / (MATCH * size)
                hit = np.flatnonzero(score >= least)
                last = at[hit, np.maximum(end[hit] - 1, 0)] - found.limits[document[hit]]
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column(0).take(pa.array(document[hit])),
                     *items.ids.take(pa.array(item[hit])).columns, pa.array(score[hit]), pa.array(last)],
                    ["id", "item_id", "unnamed", "score", "last_word"])
    return run


def contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.5, id: str = "doc_id",
                 text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items that they hold, copied or edited.

    ``score`` is the best local alignment of the item with the document over the best possible
    one: 1 for a full copy, less for each changed, missing or added word.  Pairs from ``least`` on
    are returned, each once, with ``last_word``, the number of the document's word where the
    passage ends.  Items are taken in passes of ``ITEMS_AT_ONCE`` against all documents, so what is
    broadcast is bounded, no document is shuffled and a passage that sits in a third of them meets
    no hot key.  NULL or blank texts, and items of fewer than ``RUN`` words, match nothing.  Items
    without an id are told apart by their texts, and their pairs have a NULL ``item_id``.
    """
    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    wanted = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where(
        "text is not null").withColumn("unnamed", F.when(F.col("id").isNull(), F.xxhash64("text")))
    passes = max(1, -(-wanted.count() // ITEMS_AT_ONCE))
    wanted = wanted.withColumn("pass", F.pmod(F.xxhash64("id", "text"), F.lit(passes)))
    found = []
    for number in range(passes):
        rows = wanted.where(F.col("pass") == number).select("id", "unnamed", "text").toArrow()
        if not len(rows):
            continue
        ids, texts = _read_items(rows)
        known = np.unique(texts.hashes)
        if not len(known):
            continue
        counts = source.select("text").mapInArrow(_count_known(known), "word long, n long").groupBy(
            "word").agg(F.sum("n").alias("n")).orderBy("word").toPandas()["n"].to_numpy(float)
        rate = counts[1:] / max(counts[0], 1) if len(counts) else np.zeros(len(known))
        found.append(source.mapInArrow(_search(_prepare(ids, texts, known, rate), least),
                                       "id long, item_id long, unnamed long, score double, last_word long"))
    if not found:
        return source.sparkSession.createDataFrame(
            [], f"{id} long, item_id long, score double, last_word long")
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    return hits.groupBy("id", "item_id", "unnamed").agg(
        F.max(F.struct("score", "last_word")).alias("best")).select(
        F.col("id").alias(id), "item_id", "best.score", "best.last_word")


def benchmark_leaks(spark, folder) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

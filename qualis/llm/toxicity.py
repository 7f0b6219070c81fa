"""Toxic passages as maximum-scoring segments of word log-odds.

A word's score is the logarithm of how much more often it occurs in toxic than in clean text.
Counts are small for most words, so each estimate has a Dirichlet prior, which comes from all words
with the same first four bytes.  Unknown words of a known stem thus still carry a score.
One pass over a document's running sum finds its best segment; Gumbel statistics of clean documents
turn the best segment into a chance that clean text of that length scores as high, and a logistic
fit turns that chance into a probability.  Where the best segment stands out, a second pass lists all
maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.tables import Scratch
from qualis.llm.text import LOWER, Block, Words, range_hashes, text_blocks, words
from qualis.sources.tables import read_table

#: Bytes of a word that each level of the prior looks at; the last is the whole word.
LEVELS = (4, 1 << 30)
PRIOR = 5.0
LEAST_COUNT = 3
#: Log-odds this close to zero count as zero, so that repeated ordinary words do not add up.
NEUTRAL = 1.0
#: Taken off every word's score, so that ordinary text drifts down and segments end.
DRIFT = 0.05


@dataclass
class Model:
    """What is learnt: counts of word beginnings by class, and the calibration."""

    keys: list[np.ndarray]
    toxic: list[np.ndarray]
    clean: list[np.ndarray]
    totals: tuple[float, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0


def beginnings(block: Block, found: Words) -> list[np.ndarray]:
    """Hashes of each word's first bytes, for every level."""
    data = LOWER[block.data]
    return [found.hashes if most >= 1 << 30 else
            range_hashes(data, found.starts, np.minimum(found.starts + most, found.ends))
            for most in LEVELS]


def log_odds(model: Model, levels: list[np.ndarray]) -> np.ndarray:
    """Score of every word under the nested priors; an immediate repeat of a word adds nothing."""
    toxic_total, clean_total = model.totals
    odds = np.ones(len(levels[0]))
    for hashes, keys, toxic, clean in zip(levels, model.keys, model.toxic, model.clean, strict=True):
        at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
        known = np.flatnonzero(keys[at] == hashes) if len(keys) else np.zeros(0, np.int64)
        at = at[known]
        expected = toxic_total * odds[known] / (toxic_total * odds[known] + clean_total)
        odds[known] = ((toxic[at] + PRIOR * expected) / toxic_total
                       / ((clean[at] + PRIOR * (1 - expected)) / clean_total))
    score = np.log(odds)
    score = np.sign(score) * np.maximum(np.abs(score) - NEUTRAL, 0)
    score[1:][levels[-1][1:] == levels[-1][:-1]] = 0
    return score - DRIFT


@dataclass
class Segments:
    """Best segment of every rise of the running score above its least value so far."""

    document: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


def segments(scores: np.ndarray, limits: np.ndarray) -> Segments:
    """All rises of all documents in one linear scan; words count from the block's start.

    Each document is placed below the ones before it, so that its first word starts a new rise.
    """
    n = np.diff(limits)
    document = np.repeat(np.arange(len(n)), n)
    if not len(scores):
        return Segments(document, document, document, scores)
    total = np.concatenate([[0.0], np.cumsum(scores)])
    fall = np.abs(scores).sum() + 1
    before = total[:-1] - fall * document
    after = total[1:] - fall * document
    least = np.minimum.accumulate(before)
    starts = np.flatnonzero((before == least) & (scores > 0))
    starts = starts[np.concatenate([[True], least[starts[1:]] < least[starts[:-1]]])] if len(starts) else starts
    if not len(starts):
        return Segments(starts, starts, starts, np.zeros(0))
    height = after - least
    best = np.maximum.reduceat(height, starts)
    rise = np.searchsorted(starts, np.arange(len(scores)), "right") - 1
    peak = np.flatnonzero((rise >= 0) & (height == best[np.maximum(rise, 0)]))
    _, first_peak = np.unique(rise[peak], return_index=True)
    return Segments(document[starts], starts, peak[first_peak], best)


def maximal_segments(scores: np.ndarray, limits: np.ndarray, documents: np.ndarray) -> Segments:
    """All maximal-scoring segments of the given documents, in order (Ruzzo and Tompa's method).

    No part of a maximal segment scores as high as the whole, and no longer segment has that
    property.  Words of one sign in a row are taken together, as no such segment divides them.
    """
    found = []
    for document in documents.tolist():
        offset = int(limits[document])
        some = scores[offset:limits[document + 1]]
        total = np.concatenate([[0.0], np.cumsum(some)])
        edges = np.diff(np.concatenate([[False], some > 0, [False]]).astype(np.int8))
        begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        # Each entry: sums before and after it, its limits, and the last entry that starts lower.
        kept: list[tuple[float, float, int, int, int]] = []
        for low, high, begin, end in zip(total[begins].tolist(), total[ends].tolist(), begins.tolist(),
                                         ends.tolist(), strict=True):
            lower = len(kept) - 1
            while True:
                while lower >= 0 and kept[lower][0] >= low:
                    lower = kept[lower][4]
                if lower < 0 or kept[lower][1] >= high:
                    break
                low, _, begin, _, before = kept[lower]
                del kept[lower:]
                lower = before
            kept.append((low, high, begin, end, lower))
        found += [(document, offset + begin, offset + end - 1, high - low) for low, high, begin, end, _ in kept]
    document, first, last, score = zip(*found, strict=True) if found else ([], [], [], [])
    return Segments(np.array(document, np.int64), np.array(first, np.int64), np.array(last, np.int64),
                    np.array(score, float))


def _best(found: Segments, n: int) -> np.ndarray:
    best = np.zeros(n)
    np.maximum.at(best, found.document, found.score)
    return best


def surprise(model: Model, best: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Minus the logarithm of how many segments so high are expected in clean text of that size."""
    return model.decay * best - np.log(model.scale * np.maximum(size, 1))


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        found = words(block)
        toxic = block.rows.column(1).to_numpy()
        for level, hashes in enumerate(beginnings(block, found)):
            once = [np.unique(hashes[a:b]) for a, b in zip(found.limits, found.limits[1:])]
            keys, at = np.unique(np.concatenate(once), return_inverse=True)
            hits = np.bincount(at, np.repeat(toxic, list(map(len, once))), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), level, np.int32)), pa.array(keys.view(np.int64)),
                 pa.array(hits), pa.array(np.bincount(at, minlength=len(keys)) - hits)],
                ["level", "key", "toxic", "clean"])


def _maxima(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = words(block)
            best = _best(segments(log_odds(model, beginnings(block, found)), found.limits), block.n)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(1), pa.array(np.round(best, 1)),
                 pa.array(np.round(np.log(np.maximum(np.diff(found.limits), 1)), 1))],
                ["toxic", "best", "log_size"])
    return run


def _fit_gumbel(best: np.ndarray, size: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Decay and scale that make ``scale * size * exp(-decay * best)`` the expected count."""
    low, high = 0.01, 20.0
    mean = np.average(best, weights=n)
    for _ in range(60):
        decay = (low + high) / 2
        weight = n * size * np.exp(-decay * best)
        if 1 / decay > mean - np.average(best, weights=weight):
            low = decay
        else:
            high = decay
    return decay, float(n.sum() / weight.sum())


def _fit_logistic(x: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a slight pull to zero."""
    design, at = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (n * (toxic - p)) - 0.01 * at)
        at = at + step * min(1, 2 / max(np.abs(step).max(), 1e-9))
    return float(at[0]), float(at[1])


def learn(documents: DataFrame, labels: DataFrame, most_labels: int = 10_000) -> Model:
    """Fit on the documents (id, text) that the ``labels`` (id, toxic) name.

    Labels are 0 or 1; of an id's contradicting labels 1 counts, NULLs are passed over.  About
    ``most_labels`` of either class are used, chosen by a hash of the id; this bound is what lets
    them be broadcast.  A quarter of them calibrates, the rest gives the counts.  Without labels
    of both classes nothing is known and every document scores alike.
    """
    labels = labels.where("id is not null and toxic is not null").groupBy("id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    sizes = dict(labels.groupBy("toxic").count().collect())
    share = lambda label: min(1.0, most_labels / sizes.get(label, 1))
    draw = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    chosen = labels.where(draw < F.when(F.col("toxic") == 1, share(1)).otherwise(share(0)))
    with Scratch(documents.sparkSession, "toxicity") as scratch:
        known = scratch.save(documents.join(F.broadcast(chosen), "id").select(
            "text", "toxic", (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4)) == 0).alias("check")), "known")
        counts = known.where("not check").select("text", "toxic").mapInArrow(
            _counts, "level int, key long, toxic long, clean long").groupBy("level", "key").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
            F.col("toxic") + F.col("clean") >= LEAST_COUNT).toArrow()
        level, key = counts["level"].to_numpy(), counts["key"].to_numpy().view(np.uint64)
        toxic, clean = counts["toxic"].to_numpy(), counts["clean"].to_numpy()
        orders = [np.flatnonzero(level == i)[np.argsort(key[level == i])] for i in range(len(LEVELS))]
        total = lambda n: float(n[level == 0].sum()) + 1
        model = Model([key[o] for o in orders], [toxic[o] for o in orders],
                      [clean[o] for o in orders], (total(toxic), total(clean)))
        maxima = known.where("check").select("text", "toxic").mapInArrow(
            _maxima(model), "toxic int, best double, log_size double").groupBy(
            "toxic", "best", "log_size").count().toPandas()
    if maxima["toxic"].nunique() == 2:
        clean = maxima[maxima["toxic"] == 0]
        model.decay, model.scale = _fit_gumbel(
            clean["best"].to_numpy(), np.exp(clean["log_size"].to_numpy()), clean["count"].to_numpy())
        x = surprise(model, maxima["best"].to_numpy(), np.exp(maxima["log_size"].to_numpy()))
        model.slope, model.intercept = _fit_logistic(x, maxima["toxic"].to_numpy(), maxima["count"].to_numpy())
    return model


def _score(model: Model, significant: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = words(block)
            odds = log_odds(model, beginnings(block, found))
            size = np.diff(found.limits)
            x = surprise(model, _best(segments(odds, found.limits), block.n), size)
            score = 1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30)))
            # The margin makes up for rounding in the running sums; the exact test follows.
            every = maximal_segments(odds, found.limits, np.flatnonzero(x >= -np.log(significant) - 1e-3))
            toxic = np.flatnonzero(surprise(model, every.score, size[every.document]) >= -np.log(significant))
            owner = every.document[toxic]
            begin = found.starts[every.first[toxic]] - block.limits[owner]
            end = found.ends[every.last[toxic]] - block.limits[owner]
            passages = pa.StructArray.from_arrays([pa.array(begin), pa.array(end), pa.array(every.score[toxic])],
                                                  ["first_byte", "end_byte", "score"])
            passages = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(block.n + 1)), pa.int32()), passages)
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.array(score), passages],
                                             ["id", "score", "passages"])
    return run


def toxic_passages(documents: DataFrame, model: Model, significant: float = 0.001,
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole documents: the id, ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on) and
    ``passages``.

    A passage is a maximal segment that fewer than ``significant`` segments of clean text of the
    document's length reach, with its limits in UTF-8 bytes of the text.  NULL and empty texts
    score as the shortest clean text does and have no passages.  One row per input row.
    """
    return documents.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _score(model, significant),
        "id long, score double, passages array<struct<first_byte:long,end_byte:long,score:double>>"
    ).select(F.col("id").alias(id), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
             "passages")


def _without_toxic(model: Model, text: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            found = words(block)
            best = _best(segments(log_odds(model, beginnings(block, found)), found.limits), block.n)
            x = model.slope * surprise(model, best, np.diff(found.limits)) + model.intercept
            yield block.rows.filter(pa.array(x < 0))
    return run


def without_toxic(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows, with all their columns, that ``toxic_passages`` does not predict to be toxic."""
    return documents.mapInArrow(_without_toxic(model, text), documents.schema)


def _held_out(id) -> F.Column:
    return F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(5)) == 0


def learnt_from_labels(spark, documents: DataFrame, folder) -> Model:
    """The model of the ``documents`` that ``labels`` names, a fifth of which is held out."""
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic")
    return learn(documents.select(F.col("doc_id").alias("id"), "text"), labels.where(~_held_out("id")))


def document_toxicity(spark, folder) -> DataFrame:
    """Toxicity of all ``documents``; ``held_out`` ones were not learnt from."""
    documents = read_table(spark, folder, "documents")
    scored = toxic_passages(documents, learnt_from_labels(spark, documents, folder))
    return scored.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"),
                         "score", "predicted", "passages")

"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines decide between every two families, and within a family between
every two languages.  Their features are the frequencies of letter triples in the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.tables import Scratch
from qualis.llm.text import LOWER, Block, text_blocks
from qualis.sources.tables import read_table

UNDETERMINED = "und"
FEATURES = 4096
ROWS_AT_ONCE = 512

#: Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "uralic": "et fi hu se",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: ASCII letters and all bytes of other characters; the rest only separates.
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


@dataclass
class Model:
    """Weights and bias of each decision between a pair of names, and the known languages."""

    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray


def family(language: str) -> str:
    return FAMILY_OF.get(language, f"only {language}")


def frequencies(block: Block) -> Iterator[np.ndarray]:
    """Frequencies of hashed letter triples, for up to ``ROWS_AT_ONCE`` documents at a time."""
    data = np.where(_LETTER[LOWER[block.data]], LOWER[block.data], 32).astype(np.uint32)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint32)
    triple = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    bucket = ((triple ^ (triple >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    letters = np.flatnonzero(data != 32)
    limits = np.searchsorted(letters, block.limits)
    for first in range(0, block.n, ROWS_AT_ONCE):
        some = limits[first:first + ROWS_AT_ONCE + 1]
        n = np.diff(some)
        at = np.repeat(np.arange(len(n)), n) * FEATURES + bucket[letters[some[0]:some[-1]]]
        counts = np.bincount(at, minlength=len(n) * FEATURES).reshape(len(n), FEATURES)
        yield counts / np.maximum(n, 1)[:, None]


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and bias that separate y = 1 from y = -1 with squared hinge loss.

    Newton's method on the rows inside the margin; features are scaled by their spread.
    """
    centre, spread = x.mean(axis=0), x.std(axis=0)
    scale = np.where(spread > 0, 1 / np.maximum(spread, 1e-9), 0) / np.sqrt(x.shape[1])
    z = (x - centre) * scale
    kernel, inside = z @ z.T + 1, np.ones(len(y), bool)
    for _ in range(30):
        dual = np.zeros(len(y))
        at = np.flatnonzero(inside)
        dual[at] = np.linalg.solve(kernel[np.ix_(at, at)] + np.eye(len(at)) / cost, y[at])
        now = y * (kernel @ dual) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    weights = (z.T @ dual) * scale
    return weights, float(dual.sum() - centre @ weights)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        rows = np.concatenate(list(frequencies(block))).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column(1), pa.array([r.tobytes() for r in rows], pa.binary())], ["language", "x"])


def _fit_pair(sample: pd.DataFrame) -> pd.DataFrame:
    x = np.stack([np.frombuffer(b, np.float32) for b in sample["x"]]).astype(np.float64)
    weights, bias = fit_svm(x, sample["side"].to_numpy(float))
    return pd.DataFrame({"pair": sample["pair"].iloc[:1], "weights": [weights.tobytes()], "bias": [bias]})


def learn(labelled: DataFrame, sample: int = 400) -> Model:
    """Fit on rows (id, text, language); NULL languages are passed over.

    About ``sample`` documents of each language are used, chosen by a hash of the id.  Every
    decision is fitted in a task of its own; the driver sees only the finished weights.
    """
    labelled = labelled.where("language is not null")
    sizes = dict(labelled.groupBy("language").count().collect())
    languages = sorted(sizes)
    families = sorted({family(x) for x in languages})
    sides = {pair: ([x for x in languages if family(x) == pair[0]], [x for x in languages if family(x) == pair[1]])
             for pair in combinations(families, 2)}
    sides |= {(a, b): ([a], [b]) for a, b in combinations(languages, 2) if family(a) == family(b)}
    pairs = list(sides)
    if not pairs:
        return Model(languages, [], np.zeros((0, FEATURES)), np.zeros(0))
    memberships = {x: [(i, side) for i, pair in enumerate(pairs) for side, names in zip((1, -1), sides[pair])
                       if x in names] for x in languages}
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 20)) / (1 << 20)
    share = F.create_map(*[F.lit(v) for x in languages for v in (x, min(1.0, sample / sizes[x]))])
    roles = F.create_map(*[v for x in languages for v in (F.lit(x), F.array(*[
        F.struct(F.lit(i).alias("pair"), F.lit(side).alias("side")) for i, side in memberships[x]]))])
    with Scratch(labelled.sparkSession, "language") as scratch:
        chosen = scratch.save(labelled.where(draw < share[F.col("language")]).select("text", "language").mapInArrow(
            _features, "language string, x binary"), "chosen")
        fitted = chosen.select("x", F.explode(roles[F.col("language")]).alias("role")).select(
            "x", "role.*").groupBy("pair").applyInPandas(
            _fit_pair, "pair int, weights binary, bias double").toPandas().sort_values("pair")
    kept = [pairs[i] for i in fitted["pair"]]
    return Model(languages, kept, np.stack([np.frombuffer(w) for w in fitted["weights"]]),
                 fitted["bias"].to_numpy())


def _winner(names: list[str], pairs: list[tuple[str, str]], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the name with most wins, then largest margins, and its least sure decision."""
    votes = np.zeros((len(margins), len(names)))
    least = np.full((len(margins), len(names)), np.inf)
    for (a, b), margin in zip(pairs, margins.T, strict=True):
        if a in names and b in names:
            for name, m in ((a, margin), (b, -margin)):
                at = names.index(name)
                votes[:, at] += (m > 0) + 0.001 * np.tanh(m)
                least[:, at] = np.minimum(least[:, at], m)
    best = votes.argmax(axis=1)
    return best, least[np.arange(len(margins)), best]


def decide(model: Model, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and certainty for rows of frequencies."""
    margins = x @ model.weights.T + model.bias
    families = sorted({family(name) for name in model.languages})
    best_family, sure = _winner(families, model.pairs, margins)
    language = np.empty(len(x), object)
    for i, name in enumerate(families):
        rows = np.flatnonzero(best_family == i)
        members = [x for x in model.languages if family(x) == name]
        best, within = _winner(members, model.pairs, margins[rows])
        language[rows] = np.array(members, object)[best]
        sure[rows] = np.minimum(sure[rows], within)
    return language, 1 / (1 + np.exp(-np.clip(3 * sure, -30, 30)))


def _predict(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.rows.column(1)
            readable = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            language = np.full(block.n, UNDETERMINED, object)
            score = np.zeros(block.n)
            if model.languages:
                found = [decide(model, x) for x in frequencies(block)]
                language = np.where(readable, np.concatenate([f[0] for f in found]), UNDETERMINED)
                score = np.where(readable, np.concatenate([f[1] for f in found]), 0.0)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), pa.array(language, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])
    return run


def identify(documents: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of whole texts: the id, ``lang_pred`` and ``score``, the certainty from 0 to 1.

    A text that is NULL or has no letter gets ``und`` and 0, as do all texts if no language was
    learnt; a single learnt language is given to all others.  One row per input row.
    """
    return documents.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _predict(model), "id long, lang_pred string, score double").withColumnRenamed("id", id)


def document_languages(spark, folder) -> DataFrame:
    """Language of all ``documents``; the ``held_out`` quarter is not learnt from."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = learn(documents.where(~held_out).select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""How far the sources of a language diverge in the terms that they use.

Per source and count, the terms that occur so often are kept as bits of 64-term words, so two sources
share a pair of counts in as many terms as their words have bits in common.  That number times the
difference of the two rates, over all pairs of counts, is the sources' distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualis.llm.runs import runs
from qualis.llm.tables import Scratch
from qualis.llm.text import LOWER, text_blocks
from qualis.session import cut_lineage
from qualis.sources.tables import read_table

LEAST_DOCUMENTS, SMOOTHING, SCALE = 30, 5, 1_000_000_000
TOP_TERMS = 50
BUCKET_TERMS, TILE_SOURCES = 4096, 128
HELD_ROWS = 1 << 19

# Letters of ASCII, and every byte of a character beyond ASCII.
IS_TERM = np.zeros(256, bool)
IS_TERM[65:91] = IS_TERM[97:123] = IS_TERM[128:] = True


def _merged(parts: list[pa.Table]) -> pa.Table:
    """Counts of equal (lang, source, term) added up."""
    return pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate(
        [("count", "sum"), ("docs", "sum")]).rename_columns(["lang", "source", "term", "count", "docs"])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term per language and source, and the documents that hold it.

    Counts are added up within a task until they exceed ``HELD_ROWS`` rows.
    """
    held, size = [], 0
    for block in text_blocks(batches):
        block.data = LOWER[block.data]
        found = runs(block, IS_TERM)
        owner = np.repeat(np.arange(block.n), np.diff(found.limits))
        width = max(len(found.values), 1)
        pairs, counts = np.unique(owner * width + found.codes, return_counts=True)
        owner = pa.array(pairs // width)
        held.append(pa.table({
            "lang": block.rows.column(0).take(owner), "source": block.rows.column(1).take(owner),
            "term": found.values.take(pa.array(pairs % width)), "count": counts, "docs": np.ones(len(pairs), np.int64)}))
        size += len(pairs)
        if size > HELD_ROWS:
            held = [_merged(held)]
            size = held[0].num_rows
            if size > HELD_ROWS // 2:
                yield from _batches(held[0])
                held, size = [], 0
    if held:
        yield from _batches(_merged(held))


def _batches(counts: pa.Table) -> list[pa.RecordBatch]:
    term = pc.cast(counts["term"], pa.string())
    return counts.set_column(2, "term", term).to_batches(max_chunksize=1 << 16)


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``count`` and documents ``docs`` of each term per (lang, source).

    A term is a run of ASCII letters and characters beyond ASCII; A-Z count as a-z.
    """
    counted = documents.mapInArrow(
        _count_terms, "lang string, source string, term string, count long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def rate(count: F.Column, total: F.Column, kept: F.Column) -> F.Column:
    """Smoothed occurrences of a term per ``SCALE`` words, at least 1, as a whole number."""
    wide = (count + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", wide, (total + SMOOTHING * kept).cast("decimal(38,0)"))


def _distances(keys: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Partial distances of the pairs of sources that meet in one bucket of terms.

    The rows are at most 64 count levels a source and word, of two tiles of sources.
    """
    lang, _, one, other = keys
    names, source = np.unique(cells["source"].to_numpy(str), return_inverse=True)
    total = np.zeros((len(names), len(names)), np.int64)
    own = np.zeros(len(names), np.int64)
    own[source] = cells["tile"]
    order = np.lexsort((source, cells["word"]))
    source, word = source[order], cells["word"].to_numpy()[order]
    bits, p = cells["bits"].to_numpy(np.int64)[order].view(np.uint64), cells["p"].to_numpy(np.int64)[order]
    limits = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1, [len(word)]])
    for a, b in zip(limits[:-1], limits[1:], strict=True):
        first = np.concatenate([[0], np.flatnonzero(np.diff(source[a:b])) + 1])
        for i, j in zip(first, [*first[1:], b - a], strict=True):
            common = np.bitwise_count(bits[a + i:a + j, None] & bits[None, a:b]).astype(np.int64)
            apart = np.abs(p[a + i:a + j, None] - p[None, a:b])
            total[source[a + i], source[a + first]] += np.add.reduceat((common * apart).sum(axis=0), first)
    u, v = np.nonzero((own[:, None] != own[None, :]) | (one == other))
    return pd.DataFrame({"lang": lang, "source": names[u], "item": names[v], "value": total[u, v]})


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Compare the term rates of all sources of each language, and name what marks each source.

    A language keeps the terms of at least ``least_documents`` of its documents.  NULL texts,
    languages and sources count as empty ones, repeated rows count each, and the length of a text
    does not matter.  All arithmetic is on whole numbers.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``, which is by falling value, then by item:

    * part ``pair``: every other source of the language, and the sum over all kept terms of the
      difference of the two sources' rates; 0 where a language keeps no term;
    * part ``term``: the ``top_terms`` terms of the source whose rate exceeds the language's most,
      and by how much.
    """
    spark = documents.sparkSession
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang, "lang"), (source, "source"), (text, "text"))])
    with Scratch(spark, "divergence") as scratch:
        counts = scratch.save(term_counts(rows), "counts")
        # Terms of a language in buckets of bounded size, and in each from rare to frequent, so that
        # a word's terms have few different counts.
        kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("everywhere"), F.sum("docs").alias("docs")).where(
            F.col("docs") >= least_documents).drop("docs")
        kept = scratch.save(kept, "kept")
        langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("everywhere").alias("lang_n"))
        number = F.row_number().over(Window.partitionBy("lang", "bucket").orderBy("everywhere", "term")) - 1
        placed = kept.join(langs, "lang").withColumn(
            "bucket", F.pmod(F.xxhash64("term"), F.ceil(F.col("v") / BUCKET_TERMS))).select(
            "lang", "term", "bucket", F.floor(number / 64).alias("word"), (number % 64).alias("bit"),
            rate(F.col("everywhere"), F.col("lang_n"), F.col("v")).alias("q"))
        used = scratch.save(counts.drop("docs").join(placed, ["lang", "term"]), "used")
        groups = scratch.save(
            rows.select("lang", "source").distinct()
            .join(used.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
            .join(langs.select("lang", "v"), "lang", "left")
            .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("v", F.lit(0)).alias("v")), "groups")

        mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").cast("int")))
        levels = scratch.save(used.groupBy("lang", "bucket", "word", "source", "count").agg(mask.alias("bits")), "levels")
        words = placed.groupBy("lang", "bucket", "word").agg(mask.alias("all"))
        seen = levels.groupBy("lang", "bucket", "word", "source").agg(F.bit_or("bits").alias("seen"))
        zeros = words.join(groups.select("lang", "source"), "lang").join(
            seen, ["lang", "bucket", "word", "source"], "left").select(
            "lang", "bucket", "word", "source", F.lit(0).cast("long").alias("count"),
            F.col("all").bitwiseAND(F.bitwise_not(F.coalesce("seen", F.lit(0).cast("long")))).alias("bits")).where("bits <> 0")
        tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).alias("tiles"))
        rated = levels.unionByName(zeros).join(groups.join(tiles, "lang"), ["lang", "source"]).select(
            "lang", "bucket", "word", "source", "bits", "tiles", rate(F.col("count"), F.col("n"), F.col("v")).alias("p"),
            F.pmod(F.xxhash64("source"), "tiles").alias("tile"))
        met = rated.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
            "*", F.least("tile", "with").alias("one"), F.greatest("tile", "with").alias("other")).drop("with", "tiles")
        near = met.groupBy("lang", "bucket", "one", "other").applyInPandas(
            _distances, "lang string, source string, item string, value long")
        distances = near.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where(
            "source <> item").join(distances, ["lang", "source", "item"], "left").select(
            "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))

        above = used.join(groups, ["lang", "source"]).select(
            "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
            (rate(F.col("count"), F.col("n"), F.col("v")) - F.col("q")).alias("value")).where("value > 0")
        ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        marks = above.withColumn("rank", ranked).where(F.col("rank") <= top_terms)
        return cut_lineage(pairs.withColumn("rank", ranked).unionByName(marks))


def document_sources(spark, folder) -> DataFrame:
    """How the sources of all ``documents`` diverge within their language."""
    return source_divergence(read_table(spark, folder, "documents"))

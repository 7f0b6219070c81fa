"""Near-duplicate lines across documents, found by the character shingles that they share.

Signatures are made of the shingles at word starts, a sample that depends on the text alone.  Their
hashes are sorted and read as a ring.  From each of ``BANDS`` fixed points the next ``ROWS`` hashes
make one band, so a band is equal in two lines about as often as ``ROWS`` independent MinHash values
are.  The lines of a band are first compared with one of them, on their full sets of shingles, which
connects most groups of near copies.  Where a band still holds lines that are not connected, all of its
lines are compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.llm.near_dedup import confirmed_links
from qualis.llm.tables import Scratch, components, in_blocks, with_least
from qualis.llm.text import Block, mix, text_blocks
from qualis.operators.joins import with_likely
from qualis.session import cut_lineage
from qualis.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 8, 4
LINES_PER_BLOCK = 512
#: Bits of a shingle's hash that are kept beside the number of its text.
HASH_BITS = np.uint64(42)
FACTORS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
#: A shingle after anything but a letter of an alphabet; scripts that are written without spaces lie
#: beyond these ranges, so there every shingle counts.
WORD_START = r"(?s)[^a-z\u00C0-\u0DFF](?=([^ ].{0,%d}))" % (SHINGLE - 1)
POINTS = [(i << 64) // BANDS - (1 << 63) for i in range(BANDS)]


def line_digest(line: str) -> Column:
    return F.unhex(F.md5(line))


def word_starts(line: str) -> Column:
    """Distinct hashes of the shingles at word starts."""
    runs = F.regexp_extract_all(F.concat(F.lit(" "), line), F.lit(WORD_START), F.lit(1))
    return F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run)))


def with_bands(lines: DataFrame) -> DataFrame:
    """Add ``bands``, the signature of each ``line``."""
    points = F.array(*map(F.lit, POINTS))
    reach = ROWS + BANDS
    rings = lines.withColumn("ring", F.sort_array(F.concat(word_starts("line"), points))).withColumn(
        "ring", F.concat("ring", F.slice("ring", 1, reach)))
    after = lambda point: F.slice("ring", F.array_position("ring", F.lit(point)).cast("int") + 1, F.lit(reach))
    return rings.withColumn("bands", F.array_distinct(F.array(*[
        F.xxhash64(F.slice(F.array_except(after(point), points), 1, ROWS)) for point in POINTS]))).drop("ring")


def character_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE`` characters, a shorter text being one run, and the limits of each text's."""
    limits = np.searchsorted(np.flatnonzero((block.data & 0xC0) != 0x80), block.limits)
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    sizes = np.diff(limits)
    # Runs that would cross the end of their text are left out; short texts have one run of their own.
    valid = np.ones(len(points), bool)
    for back in range(1, SHINGLE):
        valid[(limits[1:] - back)[sizes >= back]] = False
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    valid[limits[short]] = True
    total = np.zeros(len(points), np.uint64)
    for i, factor in enumerate(FACTORS):
        total[:max(len(points) - i, 0)] += points[i:] * factor
    for text in short:
        total[limits[text]] = (points[limits[text]:limits[text + 1]] * FACTORS[:sizes[text]]).sum(dtype=np.uint64)
    return mix(total[valid]), np.searchsorted(np.flatnonzero(valid), limits)


def distinct_sorted(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting: these values are too alike in their bits for a hash table."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def character_shingles(block: Block) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    hashes, limits = character_runs(block)
    return [distinct_sorted(hashes[a:b]) for a, b in zip(limits[:-1], limits[1:], strict=True)]


def _numbered_shingles(block: Block) -> np.ndarray:
    """The distinct shingles of all texts, each headed by the number of its text in the block."""
    hashes, limits = character_runs(block)
    texts = np.repeat(np.arange(block.n, dtype=np.uint64), np.diff(limits))
    return distinct_sorted(texts << HASH_BITS | hashes >> (np.uint64(64) - HASH_BITS))


def _similar_pairs(percent: int):
    """Keep the rows (u, v, one, other) whose two texts are similar enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "one"):
            sets = [_numbered_shingles(block)]
            sets += [_numbered_shingles(other) for other in text_blocks([block.rows], "other", 1 << 60)]
            one, other, shared = [np.bincount((s >> HASH_BITS).astype(np.int64), minlength=block.n)
                                  for s in (*sets, np.intersect1d(*sets, assume_unique=True))]
            yield block.rows.select(["u", "v"]).filter(pa.array(100 * shared >= percent * (one + other - shared)))
    return run


def similar_lines(scratch: Scratch, lines: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect the distinct lines whose shingles overlap by ``percent`` or more."""
    bands = distinct.select("id", F.explode("bands").alias("band"))
    shared = scratch.save(bands.groupBy("band").agg(
        F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1"), "shared")
    members = scratch.save(with_likely(bands, F.col("band"), shared, "band", "likely").where("likely").drop("likely")
                           .join(shared, "band"), "members")
    wanted = scratch.save(members.select("id").distinct().join(distinct.select("id", "digest"), "id"), "wanted")
    texts = scratch.save(
        with_likely(lines.select(line_digest("line").alias("digest"), "line"), F.col("digest"), wanted, "digest", "likely")
        .where("likely").join(wanted, "digest").groupBy("id").agg(F.any_value("line").alias("line")), "texts")
    pairs = members.where("id <> least").select(F.col("id").alias("u"), F.col("least").alias("v")).distinct()
    both = (pairs.join(texts.select(F.col("id").alias("u"), F.col("line").alias("one")), "u")
            .join(texts.select(F.col("id").alias("v"), F.col("line").alias("other")), "v"))
    links = scratch.save(both.select("u", "v", "one", "other").mapInArrow(
        _similar_pairs(percent), "u long, v long"), "first-links")
    # A band whose lines are connected by now has no more to tell; in the others any two lines may be similar.
    grouped = scratch.save(members.where("n > 2").select("band", "id").join(
        components(scratch, links, "first").withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")), "grouped")
    apart = scratch.save(grouped.groupBy("band").agg(
        F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("band"), "apart")
    blocks = in_blocks(scratch, grouped.join(apart, "band").select("band", "id"), "band", "id", LINES_PER_BLOCK)
    others = (blocks.select("block", "id").join(texts.withColumnRenamed("line", "text"), "id").repartition("block")
              .sortWithinPartitions("block").mapInArrow(confirmed_links(character_shingles, percent), "u long, v long"))
    return links.union(others)


def repeated_lines(documents: DataFrame, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the lines that repeat or nearly repeat another, and keep one of each group.

    Lines end at newlines and are compared in lower case without surrounding spaces; blank ones are
    never dropped.  Two lines are linked when their character shingles overlap by ``percent`` or more.
    Of the lines that links connect, the first by document id and line number stays.  Returns one
    row per document that is not NULL: the id, ``n_lines`` and ``dropped``, the numbers of its lines
    to drop, from 0.  Rows that repeat an id are told apart by their text, and equal rows are one.
    Signatures find the candidates, so some near copies can be missed, above all of very short lines;
    exact copies never are.  A line is read whole, so a task needs memory for the shingles of its longest line.
    """
    source = documents.where(F.col(text).isNotNull()).select(
        F.col(id).cast("long").alias("doc"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("lines"))
    lines = source.select("doc", "version", F.posexplode("lines").alias("number", "line")).select(
        "doc", "version", "number", F.lower(F.trim("line")).alias("line")).where("line <> ''")
    place = F.struct("doc", "number", "version")
    digest = line_digest("line").alias("digest")
    with Scratch(documents.sparkSession, "line-dedup") as scratch:
        described = with_bands(lines.select(digest, place.alias("place"), "line"))
        distinct = scratch.save(described.groupBy("digest").agg(
            F.min("place").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")).withColumn(
            "id", F.monotonically_increasing_id()), "distinct")
        links = scratch.save(similar_lines(scratch, lines, distinct, percent), "links")
        linked = components(scratch, links)
        groups = distinct.select("id", "digest", "first", "copies").join(
            linked, F.col("id") == F.col("node"), "left").where("copies > 1 or component is not null").select(
            "digest", "first", F.coalesce("component", "id").alias("component"))
        kept = scratch.save(with_least(groups, "component", "first", "kept").select("digest", "kept"), "kept")
        dropped = lines.select("doc", "version", "number", digest).join(kept, "digest").where(
            place != F.col("kept")).groupBy("doc", "version").agg(
            F.array_sort(F.collect_set("number")).alias("dropped"))
        found = source.select("doc", "version", F.size("lines").alias("n_lines")).distinct()
        same = found["doc"].eqNullSafe(dropped["doc"]) & (found["version"] == dropped["version"])
        return cut_lineage(found.join(dropped, same, "left").select(
            found["doc"].alias(id), "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))


def document_lines(spark, folder) -> DataFrame:
    """Lines of all ``documents`` that repeat others."""
    return repeated_lines(read_table(spark, folder, "documents"))

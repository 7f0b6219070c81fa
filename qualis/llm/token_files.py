"""Token ids of documents in ORC files that can be read stripe by stripe.

Documents are ordered by id across and within files.  Each row holds a document's token ids, which
ORC stores with integer run-length encoding, and its place among the ids of its file.  Row indexes
and Bloom filters on the document id let a reader skip files, stripes and row groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualis.llm.runs import runs, spread
from qualis.llm.tables import Scratch
from qualis.llm.text import IS_SPACE, LOWER, Block, text_blocks
from qualis.session import cut_lineage
from qualis.sources.tables import read_table

END = 1
FILE_BYTES = 64 << 20
BLOCK_BYTES, ENCODED_AT_ONCE = 4 << 20, 1 << 13
KNOWN_STRETCHES = 1 << 20
SIGNS = '.,;:!?*&$()"'
SCHEMA = "doc_id long, part int, position long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}


def stretch_kinds(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray] | None:
    """How to cut texts into stretches that can be encoded one by one: kinds of bytes for ``runs``, and
    the byte to read for each byte.

    None if white space is encoded too.  Where the tokenizer parts words from the signs in ``SIGNS``, so
    do the kinds, and where it ignores case, capital letters are read as small ones.
    """
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" one  Two\t\n3. ") != ids("one") + ids("Two") + ids("3."):
        return None
    kinds = np.where(IS_SPACE, 0, 3).astype(np.uint8)
    if all(ids(f"a{sign}b{sign}{SIGNS}1") == ids("a") + ids(sign) + ids("b") + ids(sign + SIGNS) + ids("1") for sign in SIGNS):
        kinds[[c for c in range(128) if chr(c).isalnum()]] = 1
        kinds[list(SIGNS.encode())] = 2
    letters = "".join(map(chr, range(65, 91)))
    return kinds, LOWER if ids(letters) == ids(letters.lower()) else np.arange(256, dtype=np.uint8)


class _Stretches:
    """Token ids of whole texts, put together from those of their stretches.

    Every distinct stretch is encoded once, until ``KNOWN_STRETCHES`` are held; tasks that follow one
    another in a process share them.  ``known`` holds the stretches, and ``table`` from ``limits[i]`` to
    ``limits[i + 1]`` the ids of stretch i.
    """

    def __init__(self, tokenizer: Tokenizer, kinds: np.ndarray, read_as: np.ndarray):
        self.tokenizer, self.kinds, self.read_as = tokenizer, kinds, read_as
        self._forget()

    def _forget(self) -> None:
        self.known, self.table, self.limits = pa.array([], pa.large_binary()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, stretches: pa.Array) -> None:
        encoded: list[list[int]] = []
        for start in range(0, len(stretches), ENCODED_AT_ONCE):
            words = stretches.slice(start, ENCODED_AT_ONCE).cast(pa.large_string()).to_pylist()
            encoded += [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.table = np.concatenate([self.table, np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))])
        self.limits = np.concatenate([self.limits, self.limits[-1] + np.cumsum(lengths)])
        self.known = pa.concat_arrays([self.known, stretches])

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        found = runs(replace(block, data=self.read_as[block.data]), self.kinds)
        if len(self.known) > KNOWN_STRETCHES:
            self._forget()
        place = pc.index_in(found.values, value_set=self.known)
        size = len(self.known)
        self._learn(found.values.filter(place.is_null()))
        place = place.to_numpy(zero_copy_only=False)
        new = np.isnan(place) if place.dtype.kind == "f" else np.zeros(len(place), bool)
        place = np.where(new, size + np.cumsum(new) - 1, place).astype(np.int64)[found.codes]
        sizes = np.diff(self.limits)[place]
        return (self.table[spread(self.limits[place], sizes)],
                np.concatenate([[0], np.cumsum(sizes)])[found.limits])


class _Whole:
    """Token ids of whole texts, for tokenizers that encode white space too."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        texts = [block.data[a:b].tobytes().decode() for a, b in zip(block.limits[:-1], block.limits[1:], strict=True)]
        encoded = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(encoded), np.cumsum([0, *map(len, encoded)])


@cache
def _encoders(definition: str) -> tuple[Callable, Callable, list[bytes]]:
    """Encoders of blocks, by stretches and of whole texts, and the names of special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    cuts, whole = stretch_kinds(tokenizer), _Whole(tokenizer)
    special = [token.content.lower().encode() for token in tokenizer.get_added_tokens_decoder().values()]
    return _Stretches(tokenizer, *cuts) if cuts else whole, whole, special


def _encode(definition: str, end: int):
    """Encode sorted documents and count the ids before each within its partition."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has its task already
        stretches, whole, special = _encoders(definition)
        part, position = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, size=BLOCK_BYTES):
            text = LOWER[block.data].tobytes()
            # A special token's name in a text is one token, which cutting or folding case could hide.
            ids, limits = (whole if any(name in text for name in special) else stretches)(block)
            ids, limits = np.insert(ids, limits[1:], end), limits + np.arange(len(limits))
            yield pa.RecordBatch.from_arrays([
                block.rows.column(0), pa.array(np.full(block.n, part, np.int32)),
                pa.array(position + limits[:-1]), pa.array(np.diff(limits)),
                pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(ids)),
            ], ["doc_id", "part", "position", "n_tokens", "ids"])
            position += int(limits[-1])
    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end: int = END,
                      file_bytes: int = FILE_BYTES, id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids, each document's followed by ``end``, to ``folder``.

    ``tokenizer`` is the path of a definition for the ``tokenizers`` library, read here and sent to
    the tasks.  A NULL text is empty.  Documents are in
    ascending order of id, those without one first, and rows that share an id in the order of a hash
    of their text, so that a frequent id fills no task.  Other columns are not looked at.  Files hold
    about ``file_bytes`` of text; a very long text is one row, however long.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    source = documents.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                              F.xxhash64(text).alias("hash"))
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ordered = source.repartitionByRange(int(total // file_bytes) + 1, "doc_id", "hash").sortWithinPartitions(
        "doc_id", "hash")
    ordered.select("doc_id", "text").mapInArrow(_encode(definition, end), SCHEMA).write.options(
        **ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: doc_id, part, position, n_tokens and ids.

    A condition on ``doc_id`` reaches the files' indexes and Bloom filters.
    """
    return spark.read.schema(SCHEMA).orc(folder)


def part_starts(stored: DataFrame) -> DataFrame:
    """How many ids come before each part (part, before); one row per file is ordered in one task."""
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        limits = ids.offsets.to_numpy()
        data = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
        yield pa.RecordBatch.from_arrays([
            *batch.columns[:3], pa.array(np.diff(limits), pa.int64()),
            pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(limits[:-1], limits[1:], strict=True)],
                     pa.int64())], ["doc_id", "part", "position", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each stored document's ids begin among all, how many they are, and their CRC-32.

    Counts and checksums are taken from the ids that the files hold, as little-endian 32-bit integers.
    """
    stored = read_token_files(spark, folder)
    checked = stored.select("doc_id", "part", "position", "ids").mapInArrow(
        _checksums, "doc_id long, part int, position long, n_tokens long, ids_crc32 long")
    return checked.join(part_starts(stored), "part").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32")


def encoded_documents(spark, folder, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all ``documents`` to files and list what reading them back finds.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with Scratch(spark, "tokens") as scratch:
        target = f"{scratch.folder}/orc"
        write_token_files(read_table(spark, folder, "documents"), target, tokenizer)
        return cut_lineage(token_index(spark, target))

"""Web archives: a deterministic writer in shards, and the reader.

Records are sorted by page within ranges of pages, each range is written by one task, and files
are closed at a compressed size.  A file gets its final name only when it is complete, and the
archive exists once its manifest does; a repeated task writes the same bytes under the same name.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualis.llm.tables import Scratch, with_least
from qualis.session import cut_lineage
from qualis.sources.tables import read_table

CELLS = 4096
READ_BYTES = 1 << 20
RECORD = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as its own gzip member.

    The block is an HTTP response.  A revisit keeps its head, with the length of the payload, and
    leaves out the payload.
    """
    name = lambda x: RECORD.format("" if x is None else x)
    head = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", name(page)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", name(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
               ("WARC-Block-Digest", "sha1:" + payload_digest(block)),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


class _Files:
    """The files of one shard after another, each rolled at a compressed size."""

    def __init__(self, folder: str, file_bytes: int):
        self.store, self.root = pafs.FileSystem.from_uri(folder)
        self.file_bytes, self.shard, self.number, self.out = file_bytes, None, 0, None

    def add(self, shard: int, data: bytes) -> Iterator[tuple]:
        if self.out and (shard != self.shard or self.size + len(data) > self.file_bytes):
            yield self.close()
        if shard != self.shard:
            self.shard, self.number = shard, 0
        if not self.out:
            self.temporary = f"{self.root}/.{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.store.open_output_stream(self.temporary), 0, 0
        self.out.write(data)
        self.size, self.records = self.size + len(data), self.records + 1

    def close(self) -> tuple:
        name = f"part-{self.shard:07d}-{self.number:05d}.warc.gz"
        self.out.close()
        self.store.move(self.temporary, f"{self.root}/{name}")
        self.out, self.number = None, self.number + 1
        return name, self.records, self.size


def _write(folder: str, file_bytes: int, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done, link = _Files(folder, file_bytes), [], (None, None, None)
        for batch in batches:
            for shard, page, url, html, equal, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if first is not None:
                    link = page, equal, first
                    continue
                refers_to = link[2] if link[:2] == (page, equal) else None
                done += files.add(shard, record(page, url, html.encode(), refers_to, date))
        if files.out:
            done.append(files.close())
        columns = zip(*done, strict=True) if done else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["file", "records", "bytes"])
    return run


def _shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``shard``: ranges of pages with about ``shard_bytes`` of payload, the same on each run.

    The range of ids is cut into ``CELLS`` equal cells whose sizes are summed, rather than sampled;
    that table's size is fixed, so it is broadcast.
    """
    low, high = pages.agg(F.min("page"), F.max("page")).first()
    cell = F.coalesce(F.floor((F.col("page").cast("double") - float(low or 0))
                              / (float(high or 0) - float(low or 0) + 1) * CELLS), F.lit(0))
    celled = pages.withColumn("cell", cell)
    before = F.coalesce(F.sum("bytes").over(Window.orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    shards = celled.groupBy("cell").agg(F.sum(F.octet_length("html") + 512).alias("bytes")).select(
        "cell", F.floor(before / shard_bytes).cast("int").alias("shard"))
    return celled.join(F.broadcast(shards), "cell").drop("cell")


def write_archive(pages: DataFrame, folder: str, date: str, least_revisit: int = 0,
                  shard_bytes: int = 64 << 20, file_bytes: int = 16 << 20, id: str = "page_id",
                  url: str = "url", html: str = "html") -> None:
    """Write one record per page to ``folder``, a new folder in a store that all tasks reach.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one with the least id is
    written in full and the others refer to it.  NULL html is an empty payload, a NULL url is left
    out, and rows that share that least id are all written in full.  An empty table gives an archive
    without files.  ``date`` is the capture time that all records state.
    """
    spark = pages.sparkSession
    source = pages.select(F.col(id).cast("long").alias("page"), F.col(url).alias("url"),
                          F.coalesce(html, F.lit("")).alias("html"))
    # Short payloads and pages without an id are keyed by themselves, so they equal no other.
    alone = (F.octet_length("html") < least_revisit) | F.col("page").isNull()
    keyed = source.withColumn("equal", F.when(alone, F.concat(F.lit("page "), F.coalesce(
        F.col("page").cast("string"), F.lit("")))).otherwise(F.sha2("html", 256)))
    # Only what a revisit refers to is looked up; it then meets its page in the writing task, so
    # payloads are shuffled once.
    sharded = _shards(keyed, shard_bytes)
    links = with_least(sharded.select("shard", "page", "equal"), "equal", "page", "first").where(
        "first <> page").select("shard", "page", F.lit(None).cast("string").alias("url"),
                                F.lit(None).cast("string").alias("html"), "equal", "first").distinct()
    rows = links.union(sharded.select("shard", "page", "url", "html", "equal", F.lit(None).cast("long")))
    store, root = pafs.FileSystem.from_uri(folder)
    store.create_dir(root)
    manifest = rows.repartition("shard").sortWithinPartitions(
        "shard", "page", "equal", F.col("first").isNull(), "url").mapInArrow(
        _write(folder, file_bytes, date), "file string, records long, bytes long")
    manifest.write.parquet(f"{folder}/_manifest-temporary")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(
        path(f"{folder}/_manifest-temporary"), path(f"{folder}/_manifest"))


def _members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    packer, parts = zlib.decompressobj(31), []
    while chunk := stream.read(READ_BYTES):
        while chunk:
            parts.append(packer.decompress(chunk))
            chunk = packer.unused_data
            if packer.eof:
                yield b"".join(parts)
                packer, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the file ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> dict:
    """Fields and payload of one record; raises ``ValueError`` if a digest does not match."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["Content-Length"])]
    if "sha1:" + payload_digest(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    full = fields["WARC-Type"] == "response"
    digest = payload_digest(payload) if full else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": len(payload) if full else int(_fields(http)["Content-Length"]),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": payload if full else None}


READ_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long, payload binary")


def _read(folder: str, columns: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for data in _members(stream):
                        rows.append({k: v for k, v in parse_record(data).items() if k in columns})
                        size += len(data)
                        if size > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema(columns))
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema(columns))
    return run


def _arrow_schema(columns: list[str]) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = dict(field.split(" ") for field in READ_SCHEMA.split(", "))
    return pa.schema([(name, kinds[fields[name]]) for name in columns])


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of an archive: page, url, size and digest of the full payload, type, and for a
    revisit the page that it refers to.  ``payload`` is NULL for revisits, whose page has it.

    Only files that the manifest lists are read, each by one task; digests are computed anew.
    """
    columns = [field.split(" ")[0] for field in READ_SCHEMA.split(", ")][:None if payloads else -1]
    schema = ", ".join(READ_SCHEMA.split(", ")[:len(columns)])
    files = spark.read.schema("file string, records long, bytes long").parquet(f"{folder}/_manifest")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file").repartition(tasks, "file").mapInArrow(_read(folder, columns), schema)


def archived_pages(spark, folder, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write all ``pages`` to an archive and list what reading it back finds."""
    with Scratch(spark, "archive") as scratch:
        target = f"{scratch.folder}/warc"
        write_archive(read_table(spark, folder, "pages"), target, date)
        return cut_lineage(read_archive(spark, target, payloads=False).drop("url"))

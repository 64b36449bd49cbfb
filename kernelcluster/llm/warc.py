"""Web archives (WARC 1.1) of page tables, written and read as streams of chunks.

A page becomes rows of a chunk table: record, chunk number and a bounded piece
of the payload. Only chunks are shuffled and sorted. The writer appends them to
an archive and the reader returns the same kind of rows, with the SHA-1 digest
of the payload so far, so neither builds a whole record in memory. Every record
is compressed on its own, as readers of web archives expect, so that one can be
fetched by its place in the file. Pages whose payload another page already has
become revisit records, which name that page and carry no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.llm.storage import written
from kernelcluster.sources.tables import fresh_output_dir, read_table

CHUNK_BYTES = 256 << 10
ARCHIVE_BYTES = 1 << 30
_DATE = "2026-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = (
    "file string, record long, page_id long, record_type string, refers_to long, chunk int, last boolean, payload_bytes long,"
    " payload_digest string, data binary")


def _digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


def split_pages(pages: DataFrame) -> DataFrame:
    """The chunk rows of all payloads: ``row, chunk, page_id, url, size, digest, data``.

    ``row`` tells pages apart; size and digest are those of the whole payload.
    A null payload counts as empty and has one empty chunk.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    whole = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", body.alias("body"))
    whole = whole.select(
        "*", F.octet_length("body").cast("long").alias("size"), F.unhex(F.sha1("body")).alias("digest"))
    chunks = whole.select("*", F.explode(F.expr(f"sequence(0, int(greatest(size - 1, 0) div {CHUNK_BYTES}))")).alias("chunk"))
    data = F.expr(f"substring(body, chunk * {CHUNK_BYTES} + 1, {CHUNK_BYTES})").alias("data")
    return written(chunks.select("row", "chunk", "page_id", "url", "size", "digest", data), "warc_chunks")


def classify_pages(rows: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide which pages are revisits, from their ``row, page_id, size, digest``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one
    with the largest ``page_id`` is a response and the others refer to it.
    Returns ``rows`` with ``refers_to``. Rows that repeat the response's id and
    payload are all responses. A page without an id refers to a copy that has
    one, and is a response if there is none.
    """
    # Copies are cut to one row per part before they meet, on the way back each part has its own row to join.
    parts = 64
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    local = rows.where(F.col("size") >= least_bytes).groupBy("digest", "size", "part").agg(F.max("page_id").alias("top"))
    best = local.groupBy("digest", "size").agg(F.max("top").alias("first"), F.collect_set("part").alias("parts"))
    best = best.select("digest", "size", "first", F.explode("parts").alias("part"))
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return rows.join(best, ["digest", "size", "part"], "left").withColumn("refers_to", refers_to).drop("part", "first")


def _record_id(page_id: int | None, digest: str) -> str:
    """Several payloads may have the same page id, or none, so the digest is part of the name."""
    return f"<urn:page:{'none' if page_id is None else page_id}:{digest}>"


def _page_id(record_id: str | None) -> int | None:
    number = record_id.split(":")[2] if record_id else "none"
    return None if number == "none" else int(number)


def _header(page_id: int | None, url: str | None, refers_to: int | None, size: int, digest: str) -> bytes:
    revisit = refers_to is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id, digest)}",
        f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {size}",
        f"Content-Length: {0 if revisit else size}",
    ]
    if url:
        # A header ends at the line, so white space in an address is escaped.
        lines.append("WARC-Target-URI: " + "".join(f"%{ord(c):02X}" if c.isspace() else c for c in url))
    if revisit:
        lines += [f"WARC-Refers-To: {_record_id(refers_to, digest)}", f"WARC-Profile: {_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page to archives under ``path``, which all executors must reach.

    Returns the table of archives, ``file`` and ``records``. Every attempt
    of a task writes files of its own, and the table lists only those of the
    attempts that succeeded. Columns other than ``page_id``, ``url`` and
    ``html`` are ignored.
    """
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    chunks = split_pages(pages)
    heads = classify_pages(chunks.where("chunk = 0").drop("chunk", "data"), least_bytes)
    # What the header needs comes before the first chunk.
    rows = heads.withColumn("chunk", F.lit(-1)).unionByName(chunks.select("row", "chunk", "data"), allowMissingColumns=True)
    rows = rows.repartition("row").sortWithinPartitions("row", "chunk")

    def write(batches):
        store, folder = fs.FileSystem.from_uri(path)
        out, done, left, pack = None, [], 0, None
        for batch in batches:
            chunk, data, *head = batch.columns
            for i in range(len(batch)):
                if chunk[i].as_py() < 0:
                    page_id, url, size, digest, refers_to = (c[i].as_py() for c in head)
                    if out is not None and out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                    if out is None:
                        done.append([f"{uuid.uuid4().hex}.warc.gz", 0])
                        out = store.open_output_stream(f"{folder}/{done[-1][0]}", compression=None)
                    pack = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=31)
                    out.write(pack.compress(_header(page_id, url, refers_to, size, base64.b32encode(digest).decode())))
                    done[-1][1] += 1
                    left = size if refers_to is None else 0
                elif left:
                    piece = data[i].as_buffer()
                    out.write(pack.compress(piece))
                    left -= piece.size
                else:
                    # The payload of a revisit, or an empty one.
                    continue
                if not left:
                    out.write(pack.compress(b"\r\n\r\n") + pack.flush())
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.int64())],
            names=["file", "records"])

    rows = rows.select("chunk", "data", "page_id", "url", "size", "digest", "refers_to")
    return written(rows.mapInArrow(write, "file string, records long"), "warc_files")


def read_records(stream: io.BufferedIOBase):
    """Chunk rows of one unpacked archive: ``(headers, chunk number, last, bytes so far, digest so far, data)``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        left, size, chunk, digest = int(headers["content-length"]), 0, 0, hashlib.sha1()
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise ValueError("the archive ends inside a record")
            left, size = left - len(data), size + len(data)
            digest.update(data)
            yield headers, chunk, not left, size, _digest(digest), data
            chunk += 1
            if not left:
                break
        stream.read(4)


def read_archives(archives: DataFrame, path: str, with_data: bool = True) -> DataFrame:
    """The chunk table of all records in the listed archives.

    The last chunk of a response has the size and digest of its whole
    payload. A revisit has one empty chunk with the size and digest that its
    header states. ``file`` and ``record``, its number there, tell records
    apart that share a ``page_id``.
    """
    names = [c.split()[0] for c in _CHUNKS.split(", ")]

    def read(batches):
        store, folder = fs.FileSystem.from_uri(path)

        def flush(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(),
                 pa.string(), pa.binary()]
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, held, record = [], 0, 0
                with store.open_input_file(f"{folder}/{file}") as packed, io.BufferedReader(gzip.GzipFile(fileobj=packed), CHUNK_BYTES) as stream:
                    for headers, chunk, last, size, digest, data in read_records(stream):
                        number = [_page_id(headers.get(h)) for h in ("warc-record-id", "warc-refers-to")]
                        if headers["warc-type"] == "revisit":
                            size, digest = int(headers["x-payload-length"]), headers["warc-payload-digest"][5:]
                        rows.append((file, record, number[0], headers["warc-type"], number[1], chunk, last, size, digest,
                                     data if with_data else None))
                        record += last
                        held += len(data)
                        if held >= 16 * CHUNK_BYTES or len(rows) >= 4096:
                            yield flush(rows)
                            rows, held = [], 0
                if rows:
                    yield flush(rows)

    return archives.select("file").repartition("file").mapInArrow(read, _CHUNKS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and report each record."""
    path = fresh_output_dir(spark, "warc")
    archives = write_archives(read_table(spark, tables_dir, "pages"), path)
    rows = read_archives(archives, path, with_data=False)
    return rows.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""WARC archives that can be read from any record.

Crawlers often deliver an archive as one gzip stream, so the last record can only be reached
by inflating all before it. The normaliser inflates such a stream once, writes every record
as a gzip member of its own and notes where each begins, in a file beside the archive and as
rows. Later jobs fetch single records by offset.

Archives lie in a folder shared by the cluster. Each attempt of a task writes files under new
names and only the rows of finished tasks name them, so lost executors leave no half-written
archive in use.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.session import scratch_path

LEAST_SHARED_BYTES = 1000
BROADCAST_ROWS = 500_000
ARCHIVE_BYTES = 1 << 30
LEVEL = 6
STEP = 1 << 20

INDEX = "archive string, offset long, length long, record_id string, record_type string, target_uri string"
RECORDS = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
        [name for name, _ in fields],
    )


def _record(page: dict, written: str) -> bytes:
    """One WARC record; a revisit names the response with the same payload and has none itself."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
            f"WARC-Date: {written}", f"WARC-Payload-Digest: sha1:{page['digest']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda c: quote(c[0]), page["url"]))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _with_responses(pages: DataFrame) -> DataFrame:
    """Pages with the SHA-1 of their payload and, if another page is its response, refers_to."""
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    shared = stored(
        pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy(F.col("digest").alias("of_digest"))
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1 and response is not null"),
        "shared-payloads",
    )
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    other = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    return pages.join(shared, F.col("digest") == F.col("of_digest"), "left").select(
        "page_id", "url", "html", "digest", other.alias("refers_to")
    )


def write_archives(pages: DataFrame) -> DataFrame:
    """Archives of all rows of `pages` (page_id, url, html), each one gzip stream.

    Returns one row per archive with its path. Of equal payloads of 1000 bytes and more, that
    with the largest page_id is a response and the others revisit it; every other page is a
    response. Null html is an empty payload, null urls are left out, whitespace in urls is
    percent-encoded. A page without page_id is never revisited; other columns are ignored.
    """
    folder = scratch_path(pages.sparkSession, "warc")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[tuple] = []
        out = packer = None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    names.append((f"{folder}/{uuid.uuid4().hex}.warc.gz",))
                    system, path = fs.FileSystem.from_uri(names[-1][0])
                    system.create_dir(path.rpartition("/")[0])
                    out, packer = system.open_output_stream(path, compression=None), zlib.compressobj(LEVEL, wbits=31)
                out.write(packer.compress(_record(batch.slice(i, 1).to_pylist()[0], written)))
                if out.tell() >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield _rows(names, "archive string")

    return stored(_with_responses(pages).mapInArrow(write, "archive string"), "warc-archives")


def read_head(stream: BinaryIO) -> dict[str, str] | None:
    """The named fields of the next record, names in lower case; None at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    fields = {"version": line.decode().strip()}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _rewrite(source: str, target: str) -> list[tuple]:
    """Copies an archive record by record; bodies pass through in pieces of bounded size."""
    system, path = fs.FileSystem.from_uri(source)
    other, new = fs.FileSystem.from_uri(target)
    other.create_dir(new.rpartition("/")[0])
    index = []
    with (
        system.open_input_stream(path, compression=None) as packed,
        gzip.GzipFile(fileobj=packed) as inflated,
        io.BufferedReader(inflated, STEP) as stream,
        other.open_output_stream(new, compression=None) as out,
    ):
        while (head := read_head(stream)) is not None:
            begin, member = out.tell(), zlib.compressobj(LEVEL, wbits=31)
            version = head.pop("version")
            lines = [version] + [f"{name}: {value}" for name, value in head.items()]
            out.write(member.compress("\r\n".join(lines).encode() + b"\r\n\r\n"))
            left = int(head["content-length"])
            while left:
                piece = stream.read(min(left, STEP))
                if not piece:
                    raise EOFError(f"{source} ends within a record")
                out.write(member.compress(piece))
                left -= len(piece)
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            index.append((target, begin, out.tell() - begin, head.get("warc-record-id"),
                          head.get("warc-type"), head.get("warc-target-uri")))
    with other.open_output_stream(new + ".idx", compression=None) as sidecar:
        for _, *entry in index:
            sidecar.write(("\t".join("-" if x is None else str(x) for x in entry) + "\n").encode())
    return index


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrites each archive named in `archives` (archive) so that every record stands alone.

    Returns the offset index: archive (the new file), offset and length of each record's gzip
    member, record_id, record_type and target_uri. The same lines, without the archive, lie
    beside each new file under its name with .idx added. Archives may be one gzip stream or
    several; field names become lower case. An archive that ends within a record raises.
    """
    folder = scratch_path(archives.sparkSession, "warc-records")

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                yield _rows(_rewrite(source, f"{folder}/{uuid.uuid4().hex}.warc.gz"), INDEX)

    # one archive is one task's work, as a single gzip stream can't be divided
    spread = archives.select("archive").repartition(max(1, archives.count()))
    return stored(spread.mapInArrow(normalise, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Fetches the records of `index` (archive, offset, length), each by its own offset.

    Returns record_id, record_type, refers_to, and the payload's size and hex SHA-1. Those of a
    revisit are what its fields state, as its payload lies in the record that it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != name:
                    if file:
                        file.close()
                    system, path = fs.FileSystem.from_uri(archive)
                    name, file = archive, system.open_input_file(path)
                file.seek(offset)
                stream = io.BytesIO(gzip.decompress(file.read(length)))
                head = read_head(stream)
                http = {}
                while (line := stream.readline().strip()):
                    key, _, value = line.partition(b":")
                    http[key.lower()] = value.strip()
                payload = stream.read()[:-4]
                if head["warc-type"] == "revisit":
                    size, digest = int(http[b"content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
                else:
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                rows.append((head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"), size, digest))
            yield _rows(rows, RECORDS)
        if file:
            file.close()

    files = max(1, index.select("archive").distinct().count())
    spread = index.select("archive", "offset", "length").repartition(files, "archive")
    return spread.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)

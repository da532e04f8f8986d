"""Write web pages to WARC archives and read archives back, payloads in chunks.

A payload travels as rows of record and chunk number, so no task ever holds a
whole large record: digests are carried on from chunk to chunk, and writer and
reader stream one chunk at a time. Of pages with equal payloads one is written
in full; the others become `revisit` records that refer to it.

Archives are gzip files with a member per record. A task writes to a file name
of its own and reports it, and only reported files are read, so a task that is
run again leaves no half or double records behind. The folder must be one that
`pyarrow.fs` reaches from the executors.

Null payloads are empty. Rows equal in id, url and payload are one record; rows
that share only the id, or have none, are records of their own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.sources.store import cut_lineage, run_folder

CHUNK_BYTES = 1 << 18
ARCHIVE_BYTES = 1 << 30
RECORD = ["page_id", "record"]  # record: a hash of the row, which tells apart rows that share an id


def chunk_table(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows of page_id, record, url, chunk (from 0) and data; an empty payload has one empty chunk."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.xxhash64("page_id", "url", "html").alias("record"), "url", payload.alias("payload"))
    last = F.floor(F.greatest(F.octet_length("payload") - 1, F.lit(0)) / chunk_bytes).cast("int")
    cut = F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    return rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk")).select(*RECORD, "url", "chunk", cut.alias("data"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def base32_sha1(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def digests(chunks: DataFrame) -> DataFrame:
    """page_id, record, url, payload_bytes and payload_digest of each record whose chunks follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*RECORD, "url", "payload_bytes", "payload_digest"]
        done = {name: [] for name in names}
        for row in _rows(batches):
            if row["chunk"] == 0:
                for name in (*RECORD, "url"):
                    done[name].append(row[name])
                done["payload_bytes"].append(0), done["payload_digest"].append(hashlib.sha1())
            done["payload_bytes"][-1] += len(row["data"])
            done["payload_digest"][-1].update(row["data"])
        done["payload_digest"] = [base32_sha1(digest) for digest in done["payload_digest"]]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(done[name], kind) for name, kind in zip(names, kinds)], names=names)

    return chunks.mapInArrow(run, "page_id long, record long, url string, payload_bytes long, payload_digest string")


def choose_revisits(records: DataFrame, least_bytes: int) -> DataFrame:
    """Add record_type and what a revisit refers to: of equal payloads of `least_bytes` or more, the largest page_id."""
    same = records.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
    first = same.agg(F.max(F.struct(*RECORD)).alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    joined = records.join(first, ["payload_digest", "payload_bytes"], "left")
    revisit = F.col("first").isNotNull() & ~F.struct(*RECORD).eqNullSafe(F.col("first"))
    return joined.select(
        *records.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
    )


def _urn(record: dict) -> str:
    page = "" if record["page_id"] is None else record["page_id"]
    return f"<urn:page:{page}:{record['record'] & 0xFFFFFFFFFFFFFFFF:016x}>"


def record_head(row: dict, date: str) -> bytes:
    """The WARC header of a record and the HTTP header its block begins with."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["record_type"] == "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: {_urn(row)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(row['url'] or '', safe=':/?#[]@!$&()*+,;=%~')}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
    ]
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: {_urn(row['refers_to'])}")
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))


def write_archives(chunks: DataFrame, records: DataFrame, folder: str) -> DataFrame:
    """Write `records` with their payloads to new archives in `folder`; returns a row per archive: path and records."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.struct("page_id", "record", "url", "payload_bytes", "payload_digest", "record_type", "refers_to").alias("head")
    heads = records.select(*RECORD, F.lit(-1).alias("chunk"), F.lit(None).cast("binary").alias("data"), head)
    both = heads.unionByName(chunks.select(*RECORD, "chunk", "data"), allowMissingColumns=True)
    order = [*RECORD, "chunk"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        store.create_dir(root, recursive=True)
        written, path, out = [], "", None
        for _, parts in groupby(_rows(batches), key=lambda row: (row["page_id"], row["record"])):
            if out is None or out.tell() > ARCHIVE_BYTES:
                if out is not None:
                    out.close()
                path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(path, compression=None)
                written.append([path, 0])
            first, at = next(parts)["head"], -1
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
                member.write(record_head(first, date))
                for part in parts:
                    if part["chunk"] > at and first["record_type"] == "response":  # not again for a repeated row
                        member.write(part["data"])
                    at = max(at, part["chunk"])
                member.write(b"\r\n\r\n")
            written[-1][1] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([w[0] for w in written], pa.string()), pa.array([w[1] for w in written], pa.int64())], names=["path", "records"])

    return cut_lineage(both.repartition(*RECORD).sortWithinPartitions(*order).mapInArrow(run, "path string, records long"))


def read_archive(stream) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """The header fields and the payload chunks of each record of a gzip archive; take the chunks before the next record."""
    with gzip.GzipFile(fileobj=stream) as file:
        while line := file.readline():
            if not line.strip():
                continue
            fields = _fields(file)
            http_size = len(file.readline())  # the status line
            http: dict[str, str] = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                http_size += len(line)
                name, _, value = line.decode().partition(":")
                http[name.lower()] = value.strip()
            fields["http-content-length"] = http.get("content-length", "0")
            left = int(fields["content-length"]) - http_size - 2
            chunks = _chunks(file, left)
            yield fields, chunks
            for _ in chunks:
                pass


def _fields(file) -> dict[str, str]:
    fields = {}
    while (line := file.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _chunks(file, left: int) -> Iterator[bytes]:
    while left > 0:
        chunk = file.read(min(left, CHUNK_BYTES))
        if not chunk:
            raise EOFError("an archive ends within a record")
        left -= len(chunk)
        yield chunk


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """What the archives hold: page_id, payload_bytes, payload_digest, record_type and refers_to.

    A payload that differs from its record's digest fails the job.
    """

    def page(urn: str | None) -> int | None:
        return int(urn.split(":")[2]) if urn and urn.split(":")[2] else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open_folder(folder)
        for archive in _rows(batches):
            found = []
            with store.open_input_stream(archive["path"], compression=None) as stream:
                for fields, chunks in read_archive(stream):
                    digest, size = hashlib.sha1(), 0
                    for chunk in chunks:
                        digest.update(chunk)
                        size += len(chunk)
                    stated, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
                    if not revisit and (base32_sha1(digest), size) != (stated, int(fields["http-content-length"])):
                        raise ValueError(f"the payload of {fields['warc-record-id']} in {archive['path']} is damaged")
                    size = int(fields["http-content-length"])
                    found.append((page(fields["warc-record-id"]), size, stated, fields["warc-type"], page(fields.get("warc-refers-to"))))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)], names=names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.repartition(max(1, archives.count())).mapInArrow(run, schema)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all pages (page_id, url, html) to archives in `folder` and return their list."""
    chunks = chunk_table(pages)
    records = cut_lineage(digests(chunks).dropDuplicates(RECORD))
    return write_archives(chunks, choose_revisits(records, least_bytes), folder)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives under the shared folder and read back from there."""
    folder = run_folder(spark, "warc")
    return read_records(archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), folder)

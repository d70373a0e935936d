"""WARC archives of web pages: written by tasks, and read back in byte ranges.

Every record is a gzip member of its own, so an archive can be read from any
record on. A reading task gets a byte range, looks for the gzip magic, accepts
a place where a member begins whose text starts like a WARC record, and reads
the records that start inside its range, the last one beyond its end.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.ranges import file_ranges
from logtally.session import materialize, run_folder

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20
RECORD = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def page_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_bytes: int = 100) -> DataFrame:
    """What to archive per page: ``id``, ``url``, ``payload``, ``digest`` and ``first``, the page that a revisit refers to.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is kept whole (rows that repeat this id too). A null html is
    an empty payload.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    return rows.join(firsts.where("n > 1").drop("n"), "digest", "left").withColumn("first", F.when(revisit, F.col("first")))


def _urn(page) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _record(page, url: str | None, payload: bytes, digest: str, first, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_urn(page)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: f'%{ord(c[0]):02X}', url or '')}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [f"WARC-Refers-To: {_urn(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, written, records = None, 0, 0
        for batch in batches:
            columns = [batch.column(c) for c in ("id", "url", "payload", "digest", "first")]
            for i in range(batch.num_rows):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member = gzip.compress(_record(*(c[i].as_py() for c in columns), date), 6, mtime=0)
                out.write(member)
                written, records = written + len(member), records + 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "bytes": [written], "records": [records]})

    return run


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`page_records` as archives in ``folder``; returns the finished files ``(file, bytes, records)``.

    ``folder`` must be on storage that all executors share. Each attempt of a
    task writes a file of its own, and only files of attempts that succeeded
    are returned, so a repeated task leaves no double records.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(records.mapInArrow(_write(folder, date), "file string, bytes long, records long"), "warc_files")


def _member(source: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member begins at ``at`` and where the next begins; None if there is no sound one."""
    unpack, parts, place = zlib.decompressobj(31), [], at
    begin = b""
    while not unpack.eof:
        data = source.read_at(READ_BYTES, place)
        if not data:
            return None
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        if len(begin) < 5:
            begin += parts[-1][:5]
            if not b"WARC/".startswith(begin[:5]):
                return None
        place += len(data)
    return b"".join(parts), place - len(unpack.unused_data)


def _members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that begin from ``start`` to before ``end``."""
    at = start
    while at < end:
        if found := _member(source, at):
            record, at = found
            yield record
            continue
        at += 1
        while at < end:
            place = source.read_at(READ_BYTES + len(MAGIC) - 1, at).find(MAGIC)
            if place >= 0:
                at += place
                break
            at += READ_BYTES


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace")))
    fields = {k.lower(): v for k, v in fields.items()}
    block = block[: int(fields.get("content-length", len(block)))]
    size, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(told[1]) if told else None
    whole = fields.get("warc-type") != "revisit"
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": len(payload) if whole else size, "payload": payload if whole else None,
    }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in re.findall(r"(\w+) (?:string|long|binary)", RECORD)])
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_file(path) as source:
                held, size = [], 0
                for record in _members(source, row["start"], row["end"]):
                    held.append(_parse(record))
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)


def read_warc(files: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """The records of archives ``(file, bytes)``, each read by the task whose byte range it starts in.

    ``payload`` is null for revisits. Damaged records are skipped, and the
    next sound one is found by its magic.
    """
    return file_ranges(files.select("file", "bytes"), "bytes", split_bytes).mapInArrow(_read, RECORD)


def archive_pages(spark: SparkSession, pages: DataFrame, split_bytes: int = 64 << 20, **columns) -> DataFrame:
    """Write ``pages`` to a new folder of archives under the checkpoint folder and return the records read back."""
    folder = run_folder(spark, "warc")
    return read_warc(write_warc(page_records(pages, **columns), folder), split_bytes)

"""WARC archives of web pages: writing with revisit records, and reading that survives damage."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import materialize, slices
from tidewater.session import scratch_dir
from tidewater.sources.tables import load

# Shorter payloads are stored again rather than referred to.
SMALLEST_REVISIT = 100
# An archive file is closed once it holds this many bytes.
FILE_BYTES = 32_000_000

RECORDS = (
    "file string, position bigint, length bigint, problem string, record_id string, record_type string, "
    "uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
)
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_URN = "urn:page:"
_INPUT_CHUNK = 1 << 16
_SMALL_CHUNK = 1 << 6


class Damaged(ValueError):
    """Bytes that do not hold a record that passes its checks."""


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a record that refers to another has no payload of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_URN}{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url or '')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_RECORD_URN}{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _inflate(content: bytes, start: int, step: int = _INPUT_CHUNK) -> tuple[bytes, int, str]:
    """What the gzip member at ``start`` inflates to, the position after it, and its damage if any."""
    member, parts, at = zlib.decompressobj(31), [], start
    while not member.eof:
        chunk = content[at : at + step]
        if not chunk:
            return b"".join(parts), at, "member is cut short"
        try:
            parts.append(member.decompress(chunk))
        except zlib.error as error:
            if step > _SMALL_CHUNK:
                return _inflate(content, start, _SMALL_CHUNK)  # comes closer to the damage
            return b"".join(parts), at, f"member does not inflate: {error}"
        at += len(chunk)
    return b"".join(parts), at - len(member.unused_data), ""


def _parse(content: bytes, start: int) -> tuple[dict, int]:
    """The record whose version line is at ``start`` and the position after it."""
    if not content.startswith(b"WARC/1.", start):
        raise Damaged("no version line")
    body = content.find(b"\r\n\r\n", start) + 4
    if body < 4:
        raise Damaged("headers do not end")
    headers = _headers(content[start : body - 4])
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no content length")
    end = body + int(length)
    if content[end : end + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    block = content[body:end]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and digest != hashlib.sha256(block).hexdigest():
        raise Damaged("block digest differs")
    http, found, payload = block.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", block)
    revisit = headers.get("warc-type") == "revisit"
    size = _headers(http).get("content-length", "") if revisit else ""
    return {
        "record_id": headers.get("warc-record-id", "").strip("<>"),
        "record_type": headers.get("warc-type"),
        "uri": headers.get("warc-target-uri"),
        "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
        "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "payload_bytes": int(size) if size.isdecimal() else None if revisit else len(payload),
        "payload": None if revisit else payload,
    }, end + 4


def _plain_at(content: bytes, start: int) -> tuple[list[dict], int, str]:
    try:
        record, end = _parse(content, start)
    except Damaged as error:
        return [], start, str(error)
    return [record], end, ""


def _found_at(content: bytes, start: int) -> tuple[list[dict], int, str]:
    """Records and gaps of the member or plain record at ``start``, the position after it, and its damage if any."""
    if not content.startswith(b"\x1f\x8b", start):
        return _plain_at(content, start)
    inflated, end, damage = _inflate(content, start)
    found = list(salvage(inflated, packed=False))
    records = [f for f in found if "problem" not in f]
    if damage:
        return records, end, damage
    return (found, end, "") if records else ([], end, found[0]["problem"] if found else "member is empty")


def salvage(content: bytes, packed: bool = True) -> Iterator[dict]:
    """Every record of an archive that passes its checks, and the gaps between them.

    After a failed check the search goes on at the next gzip member or version
    line, or at version lines only if not ``packed``.  A gap has the ``problem``
    found at its start instead of record fields.  A gzip member may hold any
    number of records; they and the gaps between them have the ``position`` and
    ``length`` of the member.  Records before damage inside a member are
    returned, followed by a gap that starts with that member.
    """
    at, gap, problem = 0, None, ""
    while at < len(content):
        found, end, damage = _found_at(content, at) if packed else _plain_at(content, at)
        if gap is not None and (found or not damage):
            yield {"position": gap, "length": at - gap, "problem": problem}
            gap = None
        for entry in found:
            yield entry | {"position": at, "length": end - at}
        if damage:
            if gap is None:
                gap, problem = at, damage
            following = (_START if packed else _VERSION_LINE).search(content, at + 1)
            end = following.start() if following else len(content)
        at = end
    if gap is not None:
        yield {"position": gap, "length": len(content) - gap, "problem": problem}


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record per row of ``pages`` to gzip archives in ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    The payload is the html in UTF-8, empty where null.  Of equal payloads of at
    least 100 bytes the smallest ``page_id`` is stored and the others refer to
    it; rows that repeat that id are stored again.  A file appears under its
    name only when complete, so a task that runs twice leaves one copy.
    ``folder`` must be new and reachable from every executor.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    large = rows.where(F.length("payload") >= SMALLEST_REVISIT)
    stored = large.groupBy("digest").agg(F.min("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored")
    stored = materialize(stored, "repeated-payloads")
    files, base = FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        task = TaskContext.get()
        number, size, out = 0, 0, None
        draft = f"{base}/_{task.taskAttemptId()}"

        def close() -> None:
            out.close()
            files.move(draft, f"{base}/part-{task.partitionId():06d}-{number:05d}.warc.gz")

        for batch in slices(batches, "payload", FILE_BYTES):
            for row in batch.to_pylist():
                refers_to = None if row["stored"] == row["page_id"] else row["stored"]
                record = make_record(row["page_id"], row["url"], row["payload"], row["digest"], refers_to, date)
                if out is None:
                    out = files.open_output_stream(draft, compression=None)
                out.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    close()
                    number, size, out = number + 1, 0, None
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([number + (out is not None)], pa.int64())], names=["files"])

    rows.join(stored, "digest", "left").mapInArrow(run, "files bigint").agg(F.sum("files")).first()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records in the archives of ``folder``, plus a row for each damaged stretch of bytes.

    Gaps have a ``problem``, a ``position`` and a ``length`` in their ``file``
    and no ``record_type``.  A revisit has no ``payload``; its ``payload_digest``
    and ``payload_bytes`` are those of the payload it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append({"file": path.as_py()} | found)
                    size += len(found.get("payload") or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORDS.split(", "))])
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder)
    return found.select("path", "content").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``pages`` table written to archives and read back: type, size and digest of each record."""
    folder = scratch_dir(spark, "web-archive")
    write_archives(load(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder).where("record_type IS NOT NULL")
    return records.select(
        F.expr(f"try_cast(substr(record_id, {len(_RECORD_URN) + 1}) AS bigint)").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.expr(f"try_cast(substr(refers_to, {len(_RECORD_URN) + 1}) AS bigint)").alias("refers_to"),
    )

"""Web pages as WARC archives with an index, read back by coalesced byte ranges.

Writing: each task appends its pages to an archive of its own, one gzip member a record, so that a
record can be read alone.  It returns one index row a record: archive, offset, length, address and
digest.  Only rows of tasks that succeeded reach the index, so a lost executor leaves at most an
archive that no index row names.  Of pages with equal payloads, the one with the largest key is
stored; the others become revisit records that refer to it.

Reading starts from the index.  Any selection of its rows can be read: rows are sorted by archive and
offset, neighbours are fetched by one read, and gaps up to ``GAP`` bytes are read through rather than skipped.

Defined results: a null payload is stored as an empty one.  A record without address has no target line
and comes back with a null one.  Control characters in addresses come back percent-encoded.  A null key
counts as the smallest, and comes back as null.  Rows that share key and payload are all stored alike.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.session import fresh_dir, saved
from thermoload.sources.feeds import feed_table

#: Payloads shorter than this are always stored.
LEAST_REVISIT = 1000

#: Bytes of an archive from which a task starts the next one.
ARCHIVE_BYTES = 1 << 30

#: Unwanted bytes between two wanted records that are read rather than skipped.
GAP = 1 << 16

#: Bytes fetched by one read, unless a single record is longer.
READ_BYTES = 1 << 23

#: Bytes of archives that one task reads.
TASK_BYTES = 1 << 25

INDEX = "archive string, offset long, length long, key string, url string, digest string, record_type string"
RECORDS = "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"

_END = b"\r\n\r\n"


def _open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location, and the path in it."""
    if "://" in location:
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), re.sub("^file:", "", location)


def _lines(first: str, fields: dict[str, str | None]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]).encode() + _END


def _record(page: dict, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or only the head of that response for a revisit."""
    payload = page["payload"] or b""
    original = page["original"]
    head = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = head if original else head + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:page:{page['key'] or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{original['key']}>"
        fields["WARC-Refers-To-Target-URI"] = original["url"]
    return _lines("WARC/1.1", fields) + block + _END


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORDS`` from one uncompressed record; a revisit has no payload."""
    head, _, rest = data.partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    response, _, payload = rest[: int(fields["Content-Length"])].partition(_END)
    stored = fields["WARC-Type"] == "response"
    size = re.search(rb"Content-Length: (\d+)", response)

    def key(name: str) -> str | None:
        return fields.get(name, "")[len("<urn:page:") : -1] or None

    return {
        "key": key("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": key("WARC-Refers-To"),
        "payload_bytes": len(payload) if stored else int(size[1]),
        "payload_digest": hashlib.sha1(payload).hexdigest() if stored else base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "payload": payload if stored else None,
    }


def _rows(pages: DataFrame, key: str, url: str, payload: str) -> DataFrame:
    clean = F.regexp_replace(F.col(url), r"[\x00-\x20\x7F]", "%20")
    return pages.select(F.col(key).alias("id"), clean.alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))


def _revisits(rows: DataFrame, least: int) -> DataFrame:
    """``id``, ``digest`` and ``original`` (key and url) of the pages whose payload another page stores."""
    long = saved(rows.where(F.octet_length("payload") >= least).select("id", "url", F.sha1("payload").alias("digest")), "page-digests")
    last = long.groupBy("digest").agg(F.max(F.struct("id", "url")).alias("last"), F.count(F.lit(1)).alias("n"))
    stored = saved(last.where("n > 1 AND last.id IS NOT NULL").drop("n"), "stored-pages")
    original = F.struct(F.col("last.id").cast("string").alias("key"), F.col("last.url").alias("url"))
    repeats = long.join(stored, "digest").where(~F.col("id").eqNullSafe(F.col("last.id")))
    return saved(repeats.select("id", "digest", original.alias("original")).distinct(), "revisits")


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_revisit: int = LEAST_REVISIT
) -> DataFrame:
    """Write every page to archives in ``folder``, which all executors can reach, and return the saved index (``INDEX``)."""
    rows = _rows(pages, key, url, payload)
    revisits = _revisits(rows, least_revisit).withColumnRenamed("id", "other")
    same = F.col("id").eqNullSafe(F.col("other")) & (F.sha1("payload") == F.col("digest"))
    records = rows.join(revisits, same, "left").select(F.col("id").cast("string").alias("key"), "url", "payload", "original")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for page in batch.to_pylist():
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    record = _record(page, date)
                    packed = gzip.compress(record, compresslevel=1, mtime=0)
                    out.write(packed)
                    digest = re.search(rb"sha1:(\w+)", record)[1].decode()
                    kind = "revisit" if page["original"] else "response"
                    index.append((f"{folder}/{name}", offset, len(packed), page["key"], page["url"], digest, kind))
                    offset += len(packed)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index, strict=True), _INDEX_TYPES, strict=True)], _INDEX_NAMES) if index else _NO_INDEX
        finally:
            if out:
                out.close()

    return saved(records.mapInArrow(run, INDEX), "warc-index")


_INDEX_NAMES = [column.split()[0] for column in INDEX.split(", ")]
_INDEX_TYPES = [pa.int64() if column.endswith("long") else pa.string() for column in INDEX.split(", ")]
_NO_INDEX = pa.RecordBatch.from_arrays([pa.array([], t) for t in _INDEX_TYPES], _INDEX_NAMES)
_RECORD_SCHEMA = pa.schema(
    [(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in (c.split() for c in RECORDS.split(", "))]
)


def _runs(archives: list[str], offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Slices of the sorted records that one read each fetches."""
    start = 0
    for i in range(1, len(archives) + 1):
        if (
            i == len(archives)
            or archives[i] != archives[start]
            or offsets[i] - offsets[i - 1] - lengths[i - 1] > GAP
            or offsets[i] + lengths[i] - offsets[start] > READ_BYTES
        ):
            yield start, i
            start = i


def read_records(index: DataFrame) -> DataFrame:
    """The records (``RECORDS``) that the rows of ``index`` name: all of an index, or any selection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            archives, offsets, lengths = (batch.column(c).to_pylist() for c in ("archive", "offset", "length"))
            for start, stop in _runs(archives, offsets, lengths):
                if archives[start] != name:
                    name = archives[start]
                    system, path = _open_folder(name)
                    file = system.open_input_file(path)
                first = offsets[start]
                data = memoryview(file.read_at(offsets[stop - 1] + lengths[stop - 1] - first, first))
                records = [
                    parse_record(gzip.GzipFile(fileobj=io.BytesIO(data[at - first : at - first + size])).read())
                    for at, size in zip(offsets[start:stop], lengths[start:stop], strict=True)
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    # the index is small beside what it names, so the number of tasks follows the bytes to read
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    wanted = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return wanted.sortWithinPartitions("archive", "offset").mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe the record of every page."""
    pages = feed_table(spark, folder, "pages")
    index = write_archives(pages, fresh_dir(spark, "archives"))
    kind = pages.schema["page_id"].dataType
    return read_records(index).select(
        F.col("key").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )

"""Web archives: writing pages as gzipped WARC records, and reading archives in byte ranges.

A WARC file holds one gzip member per record. Members have no index, so a task that starts in the
middle of a file looks for the gzip magic bytes and takes a place for a member only if what follows
decodes to a WARC header. A task owns the records that start inside its range and reads the last
one to its end, so that every record is read once, whatever the ranges.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed, small

MAGIC = b"\x1f\x8b\x08"
GZIP = 16 + zlib.MAX_WBITS
BLOCK = 1 << 16
SPLIT_BYTES = 32 << 20
# Pages below this size are always stored in full.
LEAST_REVISIT = 100
EPOCH = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; Spark writes local URIs with a single slash."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _record(page_id, url: str | None, payload: bytes | None, size: int, digest: str, refers_to) -> bytes:
    """One gzip member: WARC header, HTTP header and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": EPOCH,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    whole = f"WARC/1.0\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(whole) + packer.flush()


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a WARC record below ``folder`` (a new or empty one), a file per task.

    Needs ``page_id``, ``url`` and ``html``; a null html is an empty payload. Of pages with equal
    payloads of ``LEAST_REVISIT`` bytes or more, the one with the smallest id is stored in full and
    the others as revisits of it; a page without an id, and one that repeats the smallest id, is
    stored in full. Returns ``path``, ``records`` and ``bytes`` of the files; the job has run by then.

    Only ids and digests are grouped, so thousands of equal pages weigh little. A task that runs
    again replaces its own file whole.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    known = pages.where((F.col("size") >= LEAST_REVISIT) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = checkpointed(
        known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    revisits = known.join(firsts, "digest").where("page_id <> first").distinct()
    rows = pages.join(small(checkpointed(revisits)), ["page_id", "digest"], "left")
    rows = rows.select(F.spark_partition_id().alias("task"), "page_id", "url", "payload", "size", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, count = None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                task, *row = (batch.column(c)[i].as_py() for c in range(7))
                if sink is None:
                    store, root = _open(folder)
                    store.create_dir(root, recursive=True)
                    path, own = f"{root}/part-{task:05d}.warc.gz", f"{root}/_{uuid.uuid4().hex}"
                    sink = store.open_output_stream(own)
                sink.write(_record(*row))
                count += 1
        if sink:
            size = sink.tell()
            sink.close()
            store.move(own, path)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [count], "bytes": [size]})

    return checkpointed(rows.mapInArrow(write, "path string, records bigint, bytes bigint"))


def _is_record(data: bytes) -> bool:
    """Whether a gzip member that holds a WARC record starts here."""
    try:
        return zlib.decompressobj(GZIP).decompress(data, 64).startswith(b"WARC/")
    except zlib.error:
        return False


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records that start at offsets from ``start`` to before ``end``; damaged tails raise."""
    file.seek(start)
    data, at = file.read(BLOCK), start
    while True:
        i = data.find(MAGIC)
        if i < 0:
            more = file.read(BLOCK)
            if not more or at + len(data) - 2 >= end:
                return
            at += max(0, len(data) - 2)
            data = data[-2:] + more
            continue
        at, data = at + i, data[i:]
        if at >= end:
            return
        if len(data) < 1024:
            data += file.read(BLOCK)
        if _is_record(data[:1024]):
            break
        at, data = at + 1, data[1:]
    while at < end and data:
        packed, out = zlib.decompressobj(GZIP), []
        while not packed.eof:
            if not data:
                data = file.read(BLOCK)
                if not data:
                    raise EOFError(f"the record at byte {at} is cut off")
            out.append(packed.decompress(data))
            at += len(data) - len(packed.unused_data)
            data = packed.unused_data
        yield b"".join(out)
        data = data or file.read(BLOCK)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """Type, ids, address, digest and payload of one unpacked record with an HTTP response."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"].strip("<>"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "digest": fields.get("warc-payload-digest"),
        "payload_bytes": int(_fields(http).get("content-length", len(payload))),
        "payload": None if revisit else payload,
    }


RECORDS = "record_type string, record_id string, uri string, refers_to string, digest string, payload_bytes bigint, payload binary"


def read_warc(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the ``*.warc.gz`` files in ``folder``, read in ranges of ``split_bytes``.

    ``payload`` is null for revisits; ``payload_bytes`` is the full payload's size either way.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    ranges = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    tasks = max(1, ranges.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["path"])
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for record in members(file, row["start"], row["start"] + split_bytes):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return ranges.repartition(tasks).mapInArrow(read, RECORDS)


_SCHEMA = pa.schema(
    [(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))]
)

"""WARC archives: written with one gzip member per record, read back in parallel ranges.

Writing: equal payloads of some length are stored once. The row with the smallest id
becomes the ``response``; the others become ``revisit`` records that point to it.

Reading: a file is cut into byte ranges, each a task of its own. A task looks for gzip
magic in its range, accepts a place only if a WARC record header decodes there, and reads
every record that starts inside its range, running past the end for the last one. So each
record is read once however the file is cut, and no index is needed.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.llm.frames import groups
from facturaflow.session import scratch_path

GZIP_MAGIC = b"\x1f\x8b\x08"
#: Equal payloads of fewer bytes than this are all stored in full.
MIN_REVISIT_BYTES = 100
#: Bytes of an archive that one reading task owns.
RANGE_BYTES = 8 << 20
#: Bytes read at a time.
READ_BYTES = 1 << 17
#: Seconds since 1970 are not known for a stored page; records carry a fixed date.
RECORD_DATE = "1970-01-01T00:00:00Z"

RECORDS = ("page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")


def with_first_copy(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload``, ``digest`` and ``first_id``, the id of the page to refer to.

    ``first_id`` is null for pages that are stored in full. Only digests that occur more
    than once reach the join, and they are counted before the shuffle.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"))
    firsts = (pages.filter(F.length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").select("digest", "first_id"))
    return (pages.join(firsts, "digest", "left")
            .withColumn("first_id", F.expr("nullif(first_id, page_id)")))


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                  first_id: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the digest and size but no payload."""
    revisit = first_id is not None
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {RECORD_DATE}",
            f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{first_id}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if revisit else payload
    head.append(f"Content-Length: {len(body)}")
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return (packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")
            + packer.flush())


def write_archives(pages: DataFrame, folder: str,
                   min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``, one for each task.

    Returns path and size of every archive. A task that runs again writes a new file, and
    only the files of successful runs are listed. Null html is an empty payload. Rows
    that repeat the smallest id of a payload are all stored in full.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        out, size, path = None, 0, posixpath.join(root, f"{uuid.uuid4().hex}.warc.gz")
        for batch in batches:
            for row in zip(*(batch.column(c) for c in
                             ("page_id", "url", "payload", "digest", "first_id"))):
                if out is None:
                    files.create_dir(root)
                    out = files.open_output_stream(path, compression=None)
                record = encode_record(*(v.as_py() for v in row))
                out.write(record)
                size += len(record)
        if out is not None:
            out.close()
            name = posixpath.join(folder, posixpath.basename(path))
            yield pa.RecordBatch.from_pydict({"path": [name], "size": [size]})

    return (with_first_copy(pages, min_bytes)
            .select("page_id", "url", "payload", "digest", "first_id")
            .mapInArrow(write, "path string, size long").checkpoint())


class _Window:
    """The bytes of a file from ``start`` on, read piece by piece and dropped again."""

    def __init__(self, file: pa.NativeFile, start: int, size: int):
        self.file, self.at, self.size, self.data = file, start, size, b""

    def more(self) -> bool:
        """Read one more piece; false at the end of the file."""
        begin = self.at + len(self.data)
        piece = self.file.read_at(min(READ_BYTES, self.size - begin), begin) \
            if begin < self.size else b""
        self.data += piece
        return bool(piece)

    def drop_to(self, position: int) -> None:
        self.data, self.at = self.data[position - self.at:], position


def read_member(window: _Window) -> tuple[bytes, int] | None:
    """Decode the gzip member at the window's start; None if no WARC record begins there.

    Returns its content and the position after it. The check reads only the first bytes,
    so chance magic inside compressed data costs little.
    """
    unpacker, parts, used, head = zlib.decompressobj(31), [], 0, b""
    while not unpacker.eof:
        if used == len(window.data) and not window.more():
            return None
        piece = window.data[used:used + (512 if len(head) < 5 else READ_BYTES)]
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error:
            return None
        used += len(piece)
        if len(head) < 5:
            head += parts[-1][:5 - len(head)]
            if not b"WARC/".startswith(head):
                return None
    return b"".join(parts), window.at + used - len(unpacker.unused_data)


def read_range(file: pa.NativeFile, size: int, start: int, end: int) -> Iterator[bytes]:
    """Every record whose gzip member starts at ``start`` or later, but before ``end``."""
    window = _Window(file, start, size)
    while window.at < end:
        found = window.data.find(GZIP_MAGIC)
        if found < 0:
            # the last two bytes may be the beginning of the magic
            window.drop_to(window.at + max(0, len(window.data) - 2))
            if not window.more():
                return
            continue
        window.drop_to(window.at + found)
        if window.at >= end:
            return
        member = read_member(window)
        if member is None:
            window.drop_to(window.at + 1)
        else:
            yield member[0]
            window.drop_to(member[1])


def parse_record(record: bytes) -> dict:
    """A record's fields. Length and digest are those of the payload.

    Only revisits, which have none, take them from the header. A stored payload that differs
    from what its header says is damaged, and raises a ``ValueError``.
    """
    head, _, body = record.partition(b"\r\n\r\n")
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    payload = body[:int(fields.get("content-length", len(body)))]
    number = lambda name: int(m[1]) if (m := re.search(r"(-?\d+)>?$", fields.get(name, ""))) else None
    told = number("x-payload-length"), fields.get("warc-payload-digest", "").rpartition("sha256:")[2] or None
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields.get("warc-type") == "revisit":
        size, digest = told
    elif told[0] not in (None, size) or told[1] not in (None, digest):
        raise ValueError(f"damaged payload in record {fields.get('warc-record-id')}")
    return {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
            "record_type": fields.get("warc-type"), "refers_to": number("warc-refers-to"),
            "payload_bytes": size, "payload_digest": digest, "payload": payload}


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records of ``archives`` (path, size), one task for each byte range.

    Returns the columns of ``RECORDS``; a revisit has an empty payload. Bytes that are no
    record are passed over; a record with a damaged payload ends the job.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                files, path = pafs.FileSystem.from_uri(part["path"])
                rows, held = [], 0
                with files.open_input_file(path) as file:
                    for record in read_range(file, part["size"], part["start"], part["end"]):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    start = F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L), {range_bytes}L)"))
    ranges = archives.select("path", "size", start.alias("start"))
    return (ranges.withColumn("end", F.least(F.col("start") + range_bytes, "size"))
            .repartition(groups(archives.sparkSession, 1), "path", "start").mapInArrow(read, RECORDS))


def archive_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = scratch_path(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(pages, folder)).drop("payload", "url")

"""Web archives: writing, normalising and reading WARC files.

A monolithic archive is one gzip stream, so reading its last record means
inflating all before it.  ``normalise`` inflates each such file once, from front to
back, writes every record as a gzip member of its own, and beside the new file
an index of the members' offsets.  Any record can then be read by itself.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.storage import in_tasks, open_folder, stored

GZIP = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 20
TASK_BYTES = 1 << 26  # of archives that one task reads back
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "file string, offset long, length long"


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id, url, html``) with ``digest`` (SHA-1, hexadecimal) and ``refers_to``.

    Of pages with equal content of at least ``min_bytes``, all but the one with
    the largest ``page_id`` refer to it.  Rows that share that id refer to
    nothing, nor do groups without an id.  A null ``html`` is empty.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= min_bytes
    copies = rows.filter(large).groupBy("digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n"))
    newest = copies.filter("n > 1").select("digest", "newest")
    revisits = F.when(large & ~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    return rows.join(newest, "digest", "left").select("page_id", "url", "payload", "digest", revisits.alias("refers_to"))


def record(page: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with its headers alone."""
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n"
    block = http.encode() + (page["payload"] if page["refers_to"] is None else b"")
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s+", "%20", page["url"] or "") or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if page["refers_to"] is None else f"<urn:page:{page['refers_to']}>",
        "WARC-Profile": None if page["refers_to"] is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages``, as ``mark_revisits`` gives them, to monolithic archives: their ``file`` names."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path)
        name, packer, out = f"{uuid.uuid4().hex}.warc.gz", zlib.compressobj(1, wbits=GZIP), None
        for batch in batches:
            for page in (row for start in range(0, batch.num_rows, 64) for row in batch.slice(start, 64).to_pylist()):
                out = out or files.open_output_stream(f"{path}/{name}", compression=None)
                out.write(packer.compress(record(page, date)))
        if out:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["file"])

    return stored(pages.mapInArrow(write, "file string"), "archives")


def records_of(source: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an inflated archive, each with its closing line ends."""
    data = bytearray()
    wanted = None
    for part in source:
        data += part
        while True:
            if wanted is None and (head := data.find(END)) >= 0:
                length = re.search(rb"(?im)^content-length:\s*(\d+)", data[:head])
                if not length:
                    raise ValueError("a WARC record has no Content-Length")
                wanted = head + len(END) + int(length[1]) + len(END)
            if wanted is None or len(data) < wanted:
                break
            yield bytes(data[:wanted])
            del data[:wanted]
            wanted = None
    if data.strip():
        raise ValueError("the archive ends within a record")


def inflated(source: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, in parts of bounded size."""
    packer, limit = zlib.decompressobj(GZIP), 4 * READ_BYTES
    while data := source.read(READ_BYTES):
        part = b""
        while data or len(part) == limit:
            part = packer.decompress(data, limit)
            yield part
            data = packer.unconsumed_tail
            if packer.eof:
                data, packer = packer.unused_data, zlib.decompressobj(GZIP)


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of ``archives`` (``file``) to ``folder``, a gzip member a record.

    Beside every new file lies ``<file>.index``, with a line ``offset length`` for
    each record.  Returned is the index of all: ``file, offset, length``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path = open_folder(folder)
        target.create_dir(path)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            source, source_path = open_folder(name)
            new, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
            with (
                source.open_input_stream(source_path, compression=None) as data,
                target.open_output_stream(f"{path}/{new}", compression=None) as out,
            ):
                for content in records_of(inflated(data)):
                    packer = zlib.compressobj(6, wbits=GZIP)
                    member = packer.compress(content) + packer.flush()
                    out.write(member)
                    index.append((offset, len(member)))
                    offset += len(member)
            with target.open_output_stream(f"{path}/{new}.index") as out:
                out.write("".join(f"{at} {length}\n" for at, length in index).encode())
            if index:
                columns = [pa.array([f"{folder}/{new}"] * len(index)), *(pa.array(c, pa.int64()) for c in zip(*index))]
                yield pa.RecordBatch.from_arrays(columns, ["file", "offset", "length"])

    # A file a task: each is one stream, which only one task can inflate.
    return stored(in_tasks(archives, "file").mapInArrow(rewrite, INDEX_SCHEMA), "archive-index")


RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def parse_record(content: bytes) -> tuple:
    """The values of ``RECORD_SCHEMA``.  A revisit has the size and digest of the payload it leaves out."""
    head, _, block = content[: -len(END)].partition(END)
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = block.partition(END)
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    if fields["warc-type"] == "revisit":
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        size, payload = int(re.search(rb"(?i)content-length: (\d+)", http)[1]), None
    else:
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    return page("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], page("warc-refers-to"), digest, size, payload


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` (``file, offset, length``) points at, in ``RECORD_SCHEMA``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        name, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = []
                for row in batch.slice(start, 256).to_pylist():
                    if row["file"] != name:
                        name, (files, path) = row["file"], open_folder(row["file"])
                        source = files.open_input_file(path)
                    found.append(parse_record(zlib.decompress(source.read_at(row["length"], row["offset"]), GZIP)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    size = index.agg(F.sum("length")).first()[0] or 0
    near = index.repartitionByRange(size // TASK_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")
    return near.mapInArrow(read, RECORD_SCHEMA)

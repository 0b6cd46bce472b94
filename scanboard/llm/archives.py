"""Web archives in seekable Zstandard bundles.

WARC records are written in order and grouped into frames that decompress
on their own.  A bundle ends with a seek table in a skippable frame (the
seekable format of Zstandard: the sizes of all frames, their number and a
magic number), so any Zstandard reader can still read the bundle whole.
An index table maps each record to its frame and its offset in that frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.llm.storage import prepare, stored
from scanboard.session import scratch_dir

FRAME_BYTES = 1 << 19
REVISIT_BYTES = 100  # equal payloads from this size on are stored once
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_INDEX = "page_id bigint, bundle string, frame int, offset int, length int"
READ_TASKS = 10_000  # tasks among which bundles are shared out for reading
_RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def _file_system(path: str):
    """The file system of a folder or file and its path there."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page that holds it."""
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head.append(f"Content-Length: {len(block)}")
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and payloads of the records in a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        head = dict(line.split(": ", 1) for line in lines)
        block = data[end + 4:end + 4 + int(head["Content-Length"])]
        yield head, block[block.index(b"\r\n\r\n") + 4:]
        at = end + 8 + len(block)


def _write(batches: Iterator[pa.RecordBatch], folder: str, frame_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    import zstandard

    system, base = _file_system(folder)
    name = f"pages-{uuid.uuid4().hex}.warc.zst"
    packer = zstandard.ZstdCompressor(level=3)
    sizes: list[tuple[int, int]] = []
    frame: list[bytes] = []
    file = None
    used = 0

    def close_frame() -> None:
        nonlocal used
        packed = packer.compress(b"".join(frame))
        file.write(packed)
        sizes.append((len(packed), used))
        frame.clear()
        used = 0

    for batch in batches:
        index = []
        for row in range(batch.num_rows):
            page_id, url, html, digest, refers_to = (column[row].as_py() for column in batch.columns)
            if file is None:  # a task without rows leaves no bundle
                file = system.open_output_stream(f"{base}/{name}", compression=None)
            written = record(page_id, url, html.encode(), digest, refers_to, date)
            index.append((page_id, f"{folder}/{name}", len(sizes), used, len(written)))
            frame.append(written)
            used += len(written)
            if used >= frame_bytes:
                close_frame()
        if index:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()), strict=True)],
                names=["page_id", "bundle", "frame", "offset", "length"])
    if file is not None:
        if frame:
            close_frame()
        table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
        file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        file.close()


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page to bundles in ``folder`` and return their index.

    Reads ``page_id``, ``url`` and ``html`` (null counts as empty).  Of
    pages with equal payloads of at least ``REVISIT_BYTES`` the one with
    the smallest id is a response, the others revisit it; a page without
    id is a response.  Rows that repeat the smallest id are responses too.
    The index has ``page_id``, ``bundle``, ``frame``, ``offset`` (of the
    record in its decompressed frame) and ``length``.  A task that is run
    again writes a new bundle; only bundles named in the index count.
    """
    prepare(pages.sparkSession)
    _make_folder(folder)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    copies = (pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("n"))
              .where(F.col("n") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").cast("long").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept"))
    written = (rows.join(copies, "digest", "left")
               .select("page_id", "url", "html", "digest", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to")))
    return stored(written.mapInArrow(lambda it: _write(it, folder, frame_bytes, date), _INDEX), "archive_index")


def _make_folder(folder: str) -> None:
    system, path = _file_system(folder)
    system.create_dir(path)


def frame_bounds(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the seek table at the end of an open bundle."""
    end = file.size()
    file.seek(end - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(end - 9 - 8 * n)
    sizes = struct.unpack(f"<{2 * n}I", file.read(8 * n))[::2]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts[:-1], sizes, strict=True))


def read_record(bundle: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index; only its frame is read."""
    import zstandard

    system, path = _file_system(bundle)
    with system.open_input_file(path) as file:
        start, size = frame_bounds(file)[frame]
        file.seek(start)
        data = zstandard.ZstdDecompressor().decompress(file.read(size))
    return next(parse_records(data[offset:offset + length]))


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    for batch in batches:
        for bundle in batch.column(0).to_pylist():
            system, path = _file_system(bundle)
            with system.open_input_file(path) as file:
                for start, size in frame_bounds(file):
                    file.seek(start)
                    rows = []
                    for head, payload in parse_records(unpacker.decompress(file.read(size))):
                        whole = head["WARC-Type"] == "response"
                        rows.append((_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
                                     _page(head.get("WARC-Refers-To")), len(payload) if whole else int(head["WARC-Payload-Length"]),
                                     hashlib.sha256(payload).hexdigest() if whole else head["WARC-Payload-Digest"].removeprefix("sha256:")))
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index names.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from
    the stored payload; a revisit's are those of the page it refers to.
    """
    bundles = index.select("bundle").distinct()
    # The names are few and short, so Spark would read all bundles in one task unless told otherwise.
    tasks = min(max(bundles.count(), 1), READ_TASKS)
    return bundles.repartition(tasks).mapInArrow(_read, _RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ``pages`` table to bundles in the shared folder and read every record back."""
    index = write_bundles(spark.read.parquet(f"{sf_dir}/pages.parquet"), scratch_dir(spark, "archives"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

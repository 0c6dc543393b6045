"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file cut into groups of whole records; each group is a
Zstandard frame of its own. A skippable frame at the end lists the sizes of
all frames, so a reader finds any frame without unpacking the others, and any
Zstandard program still unpacks the whole file. The index, a Spark table, maps
each record to its bundle, frame and offset within the frame.

Each task streams its rows into one bundle and holds one frame in memory, and
frames are read back by tasks whose number grows with the archive. A
bundle appears under its final name only when it is whole, and a repeated task
replaces it with the same content.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace

FRAME_BYTES = 1 << 20
#: Packed bytes that a task reads back.
READ_BYTES = 16 << 20
SKIPPABLE_FRAME, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, frame_at long, frame_size long, offset long, size long"


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a URI, Hadoop's ``s3a`` included, or an absolute local path."""
    return pafs.FileSystem.from_uri(f"s3{uri[3:]}" if uri.startswith("s3a://") else uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """A response with the payload, or a revisit that refers to another record.

    The block starts with HTTP headers in both; a revisit keeps the payload's
    length there and leaves the payload out.
    """
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Target-URI: {target}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Page-ID: {'' if page_id is None else page_id}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_id(refers_to)}", f"Refers-To-Page-ID: {refers_to}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "")
                   for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class BundleWriter:
    """Writes records to one bundle and remembers where each one lies."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        import zstandard

        self.out, self.frame_bytes = out, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.at, self.held, self.ids = 0, bytearray(), []

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        self.ids.append((page_id, len(self.held), len(record)))
        self.held += record
        return self.flush() if len(self.held) >= self.frame_bytes else []

    def flush(self) -> list[tuple]:
        """Write the open frame; index rows (id, frame, frame_at, frame_size, offset, size)."""
        if not self.held:
            return []
        packed = self.packer.compress(bytes(self.held))
        self.out.write(packed)
        rows = [(i, len(self.frames), self.at, len(packed), o, n) for i, o, n in self.ids]
        self.frames.append((len(packed), len(self.held)))
        self.at, self.held, self.ids = self.at + len(packed), bytearray(), []
        return rows

    def close(self) -> None:
        """Append the seek table: frame sizes, their number and the format's mark."""
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)


def seek_table(file) -> list[tuple[int, int, int]]:
    """Position, packed size and full size of every frame of a bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - 9 - 8 * count)
    sizes = struct.iter_unpack("<II", file.read(8 * count))
    out, at = [], 0
    for packed, full in sizes:
        out.append((at, packed, full))
        at += packed
    return out


def read_frame(file, at: int, size: int) -> bytes:
    import zstandard

    file.seek(at)
    return zstandard.ZstdDecompressor().decompress(file.read(size))


def with_originals(pages: DataFrame, min_bytes: int, work: Workspace) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page_id with the same payload, if another."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.withColumn("_digest", F.sha1(F.encode(payload, "UTF-8")))
    first = work.save(keyed.where(F.octet_length(payload) >= min_bytes).groupBy("_digest")
                           .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                           .where("_n > 1").drop("_n"), "originals")
    refers = F.when(F.col("page_id") != F.col("_first"), F.col("_first"))
    refers = F.when(F.col("page_id").isNull(), F.col("_first")).otherwise(refers)
    return keyed.join(first, "_digest", "left").withColumn("refers_to", refers).drop("_digest", "_first")


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``path``; return the index.

    Of records with equal payloads of ``min_bytes`` or more the one with the
    smallest page_id is a response, as are rows that repeat its id; the others
    are revisits. A null html is an empty payload; a null page_id counts as
    larger than any other. ``path`` must be on storage that all executors share.
    """
    work = Workspace(pages.sparkSession, "archive")
    filesystem, folder = _open(path)
    filesystem.create_dir(folder, recursive=True)

    def places(name: str, rows: list[tuple]) -> pa.RecordBatch:
        ids, *columns = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([name] * len(ids)), pa.array(columns[0], pa.int32()),
             *(pa.array(c, pa.int64()) for c in columns[1:])],
            ["page_id", "bundle", "frame", "frame_at", "frame_size", "offset", "size"])

    # Index rows leave before the bundle has its name; they count only if the task ends well.
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        context = TaskContext.get()
        name = f"bundle-{context.partitionId():06d}.warc.zst"
        files, inside = _open(path)
        draft = f"{inside}/.{name}.{context.taskAttemptId()}"
        rows: list[tuple] = []
        with files.open_output_stream(draft) as out:
            bundle = BundleWriter(out, frame_bytes)
            while batch is not None:
                for page, url, html, refers in zip(*(batch.column(k).to_pylist() for k in range(4))):
                    rows += bundle.add(page, warc_record(page, url, (html or "").encode("utf-8", "replace"), refers))
                    if len(rows) >= 10_000:
                        yield places(name, rows)
                        rows = []
                batch = next(batches, None)
            rows += bundle.flush()
            bundle.close()
        files.move(draft, f"{inside}/{name}")
        if rows:
            yield places(name, rows)

    ready = with_originals(pages.select("page_id", "url", "html"), min_bytes, work)
    return work.save(ready.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX), "index")


def read_archive(index: DataFrame, path: str) -> DataFrame:
    """Read every record of ``index`` back from the bundles below ``path``.

    Rows of one frame are read together, frames by different tasks. Returns
    page_id, url, payload (null for revisits), payload_bytes, payload_digest,
    record_type and refers_to.
    """
    schema = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inside = _open(path)
        for batch in batches:
            for place in batch.to_pylist():
                with files.open_input_file(f"{inside}/{place['bundle']}") as file:
                    data = read_frame(file, place["frame_at"], place["frame_size"])
                rows = []
                for record in place["records"]:
                    head, http, payload = parse_record(data[record["offset"]:record["offset"] + record["size"]])
                    response = head["WARC-Type"] == "response"
                    refers = head.get("Refers-To-Page-ID")
                    rows.append((int(head["Page-ID"]) if head["Page-ID"] else None, head["WARC-Target-URI"],
                                 payload if response else None, len(payload) if response else int(http["Content-Length"]),
                                 payload_digest(payload) if response else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 head["WARC-Type"], int(refers) if refers else None))
                kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    packed = index.groupBy("bundle", "frame").agg(F.max("frame_size").alias("size")).agg(F.sum("size")).first()[0]
    tasks = 1 + (packed or 0) // READ_BYTES
    # A frame holds about FRAME_BYTES of records, so its list is short.
    frames = index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame", "frame_at", "frame_size").agg(
        F.collect_list(F.struct("offset", "size")).alias("records"))
    return frames.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder and read the records back."""
    path = Workspace(spark, "warc").path("bundles")
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    index = write_archive(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), path)
    return read_archive(index, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

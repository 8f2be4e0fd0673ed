"""Web pages in WARC archives that can be read from the middle.

An archive is a series of independent Zstandard frames, each holding some whole records, and ends in a seek table
(a frame that decoders skip) with the frames' sizes.  A record is found by its frame and its offset in there, so
reading one costs one frame.  Pages with equal content are stored once; the others refer to that record.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import pieces, shuffle_width, stored, table
from tripmart.session import run_dir
from tripmart.sources.storage import opened

# The seek table is a skippable frame: marker and size, two sizes for each frame, then the number of frames, a
# byte of flags (128: each frame has a checksum too) and the closing marker.
_SKIPPED, _CLOSING = 0x184D2A5E, 0x8F92EAB1
_HEAD, _SIZES, _FOOT = struct.Struct("<II"), struct.Struct("<II"), struct.Struct("<IBI")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_INDEX = "page_id long, archive string, frame int, offset long, length long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as a response, or, if it refers to another page, a revisit without payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and _UNSAFE.sub(lambda found: f"%{ord(found[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": refers_to is not None and f"<{_ID}{refers_to}>",
        "WARC-Profile": refers_to is not None and _SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(frame: bytes, offset: int = 0) -> Iterator[dict]:
    """The records of a decompressed frame from ``offset`` on, each payload compared with its digest."""
    while offset < len(frame):
        start = frame.index(b"\r\n\r\n", offset) + 4
        fields = dict(line.split(": ", 1) for line in frame[offset : start - 4].decode().split("\r\n")[1:])
        end = start + int(fields["Content-Length"])
        body = frame.index(b"\r\n\r\n", start, end) + 4
        size = int(re.search(rb"(?m)^Content-Length: (\d+)", frame[start:body])[1])
        found = {"page_id": fields["WARC-Record-ID"], "refers_to": fields.get("WARC-Refers-To", "")}
        found = {name: int(value[len(_ID) + 1 : -1]) if value[len(_ID) + 1 : -1] else None for name, value in found.items()}
        payload = None if fields["WARC-Type"] == "revisit" else frame[body:end]
        stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and (digest(payload) != stated or len(payload) != size):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        yield found | {
            "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "payload_digest": stated, "payload_bytes": size, "payload": payload,
        }
        offset = end + 4


class ArchiveWriter:
    """Writes records to one archive, closing a frame once it holds ``frame_bytes``."""

    def __init__(self, folder: str, frame_bytes: int):
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        files, inner = opened(self.path)
        files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.out, self.frame_bytes = files.open_output_stream(inner, compression=None), frame_bytes
        self.waiting, self.size, self.written = [], 0, 0
        self.frames: list[tuple[int, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in there."""
        place = len(self.frames), self.size
        self.waiting.append(data)
        self.size += len(data)
        if self.size >= self.frame_bytes:
            self._close_frame()
        return place

    def _close_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.waiting))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.waiting, self.size = [], 0

    def close(self) -> None:
        """Write the last frame and the seek table."""
        if self.waiting:
            self._close_frame()
        sizes = b"".join(_SIZES.pack(*frame) for frame in self.frames)
        self.out.write(_HEAD.pack(_SKIPPED, len(sizes) + _FOOT.size) + sizes + _FOOT.pack(len(self.frames), 0, _CLOSING))
        self.out.close()


class ArchiveReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, path: str):
        files, inner = opened(path)
        self.file = files.open_input_file(inner)
        count, flags, closing = _FOOT.unpack(self._read(self.file.size() - _FOOT.size, _FOOT.size))
        if closing != _CLOSING:
            raise ValueError(f"{path} has no seek table")
        entry = _SIZES.size + (4 if flags & 128 else 0)
        table_ = self._read(self.file.size() - _FOOT.size - count * entry, count * entry)
        self.sizes = [_SIZES.unpack_from(table_, at) for at in range(0, len(table_), entry)]
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def _read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def frame(self, number: int) -> bytes:
        """The records of one frame."""
        packed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self._read(self.starts[number], packed), max_output_size=size)

    def record(self, frame: int, offset: int) -> dict:
        """The record at an offset of a frame."""
        return next(parsed(self.frame(frame), offset))


def write_archives(pages: DataFrame, folder: str, smallest: int = 0, frame_bytes: int = 1 << 18, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write every row of ``pages(page_id, url, html)`` as a record into new archives under the shared ``folder``.

    Returns the index: each record's ``archive``, ``frame``, ``offset`` in the decompressed frame, and ``length``.
    Of pages with equal content of at least ``smallest`` bytes, the one with the largest id keeps it; rows that
    repeat this id keep it too.  Null content is empty; null ids and addresses are left out of the record.  A task
    that is run again writes new archives, and the index names only those of tasks that succeeded.
    """
    text = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", text.alias("text"), F.sha2(text, 256).alias("_hash"))
    same = hashed.where(F.octet_length("text") >= smallest).groupBy("_hash").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    rows = hashed.join(stored(same.drop("n"), "equal_pages"), "_hash", "left").select(
        "page_id", "url", "text", F.when(F.col("page_id") < F.col("last"), F.col("last")).alias("refers_to")
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, places = None, []

        def closed() -> pa.RecordBatch:
            archive.close()
            ids, frames, offsets, lengths = zip(*places)
            columns = [pa.array(ids, pa.int64()), pa.array([archive.path] * len(ids)), pa.array(frames, pa.int32()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["page_id", "archive", "frame", "offset", "length"])

        for piece in pieces(batches):
            for page_id, url, page, refers_to in zip(*(column.to_pylist() for column in piece.columns)):
                archive = archive or ArchiveWriter(folder, frame_bytes)
                data = record(page_id, url, page.encode(), refers_to, date)
                places.append((page_id, *archive.add(data), len(data)))
                if archive.written >= archive_bytes:
                    yield closed()
                    archive, places = None, []
        if archive:
            yield closed()

    return stored(rows.mapInArrow(write, _INDEX), "archive_index")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in the column ``archive``.

    Tasks share out the frames, not the archives.  Every payload is compared with its digest; without
    ``payloads`` it is then left out of the result."""
    spark = archives.sparkSession

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                count = len(ArchiveReader(path).sizes)
                yield pa.RecordBatch.from_pydict({"archive": pa.array([path] * count, pa.string()), "frame": pa.array(range(count), pa.int32())})

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        reader, path = None, None
        for batch in batches:
            for archive, frame in zip(batch.column("archive").to_pylist(), batch.column("frame").to_pylist()):
                if archive != path:
                    reader, path = ArchiveReader(archive), archive
                found = [row if payloads else row | {"payload": None} for row in parsed(reader.frame(frame))]
                yield pa.RecordBatch.from_arrays([pa.array([row[name] for row in found], kind) for name, kind in zip(names, kinds)], names)

    places = archives.select("archive").distinct().mapInArrow(frames, "archive string, frame int")
    dealt = places.repartition(4 * shuffle_width(spark), "archive", F.expr("frame div 16")).sortWithinPartitions("archive", "frame")
    return dealt.mapInArrow(records, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the ``pages`` table, and say how the archives hold it when read back."""
    index = write_archives(table(spark, folder, "pages"), f"{run_dir(spark, 'web_archives')}/archives")
    return read_archives(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

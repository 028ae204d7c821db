"""Write pages as WARC 1.1 archives, and read archives in byte-range splits.

An archive is a sequence of gzip members, one per record, with no index. A task locates the first
record in its split by scanning for the gzip magic bytes until a candidate decodes to a WARC header
and a complete record. It reads every record that starts in its split, even if it ends beyond it.

Tasks open files through ``pyarrow.fs``, so folders must be absolute paths or URIs that it supports.
"""

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.columns import text_or_empty
from assayline.operators.skew import join_materialized_lookup
from assayline.sources.files import Location

RECORDS_SCHEMA = (
    "path string, offset bigint, record_type string, headers map<string, string>,"
    " http_headers string, payload binary"
)
DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_HEADER_START = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES = 2**20
_DECODE_BYTES = 2**13
_BATCH_BYTES = 8 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) into a new or empty folder.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is stored
    as a response, and the others as revisits that refer to it. Each task writes one archive to a
    hidden temporary file and commits it by renaming, so task retries leave no duplicates.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Pages with a null id
    or a duplicate of the largest id are stored as responses. Other columns are ignored.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(folder)
    target.make_folder()

    payload = text_or_empty("html").cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumn("sha1", F.sha1("payload"))
    originals = (
        records.filter(F.length("payload") >= revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("sha1", "last.*")
        .toDF("sha1", "original_id", "original_url")
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = join_materialized_lookup(records, originals, ["sha1"], "left")
    records.mapInArrow(
        partial(_write_archive, target.uri(), timestamp), "records bigint"
    ).count()


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 32 * 2**20
) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files into one ``RECORDS_SCHEMA`` row per record.

    Header names are lowercased. The block of an HTTP record is split into ``http_headers`` and
    ``payload``. Each byte range with no valid record produces a row of type ``damaged``, and
    reading resumes after it. Empty files and folders produce no rows.

    A payload that is itself an archive may be stored without further compression, and a split
    that starts inside it would misread the nested records as top-level ones. Read such files with
    ``split_bytes`` above their size. UTF-8 pages never contain the gzip magic, so they are safe.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.filter(F.col("length") > 0).select(
        "path", F.explode(starts).alias("start")
    )
    num_partitions = min(
        splits.count(), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return splits.repartition(max(num_partitions, 1)).mapInArrow(
        partial(_read_splits, split_bytes), RECORDS_SCHEMA
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by :func:`write_archives`.

    Only responses have a ``payload``. Its size and hex SHA-1 are computed for responses, and read
    from the headers without verification for revisits.
    """
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract(
        "http_headers", r"Content-Length: (\d+)", 1
    ).try_cast("long")
    size = F.when(is_response, F.length("payload")).otherwise(content_length)
    digest = F.when(is_response, F.sha1("payload")).otherwise(
        headers["page-payload-sha1"]
    )
    return records.filter(F.col("record_type") != "warcinfo").select(
        headers["page-id"].try_cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        F.when(is_response, F.col("payload")).alias("payload"),
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a Hadoop URI.

    Hadoop leaves the path unescaped, so only the scheme and authority are parsed as a URI.
    """
    root, path = re.fullmatch(r"(?s)(\w+:(?://[^/]*)?)(/.*)", uri).groups()
    fs, base_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root) + "/")
    return fs, base_path.rstrip("/") + path


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    first_page = next(pages, None)
    if first_page is None:
        return
    fs, path = _resolve_filesystem(folder)
    task_context = TaskContext.get()
    name = f"part-{task_context.partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{name}.{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        for count, page in enumerate(chain([first_page], pages), 1):
            out.write(zlib.compress(_format_record(page, date), wbits=_GZIP_FORMAT))
    if fs.get_file_info(f"{path}/{name}").is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"records": [count]})


def _format_record(page: dict, date: str) -> bytes:
    def build_id_and_uri(page_id: int | None, url: str | None) -> tuple[str, str]:
        uri = re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        )
        name = f"{uri} {page_id} {page['sha1']} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri

    is_revisit = page["page_id"] is not None and page["original_id"] not in (
        None,
        page["page_id"],
    )
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode() + (b"" if is_revisit else page["payload"])
    record_id, uri = build_id_and_uri(page["page_id"], page["url"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:"
        + b32encode(bytes.fromhex(page["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        original_id, original_uri = build_id_and_uri(
            page["original_id"], page["original_url"]
        )
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["original_id"],
            "Page-Payload-SHA1": page["sha1"],
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE


class _Record(NamedTuple):
    start: int
    stop: int
    headers: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Reads WARC records from an open file using a bounded buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[_Record]:
        """Yield the records that start in ``[start, stop)``.

        Corrupt data is reported by the split that contains the start of the preceding record.
        """
        record = self._first_record(start, stop)
        if start == 0 and (record is None or record.start > 0):
            yield _Record(0, 0, {"warc-type": DAMAGED}, b"")
        while record is not None and record.start < stop:
            yield record
            position = record.stop
            record = self._decode(record.stop)
            if record is None and position < self._size:
                yield _Record(position, position, {"warc-type": DAMAGED}, b"")
                record = self._first_record(position, stop)

    def _first_record(self, position: int, stop: int) -> _Record | None:
        while position < min(stop, self._size):
            magic_offset = self._read(
                position, _DECODE_BYTES + len(_GZIP_MAGIC) - 1
            ).find(_GZIP_MAGIC)
            position += _DECODE_BYTES if magic_offset < 0 else magic_offset
            if magic_offset >= 0 and position < stop:
                record = self._decode(position)
                if record is not None:
                    return record
                position += 1
        return None

    def _decode(self, start: int) -> _Record | None:
        """Return the record at ``start``, or None if its header, length or checksum is invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        data = bytearray()
        position = start
        while not decompressor.eof:
            chunk = self._read(position, _DECODE_BYTES)
            position += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(data[:5]):
                return None

        raw_headers, _, block = bytes(data).partition(_BLANK_LINE)
        lines = re.split(r"\r\n(?![ \t])", raw_headers.decode(errors="replace"))[1:]
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = len(block) - len(_BLANK_LINE)
        if not _HEADER_START.match(raw_headers) or headers.get("content-length") != str(
            length
        ):
            return None
        return _Record(
            start, position - len(decompressor.unused_data), headers, block[:length]
        )

    def _read(self, position: int, size: int) -> bytes:
        offset = position - self._buffer_start
        size = min(size, self._size - position)
        if size > 0 and not 0 <= offset <= len(self._buffer) - size:
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - position), position
            )
            self._buffer_start, offset = position, 0
        return self._buffer[offset : offset + size]


def _read_splits(
    split_bytes: int, splits: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    string_type = pa.string()
    types = [
        string_type,
        pa.int64(),
        string_type,
        pa.map_(string_type, string_type),
        string_type,
        pa.binary(),
    ]
    names = ["path", "offset", "record_type", "headers", "http_headers", "payload"]
    schema = pa.schema(zip(names, types, strict=True))

    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in splits):
        fs, path = _resolve_filesystem(split["path"])
        with fs.open_input_file(path) as file:
            for record in _ArchiveReader(file).records(
                split["start"], split["start"] + split_bytes
            ):
                http_headers, payload = None, record.block
                if record.headers.get("content-type", "").startswith(
                    "application/http"
                ):
                    raw_headers, _, payload = payload.partition(_BLANK_LINE)
                    http_headers = raw_headers.decode(errors="replace")
                metadata = (
                    split["path"],
                    record.start,
                    record.headers.get("warc-type"),
                )
                rows.append((*metadata, record.headers, http_headers, payload))
                buffered_bytes += len(payload) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

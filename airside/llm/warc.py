"""Parse WARC files into one row per record, with its byte range and content hash."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, lru_cache, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airside.sources import files

_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|(?P<gzip>\x1f\x8b\x08)")
_BLANK_LINE = re.compile(rb"\r\n\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_RECORD_ID_HEADER = re.compile(rb"\r\nWARC-Record-ID:[ \t]*([^\r\n]*)", re.IGNORECASE)

_MAX_START_BYTES = len(b"WARC/1.1\r\n")
_MAX_HEADER_BYTES = 1 << 16
_READ_CHUNK_BYTES = 1 << 14
_BLOCK_BYTES = 4 << 20
_MAX_CACHED_BLOCKS = 4
_BATCH_RECORDS = 10_000
_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "digest": pa.string(),
    }
)


class BlockCachedFile:
    """A random-access file reader that bounds memory use with a small LRU block cache."""

    def __init__(self, file: pa.NativeFile, block_bytes: int = _BLOCK_BYTES):
        self.size = file.size()
        self._block_bytes = block_bytes
        self._block = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda offset: memoryview(file.read_at(block_bytes, offset))
        )

    def parts(self, start: int, end: int) -> Iterator[memoryview]:
        """Yield the bytes in ``[start, end)`` one block at a time, stopping at EOF."""
        for offset in range(
            start - start % self._block_bytes, min(end, self.size), self._block_bytes
        ):
            yield self._block(offset)[max(start - offset, 0) : end - offset]

    def read(self, start: int, length: int) -> memoryview | bytes:
        chunks = list(self.parts(start, start + length))
        return chunks[0] if len(chunks) == 1 else b"".join(chunks)

    def digest(self, start: int, end: int) -> str:
        hasher = hashlib.sha256()
        for chunk in self.parts(start, end):
            hasher.update(chunk)
        return hasher.hexdigest()


def _parse_plain_record(file: BlockCachedFile, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``start``, or None if it is malformed."""
    prefix = file.read(start, _MAX_HEADER_BYTES)
    delimiter = _BLANK_LINE.search(prefix)
    header = bytes(prefix[: delimiter.end()]) if delimiter else b""
    if not (length_match := _CONTENT_LENGTH.search(header)):
        return None
    content_end = start + len(header) + int(length_match[1])
    if file.read(content_end, len(delimiter[0])) != delimiter[0]:
        return None
    return content_end + len(delimiter[0]), header


def _parse_gzip_record(file: BlockCachedFile, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of a single-record gzip member, or None if it is corrupt."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    for offset in range(start, file.size, _READ_CHUNK_BYTES):
        chunk = file.read(offset, _READ_CHUNK_BYTES)
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        if decompressor.eof:
            return (
                offset + len(chunk) - len(decompressor.unused_data),
                _BLANK_LINE.split(prefix, 1)[0],
            )
    return None


def split_records(file: BlockCachedFile) -> Iterator[tuple[int, int, str | None]]:
    """Yield (start, end, record ID) byte ranges that cover every byte of a file exactly once.

    Unparseable bytes form a range with no ID that extends to the next well-formed record.
    An empty file yields one empty range.
    """
    prev_end = offset = 0
    while offset < file.size:
        if not (
            start_match := _RECORD_START.search(
                file.read(offset, _READ_CHUNK_BYTES + _MAX_START_BYTES)
            )
        ):
            offset += _READ_CHUNK_BYTES
            continue
        start = offset + start_match.start()
        parse_record = (
            _parse_gzip_record if start_match["gzip"] else _parse_plain_record
        )
        if not (record := parse_record(file, start)):
            offset = start + 1
            continue
        if prev_end < start:
            yield prev_end, start, None
        end, header = record
        id_match = _RECORD_ID_HEADER.search(header)
        yield start, end, id_match[1].decode(errors="replace") if id_match else None
        prev_end = offset = end
    if prev_end < file.size or not file.size:
        yield prev_end, file.size, None


def _hash_file(
    replica: str, archive: str, handle: pa.NativeFile
) -> Iterator[pa.RecordBatch]:
    with handle:
        file = BlockCachedFile(handle)
        records = (
            (replica, archive, start, end - start, record_id, file.digest(start, end))
            for start, end, record_id in split_records(file)
        )
        for batch in batched(records, _BATCH_RECORDS):
            yield pa.record_batch(list(zip(*batch, strict=True)), schema=_SCHEMA)


def hash_records(archives: DataFrame) -> DataFrame:
    """Hash every WARC record in a DataFrame of (replica, archive, content).

    Returns (replica, archive, offset, length, record_id, digest), where the digest is the SHA-256
    of the record's stored bytes. Null names and contents are treated as empty.
    """

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns, strict=True):
                handle = pa.BufferReader(content.as_buffer())
                yield from _hash_file(replica.as_py(), archive.as_py(), handle)

    return archives.selectExpr(
        "coalesce(string(replica), '') AS replica",
        "coalesce(string(archive), '') AS archive",
        "coalesce(binary(content), X'') AS content",
    ).mapInArrow(hash_batches, from_arrow_schema(_SCHEMA))


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the WARC files under each replica's folder as (replica, archive, content).

    ``archive`` is the path relative to the folder, and empty files are skipped. This works on any
    file system Spark supports, but loads each whole file into one row. Use ``hash_folders`` to
    avoid that memory cost.
    """

    def read_replica(replica: str, folder: str) -> DataFrame:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        prefix = file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        reader = spark.read.format("binaryFile")
        archives = reader.load(
            folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
        )
        relative_path = F.substr("path", F.lit(len(prefix) + 1))
        return archives.select(
            F.lit(replica).alias("replica"), relative_path.alias("archive"), "content"
        )

    return reduce(DataFrame.union, (read_replica(*item) for item in folders.items()))


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def hash_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return the same rows as ``hash_records(read_replicas(...))``, for files of any size.

    Spark lists the files and assigns them to tasks by size. Tasks stream each file in blocks, so
    the folders must be on a file system that PyArrow can open on the executors.
    """
    uris = {replica: _arrow_uri(spark, folder) for replica, folder in folders.items()}

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(fs.FileSystem.from_uri)
        for batch in batches:
            for replica, archive in zip(*batch.to_pydict().values(), strict=True):
                file_system, folder = resolve_uri(uris[replica])
                handle = file_system.open_input_file(f"{folder.rstrip('/')}/{archive}")
                yield from _hash_file(replica, archive, handle)

    archive_paths = read_replicas(spark, folders).select("replica", "archive")
    return archive_paths.mapInArrow(hash_batches, from_arrow_schema(_SCHEMA))

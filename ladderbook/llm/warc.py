"""Read and write WARC 1.1 archives as DataFrames of payload chunks.

Each record is one or more ``CHUNK_SCHEMA`` rows, numbered from 0 within its ``record_id``. Tasks
stream chunks to and from the files and compute digests incrementally, so neither the reader nor
the writer buffers a full payload. Each record is a separate gzip member, as archive tools expect.

Executors access the files through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import gzip
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderbook.functions import exprs
from ladderbook.llm.texts import configure_executors
from ladderbook.session import materialize
from ladderbook.sources.filesystem import FileSystem

CHUNK_SCHEMA = (
    "record_id string, chunk_number int, headers map<string, string>, http_head binary, "
    "data binary, is_last boolean, bytes_so_far long, digest_so_far string"
)
"""Schema of the chunk table. Headers have lowercase names and are set on a record's first and last
chunks. Every chunk has the cumulative payload size and the hex SHA-256 digest of those bytes."""

CHUNK_BYTES = 1 << 20

_HTTP_HEAD = r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_MAX_HEAD_BYTES = 16 << 20
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10


class CorruptRecordError(ValueError):
    """Raised when a record is incomplete or malformed, or its payload does not match its digest."""


def page_chunks(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to a chunked record for :func:`write_archives`.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls
    last) becomes a response, and the rest, including duplicates of that row, become revisits with
    no payload. A null ``html`` is treated as empty and a null ``url`` as ``about:blank``. Other
    columns are ignored.
    """
    hashed_pages = (
        pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
        .selectExpr("*", "sha2(payload, 256) AS digest")
        .selectExpr("*", "md5(to_json(struct(page_id, url, digest))) AS page_key")
    )
    candidates = hashed_pages.where(f"length(payload) >= {min_revisit_bytes}")
    candidates = materialize(
        candidates.groupBy("page_key", "page_id", "digest").count()
    )
    originals = materialize(
        candidates.groupBy("digest")
        .agg(
            *exprs(
                "min(struct(page_id IS NULL, page_id, page_key)) AS first",
                "sum(count) AS n",
            )
        )
        .where("n > 1")
        .selectExpr("digest", "first.page_key AS original")
    )
    duplicates = candidates.join(originals, "digest").select("page_key", "original")
    warc_date = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    headers_expr = f"""map_filter(map(
        'warc-type', IF(is_revisit, 'revisit', 'response'),
        'warc-record-id', record_id,
        'warc-date', '{warc_date:%Y-%m-%dT%H:%M:%SZ}',
        'warc-target-uri', coalesce(url, 'about:blank'),
        'warc-payload-digest', concat('sha256:', digest),
        'warc-profile', IF(is_revisit, '{_REVISIT_PROFILE}', NULL),
        'warc-refers-to', IF(is_revisit, {_record_id("original", "1")}, NULL),
        'page-id', string(page_id),
        'content-type', 'application/http; msgtype=response',
        'content-length', string(length('{_HTTP_HEAD}') + bigint(length(payload)))
    ), (name, value) -> value IS NOT NULL)"""
    # Split into an array first: exploding first would copy a large payload once per chunk.
    chunks_expr = f"""transform(array(payload), whole -> transform(
        sequence(1, greatest(length(whole), 1), {chunk_bytes}),
        start -> substring(whole, start, {chunk_bytes})))[0]"""
    return (
        hashed_pages.join(duplicates, "page_key", "left")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY page_key ORDER BY page_key) AS copy"
        )
        .selectExpr(
            "*",
            f"{_record_id('page_key', 'copy')} AS record_id",
            "original IS NOT NULL AND (original != page_key OR copy > 1) AS is_revisit",
        )
        .withColumn("payload", F.expr("IF(is_revisit, X'', payload)"))
        .selectExpr(
            "record_id",
            f"{headers_expr} AS headers",
            f"binary('{_HTTP_HEAD}') AS http_head",
            f"posexplode({chunks_expr}) AS (chunk_number, data)",
        )
    )


def write_archives(
    chunks: DataFrame, output_dir: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Stream ``chunks`` to a new ``output_dir`` and return each file's ``path`` and ``records``.

    A record's chunks must be consecutive within one partition, as produced by :func:`page_chunks`
    and :func:`read_chunks`. After a shuffle, repartition by ``record_id`` and sort within
    partitions. Files roll over at a record boundary once they reach ``file_bytes``, and are renamed
    to their final path only when complete, so a retried task overwrites its files and leaves no
    partial archive.
    """
    spark = chunks.sparkSession
    configure_executors(spark)
    fs = FileSystem(spark, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    output_uri = fs.absolute(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch))
        prefix = f"part-{TaskContext.get().partitionId():06d}"
        for path, record_count in _write_files(rows, output_uri, prefix, file_bytes):
            yield pa.record_batch({"path": [path], "records": [record_count]})

    chunk_rows = chunks.select(
        "record_id", "chunk_number", "headers", "http_head", "data"
    )
    manifest = materialize(
        chunk_rows.mapInArrow(write_partition, "path string, records long")
    )
    fs.write_text(f"{output_dir}/_SUCCESS", "")
    return manifest


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in ``input_dir`` as ``CHUNK_SCHEMA`` rows.

    A record with no payload yields one empty chunk. A corrupt record fails the job.
    """
    configure_executors(spark)
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_file(path, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"]) + _ROW_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir).select("path").mapInArrow(read_partition, CHUNK_SCHEMA)
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with its payload size and digest.

    A revisit inherits both from the original record, and ``refers_to`` holds that record's
    ``page_id``. These columns are null if the original is not in ``chunks``.
    """
    records = materialize(
        chunks.where("is_last").selectExpr(
            "record_id",
            "try_cast(headers['page-id'] AS BIGINT) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers['warc-type'] AS record_type",
            "headers['warc-refers-to'] AS original",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    non_revisits = records.where("record_type IS DISTINCT FROM 'revisit'")
    originals = non_revisits.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = (
        records.where("record_type = 'revisit'")
        .drop("payload_bytes", "payload_digest")
        .join(originals, "original", "left")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).drop("original")


def _record_id(page_key_expr: str, copy_number_expr: str) -> str:
    """Build a SQL expression for a name-based UUID, so record IDs are stable across reruns."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    hash_expr = f"md5(concat({page_key_expr}, string({copy_number_expr})))"
    return (
        f"regexp_replace({hash_expr}, '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield the rows of a batch as dicts, converting one small slice at a time."""
    for start in range(0, len(batch), 64):
        yield from batch.slice(start, 64).to_pylist()


def _write_files(
    rows: Iterable[dict], output_uri: str, prefix: str, file_bytes: int
) -> Iterator[tuple[str, int]]:
    fs, path = _resolve_filesystem(output_uri)
    records = (
        chunks
        for _, chunks in itertools.groupby(rows, key=lambda row: row["record_id"])
    )
    for file_index, first_record in enumerate(records):
        fs.create_dir(path)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        filename = f"{prefix}-{file_index:04d}.warc.gz"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            for chunks in itertools.chain([first_record], records):
                compressor = zlib.compressobj(wbits=zlib.MAX_WBITS | 16)
                for part in _serialize_record(chunks):
                    stream.write(compressor.compress(part))
                stream.write(compressor.flush())
                record_count += 1
                if stream.tell() >= file_bytes:
                    break
        fs.move(temp_path, f"{path}/{filename}")
        yield f"{output_uri}/{filename}", record_count


def _serialize_record(chunks: Iterator[dict]) -> Iterator[bytes]:
    first_chunk = next(chunks)
    headers = dict(first_chunk["headers"] or ())
    http_head = first_chunk["http_head"] or b""
    lines = (
        f"{_format_header_name(name)}: {_escape_newlines(value)}\r\n"
        for name, value in headers.items()
    )
    yield f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_head
    content_length = len(http_head)
    for chunk_number, chunk in enumerate(itertools.chain([first_chunk], chunks)):
        if chunk["chunk_number"] != chunk_number:
            raise CorruptRecordError(
                f"{first_chunk['record_id']} lacks chunk {chunk_number}"
            )
        content_length += len(chunk["data"])
        yield chunk["data"]
    if str(content_length) != headers.get("content-length"):
        raise CorruptRecordError(
            f"the chunks of {first_chunk['record_id']} do not have its declared length"
        )
    yield _RECORD_END


def _format_header_name(name: str) -> str:
    parts = name.split("-")
    return "-".join(
        p.upper() if p in ("warc", "id", "uri", "ip") else p.title() for p in parts
    )


def _escape_newlines(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def _read_file(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        )
        try:
            while stream.peek(1):
                yield from _read_record(stream, chunk_bytes)
        except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise CorruptRecordError(f"{uri}: {error!r}") from error


def _read_record(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_headers(_read_head(stream, _MAX_HEAD_BYTES))
    record_id = headers["warc-record-id"]
    remaining_bytes = int(headers["content-length"])
    if remaining_bytes < 0:
        raise CorruptRecordError(f"{record_id} has a negative length")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_head(stream, min(remaining_bytes, _MAX_HEAD_BYTES)) if is_http else b""
    )
    payload_bytes = remaining_bytes = remaining_bytes - len(http_head)
    digest = hashlib.sha256()
    for chunk_number in range(max(1, -(-payload_bytes // chunk_bytes))):
        data = stream.read(min(remaining_bytes, chunk_bytes))
        if len(data) < min(remaining_bytes, chunk_bytes):
            raise CorruptRecordError(f"{record_id} is cut short")
        remaining_bytes -= len(data)
        digest.update(data)
        is_first_or_last = chunk_number == 0 or remaining_bytes == 0
        yield {
            "record_id": record_id,
            "chunk_number": chunk_number,
            "headers": headers if is_first_or_last else None,
            "http_head": http_head if is_first_or_last else None,
            "data": data,
            "is_last": remaining_bytes == 0,
            "bytes_so_far": payload_bytes - remaining_bytes,
            "digest_so_far": digest.hexdigest(),
        }
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise CorruptRecordError(f"{record_id} does not end after its declared length")
    declared_digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
    )
    has_full_payload = (
        headers["warc-type"] != "revisit" and "warc-truncated" not in headers
    )
    if (
        declared_digest
        and has_full_payload
        and declared_digest[1] != digest.hexdigest()
    ):
        raise CorruptRecordError(f"{record_id} does not match its digest")


def _read_head(stream: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes`` bytes."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError(f"a record starts with {version[:20]!r}")
    fields = (line.split(":", 1) for line in lines if line)
    return {name.lower(): value.strip(" \t") for name, value in fields}

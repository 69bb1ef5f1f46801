"""Web archives: write pages as WARC, make whole-file gzip archives seekable, and read them by their index.

An archive compressed as a single gzip stream can only be read sequentially. The normaliser decompresses it once,
writes each record as its own gzip member and stores the offsets in a sidecar index, giving any task random access
to any record. Files are streamed with PyArrow, so the folders must be accessible to its file systems. Each file is
written to a temporary path and then renamed, so a retried task overwrites its earlier attempt with identical bytes.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, count, groupby
from typing import BinaryIO
from urllib.parse import unquote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.llm import warc_records
from wickwork.llm.staging import Staging, stored
from wickwork.llm.warc_records import READ_CHUNK_BYTES, RECORD_END, CorruptArchiveError
from wickwork.sources import folders

ARCHIVE_BYTES = 2**30
BATCH_BYTES = 4 * 2**20
REVISIT_BYTES = 1000
GZIP_LEVEL = 1
INDEX_SUFFIX = ".index.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "offset bigint, length bigint, record_id string, record_type string, url string, payload_digest string"
MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "error": pa.string()}
)
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


@contextmanager
def _published(location: str) -> Iterator[BinaryIO]:
    """Write a file atomically: yield a temporary file that is renamed on success and deleted on failure."""
    file_system, path = folders.resolve_arrow_path(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    file_system.create_dir(folder)
    sink = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=READ_CHUNK_BYTES
    )
    try:
        with sink:
            yield sink
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _format_page_record(page: dict, captured_at: str) -> bytes:
    """Serialise a page as a response record, or as a revisit that keeps the HTTP header and references the response."""
    payload = page["payload"]
    digest = hashlib.sha1(payload).hexdigest()

    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if page["original"] is None:
        return warc_records.format_record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(page["original"]),
        "Refers-To-Page-ID": page["original"],
    }
    return warc_records.format_record(fields | revisit_fields, http_header.encode())


def _with_originals(
    pages_df: DataFrame, revisit_bytes: int, staging: Staging
) -> DataFrame:
    """Add ``original``, the page ID a revisit refers to. Duplicates are matched by digest to avoid shuffling payloads."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    keyed_df = payloads_df.withColumn(
        "key", F.struct("page_id", F.xxhash64("payload").alias("payload_hash"))
    )
    candidates_df = keyed_df.where(F.length("payload") >= revisit_bytes)
    digests_df = staging.store(
        candidates_df.select("key", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.max("key.page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = digests_df.join(
        staging.store(groups_df.where("copies > 1")), "digest"
    )
    revisits_df = (
        duplicates_df.where(~F.col("original").eqNullSafe(F.col("key.page_id")))
        .select("key", "original")
        .distinct()
    )
    return keyed_df.join(staging.store(revisits_df), "key", "left")


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new folder of gzipped WARC files.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the largest ``page_id`` is written as the
    response and the rest as revisits. Null HTML is treated as empty, a null URL becomes ``about:blank``, null IDs
    sort lowest, and duplicate rows are each written. Files roll over after about ``archive_bytes`` of records, and
    empty input produces no files. Returns each ``archive`` with its ``n_records``.
    """
    spark = pages_df.sparkSession
    if folders.list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folders.create_folder(spark, folder)
    target = folders.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, captured_at)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            archive = f"{target}/part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
            record_counter = count()
            with _published(archive) as sink:
                numbered_records = zip(
                    _take_until_size(chain([first_record], records), archive_bytes),
                    record_counter,
                )
                warc_records.write_member(
                    sink, (record for record, _ in numbered_records), GZIP_LEVEL
                )
            yield pa.RecordBatch.from_pylist(
                [{"archive": archive, "n_records": next(record_counter)}],
                MANIFEST_SCHEMA,
            )

    with Staging(spark, "revisits") as staging:
        sorted_df = (
            _with_originals(pages_df, revisit_bytes, staging)
            .sortWithinPartitions("key", "url")
            .drop("key")
        )
        return stored(
            sorted_df.mapInArrow(
                write_partition, from_arrow_schema(MANIFEST_SCHEMA)
            ).drop("error"),
            "written-archives",
        )


def _take_until_size(records: Iterable[bytes], remaining_bytes: int) -> Iterator[bytes]:
    for record in records:
        yield record
        remaining_bytes -= len(record)
        if remaining_bytes <= 0:
            return


def _normalise_archive(source: str, target: str, level: int) -> int:
    """Rewrite one archive and return its record count. The index is committed last and acts as a completion marker."""
    file_system, path = folders.resolve_arrow_path(source)
    offset = n_records = 0
    with (
        file_system.open_input_stream(path, compression=None) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed), READ_CHUNK_BYTES
        ) as stream,
        _published(target + INDEX_SUFFIX) as index_sink,
        _published(target) as archive_sink,
    ):
        while header := warc_records.read_header(stream):
            fields = warc_records.parse_fields(header)
            record = chain(
                [header], warc_records.read_block(stream, fields), [RECORD_END]
            )
            entry = {
                "offset": offset,
                "length": warc_records.write_member(archive_sink, record, level),
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "payload_digest": fields.get("warc-payload-digest"),
            }
            index_sink.write(json.dumps(entry).encode() + b"\n")
            offset, n_records = offset + entry["length"], n_records + 1
    return n_records


def _recursive_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = GZIP_LEVEL
) -> DataFrame:
    """Rewrite every ``*.warc.gz`` under ``source`` to the same relative path under ``target``, with a sidecar index.

    Record bytes and order are preserved regardless of the input's gzip member boundaries. Returns one row per
    ``archive`` with ``n_records``, or with an ``error`` if it is corrupt. Corrupt archives produce no output files
    and do not affect the others. Zero-byte files have no records and are skipped. Reruns are idempotent.
    """
    source, target = folders.qualify_path(spark, source), folders.qualify_path(
        spark, target
    )
    if folders.is_within(spark, target, source):
        raise ValueError("The target must lie outside the source folder")
    folders.create_folder(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            manifest_row = {"archive": target + path.removeprefix(source)}
            try:
                manifest_row["n_records"] = _normalise_archive(
                    path, manifest_row["archive"], level
                )
            except (
                CorruptArchiveError,
                gzip.BadGzipFile,
                EOFError,
                zlib.error,
            ) as error:
                manifest_row["error"] = str(error)
            yield pa.RecordBatch.from_pylist([manifest_row], MANIFEST_SCHEMA)

    paths_df = (
        _recursive_reader(spark, "*.warc.gz")
        .format("binaryFile")
        .load(source)
        .select("path")
    )
    return stored(
        paths_df.mapInArrow(normalise_partition, from_arrow_schema(MANIFEST_SCHEMA)),
        "normalised-archives",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar index entries of all normalised archives under a folder, each with its ``index_file``."""
    index_df = (
        _recursive_reader(spark, f"*{INDEX_SUFFIX}")
        .schema(INDEX_SCHEMA)
        .json(folder, mode="FAILFAST")
    )
    return index_df.withColumn("index_file", F.col("_metadata.file_path"))


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, warc_records.GZIP_WRAPPER))
    fields = warc_records.parse_fields(warc_records.read_header(stream))
    http_header = b""
    payload = b"".join(warc_records.read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
    return {
        "fields": fields,
        "http_fields": warc_records.parse_fields(http_header),
        "payload": payload,
    }


def _fetch_records(entries: pa.RecordBatch) -> Iterator[dict]:
    for index_file, members in groupby(
        entries.to_pylist(), lambda entry: entry["index_file"]
    ):
        archive = unquote(index_file).removesuffix(INDEX_SUFFIX)
        file_system, path = folders.resolve_arrow_path(archive)
        with io.BufferedReader(
            file_system.open_input_file(path), READ_CHUNK_BYTES
        ) as file:
            for member in members:
                file.seek(member["offset"])
                yield {
                    "archive": archive,
                    "offset": member["offset"],
                    **_parse_member(file.read(member["length"])),
                }


def read_records(index_df: DataFrame) -> DataFrame:
    """Read and decompress only the records referenced by the given rows from :func:`read_index`.

    Returns ``archive``, ``offset``, the WARC ``fields`` and ``http_fields`` keyed by lowercase name, and the
    ``payload``: the body for HTTP messages, otherwise the whole content block.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_fetch_records, batches)):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + sum(
                map(len, record["fields"].values())
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    return index_df.select("index_file", "offset", "length").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )

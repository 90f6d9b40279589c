"""Read and write web pages as WARC archives, compressing each record with a shared Zstandard dictionary.

One frame per record allows random access but compresses poorly, because records consist mostly of
headers and markup that repeat across records. The dictionary captures that shared content.

Executors write and read the files through PyArrow, so the folder may be on HDFS, S3, GCS, Azure or a
file system that is mounted on every node.
"""

import datetime
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftgauge.llm.joins import attach, checkpoint_and_maybe_broadcast
from driftgauge.llm.warc_format import (
    build_dictionary_frame,
    extract_http_payload,
    read_records,
    serialise_record,
    create_record_compressor,
)
from driftgauge.storage.filesystem import FileSystem, escape_glob
from driftgauge.storage.workspace import checkpoint_rows, stage_to_parquet

WARC_SUFFIX = ".warc.zst"

_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"

_SAMPLE_PAYLOAD_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20

_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    Attributes:
        min_revisit_bytes: Identical payloads of at least this size are deduplicated.
        dictionary_records: Maximum number of records used to train the dictionary, with payloads truncated to 16 KiB.
        dictionary_bytes: Maximum dictionary size.
        level: The Zstandard compression level.
        file_bytes: File size at which the writer rolls over to a new file.
    """

    min_revisit_bytes: int = 1000
    dictionary_records: int = 2000
    dictionary_bytes: int = 110 << 10
    level: int = 5
    file_bytes: int = 1 << 30


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _UNKNOWN_URL
    )


def _serialise_page(page: dict, date: str) -> bytes:
    url = _format_target_uri(page["url"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], url, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        original_url = _format_target_uri(page["original_url"])
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], original_url, page["digest"]
            ),
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    return serialise_record(
        headers, _HTTP_HEADERS % page["n_bytes"] + (page["payload"] or b"")
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per WARC record. Only digests are shuffled to find the revisits, which have no payload."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.sha1(payload).alias("digest"),
        F.octet_length(payload).alias("n_bytes"),
        payload.alias("payload"),
    )
    candidates_df = stage_to_parquet(
        hashed_df.drop("payload").where(F.col("n_bytes") >= min_revisit_bytes),
        "payload-digests",
    )
    originals_df = (
        candidates_df.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"),
            F.count("*").alias("n_pages"),
        )
        .where(F.col("n_pages") > 1)
        .select(
            "digest",
            F.col("last.page_id").alias("refers_to"),
            F.col("last.url").alias("original_url"),
        )
    )
    revisits_df = attach(
        candidates_df, originals_df, "digest", spread_by=["page_id"]
    ).where(F.col("page_id") < F.col("refers_to"))
    responses_df = hashed_df.join(
        checkpoint_and_maybe_broadcast(revisits_df.select("page_id", "digest")),
        ["page_id", "digest"],
        "left_anti",
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _train_dictionary(
    records_df: DataFrame, n_records: int, date: str, settings: ArchiveSettings
) -> bytes:
    """Train a dictionary on a hash-based sample of records. Return empty bytes if the sample is too small."""
    hash_bucket = F.pmod(F.xxhash64("page_id", "url"), F.lit(max(n_records, 1)))
    sample_df = records_df.where(hash_bucket < settings.dictionary_records).limit(
        settings.dictionary_records
    )
    sample_rows = sample_df.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_PAYLOAD_BYTES)
    ).collect()
    samples = sorted(_serialise_page(page.asDict(), date) for page in sample_rows)
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_files(
    frames: Iterator[bytes], header: bytes, uri_prefix: str, file_bytes: int
) -> Iterator[dict]:
    """Write frames to numbered files, each renamed into place when complete, overwriting any earlier attempt."""
    for file_index, first_frame in enumerate(frames):
        uri = f"{uri_prefix}-{file_index:04d}{WARC_SUFFIX}"
        fs, path = ArrowFileSystem.from_uri(uri)
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        n_records, n_bytes = 0, len(header)
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            file.write(header)
            for frame in itertools.chain([first_frame], frames):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(frame)
                if n_bytes >= file_bytes:
                    break
        fs.move(temp_path, path)
        yield {"path": uri, "n_records": n_records, "n_bytes": n_bytes}


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` in a new folder; return each file's `path`, `n_records` and `n_bytes`.

    Every row, including duplicates, produces one record. Other columns are ignored. Among identical payloads
    of at least `min_revisit_bytes`, the page with the highest id is the response and the rest are revisits.
    A row with a null id is always a response. Null html becomes an empty payload, a null or empty url becomes
    `about:blank`, and spaces and control characters in urls are percent-encoded. An empty input produces an
    empty folder.
    """
    fs = FileSystem(pages.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} is there already; archives go to a new folder")
    fs.make_folder(folder)
    folder_uri = fs.uri(folder)
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    records_df = _plan_records(pages, settings.min_revisit_bytes)
    dictionary = _train_dictionary(records_df, pages.count(), date, settings)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = create_record_compressor(dictionary, settings.level)
        rows = (page for batch in batches for page in batch.to_struct_array())
        frames = (
            compressor.compress(_serialise_page(page.as_py(), date)) for page in rows
        )
        uri_prefix = f"{folder_uri}/part-{TaskContext.get().partitionId():06d}"
        files = _write_files(
            frames, build_dictionary_frame(dictionary), uri_prefix, settings.file_bytes
        )
        yield pa.RecordBatch.from_pylist(list(files), _FILES_SCHEMA)

    # Sort within partitions so that a retried task writes identical files.
    sorted_df = records_df.sortWithinPartitions("page_id", "url", "digest")
    return checkpoint_rows(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA))
    )


def _read_file(uri: str) -> Iterator[pa.RecordBatch]:
    fs, path = ArrowFileSystem.from_uri(uri)
    rows, n_bytes = [], 0
    with fs.open_input_file(path) as file:
        for headers, block in read_records(file):
            record_type = headers.get("warc-type")
            if record_type not in ("response", "revisit"):
                continue
            page_id, refers_to = (
                headers.get(name) for name in ("page-id", "refers-to-page-id")
            )
            rows.append(
                {
                    "page_id": int(page_id) if page_id else None,
                    "url": headers.get("warc-target-uri"),
                    "record_type": record_type,
                    "refers_to": int(refers_to) if refers_to else None,
                    "payload": (
                        extract_http_payload(block)
                        if record_type == "response"
                        else None
                    ),
                }
            )
            n_bytes += len(block)
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's responses and revisits as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit's payload is null; its content is in the response whose id is `refers_to`. Files are streamed,
    so they may be of any size.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from _read_file(uri)

    files_df = spark.read.load(
        escape_glob(folder), "binaryFile", pathGlobFilter=f"*{WARC_SUFFIX}"
    )
    return files_df.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )

"""Write pages to WARC archives (ISO 28500) and read records from arbitrary WARC files."""

import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from questframe.concurrency import map_concurrently
from questframe.functions.columns import column
from questframe.llm.corpus import MISSING_ID, text_of, limit_arrow_batch_size
from questframe.operators.combining import Lookup
from questframe.scratch import ScratchSpace
from questframe.sources.files import list_matching_files, replace_file

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
UNREADABLE = "unreadable"
CONTENT_TYPES = ("response", "resource", "revisit")

# Standard WARC profile for a revisit record whose payload is identical to that of the record it refers to.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CRLF = "\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_BATCH_BYTES = 8 << 20
_CONCURRENT_RENAMES = 64


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    pages_per_archive: int = 20_000,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write request, response and metadata records for each page to ``*.warc.gz`` files, overwriting ``output_dir``.

    Each record is a separate gzip member. The metadata record stores the page id as ``page-id``. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets the response record, and its duplicates
    get a revisit record that refers to it.

    Null HTML is written as an empty payload, a null URL becomes ``about:blank``, and control characters in a URL become
    ``%20``. A page with a null id has no ``page-id`` and ranks last. Duplicate rows produce records with the same ids,
    which are deduplicated when the records are assembled. An empty DataFrame produces an empty archive.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    payload = text_of(html_column).cast("binary")
    url = regexp_replace(
        coalesce(column(url_column).cast("string"), lit("about:blank")),
        r"[\x00-\x20]",
        "%20",
    )
    captures = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("capture", md5(concat_ws(" ", "page_id", "url", "digest")))

    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _gzip_members(records, compression_level)
                for records in batch.to_pylist()
            ],
            pa.binary(),
        )

    with ScratchSpace(spark) as scratch:
        sort_key = struct(coalesce("page_id", lit(MISSING_ID)), "capture", "url")
        by_digest = captures.where(
            octet_length("payload") >= min_revisit_bytes
        ).groupBy("digest")
        duplicates = by_digest.agg(
            F.min(sort_key).alias("original"), count("*").alias("pages")
        ).where(col("pages") > 1)
        row_weight = 4 + floor(octet_length("original.url") / 32)
        originals = Lookup(
            scratch.store(duplicates.drop("pages"), "originals"),
            ["digest"],
            row_weight,
            stored=True,
        )
        gzip_members = arrow_udf(compress, "binary")(
            _build_capture_records(captured_at)
        )
        output_df = originals.join(captures, ["capture"], keep_unmatched=True).select(
            gzip_members.cast("string")
        )
        # Spark's text writer writes the bytes unchanged and commits each task's files exactly once.
        writer = output_df.write.mode("overwrite").option(
            "maxRecordsPerFile", pages_per_archive
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    _rename_archives(spark, output_dir)


def read_records(
    spark: SparkSession, input_dir: str, keep_content: bool = True
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``input_dir`` into one ``RECORD_SCHEMA`` row per record.

    HTTP messages are split into ``http_head`` and ``payload``. For response and resource records, ``payload_bytes`` and
    ``payload_digest`` are computed from the bytes read, and the payload itself is dropped unless ``keep_content``.

    A corrupt file yields the records before the corruption, then one row of type ``UNREADABLE`` with the ``error``. An
    empty file yields no rows. Each task holds one compressed file in memory at a time, which Spark limits to 2 GB.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in _parse_archive(content.as_buffer(), keep_content):
                    records.append({"archive": path, **record})
                    buffered_bytes += len(record.get("payload") or b"") + 1000
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    limit_arrow_batch_size(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def _build_capture_records(captured_at: datetime) -> Column:
    """Build a page's request, response (or revisit) and metadata records as an ``array<binary>`` column."""
    is_revisit = coalesce(col("original.capture") != col("capture"), lit(False))
    response_id, request_id, metadata_id = (
        _record_id(col("capture"), variant) for variant in "89a"
    )

    def build_record(
        record_type: Column,
        record_id: Column,
        media_type: str,
        block: Column,
        extra_fields: dict[str, Column],
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": col("url"),
            **extra_fields,
            "Content-Type": lit(media_type),
            "Content-Length": octet_length(block),
        }
        return concat(
            _format_header(lit("WARC/1.1"), fields), block, lit(2 * _CRLF.encode())
        )

    request_header = _format_header(
        format_string("GET %s HTTP/1.1", "url"),
        {"Host": regexp_extract("url", "//([^/?#]*)", 1)},
    )
    response_header = _format_header(
        lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    payload_fields = {
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original.capture"), "8")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
    }
    concurrent_fields = {"WARC-Concurrent-To": response_id}
    metadata = _format_header_fields({"page-id": col("page_id")}).cast("binary")
    return array(
        build_record(
            lit("request"),
            request_id,
            "application/http;msgtype=request",
            request_header,
            concurrent_fields,
        ),
        build_record(
            when(is_revisit, "revisit").otherwise("response"),
            response_id,
            "application/http;msgtype=response",
            when(is_revisit, response_header).otherwise(
                concat(response_header, "payload")
            ),
            payload_fields,
        ),
        build_record(
            lit("metadata"),
            metadata_id,
            "application/warc-fields",
            metadata,
            concurrent_fields,
        ),
    )


def _record_id(capture_md5: Column, variant: str) -> Column:
    """Build a name-based UUID from a capture's MD5. The ``variant`` digit distinguishes the capture's records."""
    return regexp_replace(
        capture_md5,
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        f"<urn:uuid:$1-$2-3$3-{variant}$4-$5>",
    )


def _format_header(start_line: Column, fields: dict[str, Column]) -> Column:
    return concat(
        start_line, lit(_CRLF), _format_header_fields(fields), lit(_CRLF)
    ).cast("binary")


def _format_header_fields(fields: dict[str, Column]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string"), lit(_CRLF))
        for name, value in fields.items()
    ]
    return concat_ws("", *lines)


def _gzip_members(records: list[bytes], level: int) -> bytes:
    """Compress each record as a gzip member, omitting the final byte, which the writer restores as its line separator.

    That byte is the most significant byte of the last member's uncompressed size, so it is 0 for any member under 16 MB.
    """
    members = b"".join(zlib.compress(record, level, _GZIP_WINDOW) for record in records)
    return (
        members + zlib.compress(b"", level, _GZIP_WINDOW) if members[-1] else members
    )[:-1]


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    """Rename Spark's ``.txt`` output files to the ``.warc.gz`` extension that other tools expect."""

    def rename(name: str) -> None:
        replace_file(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('txt')}warc.gz",
            may_exist=False,
        )

    map_concurrently(
        spark,
        rename,
        list_matching_files(spark, output_dir, "*.txt"),
        _CONCURRENT_RENAMES,
    )


def _parse_archive(content: pa.Buffer, keep_content: bool) -> Iterator[dict]:
    raw = pa.BufferReader(content)
    stream = io.BufferedReader(
        pa.CompressedInputStream(raw, "gzip") if content[:2] == _GZIP_MAGIC else raw
    )
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream, keep_content)
            elif line.strip():
                raise ValueError("A record does not start with its version.")
    except (OSError, ValueError) as error:
        yield {"record_type": UNREADABLE, "error": str(error)}


def _parse_record(stream: BinaryIO, keep_content: bool) -> dict:
    """Parse the record whose version line was just read. Only ``Content-Length`` determines where it ends."""
    headers = []
    while line := stream.readline().decode(errors="replace").rstrip(_CRLF):
        if line[0] in " \t" and headers:
            headers[-1][1] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append([name.lower(), value])
    fields = {name: value.strip() for name, value in headers}
    content_length = int(fields.get("content-length", ""))
    if (
        not 0 <= content_length < 2**31
        or len(payload := stream.read(content_length)) < content_length
    ):
        raise ValueError("A record is not as long as it says.")

    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "concurrent_to": [
            value.strip() for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "warc_date": fields.get("warc-date"),
    }
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(2 * _CRLF.encode())
        record["http_head"] = http_head.decode(errors="replace")
    if record["record_type"] not in ("response", "resource"):
        return {**record, "payload": payload}
    payload_metadata = {
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }
    return {**record, **payload_metadata, "payload": payload if keep_content else None}

"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads."""

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import lengths_to_offsets, chunk_by_weight, slice_text_batches
from halfstar.llm.files import open_file, write_file
from halfstar.llm.warc_format import compress, read_records, serialize_record
from halfstar.operators.skew import lookup
from halfstar.session import shuffle_partitions
from halfstar.sources.folders import qualify_path
from halfstar.sources.scratch import materialize
from halfstar.sources.versions import Version, new_version

# The WARC 1.1 profile for revisit records with an identical payload.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"Content-Length: (\d+)")
NO_URL = "about:blank"
READ_BATCH_SIZE_BYTES = 4 << 20

MANIFEST_SCHEMA = (
    "archive STRING, n_pages BIGINT, n_bytes BIGINT, record_offsets ARRAY<BIGINT>"
)
RECORD_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload BINARY, "
    "payload_bytes BIGINT, payload_digest STRING, archive STRING, record_offset BIGINT"
)


def write_archives(
    pages: DataFrame,
    output_dir: str | None,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
    dictionary_bytes: int = 112_640,
    level: int = 3,
) -> Version:
    """Write a new version with one WARC record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets a response record and the others get revisit records. Each task writes its own archives,
    each holding about ``archive_bytes`` of uncompressed records and a dictionary trained on them.
    Archives are stored in the version's ``archives`` directory. Its ``manifest`` table lists them,
    along with the offset of every page record.

    Null html is written as an empty payload, and a null or empty url as ``about:blank``. Spaces,
    control characters and non-ASCII characters in a url are percent-encoded. Null ids sort first,
    and rows tied for the largest id all get response records. Empty input produces no archives,
    and other columns are ignored.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.selectExpr(
        "CAST(page_id AS BIGINT)", "url", "coalesce(html, '') AS text"
    )
    df = df.withColumn("content", unhex(sha2("text", 256)))
    originals = materialize(
        df.where(f"octet_length(text) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*aliased_columns(original="max(struct(page_id, url))", n="count(*)"))
        .where("n > 1")
        .drop("n")
    )
    with new_version(spark, output_dir) as version:
        archive_dir = qualify_path(spark, f"{version.path}/archives")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (batch.to_pylist() for batch in slice_text_batches(batches))
            records = (
                _build_page_record(date, **page) for rows in slices for page in rows
            )
            for chunk in chunk_by_weight(records, len, archive_bytes):
                frames = compress(
                    [_build_warcinfo_record(date, chunk), *chunk],
                    dictionary_bytes,
                    level,
                )
                content = b"".join(frames)
                filename = f"{xxhash.xxh3_128_hexdigest(content)}.warc.zst"
                write_file(f"{archive_dir}/{filename}", content)
                offsets = lengths_to_offsets([len(frame) for frame in frames])[2:-1]
                entry = {
                    "archive": filename,
                    "n_pages": len(chunk),
                    "n_bytes": len(content),
                }
                yield pa.RecordBatch.from_pylist([{**entry, "record_offsets": offsets}])

        with_originals = lookup(df, originals, ["content"]).drop("content")
        version.write(
            manifest=with_originals.mapInArrow(write_partition, MANIFEST_SCHEMA)
        )
    return version


def read_archives(version: Version) -> DataFrame:
    """Read the archives into one row per page record. Corrupt or truncated archives raise an error.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For revisit records,
    ``payload`` is null and ``refers_to`` is the id of the page that stores it.
    """
    archive_dir = qualify_path(version.spark, f"{version.path}/archives")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_pages(archive: str, offsets: list[int]) -> Iterator[dict]:
        with open_file(f"{archive_dir}/{archive}") as file:
            for offset, record in zip(
                offsets, read_records(file, offsets[0]), strict=True
            ):
                yield {
                    **_parse_page_record(*record),
                    "archive": archive,
                    "record_offset": offset,
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, offsets in zip(batch["archive"], batch["record_offsets"]):
                pages = read_pages(archive.as_py(), offsets.as_py())
                for rows in chunk_by_weight(
                    pages, lambda page: page["payload_bytes"], READ_BATCH_SIZE_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = version.read("manifest").repartition(
        shuffle_partitions(version.spark), "archive"
    )
    return manifest.mapInArrow(read_partition, RECORD_SCHEMA)


def _build_page_record(
    date: str, page_id: int | None, url: str | None, text: str, original: dict | None
) -> bytes:
    payload = text.encode()
    digest = _compute_digest(payload)
    http_head = HTTP_HEAD.format(len(payload)).encode()
    is_revisit = original is not None and original["page_id"] != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not is_revisit:
        return serialize_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _make_record_id(
            date, digest, original["page_id"], original["url"]
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize_record(headers | revisit_headers, http_head)


def _build_warcinfo_record(date: str, records: list[bytes]) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(
            date, *map(xxhash.xxh3_64_intdigest, records)
        ),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        headers, b"software: halfstar\r\nformat: WARC File Format 1.1\r\n"
    )


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_head, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == "response"
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id = headers.get("page-id")
    refers_to = headers.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(CONTENT_LENGTH.search(http_head)[1])
        ),
        "payload_digest": digest,
    }


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or NO_URL, safe=string.punctuation)

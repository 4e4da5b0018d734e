"""Tests for WARC archives: lossless round trips and Zstandard frame layout."""

import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from halfstar.llm.warc import read_archives, write_archives
from halfstar.llm.warc_format import compress, read_records, serialize_record
from tests.llm.support import sort_nulls_first, generate_text, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# All pages and URLs are synthetic.
NAV_HTML = f"<nav>{generate_text(0, 300)}</nav>"
ROWS = [
    *(
        (i, f"http://example.com/{i}", NAV_HTML + generate_text(i % 70, 20))
        for i in range(90)
    ),
    *[(100, "http://example.com/é \r\nPage-ID: 7", "\r\n\r\nWARC/1.1\r\n漢😀\x00")] * 2,
    (101, None, None),
    (102, "", ""),
    (None, "http://example.com/", ""),
    (-5, "http://example.com/long", generate_text(1, 200_000)),
]


def expected_records(min_bytes):
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        canonical_id = max(
            i for i, _, other in ROWS if i is not None and (other or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id != canonical_id and len(payload) >= min_bytes:
            yield page_id, "revisit", canonical_id, None, len(payload), digest
        else:
            yield page_id, "response", None, payload, len(payload), digest


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_round_trip_is_lossless(spark, as_if_huge, min_bytes):
    pages = with_conflicting_columns(
        make_dataframe(spark, ROWS, PAGES_SCHEMA), "text", "original"
    )
    records = read_archives(
        write_archives(pages, None, min_bytes, archive_bytes=50_000)
    )
    actual = collect_sorted_rows(records.drop("url", "archive", "record_offset"))
    assert actual == sort_nulls_first(expected_records(min_bytes))


def test_record_frame_decompresses_with_only_the_leading_dictionary(spark, tmp_path):
    version = write_archives(
        make_dataframe(spark, ROWS[:70], PAGES_SCHEMA).coalesce(1), f"{tmp_path}/a b"
    )
    (entry,) = version.read("manifest").collect()
    path = Path(version.path, "archives", entry.archive)
    content = path.read_bytes()
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + length])
    frame = content[entry.record_offsets[9] : entry.record_offsets[10]]
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
        frame, allow_extra_data=False
    )
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and decompressed.endswith(b"\r\n\r\n")
    assert len(frame) < len(zstandard.compress(decompressed)) / 2

    path.write_bytes(content[: entry.record_offsets[-1]])
    with pytest.raises(PythonException):
        read_archives(version).collect()


@settings(deadline=None, max_examples=30)
@given(st.lists(st.binary(), min_size=1, max_size=5))
def test_dictionary_compression_handles_tiny_files(blocks):
    frames = compress(
        [serialize_record({"WARC-Type": "resource"}, block) for block in blocks],
        4096,
        3,
    )
    assert [block for _, block in read_records(io.BytesIO(b"".join(frames)))] == blocks


def test_handles_empty_input(spark):
    assert read_archives(
        write_archives(make_dataframe(spark, [], PAGES_SCHEMA), None)
    ).isEmpty()

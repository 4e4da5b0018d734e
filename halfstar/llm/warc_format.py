"""Read and write WARC 1.1 records in Zstandard files with an embedded dictionary.

A file starts with a skippable frame containing the dictionary, followed by one frame per record.
Reading a record at a known offset therefore requires only that frame and the dictionary.
"""

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable dictionary frame and for a standard Zstandard frame.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
ZSTD_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
FRAME_HEADER_FORMAT = "<II"

MIN_DICTIONARY_BYTES = 1024
MIN_SAMPLES = 16
SAMPLE_BYTES = 32 << 10
# Ratio of training data size to dictionary size, so small files get small dictionaries.
TRAINING_RATIO = 20


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a WARC record as bytes, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record_header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([record_header.encode(), block, b"\r\n\r\n"])


def compress(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> list[bytes]:
    """Return a dictionary frame trained on evenly spaced records, then one frame per record."""
    total_bytes = sum(map(len, records))
    dict_size = max(
        MIN_DICTIONARY_BYTES, min(dictionary_bytes, total_bytes // TRAINING_RATIO)
    )
    samples = [
        record[:SAMPLE_BYTES]
        for record in records[:: max(1, total_bytes // (TRAINING_RATIO * dict_size))]
    ]
    # Dictionary training fails with too few samples, so repeat them for very small files.
    samples *= -(-MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    dict_data = dictionary.as_bytes()
    dict_frame = (
        struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dict_data))
        + dict_data
    )
    return [dict_frame, *map(compressor.compress, records)]


def read_records(
    file: BinaryIO, offset: int = 0
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block, starting at ``offset``."""
    magic, length = struct.unpack(
        FRAME_HEADER_FORMAT, file.read(struct.calcsize(FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("The archive does not start with a dictionary")
    dict_data = file.read(length)
    if dict_data.startswith(ZSTD_FRAME_MAGIC):
        dict_data = zstandard.decompress(dict_data)
    if offset:
        file.seek(offset)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))
    reader = decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    stream = io.BufferedReader(reader, 1 << 16)
    while version_line := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = stream.read(int(headers.get("content-length", 0)))
        if not version_line.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError("The archive holds a broken record")
        yield headers, block

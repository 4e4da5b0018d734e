"""Read and write binary training shards of packed token ids and their segment boundaries.

Each shard consists of three NumPy files:

- ``<shard>.ids.npy``: a matrix with one right-padded row per sequence.
- ``<shard>.cu_seqlens.npy``: the cumulative segment lengths of the flattened matrix, starting at 0.
  A segment is either a piece of a document or a row's padding.
- ``<shard>.positions.npy.zst``: a Zstandard-compressed matrix of positions, reset to 0 at the start
  of every segment.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from halfstar.llm.batches import (
    binary_array,
    list_array,
    lengths_to_offsets,
    chunk_by_weight,
)
from halfstar.llm.bins import best_fit_decreasing, offsets_in_bins
from halfstar.llm.columns import select_id_and_text
from halfstar.llm.files import open_file, write_file
from halfstar.llm.tokens import DocumentSplitter, Pieces
from halfstar.session import shuffle_partitions
from halfstar.sources.folders import qualify_path
from halfstar.sources.versions import Version, new_version

SEGMENTS_TYPE = (
    "ARRAY<STRUCT<doc_id: BIGINT, piece: INT, start: BIGINT, length: BIGINT>>"
)
MANIFEST_SCHEMA = f"shard STRING, n_sequences BIGINT, n_tokens BIGINT, sequences ARRAY<{SEGMENTS_TYPE}>"
SEQUENCE_SCHEMA = (
    f"shard STRING, row BIGINT, pieces {SEGMENTS_TYPE}, cu_seqlens ARRAY<INT>, "
    "input_ids BINARY, position_ids BINARY"
)
# Per-piece overhead in tokens when sizing a shard, which bounds shards made of tiny documents.
PIECE_WEIGHT = 32
ROWS_PER_BATCH = 512


def write_token_shards(
    docs: DataFrame,
    output_dir: str | None,
    end_id: int,
    sequence_length: int = 2048,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 8_000_000,
) -> Version:
    """Tokenise, pack by best-fit decreasing and write shards as a new version of ``output_dir``.

    Each task packs the documents it reads, so tokens are never shuffled. Long documents are split
    rather than truncated, and ``end_id`` is both the end-of-document and the padding token. Ids are
    stored in 16 bits if the vocabulary fits. Shards are written to the version's ``shards``
    directory, and its ``manifest`` table lists the shards and the pieces in each sequence.

    Every input row is a document, even if its id is null or duplicated. A null or empty text is
    encoded as just ``end_id``. Pieces of equal length are packed in input order. Empty input
    produces no shards. Other columns are ignored, and special token strings in a text are tokenised
    as ordinary text.
    """
    spark = docs.sparkSession
    splitter = DocumentSplitter(
        spark, tokenizer_path, sequence_length, end_id, spell_specials=True
    )
    id_type = (
        "<u2" if max(*splitter.load().get_vocab().values(), end_id) < 1 << 16 else "<u4"
    )
    with new_version(spark, output_dir) as version:
        shard_dir = qualify_path(spark, f"{version.path}/shards")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            downcast_pieces = (
                Pieces(pieces.rows, pieces.ids.astype(id_type))
                for pieces in splitter.pieces(batches)
            )
            for chunk in chunk_by_weight(downcast_pieces, _estimate_size, shard_tokens):
                yield _write_shard(chunk, shard_dir, sequence_length, end_id)

        texts = select_id_and_text(docs, id_column, text_column)
        version.write(manifest=texts.mapInArrow(write_partition, MANIFEST_SCHEMA))
        version.note.update(
            sequence_length=sequence_length, id_type=id_type, end_id=end_id
        )
    return version


def read_token_shards(version: Version) -> DataFrame:
    """Return one row per stored sequence, with its pieces and the three training input arrays.

    ``input_ids`` and ``position_ids`` hold the raw bytes of the matrix rows, and ``cu_seqlens``
    runs from 0 to the sequence length.
    """
    shard_dir = qualify_path(version.spark, f"{version.path}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, sequences in zip(
                batch["shard"].to_pylist(), batch["sequences"]
            ):
                yield from _read_shard(
                    shard_dir, shard_id, sequences.values
                ).to_batches(ROWS_PER_BATCH)

    manifest = version.read("manifest").repartition(
        shuffle_partitions(version.spark), "shard"
    )
    return manifest.mapInArrow(read_partition, SEQUENCE_SCHEMA)


def _estimate_size(pieces: Pieces) -> int:
    return len(pieces.ids) + PIECE_WEIGHT * len(pieces.rows)


def _write_shard(
    chunk: list[Pieces], shard_dir: str, sequence_length: int, pad_id: int
) -> pa.RecordBatch:
    rows = pa.concat_batches([pieces.rows for pieces in chunk])
    tokens = np.concatenate([pieces.ids for pieces in chunk])
    lengths = rows["length"].to_numpy()
    bins = best_fit_decreasing(lengths, sequence_length)
    offsets = bins * sequence_length + offsets_in_bins(lengths, bins)
    ids = np.full((bins.max() + 1) * sequence_length, pad_id, tokens.dtype)
    for offset, piece in zip(
        offsets.tolist(), np.split(tokens, np.cumsum(lengths)[:-1])
    ):
        ids[offset : offset + len(piece)] = piece
    boundaries = np.unique(
        np.concatenate([offsets, offsets + lengths, [len(ids)]])
    ).astype("<i4")
    position_range = np.arange(
        sequence_length, dtype="<u2" if sequence_length <= 1 << 16 else "<u4"
    )
    positions = np.concatenate(
        [position_range[:length] for length in np.diff(boundaries)]
    )

    shard_id = xxhash.xxh3_128_hexdigest(ids, seed=xxhash.xxh3_64_intdigest(boundaries))
    write_file(
        f"{shard_dir}/{shard_id}.ids.npy",
        _to_npy_bytes(ids.reshape(-1, sequence_length)),
    )
    write_file(f"{shard_dir}/{shard_id}.cu_seqlens.npy", _to_npy_bytes(boundaries))
    compressed_positions = zstandard.compress(
        _to_npy_bytes(positions.reshape(-1, sequence_length))
    )
    write_file(f"{shard_dir}/{shard_id}.positions.npy.zst", compressed_positions)
    sorted_pieces = rows.take(np.argsort(offsets)).to_struct_array()
    sequences = list_array(lengths_to_offsets(np.bincount(bins)), sorted_pieces)
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_sequences": [len(sequences)],
            "n_tokens": [len(tokens)],
            "sequences": list_array(np.array([0, len(sequences)]), sequences),
        }
    )


def _read_shard(shard_dir: str, shard_id: str, pieces: pa.Array) -> pa.Table:
    def load_array(suffix: str) -> np.ndarray:
        with open_file(f"{shard_dir}/{shard_id}.{suffix}") as file:
            content = file.read()
        return np.load(
            io.BytesIO(zstandard.decompress(content) if "zst" in suffix else content)
        )

    ids, boundaries, positions = map(
        load_array, ("ids.npy", "cu_seqlens.npy", "positions.npy.zst")
    )
    row_offsets = np.arange(len(ids) + 1) * ids.shape[1]
    boundary_indices = np.searchsorted(boundaries, row_offsets)
    cu_seqlens = [
        boundaries[start : end + 1] - boundaries[start]
        for start, end in zip(boundary_indices, boundary_indices[1:])
    ]
    return pa.table(
        {
            "shard": pa.repeat(shard_id, len(ids)),
            "row": np.arange(len(ids)),
            "pieces": pieces,
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "input_ids": binary_array(row_offsets, ids),
            "position_ids": binary_array(row_offsets, positions),
        }
    )


def _to_npy_bytes(array: np.ndarray) -> memoryview:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getbuffer()

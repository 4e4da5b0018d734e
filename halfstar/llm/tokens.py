"""Tokenise documents and split them losslessly into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from halfstar.llm.batches import (
    binary_array,
    lengths_to_offsets,
    chunk_by_weight,
    concat_ranges,
    slice_text_batches,
)
from halfstar.llm.columns import select_id_and_text
from halfstar.llm.words import to_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each distinct word is tokenised once per chunk of this size.
CHUNK_BYTES = 16 << 20
WORDS_PER_CALL = 128
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT"

IS_ASCII_LETTER = np.array([byte < 0x80 and chr(byte).isalpha() for byte in range(256)])
# Latin or Cyrillic letters with an optional leading space. The byte-level regex never splits these.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# The token that represents byte 0 in a byte-level vocabulary.
ZERO_BYTE = "Ā"

# The offsets of each text's token ids, and the concatenated ids of all texts.
Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Pieces:
    """A batch of rows matching ``PIECE_SCHEMA``, with their concatenated token ids."""

    rows: pa.RecordBatch
    ids: np.ndarray


class DocumentSplitter:
    """Tokenises batches of ``doc_id`` and ``text`` and splits them into pieces on the executors.

    Each document is encoded as the token ids of its full text followed by ``end_id``. Null text is
    treated as empty. Special token strings in the text are encoded as special tokens, or as
    ordinary text if ``spell_specials`` is set. Only documents longer than ``max_tokens`` are split,
    and only their first piece may be shorter than that. The tokenizer file is read on the driver
    and defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None,
        max_tokens: int,
        end_id: int,
        spell_specials: bool,
    ) -> None:
        path = tokenizer_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )
        self.definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self.max_tokens = max_tokens
        self.end_id = end_id
        self.spell_specials = spell_specials

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.spell_specials
        return tokenizer

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Pieces]:
        """Yield the pieces of every row in input order."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self.load()
        encode = _encode_by_word if _splits_into_words(tokenizer) else _encode_whole
        added_tokens = (
            {} if self.spell_specials else tokenizer.get_added_tokens_decoder()
        )
        special_pattern = "|".join(
            re.escape(token.content) for token in added_tokens.values()
        )
        for chunk in chunk_by_weight(
            slice_text_batches(batches), lambda batch: batch.nbytes, CHUNK_BYTES
        ):
            for batch, encoded in zip(
                chunk, encode(tokenizer, [b["text"] for b in chunk])
            ):
                # Splitting the text into words would break up special token strings.
                if (
                    special_pattern
                    and encode is _encode_by_word
                    and _has_match(batch["text"], special_pattern)
                ):
                    (encoded,) = _encode_whole(tokenizer, [batch["text"]])
                yield self._cut(batch["doc_id"], *encoded)

    def _cut(self, doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray) -> Pieces:
        n_full, remainders = np.divmod(np.diff(offsets), self.max_tokens)
        doc_index = np.repeat(np.arange(len(doc_ids)), n_full + 1)
        piece_index = concat_ranges(0, n_full + 1)
        ends = remainders[doc_index] + 1 + piece_index * self.max_tokens
        starts = np.maximum(ends - self.max_tokens, 0)
        columns = {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": starts,
            "length": ends - starts,
        }
        return Pieces(
            pa.record_batch(columns), np.insert(ids, offsets[1:], self.end_id)
        )


def split_documents(
    docs: DataFrame,
    max_tokens: int,
    end_id: int,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    spell_specials: bool = False,
) -> DataFrame:
    """Return one row per piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Each input row is a separate document,
    even if its id is null or duplicated. Other columns are ignored, and empty input produces no
    pieces. See ``DocumentSplitter`` for details.
    """
    splitter = DocumentSplitter(
        docs.sparkSession, tokenizer_path, max_tokens, end_id, spell_specials
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in splitter.pieces(batches):
            ids = binary_array(
                lengths_to_offsets(pieces.rows["length"].to_numpy()), pieces.ids
            )
            yield pieces.rows.append_column("ids", ids)

    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        split_partition, f"{PIECE_SCHEMA}, ids BINARY"
    )


def _has_match(texts: pa.Array, pattern: str) -> bool:
    return bool(pc.any(pc.match_substring_regex(texts, pattern)).as_py())


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits at every ``_words`` boundary and never merges a zero byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.ignore_merges
            or model.end_of_word_suffix
            or model.continuing_subword_prefix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and [token for token in tokenizer.get_vocab() if ZERO_BYTE in token]
        == [ZERO_BYTE]
    )


def _encode_whole(
    tokenizer: Tokenizer, slices: Iterable[pa.Array]
) -> Iterator[Encoded]:
    for texts in slices:
        strings = texts.fill_null("").to_pylist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        yield lengths_to_offsets([len(encoding) for encoding in encodings]), ids


def _encode_plain(
    tokenizer: Tokenizer, slices: Iterable[pa.Array]
) -> Iterator[Encoded]:
    """Encode plain words in bulk, delimited by zero bytes, since they need no regex splitting."""
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    for words in slices:
        (encoding,) = word_tokenizer.encode_batch_fast(
            ["\0".join([*words.to_numpy(zero_copy_only=False), ""])]
        )
        ids = np.array(encoding.ids, "<u4")
        is_delimiter = ids == word_tokenizer.token_to_id(ZERO_BYTE)
        yield np.append(0, np.flatnonzero(is_delimiter) - np.arange(len(words))), ids[
            ~is_delimiter
        ]


def _encode_by_word(
    tokenizer: Tokenizer, slices: Iterable[pa.Array]
) -> Iterator[Encoded]:
    """Yield the same ids as ``_encode_whole``, but tokenise each distinct word only once."""
    words, word_offsets = zip(*map(_words, slices))
    dict_chunks = pa.chunked_array(words).dictionary_encode().chunks
    del words
    distinct_words = dict_chunks[-1].dictionary
    is_plain = pc.match_substring_regex(distinct_words, PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    encoded = []
    for encode, mask in ((_encode_whole, ~is_plain), (_encode_plain, is_plain)):
        subset = distinct_words.filter(mask)
        batches = (
            subset[i : i + WORDS_PER_CALL]
            for i in range(0, len(subset), WORDS_PER_CALL)
        )
        encoded += encode(tokenizer, batches)
    ids = np.concatenate([batch_ids for _, batch_ids in encoded])
    lengths = np.concatenate([np.diff(offsets) for offsets, _ in encoded])
    positions = np.argsort(np.argsort(is_plain, kind="stable"))
    starts = lengths_to_offsets(lengths)[positions]
    n_tokens = lengths[positions]
    for chunk, offsets in zip(dict_chunks, word_offsets, strict=True):
        codes = chunk.indices.to_numpy()
        counts = n_tokens[codes]
        yield lengths_to_offsets(counts)[offsets], ids[
            concat_ranges(starts[codes], counts)
        ]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words and the offset of each text's first word.

    Texts are split only where the byte-level regex always splits: before a space or newline that
    follows a visible character, between such a newline and a visible ASCII character, and between
    a letter and a non-letter ASCII character.
    """
    data, text_offsets = to_utf8_buffer(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = IS_ASCII_LETTER.take(data)
    is_visible = (data > 0x20) & (data < 0x7F)
    # U+00C0 to U+07FF are visible. Those up to U+00FF are letters, except U+00D7 and U+00F7.
    is_visible[1:] |= (prev_bytes >= 0xC3) & (prev_bytes <= 0xDF)
    is_letter[1:] |= (prev_bytes == 0xC3) & (next_bytes != 0x97) & (next_bytes != 0xB7)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_visible[:-1] & ((next_bytes == 0x20) | (next_bytes == 0x0A))
    is_boundary[1:] |= is_boundary[:-1] & (prev_bytes == 0x0A) & is_visible[1:]
    is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary)
    # End with an empty word so the result is non-empty even if every text in the slice is empty.
    offsets_buffer = pa.py_buffer(np.append(starts, text_offsets[-1]).astype(np.int32))
    words = pa.StringArray.from_buffers(len(starts), offsets_buffer, pa.py_buffer(data))
    return words, np.searchsorted(starts, text_offsets)

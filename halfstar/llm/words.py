"""Tokenize batches of text and compute 64-bit word, term and shingle hashes with NumPy."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.batches import lengths_to_offsets, concat_ranges

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

BLOCK_BYTES = 8
LENGTH_BITS = 6
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(BLOCK_BYTES + 1)], np.uint64)
IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
UTF8_WIDTH = np.array(
    [1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)]
)


@dataclass(frozen=True)
class TokenSpans:
    """Token byte ranges in the UTF-8 ``data`` buffer of a batch of texts.

    Text ``i`` starts at byte ``bounds[i]`` and at token ``offsets[i]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Return a signed 64-bit hash of each token, computed over all its bytes."""
        lengths = self.ends - self.starts
        blocks = np.ndarray(
            len(self.data) - BLOCK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        hashes = mix64(
            blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, BLOCK_BYTES)]
        )
        long_tokens = np.flatnonzero(lengths > BLOCK_BYTES)
        n_tail_blocks = (lengths[long_tokens] - 1) // BLOCK_BYTES
        token = np.repeat(long_tokens, n_tail_blocks)
        offset = concat_ranges(1, n_tail_blocks) * BLOCK_BYTES
        tail = (
            blocks[self.starts[token] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[token] - offset, BLOCK_BYTES)]
        )
        np.add.at(
            hashes, token, mix64(mix64(tail) + offset.view(np.uint64) * GOLDEN_GAMMA)
        )
        hashes += (lengths + (seed << 32)).view(np.uint64) * GOLDEN_GAMMA
        return mix64(hashes).view(np.int64)

    def stem_hashes(self, n_letters: int) -> np.ndarray:
        """Hash each token's prefix, with a separate seed to distinguish it from a whole token."""
        ends = self.starts
        for _ in range(n_letters):
            ends = np.minimum(ends + UTF8_WIDTH[self.data[ends]], self.ends)
        return replace(self, ends=ends).hashes(seed=2)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end as code point offsets within its text."""
        char_offsets = lengths_to_offsets((self.data & 0xC0) != 0x80)
        text_starts = np.repeat(char_offsets[self.bounds[:-1]], np.diff(self.offsets))
        return (
            char_offsets[self.starts] - text_starts,
            char_offsets[self.ends] - text_starts,
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded byte buffer of all texts and their offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return (
        np.concatenate([content, np.zeros(BLOCK_BYTES, np.uint8)]),
        bounds - bounds[0],
    )


def tokenize_whitespace(texts: pa.Array) -> TokenSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, bounds = to_utf8_buffer(pc.ascii_lower(texts))
    return _find_token_spans(
        data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_terms(texts: pa.Array) -> TokenSpans:
    """Lowercase each code point one-to-one and split on whitespace and punctuation."""
    data, bounds = to_utf8_buffer(pc.utf8_lower(texts))
    in_token = IS_TERM_BYTE.take(data)
    # The non-ASCII separators are U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data | 1) == 0xE3)
    in_token[two_byte_starts[:, None] + np.arange(2)] = False
    in_token[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    return _find_token_spans(data, bounds, in_token)


def hash_terms(texts: pa.Array, stem_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's distinct terms and stems."""
    tokens = tokenize_terms(texts)
    hashes = np.column_stack([tokens.hashes(), tokens.stem_hashes(stem_length)])
    return _sort_and_deduplicate(2 * tokens.offsets, hashes.ravel())


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and ascending hashes of each text's distinct ``n_words``-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    Shorter shingles get larger high-order hash bits. Since short words are the most frequent,
    the shingles that unrelated texts share by chance sort last.
    """
    words = tokenize_whitespace(texts)
    counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = lengths_to_offsets(counts + n_words)
    padded = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes().view(np.uint64)
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(n_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    n_shingles = np.maximum(counts - n_words + 1, counts > 0)
    hashes = (
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
        >> LENGTH_BITS + 1
    ).view(np.int64)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    end_words = np.minimum(
        first_words + n_words, np.repeat(words.offsets[1:], n_shingles)
    )
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    length_key = (
        (1 << LENGTH_BITS) - 1 - (byte_offsets[end_words] - byte_offsets[first_words])
    )
    return _sort_and_deduplicate(
        lengths_to_offsets(n_shingles),
        length_key.clip(min=0) << 63 - LENGTH_BITS | hashes,
    )


def _find_token_spans(
    data: np.ndarray, bounds: np.ndarray, in_token: np.ndarray
) -> TokenSpans:
    in_token[bounds[-1] :] = False
    continues_token = np.concatenate([[False], in_token[1:] & in_token[:-1], [False]])
    continues_token[bounds] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    return TokenSpans(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def _sort_and_deduplicate(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indexes = np.flatnonzero(is_first[:-1])
    return np.searchsorted(unique_indexes, offsets), values[unique_indexes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values in place."""
    for shift, factor in MIX_STEPS:
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values

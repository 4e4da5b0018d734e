"""Dictionary-based matching of names, such as people, places or illnesses, in tokenized text."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from halfstar.llm.batches import find_sorted, lengths_to_offsets
from halfstar.llm.words import tokenize_terms


class NameMatcher:
    """Matches names of one or more whole terms, ignoring case and separators."""

    def __init__(self, names: Sequence[str]) -> None:
        if isinstance(names, str):
            raise TypeError("Give a list of names, not one string")
        terms = tokenize_terms(pa.array(names, pa.string()))
        name_hashes = np.split(terms.hashes(), terms.offsets[1:-1])
        self.known = {tuple(hashes.tolist()) for hashes in name_hashes if len(hashes)}
        self.lengths = sorted({len(name) for name in self.known}, reverse=True)
        self.openers = np.unique(np.array([name[0] for name in self.known], np.int64))

    def may_occur(self, texts: pa.Array) -> np.ndarray:
        """Return whether each text contains the first term of any name."""
        if not self.known:
            return np.zeros(len(texts), bool)
        terms = tokenize_terms(texts)
        cumulative_matches = lengths_to_offsets(
            find_sorted(self.openers, terms.hashes()) >= 0
        )
        return np.diff(cumulative_matches[terms.offsets]) > 0

    def find(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the first and last term index of the longest match at each start position."""
        if not self.known:
            return
        nearest = self.openers.take(np.searchsorted(self.openers, hashes), mode="clip")
        for start in np.flatnonzero(nearest == hashes):
            ngrams = (
                tuple(hashes[start : start + length].tolist())
                for length in self.lengths
            )
            if name := next((ngram for ngram in ngrams if ngram in self.known), None):
                yield start, start + len(name) - 1

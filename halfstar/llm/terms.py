"""TF-IDF vectorisation of texts.

A text's terms are its words, their stems (prefixes of three to seven letters), and a wildcard term that matches every
word. Terms are identified by a 64-bit hash of their letters, so no substrings are allocated.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from halfstar.llm.arrays import (
    RollingHash,
    Sparse,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_positions,
)
from halfstar.llm.words import find_letter_spans

STEM_LENGTHS = range(3, 8)
ANY_WORD = 0  # both the hash and the id of the wildcard term


@dataclass(frozen=True)
class TermSpace:
    """A vocabulary of hashed ``terms``, `ANY_WORD` first, with each term's ``scale``: its IDF times its relevance."""

    terms: np.ndarray
    scale: np.ndarray

    def __reduce__(self) -> tuple:
        return TermSpace, (self.terms, self.scale)

    def counts(self, texts: list[bytes]) -> Sparse:
        """Return each text's in-vocabulary term ids, in ascending order, with their counts."""
        words = _Words(texts)
        return words.counts(self._numbers.get_indexer(words.terms))

    def weights(self, counts: Sparse) -> Sparse:
        """Weight each term as ``sqrt(count / n_words) * scale``, where ``n_words`` is the text's word count."""
        lengths = np.diff(counts.offsets)
        n_words = counts.values[counts.offsets[:-1][lengths > 0]].repeat(
            lengths[lengths > 0]
        )
        return counts._replace(
            values=np.sqrt(counts.values / n_words) * self.scale.take(counts.columns)
        )

    @cached_property
    def _numbers(self) -> pd.Index:
        """Lookup table from term hash to term id, built once per worker."""
        return pd.Index(self.terms)


def count_all_terms(texts: list[bytes]) -> tuple[np.ndarray, Sparse]:
    """Return the hashes of all terms in ``texts``, and the `TermSpace.counts` over that vocabulary."""
    words = _Words(texts)
    term_ids, terms = pd.factorize(np.append(ANY_WORD, words.terms))
    return terms, words.counts(term_ids[1:])


class _Words:
    """A batch of texts tokenized into words. Each distinct word is expanded into ``terms`` only once."""

    def __init__(self, texts: list[bytes]):
        code_points, starts, lengths, self._offsets = find_letter_spans(texts)
        rolling_hash = RollingHash(code_points)
        self._occurrences, unique_hashes = pd.factorize(
            rolling_hash.of(starts, lengths)
        )
        representative_indices = np.empty(len(unique_hashes), np.int64)
        representative_indices[self._occurrences] = np.arange(len(starts))
        n_terms = 1 + np.clip(
            lengths[representative_indices] - STEM_LENGTHS.start, 0, len(STEM_LENGTHS)
        )
        self._terms_of_word = lengths_to_offsets(n_terms)
        term_lengths = concat_ranges(
            np.full(len(unique_hashes), STEM_LENGTHS.start), n_terms
        )
        term_lengths[self._terms_of_word[1:] - 1] = lengths[representative_indices]
        self.terms = rolling_hash.of(
            starts[representative_indices].repeat(n_terms), term_lengths
        ).view(np.int64)

    def counts(self, term_ids: np.ndarray) -> Sparse:
        """Count terms per text, given an id for each entry of `terms`. Out-of-vocabulary terms (-1) are skipped."""
        known_indices = np.flatnonzero(term_ids >= 0)
        positions, n_terms = row_positions(
            lengths_to_offsets(term_ids >= 0)[self._terms_of_word], self._occurrences
        )
        row_term_keys = (offsets_to_row_indices(self._offsets) << 32).repeat(
            n_terms
        ) | term_ids[known_indices].take(positions)
        n_words = np.diff(self._offsets)
        row_term_keys, counts = np.unique(
            np.append(row_term_keys, np.flatnonzero(n_words) << 32 | ANY_WORD),
            return_counts=True,
        )
        offsets = np.searchsorted(row_term_keys, np.arange(len(self._offsets)) << 32)
        counts[offsets[:-1][n_words > 0]] = n_words[n_words > 0]
        return Sparse(row_term_keys & (2**32 - 1), counts, offsets)

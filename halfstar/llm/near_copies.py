"""Near-duplicate clustering within a sample, using MinHash signatures of three-word shingles (Broder, 1997).

Texts are linked at a Jaccard similarity of about 0.5 or more, which tolerates far more edits than SimHash's Hamming
distance threshold.
"""

import numpy as np

from halfstar.llm.arrays import splitmix64, offsets_to_row_indices
from halfstar.llm.components import label_components
from halfstar.llm.words import TokenizedTexts

SIGNATURE_LENGTH = 64

_SHINGLE_WORDS = 3
_BANDS = 16
_MIN_SIMILARITY = 0.5


def compute_minhash_signatures(words: TokenizedTexts) -> np.ndarray:
    """Return `SIGNATURE_LENGTH` hashes per text. Shingles are truncated at a text's end, so every word starts one."""
    word_hashes = words.hashes()
    n_remaining = words.offsets[1:][offsets_to_row_indices(words.offsets)] - np.arange(
        len(word_hashes)
    )
    shingles = np.zeros_like(word_hashes)
    for shift in range(_SHINGLE_WORDS):
        shingles = splitmix64(
            shingles ^ (np.roll(word_hashes, -shift) * (n_remaining > shift))
        )
    non_empty_rows = np.flatnonzero(np.diff(words.offsets))
    signatures = np.zeros((len(words.offsets) - 1, SIGNATURE_LENGTH), np.uint64)
    for index, multiplier in enumerate(splitmix64(np.arange(SIGNATURE_LENGTH)) | 1):
        signatures[non_empty_rows, index] = np.minimum.reduceat(
            shingles * multiplier, words.offsets[non_empty_rows]
        )
    return signatures


def cluster_signatures(signatures: np.ndarray) -> np.ndarray:
    """Cluster MinHash ``signatures`` with LSH banding, labelling each with the index of its cluster's first member."""
    edges = []
    for band in np.split(signatures, _BANDS, axis=1):
        _, first_indices, bucket_ids = np.unique(
            np.bitwise_xor.reduce(band, axis=1), return_index=True, return_inverse=True
        )
        similar_rows = np.flatnonzero(
            (signatures == signatures[first_indices[bucket_ids]]).mean(axis=1)
            >= _MIN_SIMILARITY
        )
        edges.append((similar_rows, first_indices[bucket_ids[similar_rows]]))
    return label_components(len(signatures), *np.concatenate(edges, axis=1))

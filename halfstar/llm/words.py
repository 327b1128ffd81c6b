"""Vectorized word tokenization for batches of texts, without allocating a Python object per token."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from halfstar.llm.arrays import binary_array, lengths_to_offsets, to_utf8_bytes

_SPACE = ord(" ")
_LAST_LETTER_PLANE_END = 0x40000

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps everything else to a space.
_ASCII_FOLD = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens for a batch of texts. Text ``i`` occupies ``offsets[i]:offsets[i + 1]`` in the other arrays."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens and return the vocabulary and each token's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash for each token occurrence."""
        vocabulary, indices = self.distinct()
        return np.fromiter(
            map(xxh3_64_intdigest, to_utf8_bytes(vocabulary)),
            np.uint64,
            len(vocabulary),
        )[indices]


def tokenize_whitespace(texts: list[bytes]) -> TokenizedTexts:
    """Split on ASCII whitespace, leaving tokens unchanged. Positions are byte offsets."""
    return _normalize_and_tokenize(texts, _WHITESPACE_TO_SPACE)


def tokenize_alphanumeric(texts: list[bytes]) -> TokenizedTexts:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z. Positions are byte offsets."""
    return _normalize_and_tokenize(texts, _ASCII_FOLD)


def tokenize_letters(texts: list[bytes]) -> TokenizedTexts:
    """Extract lowercased runs of Unicode letters and combining marks. Positions are code point offsets."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = _build_lowercase_table().take(to_code_points(" ".join(decoded)))
    normalized = code_points.tobytes().decode("utf-32-le").encode()
    byte_starts, byte_ends = _find_token_boundaries(np.frombuffer(normalized, np.uint8))
    values = _extract_tokens(normalized, byte_ends - byte_starts).view(
        pa.large_string()
    )
    return _group_tokens_by_text(
        values, *_find_token_boundaries(code_points), [len(text) for text in decoded]
    )


def find_letter_spans(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Locate the same tokens as `tokenize_letters` without extracting them.

    Returns the normalized code points of all texts, each token's start and length in that array, and the per-text
    token offsets.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = _build_lowercase_table().take(to_code_points(" ".join(decoded)))
    starts, ends = _find_token_boundaries(code_points)
    return (
        code_points,
        starts,
        ends - starts,
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in decoded])
        ),
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, "<u4")
    letters = [
        cp
        for cp in range(_LAST_LETTER_PLANE_END)
        if unicodedata.category(chr(cp))[0] in "LM"
    ]
    table[letters] = [ord(chr(cp).lower()[0]) for cp in letters]
    return table


def _normalize_and_tokenize(
    texts: list[bytes], translation_table: bytes
) -> TokenizedTexts:
    normalized = b" ".join(texts).translate(translation_table)
    starts, ends = _find_token_boundaries(np.frombuffer(normalized, np.uint8))
    return _group_tokens_by_text(
        _extract_tokens(normalized, ends - starts),
        starts,
        ends,
        [len(text) for text in texts],
    )


def _find_token_boundaries(code_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(
        np.diff(code_units != _SPACE, prepend=False, append=False)
    )
    return boundaries[::2], boundaries[1::2]


def _extract_tokens(normalized: bytes, lengths: np.ndarray) -> pa.Array:
    return binary_array(normalized.translate(None, b" "), lengths_to_offsets(lengths))


def _group_tokens_by_text(
    values: pa.Array, starts: np.ndarray, ends: np.ndarray, text_lengths: list[int]
) -> TokenizedTexts:
    text_starts = lengths_to_offsets([length + 1 for length in text_lengths])
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return TokenizedTexts(values, starts - base_offsets, ends - base_offsets, offsets)

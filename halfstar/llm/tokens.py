"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Byte-pair encoding (BPE) vocabularies never merge a word with the whitespace or punctuation that follows it. Texts are
therefore split at those boundaries, the library encodes each distinct piece once, and each text's ids are assembled
from the cached pieces. The result is identical to encoding each text whole, at a fraction of the cost. If splitting
changes the encoding of a probe text, the encoder falls back to whole texts.
"""

import re
import string
from array import array
from bisect import bisect
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    row_positions,
    slices_by_size,
    to_utf8_bytes,
)

REMEMBERED_BYTES = 10 << 20
ENCODED_CHUNK_BYTES = (
    1 << 20
)  # encoding needs about 40x the chunk size in working memory

_BYTES_PER_CALL = 4 << 10
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD = r"^ ?([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"  # the same letters, as UTF-8 bytes
_TRIAL_TEXT = b"One, two.\n\n  It's 12 345\t(x) \r\n of the  end;\nand/or a.m. e-mail"


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Read a ``tokenizer.json``. Only the submitting machine needs the file."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            np.dtype("<u2" if max_id < 2**16 else "<u4"),
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids, followed by ``end_id``, as a ragged array. No other special token is added."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _RaggedArray:
    """A ragged array that is resized in place to avoid holding two copies in memory."""

    def __init__(self, type_code: str):
        self.values = array(type_code)
        self.offsets = array("q", [0])

    def extend(self, values: bytes, lengths: np.ndarray | list[int]) -> None:
        """Append rows with the given ``lengths``."""
        self.offsets.frombytes(
            (len(self.values) + lengths_to_offsets(lengths)[1:]).tobytes()
        )
        self.values.frombytes(values)

    def truncate(self, n_rows: int) -> None:
        """Keep only the first ``n_rows`` rows."""
        del self.values[self.offsets[n_rows] :], self.offsets[n_rows + 1 :]


class _TokenCache:
    """A cache of token ids by text piece. Uses flat arrays, as a dictionary would need several times the memory."""

    def __init__(self) -> None:
        self._pieces = _RaggedArray("B")
        self._ids = _RaggedArray("i")
        self._hashes, self._rows = np.empty(0, np.int64), np.empty(
            0, np.int32
        )  # sorted by hash
        # Sentinel: an empty piece with the maximum hash keeps every binary search in bounds.
        self.add([b""], np.array([np.iinfo(np.int64).max]), np.empty(0), np.zeros(1))

    def find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each piece, or -1 on a cache miss."""
        order = np.argsort(hashes)
        rows = np.empty(len(pieces), np.int32)
        rows[order] = self._rows[np.searchsorted(self._hashes, hashes[order])]
        cached_pieces = binary_array(self._pieces.values, self._pieces.offsets).take(
            rows
        )
        return np.where(
            pc.equal(cached_pieces, pieces).to_numpy(zero_copy_only=False), rows, -1
        )

    def ids_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pieces at ``rows``, and the token count of each."""
        positions, lengths = row_positions(np.asarray(self._ids.offsets), rows)
        return np.asarray(self._ids.values).take(positions), lengths

    def add(
        self,
        pieces: list[bytes],
        hashes: np.ndarray,
        ids: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Cache new pieces and return their row indices."""
        rows = len(self._rows) + np.arange(len(pieces))
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._rows = np.insert(self._rows, insert_positions, rows[order])
        self._pieces.extend(b"".join(pieces), list(map(len, pieces)))
        self._ids.extend(ids.astype(np.intc).tobytes(), lengths)
        return rows

    def trim(self) -> None:
        """If over the size limit, evict down to half of it. Keeps the oldest pieces, which tend to be the most common."""
        if len(self._pieces.values) > REMEMBERED_BYTES:
            n_retained = bisect(self._pieces.offsets, REMEMBERED_BYTES // 2) - 1
            is_retained = self._rows < n_retained
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )
            self._pieces.truncate(n_retained)
            self._ids.truncate(n_retained)


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _TokenCache()
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        non_delimiters = {"'", *re.findall(r"(?<=[^\W\d_]).", added_tokens)}
        self._is_stop = bytes(
            chr(byte) in set(string.punctuation) - non_delimiters | {" ", "\n"}
            for byte in range(256)
        )
        probe_text = _TRIAL_TEXT + f" {added_tokens} .".encode()
        pieces = binary_array(
            probe_text, np.union1d(self._word_ends(probe_text), [0, len(probe_text)])
        )
        self._cuts_at_words = np.array_equal(
            self._tokenize([probe_text])[0], self._tokenize(to_utf8_bytes(pieces))[0]
        )

        self._spelling = {
            ord(letter): self._spelled(letter) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        probe_words = [
            f"{prefix}{word}".encode()
            for prefix in ("", " ")
            for word in (_LATIN_LETTERS, "The", "iPhoneXS")
        ]
        self._spells_words = not any(
            map(str.isalpha, added_tokens.split())
        ) and np.array_equal(
            self._tokenize(probe_words)[0], self._tokenize_words(probe_words)[0]
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_at_words:
            is_boundary[self._word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        rows = self._learn(pieces.dictionary).take(pieces.indices.to_numpy())
        ids, lengths = self._memory.ids_of(rows)
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache row of each of the distinct ``pieces``, encoding and caching any misses."""
        self._memory.trim()
        values = pieces.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, values), np.int64, len(values))
        rows = self._memory.find(pieces, hashes)
        misses = np.flatnonzero(rows < 0)
        is_word = (
            np.array(pc.match_substring_regex(pieces.take(misses), _LATIN_WORD))
            & self._spells_words
        )
        word_misses = misses[is_word]
        other_misses = misses[~is_word]
        encoded = _tokenize_in_batches(
            self._tokenize_words, pieces.take(word_misses)
        ) + _tokenize_in_batches(self._tokenize, pieces.take(other_misses))
        misses = np.append(word_misses, other_misses)
        rows[misses] = self._memory.add(
            values[misses].tolist(), hashes[misses], *map(np.concatenate, zip(*encoded))
        )
        return rows

    def _tokenize(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [piece.decode(errors="replace") for piece in pieces]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _tokenize_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize Latin words directly with the model: they are normalised per letter and never pre-split."""
        normalized = b"\n".join(words).decode().translate(self._spelling).splitlines()
        tokens = list(map(self._tokenizer.model.tokenize, normalized))
        return np.array(
            [token.id for word in tokens for token in word], np.int32
        ), np.fromiter(map(len, tokens), int)

    def _spelled(self, text: str) -> str:
        """Return ``text`` as the model receives it, after normalisation and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _word_ends(self, data: bytes) -> np.ndarray:
        """Return safe split offsets: a space or newline after definite non-whitespace, or punctuation after a known letter.

        In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3. Two-byte sequences
        starting with C3 are Latin letters, except for the multiplication and division signs.
        """
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(data.translate(self._is_stop), bool)
        )
        padded = np.frombuffer(b"   " + data, np.uint8)
        prev3, prev2, prev1, delimiter = (
            padded[shift:].take(delimiter_offsets) for shift in range(4)
        )
        after_non_whitespace = (
            (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        after_ascii_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
        after_latin_letter = (prev2 == 0xC3) & ((prev1 | 0x20) != 0xB7)
        return delimiter_offsets[
            np.where(
                delimiter <= ord(" "),
                after_non_whitespace,
                after_ascii_letter | after_latin_letter,
            )
        ]


def _tokenize_in_batches(
    tokenize: Callable[[list[bytes]], tuple], pieces: pa.Array
) -> list[tuple]:
    """Tokenize ``pieces`` in small batches so that the library's working memory fits in the CPU cache."""
    batch_slices = slices_by_size(pc.binary_length(pieces).to_numpy(), _BYTES_PER_CALL)
    return [
        tokenize(to_utf8_bytes(pieces[batch_slice])) for batch_slice in batch_slices
    ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return this Python worker's cached encoder, which is reused across tasks."""
    return _Encoder(definition)

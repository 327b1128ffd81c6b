"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its affixes, character n-grams and lexicon entry, and learned transition weights
favour staying in the same language. Forward-backward gives per-word marginals, so a text may switch language anywhere.

Labels are only available per document, so training concatenates word spans from documents in different languages into
synthetic code-switched sequences with a label for every word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, regexp_extract_all, xxhash64

from halfstar.llm.arrays import (
    CHUNK_BYTES,
    list_array,
    map_texts,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_utf8_bytes,
)
from halfstar.llm.corpus import with_results
from halfstar.llm.crf import forward_backward
from halfstar.llm.words import TokenizedTexts, to_code_points, tokenize_letters
from halfstar.operators.joins import broadcast_if_small
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.scratch import materialize

UNDETERMINED = "und"
MAX_PASSAGES = 10_000
MIN_PASSAGES_PER_LANGUAGE = 50
PASSAGE_CHARACTERS = 400
MAX_MODEL_BYTES = 512 << 20

_SAMPLES_PER_BUCKET = (
    1000  # Up to this limit, Spark selects the top rows per group before the shuffle
)
_HASHED_FEATURES = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_TRAINING_STEPS = 100
_CHAINS_PER_STEP = 128
_CHAIN_WORDS = 48
_MEAN_RUN_WORDS = 20
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
_RESULT_DDL = "lang_pred string, score double, segments array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights`` has one row per language, with hashed character features followed by the lexicon."""

    languages: tuple[str, ...]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_passages: int = MAX_PASSAGES) -> "LanguageModel":
        """Train on passages sampled from every ``lang`` that has at least one ``text`` containing a letter.

        Sampling is stratified: each language gets an equal share of ``max_passages``, and at least
        `MIN_PASSAGES_PER_LANGUAGE`, so rare languages are learned despite class imbalance. The sample is independent of
        partitioning, and the lexicon contains every word that occurs at least twice in it. If no labelled text contains
        a letter, the model has no languages. Raises ValueError if the weights would exceed `MAX_MODEL_BYTES`, which
        takes several hundred languages.
        """
        passages = _sample_passages(docs, max_passages)
        words = tokenize_letters(to_utf8_bytes(passages["text"]))
        word_labels = (
            passages["lang"]
            .combine_chunks()
            .take(offsets_to_row_indices(words.offsets))
            .dictionary_encode()
        )
        vocabulary, word_ids = words.distinct()
        lexicon = vocabulary.filter(np.bincount(word_ids) > 1)
        n_languages = len(word_labels.dictionary)
        _check_model_size(n_languages, len(lexicon))
        weights = np.zeros(
            (n_languages, _HASHED_FEATURES + len(lexicon) + 1), np.float32
        )
        model = cls(
            tuple(word_labels.dictionary.to_pylist()),
            lexicon,
            weights,
            np.zeros((n_languages, n_languages)),
        )
        if n_languages > 1:
            model._train(vocabulary, word_ids, word_labels.indices.to_numpy())
        return model

    def label(self, texts: list[bytes]) -> pa.Array:
        """Predict languages for a batch of texts. See `identify_languages` for the output fields."""
        language_names = pa.array([*self.languages, UNDETERMINED], pa.string())
        can_label = [
            bool(self.languages)
            and any(map(str.isalpha, text.decode(errors="replace")))
            for text in texts
        ]
        words = tokenize_letters(
            [text if has_letter else b"" for text, has_letter in zip(texts, can_label)]
        )
        n_words = np.diff(words.offsets)
        text_indices = offsets_to_row_indices(words.offsets)
        probabilities = (
            self._probabilities(words) if n_words.any() else np.zeros((0, 1))
        )
        expected_counts = np.array(
            [
                np.bincount(text_indices, column, len(texts))
                for column in probabilities.T
            ]
        )
        predicted = language_names.take(
            np.where(n_words > 0, expected_counts.argmax(axis=0), len(self.languages))
        )
        score = np.minimum(expected_counts.max(axis=0) / np.maximum(n_words, 1), 1)
        segments = _build_segments(words, probabilities.argmax(axis=1), language_names)
        return pa.StructArray.from_arrays(
            [predicted, score, segments], ["lang_pred", "score", "segments"]
        )

    def _probabilities(self, words: TokenizedTexts) -> np.ndarray:
        vocabulary, word_ids = words.distinct()
        scores = self._scores(*self._features(vocabulary))
        return forward_backward(
            scores.take(word_ids, axis=0), words.offsets, self.transitions
        )[0]

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``words`` and feature ids, including an out-of-vocabulary feature."""
        lexicon_ids = (
            pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        pairs = [
            *_character_features(words),
            (np.arange(len(words)), _HASHED_FEATURES + lexicon_ids),
        ]
        return np.concatenate([indices for indices, _ in pairs]), np.concatenate(
            [features for _, features in pairs]
        )

    def _scores(self, word_indices: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(word_indices, row.take(feature_ids)).astype(np.float32)
                for row in self.weights
            ]
        )

    def _train(
        self, vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray
    ) -> None:
        """Maximize the conditional log-likelihood with AdaGrad. Gradients are observed minus expected counts."""
        n_languages = len(self.languages)
        chain_offsets = np.arange(_CHAINS_PER_STEP + 1) * _CHAIN_WORDS
        weight_accumulator = np.ones_like(self.weights)
        transition_accumulator = np.ones_like(self.transitions)
        for positions in _generate_training_chains(labels):
            unique_ids, inverse_indices = np.unique(
                word_ids[positions], return_inverse=True
            )
            word_indices, feature_ids = self._features(vocabulary.take(unique_ids))
            probabilities, expected = forward_backward(
                self._scores(word_indices, feature_ids)[inverse_indices],
                chain_offsets,
                self.transitions,
            )

            targets = labels[positions]
            errors = np.eye(n_languages)[targets] - probabilities
            for weights, accumulator, error in zip(
                self.weights, weight_accumulator, errors.T
            ):
                gradient = np.bincount(
                    feature_ids,
                    np.bincount(inverse_indices, error)[word_indices],
                    len(weights),
                )
                _adagrad_update(weights, accumulator, gradient, _LEARNING_RATE)
            observed = np.zeros_like(expected)
            chain_targets = targets.reshape(_CHAINS_PER_STEP, _CHAIN_WORDS)
            np.add.at(observed, (chain_targets[:, :-1], chain_targets[:, 1:]), 1)
            _adagrad_update(
                self.transitions,
                transition_accumulator,
                observed - expected,
                _TRANSITION_LEARNING_RATE,
            )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the dominant language), ``score`` (its expected share of words) and ``segments`` to ``docs``.

    A segment is a span of consecutive words in one ``lang``, with ``start`` and ``end`` offsets in code points. Texts
    that are null or contain no letters are `UNDETERMINED` with score 0, as are all texts if the model has no languages.
    Ties go to the model's first language, in byte order. Very long texts are labelled in full as a single sequence.
    Rows are processed independently, so ids and duplicates have no effect and no shuffle is needed. Existing columns
    with the same names as the output columns are overwritten. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = CHUNK_BYTES * 8 // max(8, len(model.languages))
    return with_results(
        docs,
        map_texts(
            lambda texts: broadcast_model.value.label(texts), _RESULT_DDL, chunk_bytes
        ),
    )


def _sample_passages(docs: DataFrame, max_passages: int) -> pa.Table:
    texts = docs.select(
        col("text").cast("string").alias("text"),
        col("lang").cast("string").alias("lang"),
    )
    texts = texts.filter("lang IS NOT NULL")
    has_letter = col("text").rlike(r"\p{L}")
    n_languages = texts.select("lang").distinct().count()
    _check_model_size(n_languages)
    quota = max(max_passages // max(n_languages, 1), MIN_PASSAGES_PER_LANGUAGE)
    passage_pattern = (
        rf"(?s).{{1,{PASSAGE_CHARACTERS}}}(?:\s|\z)|.{{{PASSAGE_CHARACTERS}}}"
    )
    passages = _sample_per_language(
        texts.filter(has_letter), quota, n_languages, seed=0
    )
    passages = passages.withColumn(
        "text", explode(regexp_extract_all("text", lit(passage_pattern), 0))
    )
    passages = _sample_per_language(
        materialize(passages.filter(has_letter)), quota, n_languages, seed=1
    )
    return passages.toArrow().sort_by([("lang", "ascending"), ("lot", "ascending")])


def _sample_per_language(
    texts: DataFrame, quota: int, n_languages: int, seed: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per ``lang`` by hash (``lot``). Unsampled rows shuffle only their hash."""
    texts = texts.withColumn("lot", xxhash64(lit(seed), "text"))
    n_buckets = -(-quota // _SAMPLES_PER_BUCKET)
    hashes = (
        texts.select("lang", "lot")
        .distinct()
        .withColumn("urn", pmod("lot", lit(n_buckets)))
    )
    sampled_keys = top_k_per_group(
        hashes, ["lang", "urn"], quota // n_buckets, ["lot"]
    ).select("lang", "lot")
    return texts.join(
        broadcast_if_small(sampled_keys, quota * n_languages), ["lang", "lot"]
    ).distinct()


def _check_model_size(n_languages: int, n_lexicon_words: int = 0) -> None:
    if 4 * n_languages * (_HASHED_FEATURES + n_lexicon_words) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {n_languages} languages would take over {MAX_MODEL_BYTES >> 20} MB"
        )


def _character_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashed n-grams of space-padded words. N-grams with a space are prefixes or suffixes."""
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    code_points = to_code_points(
        " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
    )
    word_indices = offsets_to_row_indices(offsets)
    positions = np.arange(len(word_indices)) - offsets[word_indices]
    n_remaining = offsets[1:][word_indices] - np.arange(len(word_indices))
    hashes = np.zeros(len(word_indices), np.uint64)
    for length in range(1, _MAX_AFFIX_LENGTH + 2):
        hashes = splitmix64(hashes ^ np.roll(code_points, 1 - length))
        is_feature = (n_remaining >= length) & (
            (length <= _MAX_NGRAM_LENGTH) | (positions == 0) | (n_remaining == length)
        )
        yield word_indices[is_feature], (
            hashes[is_feature] & (_HASHED_FEATURES - 1)
        ).astype(np.int64)


def _generate_training_chains(labels: np.ndarray) -> Iterator[np.ndarray]:
    """Yield word positions for each training step, in random-length spans equally likely to start in each language."""
    rng = np.random.default_rng(0)
    n_words = _CHAINS_PER_STEP * _CHAIN_WORDS
    cum_weights = np.cumsum(1 / np.bincount(labels)[labels])
    for _ in range(_TRAINING_STEPS):
        split_points = np.sort(rng.integers(n_words, size=n_words // _MEAN_RUN_WORDS))
        lengths = np.diff(split_points, prepend=0, append=n_words)
        yield concat_ranges(
            np.searchsorted(cum_weights, rng.random(len(lengths)) * cum_weights[-1]),
            lengths,
        ) % len(labels)


def _adagrad_update(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    weights += learning_rate * gradient / np.sqrt(accumulator)


def _build_segments(
    words: TokenizedTexts, labels: np.ndarray, language_names: pa.Array
) -> pa.Array:
    boundaries = np.union1d(words.offsets, np.flatnonzero(np.diff(labels)) + 1)
    first_indices = boundaries[:-1]
    last_indices = boundaries[1:] - 1
    fields = [
        language_names.take(labels[first_indices]),
        words.starts[first_indices],
        words.ends[last_indices],
    ]
    segments = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return list_array(segments, np.searchsorted(boundaries, words.offsets))

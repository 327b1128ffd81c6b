"""Secret detection in text, using only Spark's built-in functions.

Three regular expressions match common credential formats. Other keys are detected by their randomness: each long
token is scored by two character-level Markov models, one for random strings and one for ordinary identifiers, and is
reported if the log-likelihood ratio reaches a threshold. Scanning takes a single pass with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.corpus import select_texts, with_results
from halfstar.operators.joins import broadcast_if_small

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ALPHABET = string.ascii_letters + string.digits + "+/_-"

MIN_LOG_RATIO = 8.0
SAMPLE_DOCUMENTS = 500
SAMPLES_PER_DOCUMENT = 40

# Common source code words, so that the model learns ordinary identifiers even when the corpus is tiny.
_CODE_WORDS = """abstract account adapter application argument async attribute authentication background buffer build
    cache callback check child class client column config connection context controller count create current data
    database default delete directory display document download element error event exception execute factory field
    file filter format from function get global group handler header helper image index input instance interface item
    java job json key layout length library list load local manager map max message method model module name network
    node number object option output package parameter parse path process project property public query queue read
    request resource response result row schema server service session set size source src start state stream string
    system table test thread timeout type update user utils value version view window with worker write""".split()
_BACKOFF_WEIGHT = 50


@dataclass(frozen=True)
class RandomnessModel:
    """Log ratios of transition probabilities, random strings to ordinary identifiers, for each `ALPHABET` bigram."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit on the bigram counts of ``sample``, labelled by ``is_random``. Nulls and unknown characters are skipped.

        With no samples the two Markov models are identical, so nothing is reported as random.
        """
        bigrams = explode(
            regexp_extract_all("sample", lit(f"(?=([{ALPHABET}]{{2}}))"), 1)
        )
        transitions = samples.select(
            col("is_random").cast("boolean").alias("is_random"), bigrams.alias("pair")
        )
        counts = transitions.groupBy("is_random", "pair").count().collect()
        random_probs, ordinary_probs = (
            _transition_probabilities(
                Counter(
                    {bigram: n for is_random, bigram, n in counts if is_random is label}
                )
            )
            for label in (True, False)
        )
        return cls(
            tuple(
                math.log(p / q)
                for p, q in zip(random_probs, ordinary_probs, strict=True)
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a token containing only `ALPHABET` characters."""
        ratios = expr(f"array({', '.join(f'{ratio!r}D' for ratio in self.log_ratios)})")
        codes = transform(
            split(token, ""), lambda char: position(char, lit(ALPHABET)) - 1
        )

        def score_transitions(codes: Column) -> Column:
            next_codes = F.slice(codes, 2, size(codes))
            return transform(
                next_codes,
                lambda code, index: ratios[codes[index] * len(ALPHABET) + code],
            )

        return aggregate(
            _evaluate_once(codes, score_transitions), lit(0.0), lambda acc, x: acc + x
        )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples for `RandomnessModel.fit` when no labelled data is available.

    Random samples are hash digests in common encodings. Ordinary samples are identifiers in common naming styles, built
    from source code words and from up to ``max_documents`` of ``docs``, with `SAMPLES_PER_DOCUMENT` per document.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    doc_ids = (
        texts.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    doc_texts = (
        texts.join(broadcast_if_small(doc_ids, max_documents), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text"))
    )
    code_texts = spark.range(SAMPLE_DOCUMENTS // 2, numPartitions=1).select(
        "id", lit(" ".join(_CODE_WORDS))
    )
    negatives = _generate_identifiers(doc_texts.union(code_texts).toDF("seed", "text"))
    positives = _keys(
        spark.range(SAMPLE_DOCUMENTS * SAMPLES_PER_DOCUMENT, numPartitions=1)
    )
    return negatives.withColumn("is_random", lit(False)).union(
        positives.withColumn("is_random", lit(True))
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start`` and ``end`` (exclusive), measured in code points.

    Spans are sorted by start, then in `KINDS` order; spans of different kinds may overlap. An ``assign`` span covers
    both the name and the value. Access and hex keys are not reported again as ``random``. Null or empty texts have no
    spans, and long texts are not truncated. Rows are processed independently, so ids and duplicates do not affect the
    result. An existing ``secrets`` column is overwritten, and empty input returns no rows.
    """
    text = coalesce("text", lit(""))

    def is_random_token(token: Column) -> Column:
        return ~token.rlike(f"^({ACCESS_KEY_PATTERN}|{HEX_KEY_PATTERN})$") & (
            model.log_ratio(token) >= min_log_ratio
        )

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_KEY_PATTERN),
        _find_match_spans(text, "random", CANDIDATE_PATTERN, is_random_token),
    )
    labelled_spans = transform(
        sort_array(spans),
        lambda span: _struct(
            kind=lit(list(KINDS))[span["kind"]], start=span["start"], end=span["end"]
        ),
    )
    return with_results(docs, _struct(secrets=labelled_spans))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches of ``pattern``, filtered by ``predicate``.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches and the gaps
    between them. Offsets are computed only for texts with at least one accepted match.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _running_totals(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["length"])
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: when(
                match["accepted"],
                _struct(
                    start=end - match["length"], kind=lit(KINDS.index(kind)), end=end
                ),
            ),
        )
        return when(
            array_contains(matches["accepted"], True), array_compact(spans)
        ).otherwise(array())

    raw_matches = regexp_extract_all(text, lit(pattern), 0)
    return _evaluate_once(
        transform(
            raw_matches, lambda m: _struct(length=length(m), accepted=predicate(m))
        ),
        to_spans,
    )


def _running_totals(values: Column) -> Column:
    """Compute the cumulative sums of an array, in blocks of sqrt(n) elements because each append copies the array."""

    def add_block(totals: Column, block: Column) -> Column:
        carry = F.slice(totals, -1, 1)
        sums = aggregate(
            block, carry, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )
        return concat(totals, F.slice(sums, 2, size(block)))

    def accumulate_blocks(values: Column) -> Column:
        width = ceil(sqrt(size(values))).cast("int")
        blocks = transform(
            sequence(lit(1), size(values), width),
            lambda start: F.slice(values, start, width),
        )
        return F.slice(
            aggregate(blocks, lit([0]).cast("array<long>"), add_block), 2, size(values)
        )

    return _evaluate_once(values, accumulate_blocks)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), func)[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _generate_identifiers(texts: DataFrame) -> DataFrame:
    tokenized = texts.select(
        "seed", regexp_extract_all(lower("text"), lit("[a-z]{1,20}"), 0).alias("words")
    )
    n_words = size("words")

    def build_identifier(sample_id: Column) -> Column:
        a, b, c = (
            col("words")[pmod(F.hash("seed", sample_id, lit(part)), n_words)]
            for part in range(3)
        )
        number = pmod(F.hash("seed", sample_id), lit(10**8)).cast("string")
        styles = [
            concat(a, b, c),
            concat(a, initcap(b), initcap(c)),
            concat(initcap(a), initcap(b), initcap(c), substring(number, 1, 2)),
            concat_ws("_", a, b, c),
            upper(concat_ws("_", a, b, c)),
            concat_ws("-", a, b, c),
            concat_ws("/", a, b, initcap(c)),
            array_join(array(a, number, substring(number, 2, 2), b), "-"),
            concat(
                a,
                lit("/"),
                substring(number, 1, 4),
                lit("/"),
                b,
                lit("_"),
                number,
                lit("_"),
                c,
            ),
        ]
        return array(*styles)[sample_id % len(styles)]

    sample_ids = sequence(lit(1), lit(SAMPLES_PER_DOCUMENT))
    return tokenized.filter(n_words > 0).select(
        explode(transform(sample_ids, build_identifier)).alias("sample")
    )


def _keys(seeds: DataFrame) -> DataFrame:
    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/", "")
    encodings = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        base62,
        lower(base62),
        upper(base62),
    ]
    return seeds.select(
        array(*encodings)[(col("id") % len(encodings)).cast("int")].alias("sample")
    )


def _transition_probabilities(counts: Counter[str]) -> list[float]:
    """Estimate P(second | first) for all bigrams, smoothed by backing off to character class transitions."""
    classes = {
        char: (char.isalnum(), char.isdigit(), char.isupper()) for char in ALPHABET
    }
    class_sizes = Counter(classes.values())
    class_transitions = Counter()
    for (first, second), n in counts.items():
        class_transitions[classes[first], classes[second]] += n
    probabilities = []
    for first in ALPHABET:
        n_first = sum(counts[first + second] for second in ALPHABET)
        n_class = sum(
            class_transitions[classes[first], next_class] + 1
            for next_class in class_sizes
        )
        for second in ALPHABET:
            backoff = (
                (class_transitions[classes[first], classes[second]] + 1)
                / n_class
                / class_sizes[classes[second]]
            )
            probabilities.append(
                (counts[first + second] + _BACKOFF_WEIGHT * backoff)
                / (n_first + _BACKOFF_WEIGHT)
            )
    return probabilities

"""Jobs that run each corpus operator, with its production settings, on the tables in a data directory.

Each job returns a report with one row per input row. Large outputs are replaced by checksums, so that two runs can be
compared cheaply.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from halfstar.llm.decontamination import decontaminate
from halfstar.llm.language import LanguageModel, identify_languages
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.packing import pack_documents
from halfstar.llm.permutation_index import PermutationIndex
from halfstar.llm.secrets import (
    BASE_KINDS,
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from halfstar.llm.shipping import prepare_session
from halfstar.llm.simhash import near_duplicate_groups
from halfstar.llm.substring_dedup import dedup_substrings
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.tokens import Vocabulary
from halfstar.llm.toxicity import ToxicityModel, score_toxicity
from halfstar.llm.warc import read_archives, write_archives
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import scratch_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
N_FOLDS = 5
QUERY_ID_STEP = 100


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` without enforcing a schema. Also prepares the session, since jobs start here."""
    prepare_session(spark)
    return spark.read.parquet(Dataset(spark, data_dir).path(table_name))


def packing_vocabulary(spark: SparkSession, folder: str | None = None) -> Vocabulary:
    """Load the vocabulary for sequence packing from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        spark, _tokenizer_path("word_bpe_49k.json", folder), end_id=1
    )


def storage_vocabulary(spark: SparkSession, folder: str | None = None) -> Vocabulary:
    """Load the vocabulary for token files from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        spark, _tokenizer_path("byte_bpe_50k.json", folder), end_id=0
    )


def ids_crc32(ids: str) -> Column:
    """Compute the CRC-32 of an array of token ids, encoded as little-endian unsigned 32-bit integers."""
    return arrow_udf(_crc32, "long")(ids)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, and read the records back."""
    folder = scratch_path(spark, "archives")
    write_archives(read_input(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id, 'revisit', 'response') AS record_type,
       IF(record_type = 'revisit', last_id, NULL) AS refers_to, NULL::VARCHAR AS error
FROM payloads
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_input(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of `QUERY_ID_STEP`."""
    vectors = read_input(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), k=10
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents in Hilbert curve order and return the sequence and offset of each piece."""
    pieces = pack_documents(
        read_input(spark, data_dir, "documents"), packing_vocabulary(spark)
    )
    checksum = ids_crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the ``held_out`` fold's labels."""
    docs = read_input(spark, data_dir, "documents")
    scored = score_toxicity(
        docs,
        ToxicityModel.fit(
            docs, read_input(spark, data_dir, "labels").filter(~_is_held_out())
        ),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to ORC token files, then read back each document's offset, length and checksum."""
    folder = scratch_path(spark, "tokens")
    write_token_files(
        read_input(spark, data_dir, "documents"), storage_vocabulary(spark), folder
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and report per-document counts and a digest of the remaining text."""
    deduped = dedup_lines(read_input(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        _sha256(coalesce("text", lit(""))).alias("kept_sha256"),
    )


_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_LINES_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS MATERIALIZED (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM (SELECT doc, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split)
), judged AS (
    SELECT *, key IN (SELECT key FROM lines WHERE key != '' GROUP BY key HAVING count(DISTINCT doc) >= 10) AS dropped
    FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc, doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold."""
    docs = read_input(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""
    docs = read_input(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        _sha256(format_spans(filter_by_kind(*BASE_KINDS))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a count and digest of the matched items."""
    docs, items = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"regexp_extract_all({_ASCII_LOWER_SQL.format('concat(text)')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark WHERE n > 0
), windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM items
), grams AS (
    SELECT doc, n, start,
           string_agg(word, ' ') OVER (PARTITION BY doc, n ORDER BY start ROWS BETWEEN 0 PRECEDING AND n - 1 FOLLOWING)
               AS gram
    FROM (SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs),
         (SELECT DISTINCT n FROM items)
    QUALIFY start + n - 1 <= n_words
), hits AS (
    SELECT doc, list_unique(flatten(list(range(start, start + n))))::BIGINT AS n_hit,
           list_sort(list_distinct(list(item_id))) AS item_ids
    FROM grams JOIN windows USING (gram) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences found in an earlier document, and report counts and a digest of the remaining words."""
    deduped = dedup_substrings(read_input(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


REPEATED_SUBSTRINGS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(concat(text), '[^ \t-\r]+') AS parts FROM documents
), words AS (
    SELECT doc, doc_id, len(parts) AS n_words, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM docs
), windows AS (
    SELECT *, IF(place + 49 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS gram FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, gram IS NOT NULL AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY gram), false) AS repeats
    FROM windows
), covered AS (
    SELECT doc, place, word, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc, doc_id FROM docs) LEFT JOIN covered USING (doc) GROUP BY doc, doc_id
"""


def _is_held_out() -> Column:
    """Flag one of `N_FOLDS` folds as held out, by a checksum of the id. Rows with a null id are always held out."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % N_FOLDS == 0


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def _crc32(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


def _tokenizer_path(filename: str, folder: str | None) -> str:
    if not (folder := folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)):
        raise RuntimeError(
            f"Set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {filename}"
        )
    return os.path.join(folder, filename)

"""Helpers for selecting operator inputs from documents and joining the results back.

Operators work on narrow tables and join back to the texts once, at the end. Ids may be null or duplicated, so rows
are keyed by id and text hash. Rows with the same composite key get the same result.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, struct, when, xxhash64

from halfstar.llm.bloom import build_bloom_predicate
from halfstar.operators.joins import join_on, lookup
from halfstar.sources.local import create_local_dataframe
from halfstar.sources.scratch import materialize_with_metrics

ROW_KEY = ("doc_id", "text_hash")
MAX_BROADCAST_BYTES = 32 << 20

_ROW_BYTES = (
    64  # Estimated size of a few fixed-width fields plus their hash table entry
)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and ``text``, avoiding name collisions with an operator's columns."""
    return docs.select(*_keyed_text_columns())


def with_results(
    docs: DataFrame,
    results: Column,
    join_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the fields of the ``results`` struct to ``docs``, replacing any columns with the same names.

    ``results`` may reference the columns of `select_texts` and any columns added by ``join_fn``.
    """
    df = docs.select(struct("*").alias("document"), *_keyed_text_columns())
    df = (join_fn(df) if join_fn else df).select("document", results.alias("results"))
    result_names = df.schema["results"].dataType.names
    passthrough_columns = [
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_names
    ]
    return df.select(*passthrough_columns, "results.*")


def transform_documents(
    docs: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform_fn`` to filter ``docs`` and rewrite their ``text``, returning only the original columns.

    ``transform_fn`` receives ``doc_id``, ``text`` and a passthrough column. ``n_chars`` is updated for changed texts.
    """
    df = transform_fn(docs.select(struct("*").alias("original"), "doc_id", "text"))
    columns = {name: col("original")[name] for name in docs.columns}
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(
            col("text") != columns["text"], text_length
        ).otherwise(columns["n_chars"])
    return df.select(
        *(
            column.alias(name)
            for name, column in (columns | {"text": col("text")}).items()
        )
    )


def join_measured(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    extra_bytes: Column | int = 0
) -> DataFrame:
    """Materialize ``table``, which has one row per key, and join it to ``rows`` with a strategy based on its size.

    Up to `MAX_BROADCAST_BYTES`, it is broadcast to avoid shuffling ``rows``. Above that, both sides are shuffled
    and hot keys are salted. ``extra_bytes`` is the per-row size of the table's strings and arrays.
    The join is null-safe.
    """
    table, can_broadcast = _check_broadcastable(table, extra_bytes)
    return (
        join_on(rows, broadcast(table), *keys, how=how)
        if can_broadcast
        else lookup(rows, table, *keys, how=how)
    )


def join_findings(
    texts: DataFrame,
    findings: DataFrame,
    *keys: str,
    how: str = "left",
    extra_bytes: Column | int = 0
) -> DataFrame:
    """Join like `join_measured`, optimized for large ``texts`` where only some rows have ``findings``.

    If ``findings`` is too large to broadcast, a Bloom filter on its join keys selects the texts to shuffle. The rest
    skip the shuffle, at the cost of scanning the input twice.
    """
    findings, can_broadcast = _check_broadcastable(findings, extra_bytes)
    if can_broadcast:
        return join_on(texts, broadcast(findings), *keys, how=how)
    key_hash = xxhash64(*keys)
    may_match = build_bloom_predicate(findings.select(key_hash), findings.count())(
        key_hash
    )
    joined_df = lookup(texts.filter(may_match), findings, *keys, how=how, census=texts)
    return (
        joined_df.unionByName(texts.filter(~may_match), allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def compute_shard_offsets(rows: DataFrame, size_column: str) -> DataFrame:
    """Return the start offset of each ``shard`` (range partition): the sum of ``size_column`` over preceding shards."""
    totals = sorted(rows.groupBy("shard").agg(F.sum(size_column)).collect())
    offsets = accumulate((total for _, total in totals), initial=0)
    return create_local_dataframe(
        rows.sparkSession,
        zip((shard for shard, _ in totals), offsets),
        "shard int, shard_start long",
    )


def _check_broadcastable(
    table: DataFrame, extra_bytes: Column | int
) -> tuple[DataFrame, bool]:
    table, metrics = materialize_with_metrics(
        table, size=F.sum(lit(_ROW_BYTES).cast("long") + extra_bytes)
    )
    return table, (metrics["size"] or 0) <= MAX_BROADCAST_BYTES


def _keyed_text_columns() -> list[Column]:
    text = col("text").cast("string")
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    ]

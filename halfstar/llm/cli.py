"""Standalone corpus jobs, run outside the pipeline: ``python -m halfstar.llm <command> ...``. Inputs are Parquet."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.commands import run_command
from halfstar.llm.conversations import repair_conversations
from halfstar.llm.corpus import transform_documents
from halfstar.llm.merkle import Manifest
from halfstar.llm.shipping import prepare_session
from halfstar.llm.substring_dedup import WINDOW_WORDS, dedup_substrings
from halfstar.llm.toxicity import ToxicityModel, score_toxicity


def substrings(
    spark: SparkSession, documents: str, output: str, window_words: str | None = None
) -> None:
    """Write the documents with substrings of WINDOW_WORDS words (default 50) found in an earlier document removed."""
    window_size = int(window_words or WINDOW_WORDS)
    transform_documents(
        _read(spark, documents), lambda df: dedup_substrings(df, window_size)
    ).write.parquet(output)


def toxicity(spark: SparkSession, documents: str, labels: str, output: str) -> None:
    """Write each document's toxicity probability and the labelled examples that support it."""
    docs = _read(spark, documents)
    scored_df = score_toxicity(docs, ToxicityModel.fit(docs, _read(spark, labels)))
    scored_df.select("doc_id", "score", "evidence").write.parquet(output)


def repair(spark: SparkSession, conversations: str, output: str) -> None:
    """Write the repaired conversation turns to OUTPUT/turns, and a report of faults and edits to OUTPUT/report."""
    repaired = repair_conversations(_read(spark, conversations))
    repaired.turns().write.parquet(f"{output}/turns")
    repaired.report().write.parquet(f"{output}/report")


def seal(spark: SparkSession, documents: str, manifest: str) -> None:
    """Write a Merkle manifest of the documents and print its root for publishing."""
    merkle_manifest = Manifest.build(_read(spark, documents))
    merkle_manifest.save(manifest)
    print(merkle_manifest.root)


def verify(spark: SparkSession, documents: str, manifest: str, root: str) -> None:
    """Fail unless the documents exactly match the manifest and its Merkle root is ROOT. Ids must be unique."""
    docs = _read(spark, documents)
    merkle_manifest = Manifest.load(spark, manifest)
    if str(merkle_manifest.root) != root:
        sys.exit(f"The manifest has another root: {merkle_manifest.root}")
    n_failed = merkle_manifest.verify(docs).filter("NOT verified").count()
    n_unlisted = merkle_manifest.unlisted(docs).count()
    if n_failed or n_unlisted:
        sys.exit(
            f"{n_failed} sealed documents are missing or changed, and {n_unlisted} others are there"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    commands = (substrings, toxicity, repair, seal, verify)
    run_command(
        "halfstar.llm", "Clean, score, repair and seal text corpora.", commands, argv
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(path)

"""Pipeline that cleans raw documents and packs them into training token sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR [--work-dir FOLDER]

Each stage reads the output of the previous one. All but the last preserve the input schema and update ``n_chars``
when they shorten a text. Ids may be null or duplicated, and empty input produces empty output. Long texts are never
truncated, and additional columns may have any name.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.llm.corpus import transform_documents
from halfstar.llm.decontamination import decontaminate
from halfstar.llm.language import LanguageModel, identify_languages
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.packing import pack_documents, pack_sequences
from halfstar.llm.queries import ids_crc32, packing_vocabulary, read_input
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.plans.stages import bind_folder_to_inputs, run_stages
from halfstar.session import build_session
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import scratch_path, scratch_scope

MIN_LANGUAGE_SCORE = 0.4
MAX_CONTAMINATED_SHARE = 0.5
PAD_ID = 0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no language matching at least 40% of their words.

    The model is fitted on the documents' ``lang`` column. If that column is all null, the language check is skipped.
    """
    model = LanguageModel.fit(docs)
    is_accepted = (
        col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else col("text").rlike(r"\p{L}")
    )
    return transform_documents(
        docs, lambda texts: identify_languages(texts, model).filter(is_accepted)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents that this leaves blank.

    The first occurrence of each line is kept, so a heavily duplicated document is not lost entirely. Its remaining
    copies are still identical and are deduplicated in the next stage.
    """
    has_content = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    return transform_documents(
        docs, lambda texts: dedup_lines(texts, keep_first=True).filter(has_content)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark, and drop documents that would lose over half their words."""
    benchmark = read_input(spark, sf_dir, "benchmark")
    is_mostly_clean = col("n_removed") <= MAX_CONTAMINATED_SHARE * col("n_words")
    return transform_documents(
        docs, lambda texts: decontaminate(texts, benchmark).filter(is_mostly_clean)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token ids and a checksum. A null text yields only the end token."""
    return pack_documents(docs, packing_vocabulary(spark)).withColumn(
        "ids_crc32", ids_crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    return _run_stages(STAGES, spark, sf_dir, scratch_path(spark, "pipeline"))


def write_sequences(
    spark: SparkSession, data_dir: str, out_dir: str, work_dir: str | None = None
) -> None:
    """Run the pipeline and write complete, padded sequences. Reuse a ``work_dir`` to resume an interrupted run."""
    docs = _run_stages(
        STAGES[:-1], spark, data_dir, work_dir or scratch_path(spark, "pipeline")
    )
    with scratch_scope():
        pack_sequences(docs, packing_vocabulary(spark), PAD_ID).write.parquet(out_dir)


def main() -> None:
    """Parse the command-line arguments and call `write_sequences`."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the sequences")
    parser.add_argument(
        "--work-dir",
        help="shared folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args()
    write_sequences(build_session("halfstar-corpus"), **vars(args))


def _run_stages(
    stages: list[tuple[str, Callable]],
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    bind_folder_to_inputs(
        spark, work_dir, *map(Dataset(spark, data_dir).path, ("documents", "benchmark"))
    )
    bound_stages = [
        (name, partial(stage, spark, sf_dir=data_dir)) for name, stage in stages
    ]
    return run_stages(read_input(spark, data_dir, "documents"), bound_stages, work_dir)


if __name__ == "__main__":
    main()

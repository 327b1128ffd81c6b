"""Run multi-stage jobs that resume from the last completed stage."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import files
from halfstar.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]

_FINISHED_MARKER = "_FINISHED"


def bind_folder_to_inputs(spark: SparkSession, folder: str, *input_paths: str) -> None:
    """Record or verify the input files' fingerprint in ``folder``, so a resumed run never mixes different inputs."""
    file_infos = [files.list_file_info(spark, path) for path in input_paths]
    if not all(file_infos):
        raise FileNotFoundError(f"{' or '.join(input_paths)} does not exist")
    marker = (
        f"_progress/inputs-{hashlib.sha256(repr(file_infos).encode()).hexdigest()[:16]}"
    )
    existing_markers = files.glob(spark, f"{folder}/_progress/inputs-*")
    if not existing_markers:
        files.create_marker(spark, f"{folder}/{marker}")
    elif not existing_markers[0].endswith(marker):
        raise ValueError(
            f"{folder} holds the work on other input files; choose a new folder"
        )


def run_stages(df: DataFrame, stages: Sequence[Stage], folder: str) -> DataFrame:
    """Apply the named ``stages`` to ``df`` in order, checkpointing each result as Parquet in ``folder``.

    Resumes after the last stage completed in ``folder``. Each checkpoint is deleted once the next is written, so a run
    holds at most two. Checkpoints from earlier runs are not deleted.
    """
    spark, n_finished = df.sparkSession, 0
    for stage_number, (name, _) in enumerate(stages, 1):
        for marker in files.glob(
            spark, f"{folder}/{stage_number}-{name}/*/{_FINISHED_MARKER}"
        ):
            logger.info("Stage %s was finished earlier", name)
            df = spark.read.parquet(f"{marker.removesuffix(_FINISHED_MARKER)}rows")
            n_finished = stage_number
    previous_checkpoint = None
    for stage_number, (name, transform) in enumerate(
        stages[n_finished:], n_finished + 1
    ):
        logger.info("Starting stage %s", name)
        checkpoint = files.OwnedFolder(spark, f"{folder}/{stage_number}-{name}")
        with scratch_scope():
            transform(df).write.parquet(f"{checkpoint.path}/rows")
        files.create_marker(spark, f"{checkpoint.path}/{_FINISHED_MARKER}")
        if previous_checkpoint:
            previous_checkpoint.remove()
        df = spark.read.parquet(f"{checkpoint.path}/rows")
        previous_checkpoint = checkpoint
    return df

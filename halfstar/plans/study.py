"""Resumable end-to-end study pipeline, from two raw input files to the final model's holdout error.

Stages exchange data through stored tables and write a completion marker, so a restarted run skips completed
stages. The output folder is bound to its input files, so a resumed run never mixes two deliveries.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from halfstar.operators.profiles import rating_rates
from halfstar.operators.splits import covered_split
from halfstar.operators.totals import movie_totals
from halfstar.plans import ingest, modelling
from halfstar.plans.datasets import write_split
from halfstar.plans.report import write_report
from halfstar.plans.stages import bind_folder_to_inputs
from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.delimited import read_lines
from halfstar.sources.schemas import RATING_COLUMNS
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


def run_study(
    spark: SparkSession, ratings_file: str, movies_file: str, folder: str
) -> DataFrame:
    """Run or resume the study in ``folder`` and return a single row of dataset sizes and error metrics.

    Writes ``data/`` (quarantine, catalogue, dev, holdout, train, test), ``report/``, ``rating_rates``,
    ``tuning/`` and ``final/``. Exploratory analysis runs concurrently with the modelling stages.
    """
    study = _StudyPipeline(spark, ratings_file, movies_file, folder.rstrip("/"))
    bind_folder_to_inputs(spark, study.folder, ratings_file, movies_file)
    study.run(study.prepare)
    run_concurrently(
        spark,
        lambda: study.run(study.split, study.tune, study.finish),
        lambda: study.run(study.explore),
    )
    return study.summary()


@dataclass(frozen=True)
class _StudyPipeline:
    """Stages of the study pipeline. Each reads only the input files and tables written by upstream stages."""

    spark: SparkSession
    ratings_file: str
    movies_file: str
    folder: str

    def run(self, *stages: Callable[[], None]) -> None:
        for stage in stages:
            marker = f"{self.folder}/_progress/{stage.__name__}"
            if files.glob(self.spark, marker):
                logger.info("Stage %s was finished earlier", stage.__name__)
                continue
            logger.info("Starting stage %s", stage.__name__)
            with scratch_scope():
                stage()
            files.create_marker(self.spark, marker)

    def prepare(self) -> None:
        lines = (
            read_lines(self.spark, path)
            for path in (self.ratings_file, self.movies_file)
        )
        ingest.prepare_dev_holdout(*lines, f"{self.folder}/data")

    def explore(self) -> None:
        movies = self._data(ingest.MOVIES)
        write_report(self._ratings("dev"), movies, f"{self.folder}/report")
        write_table(
            rating_rates(movie_totals(self._ratings(ingest.RATINGS), movies)),
            f"{self.folder}/rating_rates",
        )

    def split(self) -> None:
        dev = self._ratings("dev")
        write_split(
            covered_split(dev, in_place=True),
            dev,
            f"{self.folder}/data",
            ["train", "test"],
        )

    def tune(self) -> None:
        train = self._ratings("train")
        test = self._ratings("test")
        movies = self._data(ingest.MOVIES)
        modelling.write_tuning_report(train, test, movies, f"{self.folder}/tuning")

    def finish(self) -> None:
        dev = self._ratings("dev")
        holdout = self._ratings("holdout")
        movies = self._data(ingest.MOVIES)
        curve = read_table(self.spark, f"{self.folder}/tuning/{modelling.LAMBDA_CURVE}")
        modelling.write_final_model(dev, holdout, movies, curve, f"{self.folder}/final")

    def summary(self) -> DataFrame:
        tables = {
            "n_rejected": ingest.REJECTED_RATINGS,
            "n_train": "train",
            "n_test": "test",
        }
        row_counts = (
            self._data(table).select(count("*")).scalar().alias(name)
            for name, table in tables.items()
        )
        return read_table(self.spark, f"{self.folder}/final/{modelling.RESULT}").select(
            *row_counts, "*"
        )

    def _data(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/data/{name}")

    def _ratings(self, name: str) -> DataFrame:
        return self._data(name).select(*RATING_COLUMNS)

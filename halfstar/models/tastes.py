"""Per-user genre preferences (tastes): a user-genre interaction that the additive model cannot express."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
)

from halfstar.functions.catalog import split_genres
from halfstar.functions.scale import clamp
from halfstar.functions.stats import rmse
from halfstar.models.effects import EffectModel
from halfstar.models.factors import GENRES, MOVIE_AND_USER, USER
from halfstar.models.fitting import DEFAULT_LAM, fit
from halfstar.operators.joins import lookup
from halfstar.operators.totals import filter_rated
from halfstar.sources.bundles import read_bundle, write_bundle
from halfstar.sources.scratch import materialize

_TASTES = "tastes"


@dataclass(frozen=True)
class TasteModel:
    """Movie and user effects plus ``tastes``, with one ``(user_id, genre, n, taste)`` row per user and rated genre."""

    base: EffectModel
    tastes: DataFrame

    def predict(self, df: DataFrame, movies: DataFrame) -> DataFrame:
        """Add ``taste`` and the clamped predictions with it (``pred``) and without it (``base_pred``).

        ``taste`` is the mean of the user's tastes over the movie's distinct genres. Unseen tastes and effects
        default to 0, as does the taste for a movie without genres.
        """
        effects_df = self.base.with_effects(df, movies, keep=[GENRES])
        input_columns = [name for name in df.columns if name != GENRES]
        scored = materialize(
            effects_df.select(
                *input_columns, GENRES, self.base.prediction().alias("_base")
            )
        )
        user_genres = (
            scored.select(USER, GENRES)
            .distinct()
            .withColumn("genre", _explode_distinct_genres())
        )
        user_tastes = lookup(
            user_genres,
            self.tastes,
            USER,
            "genre",
            census=scored.select(USER, _explode_distinct_genres().alias("genre")),
        )
        mean_tastes = user_tastes.groupBy(USER, GENRES).agg(
            expr("avg(coalesce(taste, 0)) AS _taste")
        )
        taste = coalesce("_taste", lit(0.0))
        return lookup(scored, mean_tastes, USER, GENRES).select(
            *df.columns,
            taste.alias("taste"),
            clamp(col("_base") + taste).alias("pred"),
            clamp("_base").alias("base_pred"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the effects and tastes to ``path`` as a single bundle."""
        write_bundle(
            spark,
            path,
            self.base.figures(),
            {**self.base.effects, _TASTES: self.tastes},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        """Load the latest model saved under ``path``."""
        params, tables = read_bundle(spark, path)
        tastes = tables.pop(_TASTES)
        return cls(EffectModel(**params, effects=tables), tastes)


def fit_tastes(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAM
) -> TasteModel:
    """Fit movie and user effects, then estimate tastes as the regularised mean residual per user and genre."""
    base = fit(ratings, factors=MOVIE_AND_USER, lam=lam)
    residuals = base.with_effects(filter_rated(ratings), movies, keep=[GENRES]).select(
        USER,
        _explode_distinct_genres().alias("genre"),
        (col("rating") - base.prediction()).alias("residual"),
    )
    regularized_mean = F.sum("residual") / (count("*") + lam)
    return TasteModel(
        base,
        residuals.groupBy(USER, "genre").agg(
            count("*").alias("n"), regularized_mean.alias("taste")
        ),
    )


def evaluate_taste_gain(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of `TasteModel.predict` on the rated rows, with and without tastes."""
    rmse_columns = rmse("pred").alias("rmse_with_tastes"), rmse("base_pred").alias(
        "rmse_without_tastes"
    )
    return filter_rated(predictions).select(count("*").alias("n"), *rmse_columns)


def _explode_distinct_genres() -> Column:
    return explode(array_distinct(split_genres(GENRES)))

"""The fitted additive model, which predicts a rating as the global mean plus one effect per factor."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from halfstar.functions.columns import sql_double
from halfstar.functions.scale import clamp
from halfstar.models.factors import join_factor_levels, label
from halfstar.operators.histograms import BinSpec, histograms
from halfstar.operators.joins import union_with_label
from halfstar.sources.bundles import read_bundle, write_bundle


@dataclass(frozen=True)
class EffectModel:
    """A model made by `halfstar.models.fitting.fit` from ``n`` ratings with mean ``mu`` and shrinkage ``lam``.

    ``effects`` maps each factor, in fitting order, to its table ``(<factor>, n, effect)``. If there was
    nothing to fit, ``mu`` is None and so is every prediction.
    """

    mu: float | None
    lam: float
    n: int
    effects: Mapping[str, DataFrame]

    def predict(
        self,
        df: DataFrame,
        movies: DataFrame | None = None,
        on_missing: Literal["zero", "null"] = "zero",
    ) -> DataFrame:
        """Add ``pred``, ``pred_clamped`` (clamped to the rating scale) and ``n_missing`` (count of unseen levels).

        A level unseen during fitting contributes zero, or makes the prediction null if ``on_missing`` is ``"null"``.
        """
        if on_missing not in ("zero", "null"):
            raise ValueError(f"on_missing must be 'zero' or 'null', not {on_missing!r}")
        n_missing = expr(
            " + ".join(
                [
                    "0",
                    *(
                        f"int({label(factor)}_effect IS NULL)"
                        for factor in self.effects
                    ),
                ]
            )
        )
        pred = (
            self.prediction()
            if on_missing == "zero"
            else when(n_missing == 0, self.prediction())
        )
        scored = self.with_effects(df, movies).withColumn("pred", pred)
        return scored.select(
            *df.columns,
            "pred",
            clamp("pred").alias("pred_clamped"),
            n_missing.alias("n_missing"),
        )

    def with_effects(
        self, df: DataFrame, movies: DataFrame | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Add each factor's level, effect and count columns, e.g. ``movie_effect`` and ``movie_n``.

        The effect and count are null for unseen levels. ``keep`` lists extra factors to include in the same joins.
        """
        tables = [
            (
                factor,
                table.toDF(factor, f"{label(factor)}_n", f"{label(factor)}_effect"),
            )
            for factor, table in self.effects.items()
        ]
        return join_factor_levels(df, [*self.effects, *keep], movies, tables)

    def prediction(self) -> Column:
        """Return the unclamped prediction expression to evaluate on the output of `with_effects`."""
        terms = [f"coalesce({label(factor)}_effect, 0)" for factor in self.effects]
        return expr(" + ".join([sql_double(self.mu), *terms]))

    def leading(self, n_effects: int) -> "EffectModel":
        """Return a model with only the first ``n_effects`` factors, equivalent to a forward fit on those factors."""
        return replace(self, effects=dict(list(self.effects.items())[:n_effects]))

    def levels(self, factors: Sequence[str] | None = None) -> DataFrame:
        """Union the effects of ``factors`` (all by default) into one ``(factor, level, n, effect)`` table."""
        tables = {
            label(factor): self.effects[factor].selectExpr(
                f"string({factor}) AS level", "n", "effect"
            )
            for factor in factors or self.effects
        }
        return union_with_label("factor", tables)

    def histograms(self, bins: int = 30) -> DataFrame:
        """Compute a histogram of each factor's effects, counting every level once."""
        tables = {label(factor): table for factor, table in self.effects.items()}
        return histograms("factor", tables, "effect", BinSpec(bins))

    def figures(self) -> dict[str, float | None]:
        """Return the model's scalar parameters."""
        return {"mu": self.mu, "lam": self.lam, "n": self.n}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scalar parameters, effect tables and factor order to ``path``."""
        write_bundle(spark, path, self.figures(), self.effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectModel":
        """Load the model most recently saved to ``path``."""
        params, tables = read_bundle(spark, path)
        return cls(**params, effects=tables)

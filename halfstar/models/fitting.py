"""Fit multiple additive models together in a single forward pass over their factors.

Factors are fitted in order. The effect of a level with ``n`` ratings is::

    sum(rating - mu - earlier effects) / (n + lam)

Models that differ in ``lam`` or in their factors share all scans and joins: an effect table holds an array
with one element per model. The first factor needs only each level's count and sum, regardless of ``lam``, and
movie attribute factors are estimated together from sums per combination of their levels. Five effects
therefore take four passes over the ratings, regardless of the number of models or folds.

Ratings above the broadcast threshold are shuffled once by user; only those of rarely rated movies are also shuffled by
movie. They are then bucketed by user, so later passes can join the user effects without a shuffle. In cross-validation,
and when fitting many models, the user effects are too large to materialize. A single pass then computes them and sums
the residuals per level of all later factors. Intermediate effects are subtracted from those sums, which needs no
user-level data.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, coalesce, col, expr, grouping, lit, when

from halfstar.functions import scale
from halfstar.functions.columns import sql_double
from halfstar.models.effects import EffectModel
from halfstar.models.factors import (
    GENRES,
    MOVIE,
    RELEASE_YEAR,
    TUNING_ORDER,
    USER,
    join_factor_levels,
    with_catalog_levels,
)
from halfstar.operators.bucketed_rows import BucketedSummary, summarize_in_buckets
from halfstar.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_on,
    lookup,
    lookup_with_key_counts,
    lookup_each,
    materialize_if_shuffled,
)
from halfstar.operators.splits import FOLD
from halfstar.operators.totals import filter_rated
from halfstar.sources.scratch import materialize, materialize_with_metrics

DEFAULT_LAM = 5.0

_EFFECTS_PER_NARROW_ROW = 16


@dataclass(frozen=True)
class ModelSpec:
    """Specification of one model: its ordered factors and their shared regularization strength."""

    factors: tuple[str, ...] = TUNING_ORDER
    lam: float = DEFAULT_LAM

    def __post_init__(self) -> None:
        if not self.factors or len(set(self.factors)) != len(self.factors):
            raise ValueError(
                f"A model needs at least one factor, and each only once: {self.factors}"
            )
        if not self.lam >= 0:
            raise ValueError(f"lam must not be negative: {self.lam}")


@dataclass(frozen=True)
class _FitStep:
    """A step that fits one factor for all specs in ``lams``, which maps spec index to regularization strength.

    Its table has the columns ``factor``, ``count`` and ``value``. In the first step ``value`` is the summed
    deviation from the mean; in later steps it is the array of effects.
    """

    index: int
    factor: str
    lams: dict[int, float]

    @property
    def level(self) -> str:
        return f"_level{self.index}"

    @property
    def count(self) -> str:
        return f"_count{self.index}"

    @property
    def value(self) -> str:
        return f"_value{self.index}"

    def effect_sql(self, spec_index: int) -> str:
        if self.index == 0:
            return (
                f"{self.value} / ({self.count} + {sql_double(self.lams[spec_index])})"
            )
        return f"{self.value}[{list(self.lams).index(spec_index)}]"


@dataclass(frozen=True)
class ModelBank:
    """Models fitted together by `fit_many`, each identified by the index of its spec.

    With many models, the user effects are larger than the ratings, so they are computed per bucket, not materialized.
    """

    specs: Sequence[ModelSpec]
    mu: float | None
    n: int
    _steps: Sequence[_FitStep]
    _tables: Sequence[DataFrame]
    _rows: DataFrame
    _unstored_users: BucketedSummary | None

    def model(self, spec_index: int) -> EffectModel:
        """Return a standalone model with all its effects materialized."""
        effects = {
            step.factor: table.selectExpr(
                step.factor,
                f"{step.count} AS n",
                f"{step.effect_sql(spec_index)} AS effect",
            )
            for step, table in zip(self._steps, self._tables)
            if spec_index in step.lams
        }
        if self._unstored_users and spec_index in self._steps[1].lams:
            effects[USER] = materialize(effects[USER])
        return EffectModel(self.mu, self.specs[spec_index].lam, self.n, effects)

    def with_effects(self, df: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Join the effects of all models to ``df``, for use with `prediction` and `support`."""
        tables = [
            (step.factor, table) for step, table in zip(self._steps, self._tables)
        ]
        factors = [step.factor for step in self._steps]
        if not self._unstored_users:
            return join_factor_levels(df, factors, movies, tables)
        with_user_effects = self._unstored_users.lookup(
            join_factor_levels(df, factors, movies, tables[:1]), df
        )
        return _join_fitted_effects(with_user_effects, self._steps, self._tables)

    def prediction(self, spec_index: int) -> Column:
        """Return one model's unclamped prediction. Unseen levels contribute 0."""
        return expr(self._prediction_sql(spec_index))

    def support(self, factor: str) -> Column:
        """Return the number of training ratings for the row's level of ``factor``."""
        return expr(
            next(
                f"coalesce({step.count}, 0)"
                for step in self._steps
                if step.factor == factor
            )
        )

    def rmses(
        self, test: DataFrame, movies: DataFrame | None = None, clamped: bool = False
    ) -> list[float | None]:
        """Compute each model's RMSE on the rated rows of ``test`` in one pass; None if train or test has no ratings."""
        if self.mu is None:
            return [None] * len(self.specs)
        predictions = map(self._prediction_sql, range(len(self.specs)))
        if clamped:
            predictions = (
                f"least(greatest({pred}, {scale.MIN_RATING}D), {scale.MAX_RATING}D)"
                for pred in predictions
            )
        sums_sql = ", ".join(f"sum(pow({pred} - rating, 2))" for pred in predictions)
        n, squared_errors = (
            self.with_effects(filter_rated(test), movies)
            .selectExpr("count(*)", f"array({sums_sql})")
            .first()
        )
        return [(total / n) ** 0.5 if n else None for total in squared_errors]

    def residuals(self, spec_index: int, n_effects: int) -> DataFrame:
        """Return each training row's later factor levels and its ``residual`` after a model's first ``n_effects``."""
        steps = [step for step in self._steps if spec_index in step.lams][:n_effects]
        joined = _join_fitted_effects(
            self._rows, steps, [self._tables[step.index] for step in steps]
        )
        residual_sql = " - ".join(["_deviation", *_effects_sql(steps, spec_index)])
        return joined.selectExpr(
            *sorted({step.factor for step in self._steps[1:]}),
            f"{residual_sql} AS residual",
        )

    def _prediction_sql(self, spec_index: int) -> str:
        effects = (
            f"coalesce({effect}, 0)" for effect in _effects_sql(self._steps, spec_index)
        )
        return " + ".join([sql_double(self.mu), *effects])


def fit(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    factors: Sequence[str] = TUNING_ORDER,
    lam: float = DEFAULT_LAM,
) -> EffectModel:
    """Fit one model on the rated rows. ``movies`` supplies any factors missing from ``ratings``."""
    return fit_many(ratings, [ModelSpec(tuple(factors), lam)], movies).model(0)


def fit_many(
    ratings: DataFrame, specs: Sequence[ModelSpec], movies: DataFrame | None = None
) -> ModelBank:
    """Fit a model for every spec on the rated rows. Null is treated as a regular factor level."""
    first_step, *later_steps = steps = list(_schedule_steps(specs))
    factors = sorted({step.factor for step in later_steps})
    passes = _group_into_passes(later_steps)
    totals, metrics = materialize_with_metrics(
        _aggregate_level_totals(
            filter_rated(ratings),
            first_step.factor,
            "count(*)",
            "sum(rating)",
            factors,
            movies,
        ),
        n=expr("coalesce(sum(_n), 0)"),
        mu=expr("try_divide(sum(_sum), sum(_n))"),
    )
    mu = sql_double(metrics["mu"])
    first_step_exprs = (
        f"_n AS {first_step.count}",
        f"_sum - _n * {mu} AS {first_step.value}",
    )
    rows = _select_rating_levels(filter_rated(ratings), steps, totals, movies)
    rows, with_totals = lookup_with_key_counts(
        rows, totals, first_step.factor, col("_n")
    )

    def center_ratings(df: DataFrame) -> DataFrame:
        # Center after the shuffle, because round numbers compress better than deviations from the mean.
        return (
            with_totals(df)
            .selectExpr("*", *first_step_exprs, f"rating - {mu} AS _deviation")
            .drop("rating", "_n", "_sum")
        )

    def estimate_user_effects(df: DataFrame, *group_cols: str) -> DataFrame:
        return _estimate_effects(
            center_ratings(df),
            later_steps[0],
            "count(*)",
            _residuals_sql([first_step], later_steps[:1]),
            *group_cols,
        )

    tables: list[DataFrame] = []
    unstored_users = None
    if len(passes) > 1 and _should_bucket_by_user(ratings, later_steps):
        user_summary = BucketedSummary(
            rows, USER, estimate_user_effects, metrics["n"], ratings
        )
        if len(specs) > _EFFECTS_PER_NARROW_ROW:
            passes, unstored_users = [], user_summary
        else:
            user_summary.store()
            passes = passes[1:]
        rows = user_summary.rows()
        tables = [user_summary.table()]
    elif len(passes) > 1:
        rows = materialize_if_shuffled(rows, totals)
    rows = center_ratings(rows)
    if unstored_users:
        tables += _fit_from_sums(rows, totals, steps[:2], steps[2:])
    for pass_steps in passes:
        tables += _fit_pass(
            _join_fitted_effects(rows, later_steps, tables),
            steps[: pass_steps[0].index],
            pass_steps,
        )
    tables = [totals.selectExpr(first_step.factor, *first_step_exprs), *tables]
    return ModelBank(
        specs, metrics["mu"], metrics["n"], steps, tables, rows, unstored_users
    )


def fold_rmses(
    ratings: DataFrame,
    folds: Sequence[int],
    specs: Sequence[ModelSpec],
    movies: DataFrame | None = None,
) -> list[list[float]]:
    """For each of ``folds``, compute every spec's unclamped RMSE on that fold after fitting on all other rows.

    ``ratings`` and ``folds`` come from `with_folds`. Each cross-validation split (indexed by ``_turn``) holds out one
    fold, and an effect table stores the effects of all splits in one row per level. A rating is therefore read and
    joined once per pass, regardless of the fold count, and is exploded per split only in the task that aggregates it.
    """
    if not folds:
        return []
    first_step, *later_steps = steps = list(_schedule_steps(specs))
    factors = sorted({step.factor for step in later_steps})
    splits = range(len(folds))
    counts_sql = _array_sql(f"count_if({FOLD} != {fold})" for fold in folds)
    sums_sql = _array_sql(
        f"sum(rating) FILTER (WHERE {FOLD} != {fold})" for fold in folds
    )
    totals, metrics = materialize_with_metrics(
        _aggregate_level_totals(
            ratings, first_step.factor, counts_sql, sums_sql, factors, movies
        ),
        mu=expr(
            _array_sql(f"sum(_sum[{split}]) / sum(_n[{split}])" for split in splits)
        ),
        n=expr("coalesce(sum(_n[0]), 0)"),
    )
    mu = f"{_array_sql(map(sql_double, metrics['mu']))}[_turn]"
    rows = _select_rating_levels(ratings, steps, totals, movies, FOLD)
    rows, with_totals = lookup_with_key_counts(
        rows, totals, first_step.factor, array_max("_n")
    )
    train_filter = f"{FOLD} != _held_out"
    test_filter = f"{FOLD} = _held_out"

    def explode_splits(df: DataFrame, condition: str, *keep: str) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"posexplode({_array_sql(map(str, folds))}) AS (_turn, _held_out)"
        )
        return exploded.filter(condition).selectExpr(
            "_turn",
            *factors,
            *keep,
            f"rating - {mu} AS _deviation",
            f"nullif(_n[_turn], 0) AS {first_step.count}",
            f"_sum[_turn] - _n[_turn] * {mu} AS {first_step.value}",
            *(
                f"{step.value}[_turn] AS {step.value}"
                for step in later_steps
                if step.value in df.columns
            ),
        )

    def estimate_user_effects(df: DataFrame, *group_cols: str) -> DataFrame:
        residuals = _residuals_sql([first_step], later_steps[:1])
        train_rows = explode_splits(with_totals(df), train_filter, *group_cols)
        effects_by_split = _estimate_effects(
            train_rows, later_steps[0], "count(*)", residuals, "_turn", *group_cols
        )
        return _pivot_fold_effects(
            effects_by_split, later_steps[0], splits, *group_cols
        )

    def fit_from_sums(
        with_user_effects: DataFrame, pending_steps: Sequence[_FitStep]
    ) -> list[DataFrame]:
        rating_rows = with_user_effects.withColumn(
            "_n", expr(_array_sql(f"int({FOLD} != {fold})" for fold in folds))
        )
        fitted_tables: list[DataFrame] = []
        for step, sums in zip(
            pending_steps,
            _sum_residuals_by_level(
                explode_splits(with_user_effects, train_filter),
                steps[:2],
                pending_steps,
                "_turn",
            ),
        ):
            intermediate_steps = pending_steps[: len(fitted_tables)]
            weighted_rows = (
                _join_fitted_effects(
                    _choose_coarsest_source(
                        totals, rating_rows, [*intermediate_steps, step]
                    ),
                    intermediate_steps,
                    fitted_tables,
                    len(folds),
                )
                .selectExpr(
                    step.factor,
                    *(earlier.value for earlier in intermediate_steps),
                    "posexplode(_n) AS (_turn, _n)",
                )
                .filter("_n > 0")
                .withColumns(
                    {
                        earlier.value: expr(f"{earlier.value}[_turn]")
                        for earlier in intermediate_steps
                    }
                )
            )
            effects_by_split = _estimate_effects_from_sums(
                sums, step, weighted_rows, intermediate_steps, "_turn"
            )
            fitted_tables.append(
                materialize(_pivot_fold_effects(effects_by_split, step, splits))
            )
        return fitted_tables

    tables: list[DataFrame] = []
    if _should_bucket_by_user(ratings, later_steps):
        (_, rows), pending_steps = (
            summarize_in_buckets(
                rows, USER, estimate_user_effects, metrics["n"], ratings
            ),
            later_steps[1:],
        )
        tables = fit_from_sums(with_totals(rows), pending_steps)
        passes = []
    else:
        rows, pending_steps, passes = (
            materialize_if_shuffled(rows, totals),
            later_steps,
            _group_into_passes(later_steps),
        )
    rows = with_totals(rows)
    for pass_steps in passes:
        train_rows = explode_splits(
            _join_fitted_effects(rows, pending_steps, tables, len(folds)), train_filter
        )
        fitted_tables = _fit_pass(
            train_rows, steps[: pass_steps[0].index], pass_steps, "_turn"
        )
        tables += [
            materialize(_pivot_fold_effects(table, step, splits))
            for table, step in zip(fitted_tables, pass_steps)
        ]

    effect_sums = (
        " + ".join(f"coalesce({effect}, 0)" for effect in _effects_sql(steps, i))
        for i in range(len(specs))
    )
    rmses = expr(
        _array_sql(
            f"sqrt(sum(pow({effect_sum} - _deviation, 2)) / count(*))"
            for effect_sum in effect_sums
        )
    )
    test_rows = explode_splits(
        _join_fitted_effects(rows, pending_steps, tables, len(folds)), test_filter
    )
    rmses_by_split = dict(
        test_rows.groupBy("_turn").agg(rmses.alias("rmses")).collect()
    )
    return [rmses_by_split[split] for split in splits]


def _should_bucket_by_user(ratings: DataFrame, later_steps: Sequence[_FitStep]) -> bool:
    """Return whether ``later_steps`` start with the user factor and the ratings are too large to shuffle per step."""
    return (
        bool(later_steps)
        and later_steps[0].factor == USER
        and not fits_broadcast(ratings)
    )


def _join_fitted_effects(
    df: DataFrame,
    steps: Sequence[_FitStep],
    tables: Sequence[DataFrame],
    n_splits: int = 1,
) -> DataFrame:
    """Join the materialized effect ``tables`` of ``steps`` to ``df``, skipping effects it already contains.

    A low-cardinality table is broadcast even if it holds many models, since a shuffle would move the already
    joined effects once per rating.
    """
    missing_tables = []
    for step, table in zip(steps, tables):
        if step.value in df.columns:
            continue
        if step.factor not in (MOVIE, USER) and not fits_broadcast(table):
            table = broadcast_if_small(
                table,
                table.count()
                * ceil(n_splits * len(step.lams) / _EFFECTS_PER_NARROW_ROW),
            )
        missing_tables.append((step.factor, table))
    return lookup_each(df, missing_tables)


def _schedule_steps(specs: Sequence[ModelSpec]) -> Iterator[_FitStep]:
    """Yield fit steps in an order that preserves each spec's factor order."""
    remaining_factors = [list(spec.factors) for spec in specs]
    index = 0
    while any(remaining_factors):
        factor = max(remaining_factors, key=len)[0]
        ready_indices = [
            i for i, factors in enumerate(remaining_factors) if factors[:1] == [factor]
        ]
        yield _FitStep(index, factor, {i: specs[i].lam for i in ready_indices})
        remaining_factors = [
            factors[1:] if i in ready_indices else factors
            for i, factors in enumerate(remaining_factors)
        ]
        index += 1


def _group_into_passes(steps: Sequence[_FitStep]) -> list[list[_FitStep]]:
    """Group adjacent movie attribute steps into one pass, since their level combinations cannot outnumber the movies."""
    passes: list[list[_FitStep]] = []
    for step in steps:
        if passes and {step.factor, passes[-1][-1].factor} <= {GENRES, RELEASE_YEAR}:
            passes[-1].append(step)
        else:
            passes.append([step])
    return passes


def _aggregate_level_totals(
    ratings: DataFrame,
    factor: str,
    count: str,
    total: str,
    later_factors: Sequence[str],
    movies: DataFrame | None,
) -> DataFrame:
    """Compute the SQL aggregates ``count`` and ``total`` per level. Movie totals include attributes for later steps."""
    agg_exprs = expr(f"{count} AS _n"), expr(f"{total} AS _sum")
    totals = (
        join_factor_levels(ratings, [factor], movies, [])
        .groupBy(factor)
        .agg(*agg_exprs)
    )
    return (
        with_catalog_levels(totals, ratings, later_factors, movies)
        if factor == MOVIE
        else totals
    )


def _select_rating_levels(
    ratings: DataFrame,
    steps: Sequence[_FitStep],
    totals: DataFrame,
    movies: DataFrame | None,
    *keep: str,
) -> DataFrame:
    """Select each rating with its level for the first step and any later factor levels missing from ``totals``."""
    factors = [
        steps[0].factor,
        *sorted({step.factor for step in steps} - set(totals.columns)),
    ]
    return join_factor_levels(ratings, factors, movies, []).select(
        *factors, "rating", *keep
    )


def _fit_pass(
    df: DataFrame,
    fitted_steps: Sequence[_FitStep],
    steps: Sequence[_FitStep],
    *group_cols: str,
) -> list[DataFrame]:
    """Fit the effect tables of ``steps`` in one aggregation of ``df``, which has the effects of ``fitted_steps``.

    Multiple steps share the aggregation through cells: the residual sums per combination of their levels. Each group
    defined by ``group_cols`` is fitted separately.
    """
    residuals = _residuals_sql(fitted_steps, steps)
    if len(steps) == 1:
        return [
            materialize(
                _estimate_effects(df, steps[0], "count(*)", residuals, *group_cols)
            )
        ]

    sums = expr(
        f"{_array_sql(f'sum({residual})' for residual in residuals.values())} AS _sums"
    )
    factors = sorted({step.factor for step in steps})
    cells = materialize(
        df.groupBy(*group_cols, *factors).agg(expr("count(*) AS _rows"), sums)
    )
    residuals = {spec_index: f"_sums[{i}]" for i, spec_index in enumerate(residuals)}
    tables = []
    for step in steps:
        tables.append(
            materialize(
                _estimate_effects(cells, step, "sum(_rows)", residuals, *group_cols)
            )
        )
        cells = lookup(cells, tables[-1], *group_cols, step.factor)
        residuals |= {
            spec_index: f"{residuals[spec_index]} - _rows * {step.effect_sql(spec_index)}"
            for spec_index in step.lams
        }
    return tables


def _estimate_effects(
    source: DataFrame,
    step: _FitStep,
    count: str,
    residuals: Mapping[int, str],
    *group_cols: str,
) -> DataFrame:
    """Compute the regularized mean residual per level for each spec of ``step``; ``count`` and ``residuals`` are SQL."""
    effects = (
        f"sum({residuals[spec_index]}) / ({count} + {sql_double(lam)})"
        for spec_index, lam in step.lams.items()
    )
    agg_exprs = expr(f"{count} AS {step.count}"), expr(
        f"{_array_sql(effects)} AS {step.value}"
    )
    return source.groupBy(*group_cols, step.factor).agg(*agg_exprs)


def _fit_from_sums(
    df: DataFrame,
    totals: DataFrame,
    fitted_steps: Sequence[_FitStep],
    steps: Sequence[_FitStep],
) -> list[DataFrame]:
    """Fit the effect tables of ``steps``, reading the effects of ``fitted_steps`` from ``df`` only once.

    Later reads of ``df`` select none of those effects, so Spark eliminates the join that computes them.
    """
    rating_rows = df.withColumn("_n", lit(1))
    tables: list[DataFrame] = []
    for step, sums in zip(steps, _sum_residuals_by_level(df, fitted_steps, steps)):
        intermediate_steps = steps[: len(tables)]
        weighted_rows = _join_fitted_effects(
            _choose_coarsest_source(totals, rating_rows, [*intermediate_steps, step]),
            intermediate_steps,
            tables,
        )
        tables.append(
            materialize(
                _estimate_effects_from_sums(
                    sums, step, weighted_rows, intermediate_steps
                )
            )
        )
    return tables


def _sum_residuals_by_level(
    df: DataFrame,
    fitted_steps: Sequence[_FitStep],
    steps: Sequence[_FitStep],
    *group_cols: str,
) -> list[DataFrame]:
    """For each of ``steps``, return the per-level counts and the ``_sums`` of the residuals after ``fitted_steps``.

    All steps share one aggregation with a separate grouping set per factor: with many models, a bucket's sums per
    combination of levels would be larger than its ratings.
    """
    if not steps:
        return []
    residuals = _residuals_sql(fitted_steps, steps)
    sums = expr(
        f"{_array_sql(f'sum({residual})' for residual in residuals.values())} AS _sums"
    )
    step_index = coalesce(
        *(when(grouping(step.level) == 0, step.index) for step in steps)
    ).alias("_step")
    aggregated = materialize(
        df.withColumns({step.level: col(step.factor) for step in steps})
        .groupingSets(
            [[*group_cols, step.level] for step in steps],
            *group_cols,
            *(step.level for step in steps),
        )
        .agg(step_index, expr("count(*) AS _rows"), sums)
    )
    sum_exprs = {spec_index: f"_sums[{i}]" for i, spec_index in enumerate(residuals)}
    return [
        aggregated.filter(f"_step = {step.index}").selectExpr(
            *group_cols,
            f"{step.level} AS {step.factor}",
            f"_rows AS {step.count}",
            f"{_array_sql(sum_exprs[spec_index] for spec_index in step.lams)} AS _sums",
        )
        for step in steps
    ]


def _choose_coarsest_source(
    totals: DataFrame, rating_rows: DataFrame, steps: Sequence[_FitStep]
) -> DataFrame:
    """Return ``totals`` if it contains the factors of all ``steps``, otherwise the unaggregated ``rating_rows``."""
    return (
        totals
        if {step.factor for step in steps} <= set(totals.columns)
        else rating_rows
    )


def _estimate_effects_from_sums(
    sums: DataFrame,
    step: _FitStep,
    weighted_rows: DataFrame,
    intermediate_steps: Sequence[_FitStep],
    *group_cols: str,
) -> DataFrame:
    """Compute the effect table of ``step`` from residual sums, subtracting the effects of ``intermediate_steps``.

    ``sums`` comes from `_sum_residuals_by_level`. Each row of ``weighted_rows`` represents ``_n`` ratings and
    contains the intermediate effects.
    """
    residuals = [f"_sums[{i}]" for i in range(len(step.lams))]
    if intermediate_steps:
        effects = (
            " + ".join(_effects_sql(intermediate_steps, spec_index)) or "0"
            for spec_index in step.lams
        )
        effect_sums = expr(
            f"{_array_sql(f'sum(_n * ({effect}))' for effect in effects)} AS _taken"
        )
        sums = join_on(
            sums,
            weighted_rows.groupBy(*group_cols, step.factor).agg(effect_sums),
            *group_cols,
            step.factor,
        )
        residuals = [
            f"{residual} - _taken[{i}]" for i, residual in enumerate(residuals)
        ]
    regularized_effects = (
        f"({residual}) / ({step.count} + {sql_double(lam)})"
        for residual, lam in zip(residuals, step.lams.values())
    )
    return sums.selectExpr(
        *group_cols,
        step.factor,
        step.count,
        f"{_array_sql(regularized_effects)} AS {step.value}",
    )


def _pivot_fold_effects(
    table: DataFrame, step: _FitStep, splits: Iterable[int], *group_cols: str
) -> DataFrame:
    """Pivot to one row per level with its effects for each split; null where the split's training data lacks the level."""
    effects = _array_sql(
        f"any_value({step.value}) FILTER (WHERE _turn = {split})" for split in splits
    )
    return table.groupBy(*group_cols, step.factor).agg(expr(effects).alias(step.value))


def _residuals_sql(
    fitted_steps: Sequence[_FitStep], steps: Sequence[_FitStep]
) -> dict[int, str]:
    """Map each spec index in ``steps`` to the SQL for a rating's residual after ``fitted_steps``."""
    spec_indices = sorted({spec_index for step in steps for spec_index in step.lams})
    return {
        spec_index: " - ".join(["_deviation", *_effects_sql(fitted_steps, spec_index)])
        for spec_index in spec_indices
    }


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _effects_sql(steps: Sequence[_FitStep], spec_index: int) -> list[str]:
    return [step.effect_sql(spec_index) for step in steps if spec_index in step.lams]

"""Per-species regression of log unit price on lot traits, seasonality and trend.

The model is fitted to the median price of each month and combination of traits, weighted by lot
count. Medians are robust to outliers such as misplaced decimal points. Traits are free text with
unbounded cardinality, so their effects are estimated in Spark by backfitting; only the time
component is solved on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement
from math import inf, tau

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    greatest,
    least,
    lit,
    log,
    sin,
    trunc,
    when,
)

from lotledger.functions.dates import month_index
from lotledger.functions.ids import SPECIES
from lotledger.operators.joins import join_aggregate, broadcast_if_small
from lotledger.operators.medians import compute_medians_from_counts
from lotledger.sources.scratch import LoopCheckpointer

# The fit has converged when an iteration reduces the mean squared error by less than this fraction,
# or when the log price error is already negligible (far below 1%).
_TOLERANCE = 1e-3
_NEGLIGIBLE_ERROR = 1e-8

# Regularisation: effects are shrunk as if each had this many extra lots at the average price.
_PRIOR_LOTS = 0.5

# Valid unit price range. Predictions are clamped in case the trend is extrapolated to a mistyped date.
_LOWEST_PRICE, _HIGHEST_PRICE = 0.01, 999_999.99


@dataclass(frozen=True)
class PriceCurve:
    """A fitted model in which log price is the species' time component plus the trait effects."""

    origin: date
    timing_weights: dict[str, np.ndarray]
    # One DataFrame per trait, with columns ``species``, ``<trait>`` and ``<trait>_effect``.
    effects: dict[str, DataFrame]

    def with_expected_price(
        self, df: DataFrame, date_col: str, output_col: str
    ) -> DataFrame:
        """Add a positive price predicted from species, traits and date. Trait values may be unseen."""
        joined = df
        log_price = _time_component(self.timing_weights, date_col, self.origin)
        for trait, effects in self.effects.items():
            joined = join_aggregate(joined, effects, ["species", trait], "left")
            log_price += coalesce(f"{trait}_effect", lit(0.0))
        clamped_price = least(
            greatest(exp(log_price), lit(_LOWEST_PRICE)), lit(_HIGHEST_PRICE)
        )
        return joined.select(*df.columns, clamped_price.alias(output_col))


def monthly_prices(lots: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Return the ``median`` and count (``lots``) of positive unit prices by species, traits and month."""
    group_keys = ["species", *traits, "sale_month"]
    price_counts = (
        lots.filter(col("unit_price") > 0)
        .withColumn("sale_month", trunc("sale_date", "month"))
        .groupBy(*group_keys, "unit_price")
        .count()
    )
    return compute_medians_from_counts(
        price_counts, group_keys, "unit_price", F.sum("count").alias("lots")
    )


def fit_price_curve(
    medians: DataFrame, traits: Sequence[str], origin: date
) -> PriceCurve:
    """Fit a price curve to the output of ``monthly_prices``, measuring the trend from ``origin``.

    Each backfitting iteration fits the time component and then each trait to its partial residuals.
    """
    checkpointer = LoopCheckpointer()
    initial_effects = {f"{trait}_effect": lit(0.0) for trait in traits}
    train_df, _ = checkpointer.advance(
        medians.withColumns({"residual": log("median"), **initial_effects})
    )
    weights = {
        species: np.zeros(len(_time_features("sale_month", origin)))
        for species in SPECIES
    }
    weighted_mse = F.sum(col("lots") * col("residual") ** 2) / F.sum("lots")
    previous_error = inf
    while True:
        updates = _compute_time_weight_updates(train_df, weights, origin)
        weights = {
            species: weights[species] + updates.get(species, 0) for species in SPECIES
        }
        prediction_delta = _time_component(updates, "sale_month", origin)
        train_df = train_df.withColumn("residual", col("residual") - prediction_delta)
        for trait in traits:
            train_df = _refit_trait_effects(train_df, trait)
        train_df, metrics = checkpointer.advance(train_df, error=weighted_mse)
        error = metrics["error"] or 0
        if previous_error - error <= _TOLERANCE * error + _NEGLIGIBLE_ERROR:
            break
        previous_error = error
    effects = {
        trait: broadcast_if_small(
            train_df.groupBy("species", trait).agg(
                F.max(f"{trait}_effect").alias(f"{trait}_effect")
            )
        )
        for trait in traits
    }
    return PriceCurve(origin, weights, effects)


def _compute_time_weight_updates(
    train_df: DataFrame, weights: dict[str, np.ndarray], origin: date
) -> dict[str, np.ndarray]:
    """Compute the update to each species' time weights by ridge regression on the residuals."""
    terms = [*_time_features("sale_month", origin), col("residual")]
    products = (
        F.sum(col("lots") * a * b) for a, b in combinations_with_replacement(terms, 2)
    )
    # Penalise all weights except the intercept, which also keeps a single month of data solvable.
    penalty = np.diag([0, *[_PRIOR_LOTS] * (len(terms) - 2)])
    updates = {}
    for species, *sums in train_df.groupBy("species").agg(*products).collect():
        moments = np.zeros((len(terms), len(terms)))
        upper = np.triu_indices(len(terms))
        moments[upper] = moments.T[upper] = sums
        rhs = moments[:-1, -1] - penalty @ weights[species]
        updates[species] = np.linalg.solve(moments[:-1, :-1] + penalty, rhs)
    return updates


def _refit_trait_effects(train_df: DataFrame, trait: str) -> DataFrame:
    """Set each trait value's effect to the regularised weighted mean of its partial residuals.

    Null is treated as a separate category.
    """
    effect_col = f"{trait}_effect"
    partial_residual = col("residual") + col(effect_col)
    mean = F.sum(col("lots") * partial_residual) / (F.sum("lots") + _PRIOR_LOTS)
    means = train_df.groupBy("species", trait).agg(mean.alias("mean"))
    updated_cols = {"residual": partial_residual - col("mean"), effect_col: col("mean")}
    return (
        join_aggregate(train_df, means, ["species", trait])
        .withColumns(updated_cols)
        .drop("mean")
    )


def _time_component(
    weights: dict[str, np.ndarray], date_col: str, origin: date
) -> Column:
    """Return the contribution of species and date to the log price, or 0 for an unseen species."""
    features = _time_features(date_col, origin)
    species_cases = (
        when(
            col("species") == species,
            sum(a * b for a, b in zip(features, coefs.tolist())),
        )
        for species, coefs in weights.items()
    )
    return coalesce(*species_cases, lit(0.0))


def _time_features(date_col: str, origin: date) -> list[Column]:
    """Return the intercept, linear trend and annual seasonality (sine and cosine) features."""
    years = (month_index(date_col) - month_index(lit(origin))) / 12
    return [lit(1.0), years, sin(years * tau), cos(years * tau)]

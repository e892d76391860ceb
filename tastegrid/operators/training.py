"""Model training with stochastic gradient descent (SGD)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tastegrid.model import Model
from tastegrid.operators.evaluation import rmse
from tastegrid.operators.factors import init_factors
from tastegrid.operators.ratings import observed_ratings, upsert_ratings
from tastegrid.operators.sgd import sgd_epoch, should_train_in_place
from tastegrid.scaling.aggregates import union_by_name
from tastegrid.scaling.limits import is_skew_safe, is_small
from tastegrid.scaling.scratch import materialize, trigger_shuffle_cleanup
from tastegrid.scaling.threads import run_concurrently
from tastegrid.settings import Settings


@dataclass(frozen=True)
class Trial:
    """A model and its evaluation metrics; `rmse` is None if no rows could be scored."""

    model: Model
    n_scored: int
    rmse: float | None


def init_missing_vectors(model: Model, ratings: DataFrame) -> Model:
    """Initialize factor vectors for ids in `ratings` that are missing from the model."""
    new_factors = init_factors(ratings, model)
    # Vectors are much larger than their source ratings, but size estimates only reflect that
    # after materialization.
    new_factors = (
        new_factors
        if is_skew_safe(ratings) and is_small(new_factors)
        else materialize(new_factors)
    )
    return model.with_factors(union_by_name(model.factors, new_factors))


def run_epochs(model: Model, ratings: DataFrame, epochs: int) -> Model:
    """Run SGD epochs, skipping ratings whose user or item vector is missing."""
    return model.with_factors(sgd_epoch(ratings, model, epochs).drop("n_visits"))


def fit(model: Model, ratings: DataFrame) -> Model:
    """Initialize vectors for new ids, then run `epochs_per_batch` epochs on the observed ratings."""
    observed = observed_ratings(ratings, model.settings.min_abs_rating)
    return run_epochs(
        init_missing_vectors(model, observed), observed, model.settings.epochs_per_batch
    )


def partial_fit(model: Model, batch: DataFrame) -> Model:
    """Upsert a batch of log rows into the model's ratings, then train on the full set."""
    ratings = materialize(upsert_ratings(model.ratings, batch))
    return materialize_model(fit(model.with_ratings(ratings), ratings))


def refine(model: Model, epochs: int = 2) -> Model:
    """Run additional epochs on the model's stored ratings."""
    if model.ratings is None:
        raise ValueError("the model keeps no ratings to refine on")
    observed = observed_ratings(model.ratings, model.settings.min_abs_rating)
    return train_and_materialize(model, observed, epochs)


def materialize_model(model: Model) -> Model:
    """Materialize the model's factors so that later actions don't rerun training."""
    return model.with_factors(materialize(model.factors))


def train_and_materialize(model: Model, ratings: DataFrame, epochs: int) -> Model:
    """Train the model and materialize its factors, unless training already materialized them."""
    trained = run_epochs(model, ratings, epochs)
    is_materialized = epochs and (
        model.settings.shard_ratings or should_train_in_place(model)
    )
    return trained if is_materialized else materialize_model(trained)


def materialize_and_evaluate(model: Model, eval_ratings: DataFrame) -> Trial:
    """Materialize the model and compute its RMSE on `eval_ratings`."""
    return _evaluate_trial(materialize_model(model), eval_ratings)


def _evaluate_trial(model: Model, eval_ratings: DataFrame) -> Trial:
    metrics = rmse(eval_ratings, model).first()
    if not is_small(model.factors):
        trigger_shuffle_cleanup(eval_ratings.sparkSession)
    return Trial(model, metrics.n_scored, metrics.rmse)


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest RMSE, the earliest on ties. Diverged trials rank last."""
    valid_trials = [
        trial
        for trial in trials
        if trial.rmse is not None and trial.rmse < float("inf")
    ]
    return min(valid_trials, key=lambda trial: trial.rmse, default=trials[0])


def refine_with_early_stopping(
    model: Model,
    ratings: DataFrame,
    eval_ratings: DataFrame,
    required_ratio: float = 0.99,
    max_epochs: int = 20,
) -> list[Trial]:
    """Train until an epoch fails to reduce RMSE below `required_ratio` times its previous value.

    Returns the trial for the initial model, followed by one trial per epoch run.
    """
    trials = [materialize_and_evaluate(model, eval_ratings)]
    for _ in range(max_epochs):
        previous = trials[-1]
        trials.append(
            _evaluate_trial(
                train_and_materialize(previous.model, ratings, 1), eval_ratings
            )
        )
        if (
            previous.rmse is None
            or not trials[-1].rmse < required_ratio * previous.rmse
        ):
            break
    return trials


def evaluate_candidate_settings(
    candidates: Sequence[Settings],
    ratings: DataFrame,
    eval_ratings: DataFrame,
    epochs: int,
) -> list[Trial]:
    """Train a model from scratch for each candidate and compute its RMSE.

    Small models train concurrently; large ones train sequentially to limit scratch space usage.
    Candidates with the same rank and seed share their initial vectors.
    """
    spark = ratings.sparkSession
    init_configs = {(settings.rank, settings.seed): settings for settings in candidates}
    initial_models = {
        key: init_missing_vectors(Model.empty(spark, config), ratings)
        for key, config in init_configs.items()
    }

    def run_trial(settings: Settings) -> Trial:
        initial_model = replace(
            initial_models[settings.rank, settings.seed], settings=settings
        )
        return _evaluate_trial(
            train_and_materialize(initial_model, ratings, epochs), eval_ratings
        )

    if not all(is_small(model.factors) for model in initial_models.values()):
        return [run_trial(settings) for settings in candidates]
    return run_concurrently(
        spark, *(partial(run_trial, settings) for settings in candidates)
    )

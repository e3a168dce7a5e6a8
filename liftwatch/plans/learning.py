"""Model training jobs. Each predictive job writes evaluation metrics for its model and a simple baseline."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftwatch import files
from liftwatch.models import clusters, ctr, forecast, propensity, uplift
from liftwatch.operators.audience import user_days
from liftwatch.operators.events import ARMS
from liftwatch.operators.series import fill_gaps, build_monitored_series
from liftwatch.operators.units import ArmPair, user_ctr
from liftwatch.periods import DAY, Period
from liftwatch.plans.defaults import AS_OF, EXPERIMENT_WEEK, MAIN_PAIR
from liftwatch.scratch import materialize
from liftwatch.session import run_concurrently
from liftwatch.sinks.runs import LATEST, RunOutput
from liftwatch.sources.tables import Warehouse


def ctr_prior_fit(
    spark: SparkSession, data: str, *, period: Period = EXPERIMENT_WEEK
) -> DataFrame:
    """Fit each arm's prior mean and strength for smoothing user CTR."""
    return ctr.fit_prior(
        user_ctr(Warehouse(spark, data).feed("action", "exp_group"), period, ARMS)
    )


def ctr_mixture_fit(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    iterations: int = 30,
) -> DataFrame:
    """Fit a mixture model per arm, estimating the rates and weights of its low-CTR and high-CTR components."""
    return ctr.fit_mixture(
        user_ctr(Warehouse(spark, data).feed("action", "exp_group"), period, ARMS),
        iterations,
    )


def next_day_return_model(
    spark: SparkSession,
    data: str,
    *,
    day: date = AS_OF.date() - 2 * DAY,
    training_days: int = 14,
    model: str | None = None,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Predict the next-day return probability of users active on ``day``, and include the observed outcome.

    Trains on the preceding days and saves the model, unless ``model`` gives the path of a saved one.
    """
    examples_df = propensity.return_examples(
        *Warehouse(spark, data).logs(), Period.days(day - training_days * DAY, day)
    )
    run = RunOutput(spark, output, run_id)
    return _predict(
        propensity.NEXT_DAY_RETURN, examples_df, f"date = DATE '{day}'", model, run
    )


def messenger_adoption_model(
    spark: SparkSession,
    data: str,
    *,
    week_start: date = AS_OF.date() - 7 * DAY,
    training_weeks: int = 2,
    model: str | None = None,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Predict feed-only users' probability of sending a first message within a week, and include the observed outcome.

    Trains on the preceding weeks and saves the model, unless ``model`` gives the path of a saved one.
    """
    examples_df = propensity.adoption_examples(
        *Warehouse(spark, data).logs("receiver_id"), week_start, training_weeks
    )
    return _predict(
        propensity.MESSENGER_ADOPTION,
        examples_df,
        "week = 0",
        model,
        RunOutput(spark, output, run_id),
    )


def treatment_uplift_model(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
    seed: int = 0,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Estimate each user's CTR uplift from the treatment, so the rollout can target users who benefit."""
    logs = Warehouse(spark, data).logs("action", "os", "exp_group")
    examples_df = materialize(uplift.uplift_examples(*logs, period, pair))
    scored_df = uplift.cross_fitted_uplift(examples_df, seed=seed)
    RunOutput(spark, output, run_id).save(
        "uplift_quality", uplift.uplift_quality(scored_df)
    )
    return scored_df.select("user_id", "exp_group", "ctr", "uplift")


def user_behaviour_clusters(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    types: int = 5,
    seed: int = 0,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Cluster recently active users by behaviour, and write each cluster's size and centroid."""
    user_days_df = user_days(
        *Warehouse(spark, data).logs("action"), Period.days_before(as_of, days)
    )
    clustered_df = clusters.cluster_users(
        materialize(clusters.user_behaviour(user_days_df)), types, seed
    )
    RunOutput(spark, output, run_id).save(
        "clusters", clusters.cluster_profiles(clustered_df)
    )
    return clustered_df.select("user_id", *clusters.BEHAVIOUR_FEATURES, "cluster")


def intraday_forecast(
    spark: SparkSession,
    data: str,
    *,
    day: date = AS_OF.date() - DAY,
    history_days: int = 28,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Forecast each monitored count per 15-minute interval of ``day`` from the preceding days, and include actuals."""
    period = Period.days(day - history_days * DAY, day)
    series_df = build_monitored_series(
        *Warehouse(spark, data).logs("action", "os"), period
    )
    counts_df = fill_gaps(series_df, period).filter("metric != 'ctr'")
    forecasts_df = materialize(forecast.forecast_day(counts_df, day))
    RunOutput(spark, output, run_id).save(
        "forecast_errors", forecast.forecast_errors(forecasts_df)
    )
    return forecasts_df.drop("method", "baseline")


def _predict(
    spec: propensity.PropensitySpec,
    examples_df: DataFrame,
    scoring_filter: str,
    saved_model_path: str | None,
    run: RunOutput,
) -> DataFrame:
    """Score the rows matching ``scoring_filter`` with a saved model or one trained on the remaining rows.

    Also writes evaluation metrics tagged with the model path.
    """
    spark = examples_df.sparkSession
    examples_df = materialize(examples_df)
    model = (
        PipelineModel.load(saved_model_path)
        if saved_model_path
        else spec.fit(examples_df.filter(f"NOT {scoring_filter}"))
    )
    model_path = saved_model_path or files.join_path(
        run.folder, "models", files.unique_name(f"{spec.outcome}-{run.run_id}")
    )
    scored_df = spec.score(model, examples_df.filter(scoring_filter))
    write_tasks = [
        lambda: run.save(
            f"{spec.outcome}_quality",
            spec.quality(scored_df).withColumn("model", lit(model_path)),
        )
    ]
    if not saved_model_path:
        write_tasks.append(lambda: model.save(model_path))
    run_concurrently(spark, *write_tasks)
    return scored_df.drop(spec.baseline)

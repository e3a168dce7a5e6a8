"""Logistic regression propensity models for next-day retention and messenger adoption.

An *example* is a user at a point in time, with features from before that point and the outcome after it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.operators.events import app_events, events
from liftwatch.operators.frames import parameter_grid, pad_missing_keys, unpivot_metrics
from liftwatch.operators.inference import compute_rank_sums
from liftwatch.periods import DAY, Period
from liftwatch.scratch import materialize

_LOOKBACK_DAYS = 28


@dataclass(frozen=True)
class PropensitySpec:
    """A model's label column, its feature columns, and the single feature used as its baseline."""

    outcome: str
    features: tuple[str, ...]
    baseline: str

    def fit(self, examples: DataFrame) -> PipelineModel:
        """Train the model. Features are low-cardinality, so duplicates aggregate into far fewer weighted rows."""
        weighted = examples.groupBy(
            *self.features, *named(label=f"double({self.outcome})")
        ).agg(*named(weight="double(count(*))"))
        # A pseudocount of 0.5 per class keeps the fit finite when the training data is empty or has only one class.
        prior = parameter_grid(
            examples.sparkSession, "label double, weight double", [0.0, 1.0], [0.5]
        )
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        regression = LogisticRegression(weightCol="weight", regParam=0.001)
        return Pipeline(stages=[assembler, regression]).fit(
            materialize(pad_missing_keys(weighted, prior).fillna(0))
        )

    def score(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Return each user's outcome, the predicted probability as ``score``, and the baseline feature."""
        score = vector_to_array("probability")[1].alias("score")
        return model.transform(examples).select(
            "user_id", self.outcome, score, self.baseline
        )

    def quality(self, scored: DataFrame) -> DataFrame:
        """Compute the exact ROC AUC of the model and the baseline. AUC is null unless both classes are present."""
        unpivoted = unpivot_metrics(scored, [self.outcome], ["score", self.baseline])
        return compute_rank_sums(
            unpivoted, "value", self.outcome, ["metric"]
        ).selectExpr(
            "IF(metric = 'score', 'model', 'baseline') AS predictor",
            "n_first AS positives",
            "n_second AS negatives",
            "try_divide(wins, double(n_first) * n_second) AS auc",
        )


NEXT_DAY_RETURN = PropensitySpec(
    outcome="returned",
    features=(
        "week_days",
        "habit",
        "active_yesterday",
        "is_newcomer",
        "wrote",
        "weekend_ahead",
    ),
    baseline="week_days",
)
MESSENGER_ADOPTION = PropensitySpec(
    outcome="adopted",
    features=(
        "week_days",
        "active_last_week",
        "is_newcomer",
        "received_last_week",
        "ever_received",
    ),
    baseline="week_days",
)


def return_examples(feed: DataFrame, messages: DataFrame, period: Period) -> DataFrame:
    """Build one :data:`NEXT_DAY_RETURN` example per user and active ``date`` in the period.

    ``habit`` is the log odds of an active day since the user was first seen in the four-week lookback window.
    """
    scan_period = Period(period.start, period.stop + DAY).reaching_back(
        _LOOKBACK_DAYS - 1
    )
    user_window = "PARTITION BY user_id ORDER BY day"
    week_window, lookback_window = (
        f"OVER ({user_window} RANGE {days - 1} PRECEDING)"
        for days in (7, _LOOKBACK_DAYS)
    )
    return (
        app_events(feed, messages, scan_period)
        .groupBy("user_id", *named(day="unix_date(date)"))
        .agg(*named(wrote="int(bool_or(service = 'message'))"))
        .selectExpr(
            "user_id",
            "date_from_unix_date(day) AS date",
            f"lead(day) OVER ({user_window}) <=> day + 1 AS returned",
            f"int(lag(day) OVER ({user_window}) <=> day - 1) AS active_yesterday",
            f"int(count(*) {week_window}) AS week_days",
            f"count(*) {lookback_window} AS recent_days",
            f"day - min(day) {lookback_window} + 1 AS known_days",
            "wrote",
        )
        .filter(period.holds_date("date"))
        .selectExpr(
            "* EXCEPT (recent_days, known_days)",
            "ln(recent_days / (known_days - recent_days + 2)) AS habit",
            "int(known_days <= 7) AS is_newcomer",
            "int(weekday(date) IN (4, 5)) AS weekend_ahead",
        )
    )


def adoption_examples(
    feed: DataFrame, messages: DataFrame, week_start: date, lookback_weeks: int
) -> DataFrame:
    """Build one :data:`MESSENGER_ADOPTION` example per ``week`` and user who was feed-only at the start of that week.

    Week 0 starts on ``week_start``; the preceding ``lookback_weeks`` have negative indices.
    """
    history = Period.until(week_start + 7 * DAY)
    received = (
        events(messages, history)
        .filter("receiver_id IS NOT NULL")
        .selectExpr("'received' AS service", "receiver_id AS user_id", "date")
    )
    day_offset = f"datediff(date, DATE '{week_start}')"
    user_weeks = (
        app_events(feed, messages, history)
        .select(*received.columns)
        .union(received)
        .groupBy(
            "user_id",
            *named(seen=f"greatest(floor({day_offset} / 7), {-lookback_weeks - 2})"),
        )
        .agg(
            *named(
                feed_days=f"bit_count(bit_or(IF(service = 'feed', shiftleft(1, pmod({day_offset}, 7)), 0)))",
                sent="count_if(service = 'message')",
                received="count_if(service = 'received')",
            )
        )
    )
    return (
        user_weeks.selectExpr("*", f"explode(sequence({-lookback_weeks}, 0)) AS week")
        .filter("seen <= week")
        .groupBy("user_id", "week")
        .agg(
            *named(
                feed_only="bool_or(seen < week AND feed_days > 0) AND NOT bool_or(seen < week AND sent > 0)",
                adopted="bool_or(seen = week AND sent > 0)",
                week_days="sum(IF(seen = week - 1, feed_days, 0))",
                active_last_week="int(bool_or(seen = week - 1 AND feed_days > 0))",
                is_newcomer="int(NOT bool_or(seen < week - 1 AND feed_days > 0))",
                received_last_week="floor(log2(1 + sum(IF(seen = week - 1, received, 0))))",
                ever_received="int(bool_or(seen < week AND received > 0))",
            )
        )
        .filter("feed_only")
    )
